-- The patients left after merging the clusters that the transitive closure of their links gives.
with recursive people as (
    select cd_pessoa, nr_cns, regexp_replace(cpf, '[^0-9]', '', 'g') as tax from pessoa
), links as (
    select a.cd_pessoa as here, b.cd_pessoa as there from people a join people b using (nr_cns) where nr_cns > 0
    union
    select a.cd_pessoa, b.cd_pessoa from people a join people b using (tax)
    where length(tax) = 11 and tax <> '00000000000'
), reach(cd_pessoa, other) as (
    select cd_pessoa, cd_pessoa from people
    union
    select cd_pessoa, there from reach join links on here = other
), judged as (
    select *, case when count(*) over cluster = 1 then 'UNICO'
                   when count(distinct nullif(identificador_dw, 0)) over cluster > 1 then 'CONFLITO'
                   else 'UNIFICADO' end as ds_situacao,
           (select count(*) from agenda_cliente a where a.cd_pessoa = p.cd_pessoa) as appointments,
           (select count(*) from atendimento a where a.cd_pessoa = p.cd_pessoa) as records
    from pessoa p join (select cd_pessoa, min(other) as master from reach group by all) using (cd_pessoa)
    window cluster as (partition by master)
)
select cd_pessoa, ds_situacao, nm_pessoa, dt_nascimento, dt_obito, nr_celular, identificador_dw,
       1::bigint as qt_cadastros, appointments as qt_agendamentos, records as qt_fichas
from judged
where ds_situacao <> 'UNIFICADO'
union all
select master, 'UNIFICADO', arg_min(nullif(nm_pessoa, ''), cd_pessoa), arg_min(dt_nascimento, cd_pessoa),
       arg_min(dt_obito, cd_pessoa), arg_min(nullif(nr_celular, ''), cd_pessoa),
       arg_min(nullif(identificador_dw, 0), cd_pessoa), count(*), sum(appointments)::bigint, sum(records)::bigint
from judged
where ds_situacao = 'UNIFICADO'
group by master
