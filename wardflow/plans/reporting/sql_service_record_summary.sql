-- Every service record with the text of all its methods, and its patient's master identity.
with spelled(short, long) as (
    values ('TC ', 'TOMOGRAFIA COMPUTADORIZADA '), ('RM ', 'RESSONÂNCIA MAGNÉTICA '), ('RX ', 'RAIO-X '),
           ('USG', 'ULTRASSONOGRAFIA'), ('MMG', 'MAMOGRAFIA')
), uses as (
    select nr_ficha, nr_sequencia, 0 as place, nr_seq_proc_interno as code from agenda_cliente
    union all
    select nr_ficha, nr_sequencia, generate_subscripts(nr_seq_proc_adic, 1), unnest(nr_seq_proc_adic)
    from agenda_cliente
), texts as (
    select nr_ficha, string_agg(concat(coalesce(long, opening), ds_proc_exame[4:303], ', '), ''
                                order by place > 0, nr_sequencia, place) as ds_metodos
    from (select uses.*, ds_proc_exame, if(place = 0, ds_nome, ds_proc_exame)[:3] as opening
          from uses join cadastro on cadastro.nr_sequencia = code and nm_tabela = 'METODO')
    left join spelled on short = opening
    group by all
), identities as (
    select cd_pessoa, min(id_ident) as id_ident
    from pessoa join identificacao on cd_cliente = concat(nr_cliente, nr_cliente_dv)
    where cd_cliente not in ('', '0') and id_ident <> 0
    group by all
    having count(distinct id_ident) = 1
)
select nr_ficha, cd_pessoa, ds_metodos, id_ident
from atendimento left join texts using (nr_ficha) left join identities using (cd_pessoa)
