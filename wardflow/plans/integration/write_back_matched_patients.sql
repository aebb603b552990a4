-- Each staged booking's patient: by health card, or else by tax number.
with by_card as (
    select nr_cns, min(cd_pessoa) as patient, count(*) as candidates from pessoa where nr_cns > 0 group by all
), by_tax as (
    select regexp_replace(cpf, '[^0-9]', '', 'g') as tax, min(cd_pessoa) as patient, count(*) as candidates
    from pessoa
    where length(tax) = 11 and tax <> '00000000000'
    group by all
)
select nr_sequencia, id_age_consulta_hor, cd_cliente, coalesce(c.patient, t.patient) as cd_pessoa_sis,
       case when c.patient is not null then 'CNS' when t.patient is not null then 'CPF' end as ds_criterio,
       coalesce(c.candidates, t.candidates, 0) as qt_candidatos
from tbl_agendamento_consulta
left join by_card c using (nr_cns)
left join by_tax t on tax = regexp_replace(cpf, '[^0-9]', '', 'g')
