-- Every address in the rules' lists.
with pieces as (
    select nr_sequencia, nullif(lower(nm_tabela_regra), '') as name,
           lower(trim(unnest(string_split(ds_email, ';')), ' ')) as address
    from regra_envio
)
select address as ds_email, count(*) as qt_ocorrencias, count(distinct nr_sequencia) as qt_regras,
       string_agg(distinct name, ',' order by name) as ds_tabelas,
       if(address like '_%@_%' and address not like '%@%@%' and address not like '% %', 'S', 'N') as ie_valido
from pieces
where address <> ''
group by address
