-- Patient inserts and updates, checked against the register of sexes.
with allowed as (select distinct ds_nome from cadastro where nm_tabela = 'SEXO' and ds_nome <> '')
select distinct nr_alteracao, cd_pessoa, depois.ie_sexo as ds_valor,
       if(depois.ie_sexo in (from allowed), 'S', 'N') as ie_aceito,
       if(depois.ie_sexo in (from allowed), null,
          (select coalesce(string_agg(ds_nome, ', ' order by ds_nome), '') from allowed)) as ds_permitidos
from log_alteracao
where nm_tabela = 'PESSOA' and ie_operacao in ('INSERT', 'UPDATE')
