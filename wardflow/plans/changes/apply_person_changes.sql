-- The register after each patient's last accepted change.
with deciding as (
    from log_alteracao
    where nm_tabela = 'PESSOA' and cd_pessoa is not null
      and (ie_operacao = 'DELETE'
           or depois.ie_sexo in (select ds_nome from cadastro where nm_tabela = 'SEXO' and ds_nome <> ''))
    qualify row_number() over (partition by cd_pessoa order by nr_alteracao desc) = 1
)
select cd_pessoa, p.nm_pessoa,
       if(nr_alteracao is null, p.ie_sexo, depois.ie_sexo) as ie_sexo,
       if(nr_alteracao is null, p.nr_celular, depois.nr_celular) as nr_celular,
       nr_alteracao
from pessoa p full join deciding using (cd_pessoa)
where ie_operacao is distinct from 'DELETE'
