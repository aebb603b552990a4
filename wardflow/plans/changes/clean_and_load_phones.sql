-- Changed phone numbers, cleaned, or the reason why they fail.
with numbers as (
    select distinct nr_alteracao, cd_pessoa, ie_operacao,
           regexp_replace(depois.nr_celular, '[^0-9]', '', 'g') as digits,
           if(length(digits) in (12, 13) and digits like '55%', digits[3:], digits) as number
    from log_alteracao
    where nm_tabela = 'PESSOA' and ie_operacao in ('INSERT', 'UPDATE')
      and depois.nr_celular <> '' and depois.nr_celular is distinct from antes.nr_celular
), checked as (
    select *, case when cd_pessoa is null then 'PESSOA'
                   when ie_operacao = 'UPDATE' and cd_pessoa not in (select cd_pessoa from pessoa) then 'PESSOA'
                   when length(number) not in (10, 11) then 'FORMATO' end as ds_erro
    from numbers
)
select nr_alteracao, cd_pessoa, if(ds_erro is null, number[:2], null) as nr_ddd,
       if(ds_erro is null, number[3:], null) as nr_telefone, ds_erro
from checked
