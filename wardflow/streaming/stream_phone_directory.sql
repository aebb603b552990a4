-- Each patient's newest valid number once the whole feed has arrived.
with numbers as (
    select cd_pessoa, nr_alteracao, regexp_replace(depois.nr_celular, '[^0-9]', '', 'g') as digits,
           if(length(digits) in (12, 13) and digits like '55%', digits[3:], digits) as number
    from log_alteracao
    where nm_tabela = 'PESSOA' and cd_pessoa is not null and ie_operacao in ('INSERT', 'UPDATE')
)
select cd_pessoa, nr_alteracao, number[:2] as nr_ddd, number[3:] as nr_telefone
from numbers
where length(number) in (10, 11)
qualify row_number() over (partition by cd_pessoa order by nr_alteracao desc) = 1
