-- The log rows that contain each patient's mobile number, by searching every document for every number.
with mobiles as (
    select cd_pessoa, regexp_replace(nr_celular, '[^0-9]', '', 'g') as digits,
           if(length(digits) = 13 and digits like '55%', digits[3:], digits) as nr_telefone
    from pessoa
)
select cd_pessoa, nr_telefone, count(nr_sequencia) as qt_mensagens, min(dt_registro) as dt_primeira,
       max(dt_registro) as dt_ultima
from mobiles left join tbl_whatsapp_log on contains(ds_json, nr_telefone)
where length(nr_telefone) = 11
group by all
