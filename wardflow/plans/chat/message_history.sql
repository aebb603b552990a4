-- The history of the documents that contain one phone number.
with documents as (
    select *, if(json_valid(ds_json), ds_json, null)::json as doc
    from tbl_whatsapp_log
    where contains(ds_json, '5500900000001')
), fields as (
    select *, [if(json_type(v) in ('OBJECT', 'ARRAY'), null, nullif(v ->> '$', '')) for v in json_extract(doc, [
                  '$.entry[0].changes[0].value.contacts[0].wa_id',
                  '$.body.entry[0].changes[0].value.contacts[0].wa_id',
                  '$.entry[0].changes[0].value.messages[0].timestamp',
                  '$.entry[0].changes[0].value.messages[0].text.body',
                  '$.body.entry[0].changes[0].value.messages[0].button.payload'
              ])] as f
    from documents
)
select nr_sequencia, if(ie_envio_retorno = 'E', '551112341234', coalesce(f[1], f[2])) as nr_telefone,
       if(regexp_full_match(f[3], '[0-9]{1,10}'), make_timestamp(f[3]::bigint * 1000000), dt_registro) as dt_msg,
       case when ie_envio_retorno = 'R' and nr_seq_whatsapp is null then coalesce(f[4], f[5])
            when ie_envio_retorno = 'E' and nr_seq_whatsapp is not null then 'Confirmação do atendimento'
            else 'Resposta automática' end as ds_mensagem
from fields
