-- Each received message once, from its first delivery.
with documents as (
    select nr_sequencia, dt_registro, if(json_valid(ds_json), ds_json, null)::json as doc,
           if(json_type(doc, 'body') = 'OBJECT', doc -> 'body', doc) as payload,
           json_extract(payload, '$.entry[*].changes[*].value.messages[*]') as messages
    from tbl_whatsapp_log
    where ie_envio_retorno = 'R'
), fields as (
    select *, [if(json_type(v) in ('OBJECT', 'ARRAY'), null, nullif(v ->> '$', '')) for v in json_extract(
                  message,
                  ['$.id', '$.from', '$.type', '$.text.body', '$.button.payload', '$.context.id', '$.timestamp']
              )] as f
    from (select *, unnest(messages) as message, generate_subscripts(messages, 1) as place from documents)
)
select f[1] as id_mensagem, nr_sequencia, f[2] as nr_telefone, f[3] as tp_mensagem, coalesce(f[4], f[5]) as ds_mensagem,
       f[6] as id_contexto,
       if(regexp_full_match(f[7], '[0-9]{1,10}'), make_timestamp(f[7]::bigint * 1000000), dt_registro) as dt_msg,
       count(*) over (partition by f[1]) as qt_entregas
from fields
where f[1] is not null
qualify row_number() over (partition by f[1] order by nr_sequencia, place) = 1
