-- Distinct received messages per hour and type once the whole log has arrived.
with documents as (
    select *, if(json_valid(ds_json), ds_json, null)::json as doc,
           if(json_type(doc, 'body') = 'OBJECT', doc -> 'body', doc) -> '$.entry[0].changes[0].value' as content
    from tbl_whatsapp_log
), messages as (
    select content -> '$.messages[0]' as message, message ->> 'id' as id, message ->> 'type' as tp_mensagem,
           try_cast(regexp_extract(message ->> 'timestamp', '^[0-9]{1,10}$') as bigint) as seconds
    from documents
    where ie_envio_retorno = 'R'
)
select make_timestamp(seconds // 3600 * 3600000000) as dt_hora, tp_mensagem, count(distinct (id, seconds)) qt_mensagens
from messages
where seconds is not null and json_type(message, 'id') = 'VARCHAR' and id <> ''
  and json_type(message, 'type') = 'VARCHAR' and tp_mensagem <> ''
group by all
