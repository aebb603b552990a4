-- Confirmation requests per day of sending, by how far they got.
with documents as (
    select *, if(json_valid(ds_json), ds_json, null)::json as doc,
           if(json_type(doc, 'body') = 'OBJECT', doc -> 'body', doc) -> '$.entry[0].changes[0].value' as content
    from tbl_whatsapp_log
), requests as (
    select min(dt_registro) filter (ie_envio_retorno = 'E')::date as dt_envio,
           list(if(ie_envio_retorno = 'R', coalesce(content ->> '$.statuses[0].status', ''), '')) as statuses
    from documents
    where nr_seq_whatsapp is not null
    group by nr_seq_whatsapp
    having bool_or(ie_envio_retorno = 'E')
)
select dt_envio, count(*) as qt_enviadas,
       count(*) filter (list_has_any(statuses, ['delivered', 'read'])) as qt_entregues,
       count(*) filter ('read' in statuses) as qt_lidas,
       count(*) filter ('failed' in statuses and not list_has_any(statuses, ['delivered', 'read'])) as qt_falhas
from requests
group by all
