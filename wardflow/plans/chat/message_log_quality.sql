-- Rows, retries and greatest length per day and kind of document.
with documents as (
    select *, if(json_valid(ds_json), ds_json, null)::json as doc,
           if(json_type(doc, 'body') = 'OBJECT', doc -> 'body', doc) -> '$.entry[0].changes[0].value' as content
    from tbl_whatsapp_log
), kinds as (
    select dt_registro::date as day, coalesce(length(ds_json), 0) as size,
           ds_json <> '' and nr_sequencia > min(nr_sequencia) over (partition by ds_json) as is_retry,
           case when size = 0 then 'VAZIO'
                when json_type(doc) is distinct from 'OBJECT' then 'INVALIDO'
                when json_type(doc, 'to') = 'VARCHAR' then 'ENVIO'
                when json_type(content, '$.messages[0]') = 'OBJECT' then 'MENSAGEM'
                when json_type(content, '$.statuses[0]') = 'OBJECT' then 'RECIBO'
                else 'OUTRO' end as tp_documento
    from documents
)
select day as dt_registro, tp_documento, count(*) as qt_linhas, count(*) filter (is_retry) as qt_repetidas,
       max(size)::integer as qt_max_caracteres
from kinds
group by all
