-- Each phone's conversations, split at silences of more than 30 minutes.
with documents as (
    select *, if(json_valid(ds_json), ds_json, null)::json as doc,
           if(json_type(doc, 'body') = 'OBJECT', doc -> 'body', doc) -> '$.entry[0].changes[0].value' as content
    from tbl_whatsapp_log
), messages as (
    select dt_registro, ie_envio_retorno as way,
           case way when 'E' then doc -> 'to' when 'R' then content -> '$.contacts[0].wa_id' end as phone,
           phone ->> '$' as nr_telefone
    from documents
    where dt_registro is not null and json_type(phone) = 'VARCHAR' and nr_telefone <> ''
    qualify row_number() over (partition by ds_json order by nr_sequencia) = 1
), gaps as (
    select *, dt_registro > lag(dt_registro) over (partition by nr_telefone order by dt_registro) + interval 30 minute
              as breaks
    from messages
), sessions as (
    select *, count(*) filter (breaks) over (partition by nr_telefone order by dt_registro) as session from gaps
), questions as (
    select *, min(dt_registro) filter (way = 'R') over (partition by nr_telefone, session) as asked from sessions
)
select nr_telefone, min(dt_registro) as dt_inicio, max(dt_registro) as dt_fim,
       count(*) filter (way = 'R') as qt_recebidas, count(*) filter (way = 'E') as qt_enviadas,
       min((epoch_us(dt_registro) - epoch_us(asked)) // 1000000) filter (way = 'E' and dt_registro >= asked)
           as qt_seg_resposta
from questions
group by nr_telefone, session
