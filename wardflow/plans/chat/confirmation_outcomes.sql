-- Each appointment's confirmation request and the last button pressed in reply.
with documents as (
    select *, if(json_valid(ds_json), ds_json, null)::json as doc,
           if(json_type(doc, 'body') = 'OBJECT', doc -> 'body', doc) -> '$.entry[0].changes[0].value' as content
    from tbl_whatsapp_log
), requests as (
    select nr_seq_whatsapp, dt_registro, doc ->> 'id' as id
    from documents
    where ie_envio_retorno = 'E' and json_type(doc, 'id') = 'VARCHAR' and id <> ''
), replies as (
    select nr_sequencia, content -> '$.messages[0]' as message, message ->> '$.context.id' as id,
           message ->> '$.button.payload' as button
    from documents
    where ie_envio_retorno = 'R' and json_type(message, '$.context.id') = 'VARCHAR'
      and json_type(message, '$.button.payload') = 'VARCHAR' and button <> ''
)
select a.nr_sequencia, nr_seq_whatsapp, min(dt_registro) as dt_envio, arg_max(button, r.nr_sequencia) as ds_resposta,
       if(ds_resposta in ('CANCELAR', 'REMARCAR') and ie_status_agenda is distinct from 'C'
          or ds_resposta = 'CONFIRMAR' and ie_status_agenda = 'C', 'S', 'N') as ie_divergente
from agenda_cliente a left join requests using (nr_seq_whatsapp) left join replies r using (id)
where nr_seq_whatsapp is not null
group by a.nr_sequencia, nr_seq_whatsapp, ie_status_agenda
