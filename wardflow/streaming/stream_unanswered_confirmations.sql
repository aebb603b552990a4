-- The call list once the whole log has arrived.
with documents as (
    select *, if(json_valid(ds_json), ds_json, null)::json as doc,
           if(json_type(doc, 'body') = 'OBJECT', doc -> 'body', doc) -> '$.entry[0].changes[0].value' as content
    from tbl_whatsapp_log
), requests as (
    select doc ->> 'id' as id_mensagem, nr_seq_whatsapp, doc ->> 'to' as nr_telefone, dt_registro as dt_envio
    from documents
    where ie_envio_retorno = 'E' and nr_seq_whatsapp is not null and dt_registro is not null
      and json_type(doc, 'id') = 'VARCHAR' and id_mensagem <> ''
      and json_type(doc, 'to') = 'VARCHAR' and nr_telefone <> ''
    qualify row_number() over (partition by id_mensagem order by dt_registro, nr_sequencia) = 1
), replies as (
    select content -> '$.messages[0].context.id' as quoted, quoted ->> '$' as id, dt_registro
    from documents
    where ie_envio_retorno = 'R' and json_type(quoted) = 'VARCHAR'
)
select * from requests
where not exists (from replies where id = id_mensagem and dt_registro between dt_envio and dt_envio + interval 24 hour)
