-- The log of the first identity run.
with candidates as (
    select cd_pessoa, concat(nr_cliente, nr_cliente_dv) as code
    from pessoa
    where nr_prontuario is not null and dt_obito is null and coalesce(identificador_dw, 0) = 0
      and cd_pessoa in (select cd_pessoa from agenda_cliente
                        where ie_status_agenda = 'N' and dt_agenda >= timestamp '2025-04-01 12:00:00')
), found as (
    select cd_pessoa, code in ('', '0') as no_code, count(distinct id_ident) as n, min(id_ident) as id_ident
    from candidates left join identificacao on cd_cliente = code and id_ident <> 0 and code not in ('', '0')
    group by all
)
select 1::bigint as nr_processamento, cd_pessoa, if(n = 1, id_ident, null) as id_ident,
       if(n = 1, 'S', 'N') as id_ident_atual,
       case when no_code then 'Paciente sem COD_IDENT no sistema'
            when n = 0 then 'IDENTIFICACAO nao encontrada na base.'
            when n > 1 then 'IDENTIFICACAO ambigua.' end as ds_observacao,
       if(n > 1, 'E', null) as ie_atualizacao_sistema
from found
