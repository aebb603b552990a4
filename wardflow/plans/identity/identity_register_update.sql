-- The register after the first identity run.
with found as (
    select cd_pessoa, min(id_ident) as id_ident
    from pessoa join identificacao on cd_cliente = concat(nr_cliente, nr_cliente_dv)
    where nr_prontuario is not null and dt_obito is null and coalesce(identificador_dw, 0) = 0
      and id_ident <> 0 and cd_cliente not in ('', '0')
      and cd_pessoa in (select cd_pessoa from agenda_cliente
                        where ie_status_agenda = 'N' and dt_agenda >= timestamp '2025-04-01 12:00:00')
    group by all
    having count(distinct id_ident) = 1
)
select cd_pessoa, nm_pessoa, nr_prontuario, coalesce(id_ident, identificador_dw) as identificador_dw,
       if(id_ident is null, 'N', 'S') as ie_atualizado
from pessoa left join found using (cd_pessoa)
