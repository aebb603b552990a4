-- The lines of the first identity run's report.
with candidates as (
    select *, (select count(distinct id_ident) from identificacao
               where cd_cliente = concat(nr_cliente, nr_cliente_dv) and id_ident <> 0) as n
    from pessoa
    where nr_prontuario is not null and dt_obito is null and coalesce(identificador_dw, 0) = 0
      and cd_pessoa in (select cd_pessoa from agenda_cliente
                        where ie_status_agenda = 'N' and dt_agenda >= timestamp '2025-04-01 12:00:00')
), checked as (
    select *, case when concat(nr_cliente, nr_cliente_dv) in ('', '0') then 'Paciente sem COD_IDENT no sistema'
                   when n = 0 then 'IDENTIFICACAO nao encontrada na base.'
                   when n > 1 then 'Erro Oracle - TI observar logs.' end as reason
    from candidates
)
select cd_pessoa, if(reason is null, 'Pacientes atualizados', 'Pacientes não atualizados') as ds_secao,
       row_number() over (partition by reason is null order by cd_pessoa desc) as nr_linha,
       concat(nm_pessoa, ' - Dta. nasc.: ', strftime(dt_nascimento, '%d/%m/%Y'), ' - COD CLIENTE: ', nr_prontuario,
              nr_pront_dv, '<br>', 'Motivo: <i>' || reason || '</i><br>') as ds_linha
from checked
