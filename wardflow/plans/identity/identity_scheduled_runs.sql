-- Totals of three weekly runs. A patient who can be resolved counts in their first run, the others in every run.
with runs(nr_processamento, dt_execucao) as (
    values (1::bigint, timestamp '2025-03-18 12:00:00'), (2, timestamp '2025-03-25 12:00:00'),
           (3, timestamp '2025-04-01 12:00:00')
), resolvable as (
    select cd_cliente from identificacao
    where id_ident <> 0 and cd_cliente not in ('', '0')
    group by all
    having count(distinct id_ident) = 1
), due as (
    select distinct nr_processamento, cd_pessoa, concat(nr_cliente, nr_cliente_dv) in (from resolvable) as resolves,
           nr_processamento = min(nr_processamento) over (partition by cd_pessoa) as is_first
    from pessoa join agenda_cliente using (cd_pessoa)
    join runs on dt_agenda >= dt_execucao and coalesce(dt_agendamento <= dt_execucao, true)
    where nr_prontuario is not null and dt_obito is null and coalesce(identificador_dw, 0) = 0
      and ie_status_agenda = 'N'
)
select nr_processamento, dt_execucao, count(*) filter (resolves and is_first) as qt_atualizados,
       count(*) filter (not resolves) as qt_nao_atualizados
from runs left join due using (nr_processamento)
group by all
