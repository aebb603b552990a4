-- Deceased patients with coming appointments or open service records.
with deceased as (
    select p.cd_pessoa, dt_obito, count(nr_sequencia) as qt_agendamentos,
           coalesce(sum(nr_minuto_duracao) filter (nr_minuto_duracao > 0), 0)::bigint as qt_minutos,
           min(dt_agenda) as dt_proxima,
           (select count(*) from atendimento r where r.cd_pessoa = p.cd_pessoa and dt_alta is null) as qt_fichas_abertas
    from pessoa p
    left join agenda_cliente a on a.cd_pessoa = p.cd_pessoa and dt_agenda >= timestamp '2025-04-01 12:00:00'
          and ie_status_agenda is distinct from 'C'
    where dt_obito is not null
    group by p.cd_pessoa, dt_obito
)
select * from deceased where qt_agendamentos > 0 or qt_fichas_abertas > 0
