-- Each day's inpatients at noon, and its minutes by status.
with days as (
    select unnest(generate_series(timestamp '2025-01-01 12:00', timestamp '2025-04-01 12:00', interval 1 day)) as noon
), stays as (
    select noon, dt_pedido_alta <= noon as ordered,
           len([r for r in solicitacoes if r.tp_item in ('EXAME', 'CONSULTA') and r.dt_solicitacao <= noon
                                           and (r.dt_conclusao <= noon) is not true]) > 0 as blocked
    from days join atendimento on dt_entrada <= noon and (dt_alta <= noon) is not true
    where ie_tipo = 'I'
), booked as (
    select nr_seq_local, dt_agenda::date as day, nr_minuto_duracao as minutes,
           case when ie_status_agenda = 'C' then 'cancelled'
                when nr_ficha is null then 'open' else 'attended' end as status
    from agenda_cliente
    where nr_seq_local is not null and nr_minuto_duracao > 0
), capacities as (
    select nr_seq_local, dt_agenda as day, sum(date_sub('minute', hr_ini, hr_fim)) as capacity
    from (select distinct nr_seq_local, dt_agenda, hr_ini, hr_fim from agenda_turno)
    where hr_fim > hr_ini
    group by all
), vacancies as (
    select day, capacity - coalesce(sum(minutes) filter (status <> 'cancelled'), 0) as minutes
    from capacities left join booked using (nr_seq_local, day)
    group by nr_seq_local, day, capacity
)
select noon::date as dt_referencia,
       (select count(*) from stays s where s.noon = d.noon) as qt_internados,
       (select count(*) from stays s where s.noon = d.noon and blocked) as qt_entraves,
       (select count(*) from stays s where s.noon = d.noon and blocked and ordered) as qt_altas_travadas,
       coalesce(sum(minutes) filter (status = 'cancelled'), 0)::bigint as qt_min_cancelados,
       coalesce(sum(minutes) filter (status = 'attended'), 0)::bigint as qt_min_atendidos,
       coalesce(sum(minutes) filter (status = 'open'), 0)::bigint as qt_min_agendados,
       (select coalesce(sum(minutes), 0)::bigint from vacancies where day = d.noon::date and minutes > 0)
           as qt_min_vagos
from days d left join booked on day = noon::date
group by noon
