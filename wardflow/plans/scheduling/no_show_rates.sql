-- Cancellations and misses by kind of appointment and lead time, with all subtotals.
with past as (
    select tp_agenda, date_diff('day', dt_agendamento::date, dt_agenda::date) as days,
           case when days between 0 and 7 then '0-7' when days between 8 and 30 then '8-30'
                when days > 30 then '31+' end as ds_faixa,
           ie_status_agenda is not distinct from 'C' as cancelled, not cancelled and nr_ficha is null as missed
    from agenda_cliente
    where dt_agenda < '2025-04-01'
)
select ['TIPO_FAIXA', 'TIPO', 'FAIXA', 'TOTAL'][grouping(tp_agenda, ds_faixa) + 1] as ds_nivel, tp_agenda, ds_faixa,
       count(*) as qt_agendamentos, count(*) filter (cancelled) as qt_cancelados, count(*) filter (missed) as qt_faltas,
       avg(missed::integer) filter (not cancelled) as pr_faltas
from past
group by cube (tp_agenda, ds_faixa)
