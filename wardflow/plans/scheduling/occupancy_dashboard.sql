-- Capacity against use per place and month, per month, and overall.
with capacity as (
    select nr_seq_local, dt_agenda as day, sum(date_sub('minute', hr_ini, hr_fim)) as capacity
    from (select distinct nr_seq_local, dt_agenda, hr_ini, hr_fim from agenda_turno)
    where dt_agenda is not null and hr_fim > hr_ini
    group by all
), days as (
    select c.nr_seq_local, day, date_trunc('month', day)::date as dt_mes, capacity,
           coalesce(sum(nr_minuto_duracao), 0) as used
    from capacity c
    left join agenda_cliente a on a.nr_seq_local = c.nr_seq_local and a.dt_agenda::date = day
          and nr_minuto_duracao > 0 and ie_status_agenda is distinct from 'C'
    group by all
)
select case when nr_seq_local is not null then 'LOCAL' when dt_mes is not null then 'MES' else 'TOTAL' end as ds_nivel,
       dt_mes, nr_seq_local, sum(capacity)::bigint as qt_min_turno, sum(used)::bigint as qt_min_ocupados,
       sum(greatest(capacity - used, 0))::bigint as qt_min_vagos, count(*) filter (used > capacity) qt_dias_excedidos,
       sum(used) / nullif(sum(capacity), 0) as pr_ocupacao
from days
group by rollup (dt_mes, nr_seq_local)
