-- Free stretches: each place's time is cut at every boundary, and neighbouring free pieces are joined.
with shifts as (select nr_seq_local, hr_ini as since, hr_fim as till from agenda_turno where hr_fim > hr_ini),
busy as (
    select nr_seq_local, dt_agenda as since, dt_agenda + to_minutes(nr_minuto_duracao) as till
    from agenda_cliente
    where dt_agenda is not null and nr_minuto_duracao > 0 and ie_status_agenda is distinct from 'C'
), pieces as (
    select *, lead(since) over (partition by nr_seq_local order by since) as till
    from (select distinct nr_seq_local, unnest([since, till]) as since from (from shifts union all from busy))
), free as (
    select *, since is distinct from lag(till) over (partition by nr_seq_local order by since) as opens
    from pieces p
    where exists (from shifts s where s.nr_seq_local = p.nr_seq_local and s.since <= p.since and p.since < s.till)
      and not exists (from busy b where b.nr_seq_local = p.nr_seq_local and b.since <= p.since and p.since < b.till)
)
select nr_seq_local, min(since) as dt_inicio, max(till) as dt_fim, date_sub('minute', min(since), max(till)) qt_minutos
from (select *, count(*) filter (opens) over (partition by nr_seq_local order by since) as stretch from free)
group by nr_seq_local, stretch
