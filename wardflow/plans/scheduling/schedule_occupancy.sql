-- Minutes per place, day and status, and the vacant rest of each day's shifts.
with booked as (
    select nr_seq_local, dt_agenda::date as day,
           case when ie_status_agenda = 'C' then 'Cancelado' when nr_ficha is not null then 'Atendido'
                when dt_agenda::date < date '2025-04-01' then 'Não compareceu' else 'Agendado' end as status,
           sum(if(nr_minuto_duracao > 0, nr_minuto_duracao, 0)) as minutes
    from agenda_cliente
    where nr_seq_local is not null and dt_agenda is not null
    group by all
), capacity as (
    select nr_seq_local, dt_agenda as day, sum(date_sub('minute', hr_ini, hr_fim)) as capacity
    from (select distinct nr_seq_local, dt_agenda, hr_ini, hr_fim from agenda_turno)
    where dt_agenda is not null and hr_fim > hr_ini
    group by all
), vacant as (
    select nr_seq_local, day, 'Horário vago' as status,
           capacity - coalesce(sum(minutes) filter (booked.status <> 'Cancelado'), 0) as minutes
    from capacity left join booked using (nr_seq_local, day)
    group by nr_seq_local, day, capacity
)
select nr_seq_local, (select max(ds_local) from agenda_turno t where t.nr_seq_local = x.nr_seq_local) as ds_local,
       day as dt_agenda, status as ds_status_agendamento, minutes::bigint as nr_minuto_duracao
from (from booked union all from vacant where minutes > 0) x
