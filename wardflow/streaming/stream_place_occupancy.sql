-- Booked and vacant minutes per place and day once every appointment has arrived.
with capacity as (
    select nr_seq_local, dt_agenda as day, sum(date_sub('minute', hr_ini, hr_fim)) as capacity
    from (select distinct nr_seq_local, dt_agenda, hr_ini, hr_fim from agenda_turno)
    where dt_agenda is not null and hr_fim > hr_ini
    group by all
), booked as (
    select nr_seq_local, dt_agenda::date as day, count(*) as qt_agendamentos,
           sum(if(nr_minuto_duracao > 0, nr_minuto_duracao, 0))::bigint as qt_min_ocupados
    from agenda_cliente
    where nr_seq_local is not null and dt_agenda is not null and ie_status_agenda is distinct from 'C'
    group by all
)
select nr_seq_local, day as dt_agenda, qt_agendamentos, qt_min_ocupados, coalesce(capacity, 0)::bigint as qt_min_turno,
       greatest(qt_min_turno - qt_min_ocupados, 0) as qt_min_vagos
from booked left join capacity using (nr_seq_local, day)
