-- Each patient's attendance, with the runs of misses read from their history spelled as one letter per appointment.
with patients as (
    select cd_pessoa, count(nr_ficha) as qt_atendidos, count(*) - count(nr_ficha) as qt_faltas,
           count(nr_ficha) filter (list_min(dt_chegadas) <= dt_agenda) as qt_pontuais,
           string_split(string_agg(if(nr_ficha is null, 'm', 'a'), '' order by dt_agenda, nr_sequencia), 'a') as runs,
           max(dt_agenda) filter (nr_ficha is not null) as dt_ultima_presenca
    from agenda_cliente
    where cd_pessoa is not null and dt_agenda < '2025-04-01' and ie_status_agenda is distinct from 'C'
    group by all
)
select cd_pessoa, qt_atendidos, qt_faltas, qt_pontuais, length(list_max(runs)) as qt_maior_sequencia,
       length(runs[-1]) as qt_sequencia_atual, dt_ultima_presenca
from patients
