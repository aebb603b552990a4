-- Appointments that overlap others, by comparing every pair.
with busy as (
    select nr_sequencia, nr_seq_local, cd_pessoa, dt_agenda as since, dt_agenda + to_minutes(nr_minuto_duracao) as till
    from agenda_cliente
    where dt_agenda is not null and nr_minuto_duracao > 0 and ie_status_agenda is distinct from 'C'
)
select a.nr_sequencia, count(*) filter (a.nr_seq_local = b.nr_seq_local) as qt_mesmo_local,
       count(*) filter (a.cd_pessoa = b.cd_pessoa) as qt_mesma_pessoa
from busy a join busy b on a.since < b.till and b.since < a.till
where a.nr_sequencia <> b.nr_sequencia
group by all
having qt_mesmo_local + qt_mesma_pessoa > 0
