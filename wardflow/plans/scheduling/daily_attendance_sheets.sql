-- The HTML lists of who came and who did not, per place and day.
with lines as (
    select nr_seq_local, dt_agenda as time, nr_sequencia, nr_ficha is not null as came,
           concat(strftime(dt_agenda, '%H:%M '),
                  replace(replace(replace(nm_pessoa, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '<br>') as line
    from agenda_cliente join pessoa using (cd_pessoa)
    where nr_seq_local is not null and dt_agenda < '2025-04-01' and ie_status_agenda is distinct from 'C'
)
select nr_seq_local, time::date as dt_agenda,
       count(*) filter (came) as qt_presentes, count(*) filter (not came) as qt_ausentes,
       string_agg(line, '' order by time, nr_sequencia) filter (came) as ds_presentes,
       string_agg(line, '' order by time, nr_sequencia) filter (not came) as ds_ausentes
from lines
group by all
