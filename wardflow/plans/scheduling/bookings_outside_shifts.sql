-- Standing appointments that no shift of their place and day contains.
select nr_sequencia, a.nr_seq_local, a.dt_agenda, if(count(hr_ini) = 0, 'SEM_TURNO', 'FORA_DO_TURNO') as ds_motivo
from agenda_cliente a
left join agenda_turno t on t.nr_seq_local = a.nr_seq_local and t.dt_agenda = a.dt_agenda::date and hr_fim > hr_ini
where a.nr_seq_local is not null and a.dt_agenda is not null and ie_status_agenda is distinct from 'C'
group by all
having count(*) filter (hr_ini <= a.dt_agenda
                        and hr_fim >= a.dt_agenda + to_minutes(if(nr_minuto_duracao > 0, nr_minuto_duracao, 0))) = 0
