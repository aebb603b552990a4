-- The appointment number of each staged row's slot.
with slots as (
    select id_age_consulta_hor,
           (select coalesce(max(nr_sequencia), 0) from agenda_cliente) + row_number() over (order by min(nr_sequencia))
               as number
    from tbl_agendamento_consulta
    where id_age_consulta_hor is not null
    group by id_age_consulta_hor
)
select nr_sequencia, id_age_consulta_hor, number as nr_seq_agend_sis
from tbl_agendamento_consulta left join slots using (id_age_consulta_hor)
