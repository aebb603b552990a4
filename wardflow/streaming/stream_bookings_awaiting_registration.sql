-- The outside patients who have standing bookings with documents that nobody in the register holds.
with bookings as (
    select *, regexp_replace(cpf, '[^0-9]', '', 'g') as tax,
           if(regexp_full_match(dt_agenda, '\d\d/\d\d/\d{4}|\d{4}-\d\d-\d\d'),
              try_strptime(dt_agenda, ['%d/%m/%Y', '%Y-%m-%d'])::date, null) as day
    from tbl_agendamento_consulta anti join tbl_cancel_consulta using (id_age_consulta_hor)
    where id_age_consulta_hor is not null
    qualify nr_sequencia = max(nr_sequencia) over (partition by id_age_consulta_hor)
), taxes as (
    select regexp_replace(cpf, '[^0-9]', '', 'g') as tax from pessoa where length(tax) = 11 and tax <> '00000000000'
)
select cd_cliente, count(*) over client as qt_retidos, nr_sequencia, nm_cliente, nr_cns, cpf,
       min(day) over client as dt_primeira_consulta
from bookings anti join (select nr_cns from pessoa where nr_cns > 0) using (nr_cns) anti join taxes using (tax)
window client as (partition by cd_cliente)
qualify nr_sequencia = max(nr_sequencia) over client
