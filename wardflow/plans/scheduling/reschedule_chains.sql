-- Each replacement's original, found by walking down from the roots. What no root reaches hangs on a loop.
with recursive descent(nr_sequencia, root, planned, steps) as (
    select nr_sequencia, nr_sequencia, dt_agenda, 0
    from agenda_cliente
    where nr_seq_origem is null or nr_seq_origem not in (select nr_sequencia from agenda_cliente)
    union all
    select a.nr_sequencia, root, planned, steps + 1
    from descent d join agenda_cliente a on a.nr_seq_origem = d.nr_sequencia
)
select nr_sequencia, root as nr_seq_raiz, steps as qt_remarcacoes,
       date_diff('day', planned::date, dt_agenda::date)::integer as qt_dias_adiados,
       if(root is null, 'S', 'N') as ie_ciclo
from agenda_cliente left join descent using (nr_sequencia)
where nr_seq_origem is not null
