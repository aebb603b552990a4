-- What became of each cancellation.
with slots as (
    select id_age_consulta_hor, true as booked, min(dt_atualizacao) as first_booked
    from tbl_agendamento_consulta
    group by all
)
select nr_sequencia, id_age_consulta_hor, id_motivo,
       case when id_age_consulta_hor is null then 'SEM_CHAVE'
            when booked is null then 'DESCONHECIDO'
            when nr_sequencia < max(nr_sequencia) over (partition by id_age_consulta_hor) then 'SUBSTITUIDO'
            else 'APLICADO' end as ds_resultado,
       if(dt_atualizacao < first_booked, 'S', 'N') as ie_antecipado
from tbl_cancel_consulta left join slots using (id_age_consulta_hor)
