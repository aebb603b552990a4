-- The five most-booked methods per sector and month.
with standing as (
    select *, date_trunc('month', dt_agenda)::date as dt_mes
    from agenda_cliente
    where cd_setor is not null and dt_agenda is not null and ie_status_agenda is distinct from 'C'
), uses as (
    select cd_setor, dt_mes, nr_seq_proc_interno as nr_seq_metodo, true as principal from standing
    union all
    select cd_setor, dt_mes, unnest(nr_seq_proc_adic), false from standing
)
select cd_setor, dt_mes,
       row_number() over (partition by cd_setor, dt_mes order by count(*) desc, nr_seq_metodo)::integer as nr_posicao,
       nr_seq_metodo, ds_nome as ds_metodo,
       count(*) filter (principal) as qt_principal, count(*) filter (not principal) as qt_adicional
from uses join cadastro on nm_tabela = 'METODO' and nr_sequencia = nr_seq_metodo
group by cd_setor, dt_mes, nr_seq_metodo, ds_nome
qualify nr_posicao <= 5
