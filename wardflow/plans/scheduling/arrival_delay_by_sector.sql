-- Punctuality and exact delay percentiles per sector and month.
with groups as (
    select cd_setor, date_trunc('month', dt_agenda)::date as dt_mes, count(*) as n,
           list_sort(list(ceil((epoch_us(list_min(dt_chegadas)) - epoch_us(dt_agenda)) / 1e6)::bigint)) as delays
    from agenda_cliente
    where dt_agenda is not null and list_min(dt_chegadas) is not null
    group by all
)
select cd_setor, dt_mes, ds_nome as ds_setor, n as qt_chegadas, len([d for d in delays if d <= 0]) / n as pr_pontuais,
       delays[(n + 1) // 2] as qt_seg_p50, delays[(9 * n + 9) // 10] as qt_seg_p90
from groups left join cadastro on nm_tabela = 'SETOR' and nr_sequencia = cd_setor
