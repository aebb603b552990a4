-- Current inpatients per clinic and ward.
with entries as (
    select nr_ficha, place, m.ds_setor as ward, m.dt_entrada_setor as since
    from (select *, unnest(movimentos) as m, generate_subscripts(movimentos, 1) as place from atendimento)
    where ie_tipo = 'I' and ward is not null and since is not null
), stays as (
    select *, (select ward from entries e where e.nr_ficha = a.nr_ficha order by since desc, place desc limit 1) ward,
           len([r for r in solicitacoes if r.tp_item in ('EXAME', 'CONSULTA') and r.dt_conclusao is null]) > 0
               as blocked
    from atendimento a
    where ie_tipo = 'I' and dt_alta is null
)
select ds_clinica, ward as ds_setor_atual, count(*) as qt_internados, count(*) filter (blocked) as qt_entraves,
       count(dt_pedido_alta) as qt_pedidos_alta, count(dt_pedido_alta) filter (blocked) as qt_altas_travadas,
       count(*) filter (dt_prev_alta < '2025-04-01') as qt_atrasados,
       avg(date '2025-04-01' - dt_entrada::date) as qt_media_dias
from stays
group by all
