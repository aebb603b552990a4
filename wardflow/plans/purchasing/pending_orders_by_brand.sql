-- Items awaiting delivery per brand and equipment.
with pending as (
    select *, list_min([d::date for d in dt_prevista_entrega if d::date > date '2025-04-01']) as next_delivery
    from oc_item
    where pedido.dt_baixa is null
)
select nr_seq_marca, cd_equipamento, b.ds_nome as ds_marca, e.ds_nome as ds_equipamento,
       count(*) as qt_itens,
       count(*) filter (pedido is null) as qt_sem_pedido,
       count(distinct nr_pedido) filter (pedido is not null) as qt_pedidos,
       sum(coalesce(vl_item, 0))::decimal(22, 2) as vl_total,
       min(next_delivery) as dt_proxima_entrega
from pending
join cadastro b on b.nm_tabela = 'MARCA' and b.nr_sequencia = nr_seq_marca
join cadastro e on e.nm_tabela = 'EQUIPAMENTO' and e.nr_sequencia = cd_equipamento
where next_delivery is not null
group by all
