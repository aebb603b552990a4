-- Pending items of rejected brands, with the most-bought approved brand of their equipment.
with statuses as (
    select nr_seq_marca, cd_equipamento, if(ie_operacao = 'DELETE', null, depois.nr_seq_status_aval) as status
    from log_alteracao
    where nm_tabela = 'MAT_MARCA' and nr_seq_marca is not null and cd_equipamento is not null
    qualify row_number() over (partition by nr_seq_marca, cd_equipamento order by nr_alteracao desc) = 1
), approved as (
    select nr_seq_marca, cd_equipamento, count(nr_pedido) as bought
    from statuses left join oc_item using (nr_seq_marca, cd_equipamento)
    where status = 1
    group by all
)
select nr_pedido, nr_item_oci, nr_seq_marca, cd_equipamento,
       list_min([d::date for d in dt_prevista_entrega if d::date > date '2025-04-01']) as dt_proxima_entrega,
       (select a.nr_seq_marca from approved a where a.cd_equipamento = i.cd_equipamento
        order by bought desc, a.nr_seq_marca limit 1) as nr_seq_marca_substituta
from oc_item i join statuses using (nr_seq_marca, cd_equipamento)
where status = 2 and pedido.dt_baixa is null and list_max(dt_prevista_entrega)::date > date '2025-04-01'
