-- The alerts once the whole feed has arrived.
with rejections as (
    select distinct nr_alteracao, nr_seq_marca, cd_equipamento, if(antes.nr_seq_status_aval = 2, 'S', 'N') ie_repeticao
    from log_alteracao
    where nm_tabela = 'MAT_MARCA' and ie_operacao = 'UPDATE' and depois.nr_seq_status_aval = 2
      and nr_seq_marca in (select nr_sequencia from cadastro where nm_tabela = 'MARCA')
      and cd_equipamento in (select nr_sequencia from cadastro where nm_tabela = 'EQUIPAMENTO')
)
select nr_alteracao, nr_seq_marca, cd_equipamento, count(*) as qt_itens,
       string_agg(if(pedido is null, '', nr_pedido::text), '; ' order by pedido is null, nr_pedido desc) || ' '
           as ds_pedidos,
       ie_repeticao
from rejections join oc_item using (nr_seq_marca, cd_equipamento)
where pedido.dt_baixa is null and list_max(dt_prevista_entrega)::date > date '2025-04-01'
group by all
