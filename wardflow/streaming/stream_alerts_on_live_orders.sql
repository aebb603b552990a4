-- One alert per rejection, with the orders that were pending at its moment.
with rejections as (
    select distinct nr_alteracao, dt_alteracao, nr_seq_marca, cd_equipamento
    from log_alteracao
    where nm_tabela = 'MAT_MARCA' and ie_operacao = 'UPDATE' and depois.nr_seq_status_aval = 2
      and nr_seq_marca in (select nr_sequencia from cadastro where nm_tabela = 'MARCA')
      and cd_equipamento in (select nr_sequencia from cadastro where nm_tabela = 'EQUIPAMENTO')
)
select nr_alteracao, dt_alteracao, nr_seq_marca, cd_equipamento, count(*) as qt_itens,
       string_agg(if(pedido is null, '', nr_pedido::varchar), '; ' order by pedido is null, nr_pedido desc) || ' '
           as ds_pedidos
from rejections join oc_item using (nr_seq_marca, cd_equipamento)
where (pedido.dt_pedido > dt_alteracao) is not true and (pedido.dt_baixa <= dt_alteracao) is not true
  and len([day for day in dt_prevista_entrega if day::date > dt_alteracao::date]) > 0
group by all
