-- One alert per rejection of a brand that has items awaiting delivery.
with rejections as (
    select distinct nr_alteracao, nr_seq_marca, cd_equipamento, antes.cd_referencia as cd_referencia
    from log_alteracao
    where nm_tabela = 'MAT_MARCA' and ie_operacao = 'UPDATE' and depois.nr_seq_status_aval = 2
), pending as (
    select nr_seq_marca, cd_equipamento, count(*) as qt_itens,
           string_agg(if(pedido is null, '', nr_pedido::text), '; ' order by pedido is null, nr_pedido desc) || ' '
               as ds_pedidos
    from oc_item
    where pedido.dt_baixa is null and list_max(dt_prevista_entrega)::date > date '2025-04-01'
    group by all
)
select nr_alteracao, nr_seq_marca, cd_equipamento, qt_itens, ds_pedidos, 'Alerta: MARCA REPROVADA!' as ds_titulo,
       concat(chr(10), 'Prezados!', chr(10), ' Foi REPROVADA a marca: ', b.ds_nome, ' (referência: ', cd_referencia,
              ')  do equipamento: ', cd_equipamento, ' - ', e.ds_nome, chr(10),
              ' Há no sistema as seguintes OC(s) pendentes de entrega, para deste equipamento: ', ds_pedidos)
           as ds_body_email
from rejections
join pending using (nr_seq_marca, cd_equipamento)
join cadastro b on b.nm_tabela = 'MARCA' and b.nr_sequencia = nr_seq_marca
join cadastro e on e.nm_tabela = 'EQUIPAMENTO' and e.nr_sequencia = cd_equipamento
