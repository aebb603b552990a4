-- Items whose evaluation in force at ordering was a rejection.
select nr_pedido, nr_item_oci, nr_seq_marca, cd_equipamento, pedido.dt_pedido, vl_item, nr_alteracao, dt_alteracao
from oc_item join log_alteracao using (nr_seq_marca, cd_equipamento)
where nm_tabela = 'MAT_MARCA' and dt_alteracao <= pedido.dt_pedido
qualify row_number() over (partition by nr_pedido, nr_item_oci order by dt_alteracao desc, nr_alteracao desc) = 1
    and ie_operacao <> 'DELETE' and depois.nr_seq_status_aval = 2
