-- The decision on every change when signed reports are append-only.
select distinct nr_alteracao, nm_tabela, ie_operacao,
       if(nm_tabela = 'LAUDO' and ie_operacao in ('UPDATE', 'DELETE'), 'N', 'S') as ie_aceito,
       if(ie_aceito = 'N', 'Registros de LAUDO não podem ser alterados nem excluídos.', null) as ds_mensagem
from log_alteracao
