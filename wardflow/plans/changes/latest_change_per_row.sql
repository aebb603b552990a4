-- The last change of every source row.
select nm_tabela, cd_pessoa, nr_seq_marca, cd_equipamento, nr_seq_registro,
       max(nr_alteracao) as nr_alteracao,
       arg_max(ie_operacao, nr_alteracao) as ie_operacao,
       arg_max(dt_alteracao, nr_alteracao) as dt_alteracao,
       count(distinct nr_alteracao) as qt_alteracoes,
       count(*) as qt_entregas
from log_alteracao
where cd_pessoa is not null or coalesce(nr_seq_marca, cd_equipamento, nr_seq_registro) is not null
group by all
