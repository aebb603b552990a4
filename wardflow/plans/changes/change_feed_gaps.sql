-- Changes that do not follow from the previous change of their source row.
with changes as (
    select distinct * from log_alteracao
    where cd_pessoa is not null or coalesce(nr_seq_marca, cd_equipamento, nr_seq_registro) is not null
), checked as (
    select nr_alteracao, nm_tabela, lag(nr_alteracao) over source_row as nr_alteracao_anterior,
           lag(ie_operacao) over source_row = 'DELETE' as was_deleted,
           case when was_deleted and ie_operacao <> 'INSERT' then 'INSERCAO_PERDIDA'
                when not was_deleted and ie_operacao = 'INSERT' then 'EXCLUSAO_PERDIDA'
                when not was_deleted and to_json(antes) is distinct from to_json(lag(depois) over source_row)
                    then 'ALTERACAO_PERDIDA' end as ds_lacuna
    from changes
    window source_row as (
        partition by nm_tabela, cd_pessoa, nr_seq_marca, cd_equipamento, nr_seq_registro order by nr_alteracao
    )
)
select nr_alteracao, nm_tabela, nr_alteracao_anterior, ds_lacuna from checked where ds_lacuna is not null
