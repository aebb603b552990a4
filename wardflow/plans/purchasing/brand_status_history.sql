-- One period per run of equal evaluation status.
with changes as (
    select distinct nr_seq_marca, cd_equipamento, nr_alteracao, dt_alteracao,
           if(ie_operacao = 'DELETE', null, depois.nr_seq_status_aval) as nr_seq_status_aval
    from log_alteracao
    where nm_tabela = 'MAT_MARCA' and nr_seq_marca is not null and cd_equipamento is not null
), islands as (
    select *, row_number() over (partition by nr_seq_marca, cd_equipamento order by nr_alteracao)
            - row_number() over (partition by nr_seq_marca, cd_equipamento, nr_seq_status_aval order by nr_alteracao)
              as island
    from changes
), runs as (
    select nr_seq_marca, cd_equipamento, nr_seq_status_aval, island, min(nr_alteracao) as nr_alteracao,
           arg_min(dt_alteracao, nr_alteracao) as dt_inicio, count(*) as qt_alteracoes
    from islands
    group by all
)
select nr_seq_marca, cd_equipamento, nr_alteracao, nr_seq_status_aval, dt_inicio,
       lead(dt_inicio) over (partition by nr_seq_marca, cd_equipamento order by nr_alteracao) as dt_fim, qt_alteracoes
from runs
