-- Inpatients per ward at every midnight, from every stay's ward at every midnight.
with entries as (
    select nr_ficha, place, m.ds_setor as ward, m.dt_entrada_setor as since
    from (select *, unnest(movimentos) as m, generate_subscripts(movimentos, 1) as place from atendimento)
    where ie_tipo = 'I' and ward is not null and since is not null
), present as (
    select midnight, last(ward order by since, place) as ds_setor
    from generate_series(timestamp '2025-01-01', timestamp '2025-04-01', interval 1 day) days(midnight)
    join atendimento a on ie_tipo = 'I' and dt_entrada <= midnight and coalesce(dt_alta > midnight, true)
    left join entries e on e.nr_ficha = a.nr_ficha and since <= midnight
    group by midnight, a.nr_ficha
)
select midnight::date as dt_censo, ds_setor, count(*) as qt_internados from present group by all
