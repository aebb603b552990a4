-- Transfers per pair of wards.
with entries as (
    select nr_ficha, place, m.ds_setor as ward, m.dt_entrada_setor as since
    from (select *, unnest(movimentos) as m, generate_subscripts(movimentos, 1) as place from atendimento)
    where ie_tipo = 'I' and ward is not null and since is not null
), visits as (
    from entries qualify ward is distinct from lag(ward) over (partition by nr_ficha order by since, place)
), transfers as (
    select nr_ficha, ward as ds_origem, lead(ward) over stay as ds_destino,
           (epoch_us(lead(since) over stay) - epoch_us(since)) / 3.6e9 as hours
    from visits
    window stay as (partition by nr_ficha order by since, place)
)
select ds_origem, ds_destino, count(*) as qt_transferencias, count(distinct nr_ficha) as qt_fichas,
       avg(hours) as qt_media_horas
from transfers
where ds_destino is not null
group by all
