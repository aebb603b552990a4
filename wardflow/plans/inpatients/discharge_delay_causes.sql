-- Hours from discharge order to discharge, per clinic and the kind of request that was outstanding longest.
with stays as (
    select nr_ficha, ds_clinica, dt_pedido_alta, dt_alta, solicitacoes,
           (epoch_us(dt_alta) - epoch_us(dt_pedido_alta)) / 3.6e9 as hours
    from atendimento
    where ie_tipo = 'I' and dt_alta >= dt_pedido_alta
), causes as (
    select nr_ficha, r.tp_item as cause
    from (select *, unnest(solicitacoes) as r from stays)
    where r.tp_item is not null and r.dt_solicitacao <= dt_alta and coalesce(r.dt_conclusao > dt_pedido_alta, true)
    qualify row_number() over (partition by nr_ficha order by r.dt_conclusao desc nulls first, r.tp_item desc) = 1
)
select ds_clinica, cause as tp_item, count(*) as qt_altas, sum(hours) as qt_horas, avg(hours) as qt_media_horas
from stays left join causes using (nr_ficha)
group by all
