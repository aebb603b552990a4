-- The backlog of inpatients' requests, from every request's state on every day.
with requests as (
    from (select unnest(solicitacoes, recursive := true) from atendimento where ie_tipo = 'I')
    where dt_solicitacao is not null and coalesce(dt_conclusao >= dt_solicitacao, true)
), days as (
    select day::date as dt_referencia, unnest(['EXAME', 'CONSULTA']) as tp_item
    from generate_series(date '2025-01-01', date '2025-04-01', interval 1 day) days(day)
)
select dt_referencia, tp_item,
       count(*) filter (dt_solicitacao::date = dt_referencia) as qt_abertas,
       count(*) filter (dt_conclusao::date = dt_referencia) as qt_concluidas,
       count(*) filter (dt_solicitacao::date <= dt_referencia and coalesce(dt_conclusao::date > dt_referencia, true))
           as qt_pendentes,
       avg((epoch_us(dt_conclusao) - epoch_us(dt_solicitacao)) / 3.6e9) filter (dt_conclusao::date = dt_referencia)
           as qt_media_horas
from days left join requests using (tp_item)
group by all
