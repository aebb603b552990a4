-- Units in stock at each day's end, from every unit's state on every day.
with days as (select unnest(generate_series(date '2025-01-01', date '2025-04-01', interval 1 day))::date as dt_estoque),
states as (
    select dt_estoque, ie_operacao, depois.nr_seq_reserva as reservation,
           case when upper(depois.ds_hemocomponente) like '%PLAQUETA%' then 'PLAQUETA'
                when upper(depois.ds_hemocomponente) like '%HEMACIA%' then 'HEMACIA' end as ds_tipo
    from days join log_alteracao on dt_alteracao::date <= dt_estoque
    where nm_tabela = 'HEMOCOMPONENTE' and nr_seq_registro is not null
    qualify row_number() over (partition by dt_estoque, nr_seq_registro order by nr_alteracao desc) = 1
)
select dt_estoque, ds_tipo, count(ie_operacao) as qt_estoque, count(reservation) as qt_reservadas
from (select dt_estoque, unnest(['PLAQUETA', 'HEMACIA']) as ds_tipo from days)
left join (from states where ie_operacao <> 'DELETE') using (dt_estoque, ds_tipo)
group by all
