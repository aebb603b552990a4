-- Each cancelled slot with the patient's next booking of another slot.
with cancellations as (
    from tbl_cancel_consulta
    where id_age_consulta_hor is not null and cd_cliente is not null and dt_atualizacao is not null
    qualify row_number() over (partition by id_age_consulta_hor order by nr_sequencia) = 1
), bookings as (
    from tbl_agendamento_consulta
    where id_age_consulta_hor is not null and cd_cliente is not null and dt_atualizacao is not null
    qualify row_number() over (partition by id_age_consulta_hor order by nr_sequencia) = 1
)
select c.id_age_consulta_hor, c.cd_cliente, c.dt_atualizacao as dt_cancelamento,
       b.id_age_consulta_hor as id_nova_consulta, (b.dt_atualizacao::date - c.dt_atualizacao::date)::integer as qt_dias
from cancellations c
left join bookings b on b.cd_cliente = c.cd_cliente and b.id_age_consulta_hor <> c.id_age_consulta_hor
      and b.dt_atualizacao > c.dt_atualizacao
qualify row_number() over (partition by c.nr_sequencia order by b.dt_atualizacao, b.nr_sequencia) = 1
