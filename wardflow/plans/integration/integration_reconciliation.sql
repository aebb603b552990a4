-- What the scheduler sent, per requesting unit and day of arrival.
with staged as (
    select cd_unidade_solicitante, dt_atualizacao, dt_ultima_atualiz, true as is_booking,
           id_age_consulta_hor is not null and nr_sequencia > min(nr_sequencia) over (partition by id_age_consulta_hor)
               as is_resend
    from tbl_agendamento_consulta
    union all
    select cd_unidade_solicitante, dt_atualizacao, dt_ultima_atualiz, false, false from tbl_cancel_consulta
), dated as (
    select *, if(regexp_full_match(dt_ultima_atualiz, '(\d\d/\d\d/\d{4}|\d{4}-\d\d-\d\d) \d\d:\d\d:\d\d'),
                 try_strptime(dt_ultima_atualiz, ['%d/%m/%Y %H:%M:%S', '%Y-%m-%d %H:%M:%S']), null) as sent
    from staged
)
select cd_unidade_solicitante, dt_atualizacao::date as dt_chegada,
       count(*) filter (is_booking) as qt_agendamentos, count(*) filter (not is_booking) as qt_cancelamentos,
       count(*) filter (is_resend) as qt_reenvios, count(*) - count(sent) as qt_sem_hora,
       count(*) filter (dt_atualizacao > sent + interval 24 hour) as qt_atrasados
from dated
group by all
