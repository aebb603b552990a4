-- Each discharge with the patient's next admission.
with stays as (from atendimento where ie_tipo = 'I' and cd_pessoa is not null and dt_entrada is not null)
select s.nr_ficha, s.cd_pessoa, n.nr_ficha as nr_ficha_seguinte,
       (n.dt_entrada::date - s.dt_alta::date)::integer as qt_dias, if(qt_dias <= 30, 'S', 'N') as ie_reinternacao
from stays s left join stays n on n.cd_pessoa = s.cd_pessoa and n.nr_ficha <> s.nr_ficha and n.dt_entrada >= s.dt_alta
where s.dt_alta >= s.dt_entrada
qualify row_number() over (partition by s.nr_ficha order by n.dt_entrada, n.nr_ficha) = 1
