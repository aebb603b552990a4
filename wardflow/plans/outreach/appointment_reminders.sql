-- One reminder per patient, day of the coming week, channel and destination.
with days as (
    select cd_pessoa, a.dt_agenda::date as day, ds_email, regexp_replace(nr_celular, '[^0-9]', '', 'g') as phone,
           string_agg(strftime(a.dt_agenda, '%H:%M'), ', ' order by a.dt_agenda) as ds_horarios,
           min(a.dt_agenda - to_minutes(coalesce(c.nr_min_antecedencia, g.nr_min_antecedencia, 0)))
               filter (g.ie_remoto is distinct from 'S') as dt_comparecer
    from agenda_cliente a
    join pessoa using (cd_pessoa)
    left join cadastro c on c.nm_tabela = 'CLASSIFICACAO' and c.nr_sequencia = a.cd_classificacao
    left join cadastro g on g.nm_tabela = 'GRUPO' and g.nr_sequencia = c.cd_grupo
    where ie_status_agenda = 'N' and a.dt_agenda::date between '2025-04-02' and '2025-04-08' and dt_obito is null
    group by all
)
select cd_pessoa, day as dt_agenda, 'EMAIL' as ie_canal, address as ds_destino, ds_horarios, dt_comparecer
from (select *, lower(trim(unnest(string_split(ds_email, ';')), ' ')) as address from days)
where address <> ''
union
select cd_pessoa, day, unnest(['SMS', 'WHATSAPP']), phone, ds_horarios, dt_comparecer
from days
where length(phone) between 10 and 13
