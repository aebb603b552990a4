-- Each slot's newest valid booking, with its newest cancellation.
with cards as (
    select nr_cns, min(cd_pessoa) as by_card from pessoa where nr_cns > 0 group by all
), taxes as (
    select regexp_replace(cpf, '[^0-9]', '', 'g') as tax, min(cd_pessoa) as by_tax
    from pessoa
    where length(tax) = 11 and tax <> '00000000000'
    group by all
), parsed as (
    select b.*, coalesce(by_card, by_tax) as cd_pessoa,
           if(regexp_full_match(dt_agenda, '\d\d/\d\d/\d{4}|\d{4}-\d\d-\d\d'),
              try_strptime(dt_agenda, ['%d/%m/%Y', '%Y-%m-%d'])::date, null) as day,
           if(regexp_full_match(hr_ini, '\d\d:\d\d(:\d\d)?') and hr_ini < '24', try_cast(hr_ini as time), null) opens,
           if(regexp_full_match(hr_fim, '\d\d:\d\d(:\d\d)?') and hr_fim < '24', try_cast(hr_fim as time), null) closes
    from tbl_agendamento_consulta b
    left join cards using (nr_cns)
    left join taxes on tax = regexp_replace(cpf, '[^0-9]', '', 'g')
), cancellations as (
    select id_age_consulta_hor, 'C' as status, last(id_motivo order by nr_sequencia) as reason
    from tbl_cancel_consulta
    group by all
)
select id_age_consulta_hor, nr_sequencia, cd_pessoa, day + opens as dt_inicio, day + closes as dt_fim,
       coalesce(status, 'N') as ie_status_agenda, reason as id_motivo
from parsed left join cancellations using (id_age_consulta_hor)
where id_age_consulta_hor is not null and day is not null and closes > opens and cd_pessoa is not null
qualify row_number() over (partition by id_age_consulta_hor order by nr_sequencia desc) = 1
