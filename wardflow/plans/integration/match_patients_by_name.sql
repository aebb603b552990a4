-- Patients suggested for the bookings that no document matches, by comparing everyone born on the same day.
with cards as (
    select nr_cns, min(cd_pessoa) as by_card from pessoa where nr_cns > 0 group by all
), taxes as (
    select regexp_replace(cpf, '[^0-9]', '', 'g') as tax, min(cd_pessoa) as by_tax
    from pessoa
    where length(tax) = 11 and tax <> '00000000000'
    group by all
), unmatched as (
    select nr_sequencia,
           if(regexp_full_match(dt_nasc, '\d\d/\d\d/\d{4}|\d{4}-\d\d-\d\d'),
              try_strptime(dt_nasc, ['%d/%m/%Y', '%Y-%m-%d'])::date, null) as born,
           nullif(regexp_replace(translate(upper(nm_cliente), 'ÁÀÂÃÉÊÍÓÔÕÚÜÇ', 'AAAAEEIOOOUUC'), '[^A-Z]', '', 'g'), '')
               as name
    from tbl_agendamento_consulta
    anti join cards using (nr_cns)
    anti join taxes on tax = regexp_replace(cpf, '[^0-9]', '', 'g')
), people as (
    select cd_pessoa, dt_nascimento::date as born,
           nullif(regexp_replace(translate(upper(nm_pessoa), 'ÁÀÂÃÉÊÍÓÔÕÚÜÇ', 'AAAAEEIOOOUUC'), '[^A-Z]', '', 'g'), '')
               as name
    from pessoa
)
select nr_sequencia, first(cd_pessoa order by levenshtein(u.name, p.name), cd_pessoa) as cd_pessoa,
       min(levenshtein(u.name, p.name))::integer as qt_distancia, count(p.cd_pessoa) as qt_candidatos
from unmatched u left join people p on p.born = u.born and levenshtein(u.name, p.name) <= 2
group by all
