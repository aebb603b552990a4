-- The persons behind the staged bookings who have documents, none of them registered, with their new numbers.
with recursive staged as (
    select nr_sequencia, cd_cliente, nullif(trim(nm_cliente, ' '), '') as name, if(nr_cns > 0, nr_cns, null) as card,
           regexp_replace(cpf, '[^0-9]', '', 'g') as digits,
           if(length(digits) = 11 and digits <> '00000000000', digits, null) as tax,
           if(regexp_full_match(dt_nasc, '\d\d/\d\d/\d{4}|\d{4}-\d\d-\d\d'),
              try_strptime(dt_nasc, ['%d/%m/%Y', '%Y-%m-%d']), null) as born
    from tbl_agendamento_consulta
), shared as (
    select nr_sequencia as here, min(nr_sequencia) over (partition by identifier) as there
    from (select nr_sequencia, unnest(['card' || card, 'tax' || tax, 'client' || cd_cliente]) as identifier from staged)
    where identifier is not null
), links as (
    select here, there from shared union select there, here from shared
), reach(origin, nr_sequencia) as (
    select here, here from links group by here having min(there) = here
    union
    select origin, there from reach join links on here = nr_sequencia
), persons as (
    select min(nr_sequencia) as nr_sequencia, count(*) as qt_registros, arg_max(name, nr_sequencia) as nm_pessoa,
           arg_max(born, nr_sequencia) as dt_nascimento, arg_max(card, nr_sequencia) as nr_cns,
           arg_max(tax, nr_sequencia) as cpf,
           bool_or(card in (select nr_cns from pessoa)
                   or tax in (select regexp_replace(cpf, '[^0-9]', '', 'g') from pessoa)) as is_known
    from staged join (select nr_sequencia, min(origin) as person from reach group by all) using (nr_sequencia)
    group by person
), base as (
    select coalesce(max(try_cast(cd_pessoa as bigint)), 0) from pessoa where regexp_full_match(cd_pessoa, '[0-9]{1,18}')
)
select ((from base) + row_number() over (order by nr_sequencia))::varchar as cd_pessoa, * exclude (is_known)
from persons
where is_known is not true and (nr_cns is not null or cpf is not null)
