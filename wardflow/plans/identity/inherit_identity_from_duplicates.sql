-- The identities nearest to each unresolved registration. No shortest path is longer than its cluster is large.
with recursive people as (
    select cd_pessoa, nr_cns, regexp_replace(cpf, '[^0-9]', '', 'g') as tax, nullif(identificador_dw, 0) as id
    from pessoa
), links as (
    select a.cd_pessoa as here, b.cd_pessoa as there from people a join people b using (nr_cns) where nr_cns > 0
    union
    select a.cd_pessoa, b.cd_pessoa from people a join people b using (tax)
    where length(tax) = 11 and tax <> '00000000000'
), reach(asker, other) as (
    select cd_pessoa, cd_pessoa from people where id is null
    union
    select asker, there from reach join links on here = other
), walks(asker, other, steps, size) as (
    select asker, asker, 0, count(*) from reach group by asker
    union
    select asker, there, steps + 1, size from walks join links on here = other where steps < size
), nearest as (
    select asker, steps, id
    from walks join people on cd_pessoa = other
    where id is not null
    qualify steps = min(steps) over (partition by asker)
)
select asker as cd_pessoa, steps as qt_passos, count(distinct id) as qt_identidades,
       if(count(distinct id) = 1, min(id), null) as id_ident
from nearest
group by all
