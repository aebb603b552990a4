-- Clusters of registrations, from the transitive closure of their links.
with recursive people as (
    select cd_pessoa, nr_cns, regexp_replace(cpf, '[^0-9]', '', 'g') as tax from pessoa
), links as (
    select a.cd_pessoa as here, b.cd_pessoa as there from people a join people b using (nr_cns) where nr_cns > 0
    union
    select a.cd_pessoa, b.cd_pessoa from people a join people b using (tax)
    where length(tax) = 11 and tax <> '00000000000'
), reach(cd_pessoa, other) as (
    select cd_pessoa, cd_pessoa from people
    union
    select cd_pessoa, there from reach join links on here = other
)
select cd_pessoa, min(other) as cd_pessoa_mestre, count(*) as qt_cadastros from reach group by all
