-- Values, nulls and orphans of each code column of the appointments.
with codes as (select nm_tabela, nr_sequencia as code from cadastro),
checked(nm_coluna, code, known) as (
    select 'cd_pessoa', cd_pessoa, cd_pessoa in (select cd_pessoa from pessoa) from agenda_cliente
    union all
    select 'nr_ficha', nr_ficha::text, nr_ficha in (select nr_ficha from atendimento) from agenda_cliente
    union all
    select 'nr_seq_local', nr_seq_local::text, nr_seq_local in (select nr_seq_local from agenda_turno)
    from agenda_cliente
    union all
    select 'nr_seq_origem', nr_seq_origem::text, nr_seq_origem in (select nr_sequencia from agenda_cliente)
    from agenda_cliente
    union all
    select 'cd_classificacao', cd_classificacao::text,
           cd_classificacao in (select code from codes where nm_tabela = 'CLASSIFICACAO')
    from agenda_cliente
    union all
    select 'cd_setor', cd_setor::text, cd_setor in (select code from codes where nm_tabela = 'SETOR')
    from agenda_cliente
    union all
    select 'nr_seq_proc_interno', nr_seq_proc_interno::text,
           nr_seq_proc_interno in (select code from codes where nm_tabela = 'METODO')
    from agenda_cliente
    union all
    select 'nr_seq_proc_adic', method::text, method in (select code from codes where nm_tabela = 'METODO')
    from (select unnest(nr_seq_proc_adic) as method from agenda_cliente)
)
select nm_coluna, count(*) as qt_valores, count(*) - count(code) as qt_nulos,
       count(code) filter (not known) as qt_orfaos, count(distinct code) filter (not known) as qt_codigos_orfaos
from checked
group by all
