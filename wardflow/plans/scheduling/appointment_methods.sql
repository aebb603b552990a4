-- Each service record's principal and additional methods as text.
with spelled(short, long) as (
    values ('TC ', 'TOMOGRAFIA COMPUTADORIZADA '), ('RM ', 'RESSONÂNCIA MAGNÉTICA '), ('RX ', 'RAIO-X '),
           ('USG', 'ULTRASSONOGRAFIA'), ('MMG', 'MAMOGRAFIA')
), methods as (
    select nr_sequencia as code, concat(coalesce(p.long, ds_nome[:3]), ds_proc_exame[4:303], ', ') as principal,
           concat(coalesce(a.long, ds_proc_exame[:3]), ds_proc_exame[4:303], ', ') as additional
    from cadastro left join spelled p on p.short = ds_nome[:3] left join spelled a on a.short = ds_proc_exame[:3]
    where nm_tabela = 'METODO'
), principals as (
    select nr_ficha, string_agg(principal, '' order by nr_sequencia) as ds_principal
    from agenda_cliente left join methods on code = nr_seq_proc_interno
    where nr_ficha is not null
    group by all
), additionals as (
    select nr_ficha, string_agg(additional, '' order by nr_sequencia, place) as ds_adicionais
    from (select *, unnest(nr_seq_proc_adic) as code, generate_subscripts(nr_seq_proc_adic, 1) as place
          from agenda_cliente)
    join methods using (code)
    group by all
)
select nr_ficha, ds_principal, ds_adicionais, nullif(concat(ds_principal, ds_adicionais), '') as ds_todos
from principals left join additionals using (nr_ficha)
