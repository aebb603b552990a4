-- Every project's message for each address and phone of its rules.
with listed as (select upper(nm_tabela_regra) as name, upper(ds_nome) as col from cadastro where nm_tabela = 'COLUNA'),
rules as (
    select p.nr_sequencia as nr_seq_projeto, r.nr_sequencia as nr_seq_regra, upper(r.nm_tabela_regra) as name,
           ds_email, nr_celular, ds_titulo, ds_nome_remetente, ds_mensagem
    from cadastro p join regra_envio r on upper(r.nm_tabela_regra) = upper(p.nm_tabela_regra)
    where p.nm_tabela = 'PROJETO'
)
select nr_seq_projeto, nr_seq_regra, 'EMAIL' as ie_canal, trim(piece, ' ') as ds_destino, ds_titulo,
       ds_nome_remetente, ds_mensagem
from (select *, unnest(string_split(ds_email, ';')) as piece from rules)
where trim(piece, ' ') <> '' and name in (select name from listed where col = 'DS_EMAIL')
union all
select nr_seq_projeto, nr_seq_regra, unnest(['SMS', 'WHATSAPP']), nr_celular, null, null, ds_mensagem
from rules
where nr_celular <> '' and name in (select name from listed where col = 'NR_CELULAR')
