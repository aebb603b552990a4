-- The three outboxes once every rule has arrived.
with contacts as (
    select nr_sequencia, nm_tabela_regra, 'DS_EMAIL' as col, 'EMAIL' as ie_canal,
           trim(unnest(string_split(ds_email, ';')), ' ') as ds_destino
    from regra_envio
    union all
    select nr_sequencia, nm_tabela_regra, 'NR_CELULAR', unnest(['SMS', 'WHATSAPP']), nr_celular from regra_envio
)
select p.nr_sequencia as nr_seq_projeto, r.nr_sequencia as nr_seq_regra, ie_canal, ds_destino, p.ds_mensagem
from contacts r join cadastro p on p.nm_tabela = 'PROJETO' and upper(p.nm_tabela_regra) = upper(r.nm_tabela_regra)
where ds_destino <> ''
  and exists (from cadastro c
              where c.nm_tabela = 'COLUNA' and upper(c.ds_nome) = col
                and upper(c.nm_tabela_regra) = upper(r.nm_tabela_regra))
