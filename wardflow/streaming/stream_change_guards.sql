-- The decision of all three guards on every change.
with checked as (
    select distinct nr_alteracao, nm_tabela,
           case when nm_tabela = 'LAUDO' and ie_operacao in ('UPDATE', 'DELETE') then 'IMUTAVEL'
                when nm_tabela <> 'PESSOA' or ie_operacao not in ('INSERT', 'UPDATE') then null
                when not exists (from cadastro r
                                 where r.nm_tabela = 'SEXO' and ds_nome <> '' and ds_nome = c.depois.ie_sexo)
                    then 'VALOR_INVALIDO'
                when ie_operacao = 'INSERT' or depois.dt_obito is null or antes.dt_obito is not null then null
                when exists (from atendimento a
                             where a.cd_pessoa = c.cd_pessoa and a.dt_entrada <= c.dt_alteracao
                               and (a.dt_alta is null or a.dt_alta > c.dt_alteracao)) then 'FICHA_ABERTA'
                when not exists (from cadastro r where r.nm_tabela = 'PERMISSAO_OBITO' and ds_nome = c.nm_usuario)
                    then 'SEM_PERMISSAO' end as ds_motivo
    from log_alteracao c
)
select nr_alteracao, nm_tabela, if(ds_motivo is null, 'S', 'N') as ie_aceito, ds_motivo from checked
