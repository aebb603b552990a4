-- The outcome of every patient update under the rules for recording a death.
with checked as (
    select distinct nr_alteracao, cd_pessoa, depois.dt_obito as dt_obito,
           case when depois.dt_obito is null or antes.dt_obito is not null then 'SEM_OBITO'
                when exists (from atendimento a
                             where a.cd_pessoa = c.cd_pessoa and a.dt_entrada <= c.dt_alteracao
                               and (a.dt_alta is null or a.dt_alta > c.dt_alteracao)) then 'FICHA_ABERTA'
                when nm_usuario in (select ds_nome from cadastro where nm_tabela = 'PERMISSAO_OBITO') then 'REGISTRADO'
                else 'SEM_PERMISSAO' end as ds_resultado
    from log_alteracao c
    where nm_tabela = 'PESSOA' and ie_operacao = 'UPDATE'
)
select nr_alteracao, cd_pessoa, ds_resultado, if(ds_resultado in ('SEM_OBITO', 'REGISTRADO'), dt_obito, null) dt_obito
from checked
