-- The decision on every change under the default rules.
with checked as (
    select nr_alteracao, nm_tabela, if(ie_operacao not in ('INSERT', 'UPDATE'), null, nullif(concat_ws(',',
        if(nm_tabela = 'MAT_MARCA' and (cd_equipamento in (
            select nr_sequencia from cadastro where nm_tabela = 'EQUIPAMENTO')) is not true, 'cd_equipamento', null),
        if(nm_tabela = 'PESSOA' and (nullif(depois.ie_sexo, '') in (
            select ds_nome from cadastro where nm_tabela = 'SEXO')) is not true, 'ie_sexo', null),
        if(nm_tabela = 'MAT_MARCA' and (nr_seq_marca in (
            select nr_sequencia from cadastro where nm_tabela = 'MARCA')) is not true, 'nr_seq_marca', null),
        if(nm_tabela = 'MAT_MARCA' and (depois.nr_seq_status_aval in (1, 2, 3)) is not true, 'nr_seq_status_aval', null)
    ), '')) as ds_campos
    from log_alteracao
)
select distinct nr_alteracao, nm_tabela, if(ds_campos is null, 'S', 'N') as ie_aceito, ds_campos from checked
