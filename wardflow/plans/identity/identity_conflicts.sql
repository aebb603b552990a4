-- Resolved patients whose identity is contradicted, in doubt or shared.
with audited as (
    select cd_pessoa, identificador_dw, count(distinct id_ident) as qt_identidades,
           if(bool_and(id_ident <> identificador_dw), 'S', 'N') as ie_divergente,
           count(*) over (partition by identificador_dw) as qt_cadastros
    from pessoa
    left join identificacao
           on cd_cliente = concat(nr_cliente, nr_cliente_dv) and id_ident <> 0 and cd_cliente not in ('', '0')
    where identificador_dw <> 0
    group by cd_pessoa, identificador_dw
)
select * from audited where ie_divergente = 'S' or qt_identidades > 1 or qt_cadastros > 1
