-- The load's log: success or the first error of every blood unit insert and update.
with checked as (
    select *, replace(depois.qt_volume, ' ', '') as volume,
           try_cast(regexp_extract(volume, '^[0-9]+') as integer) as millilitres,
           case when nr_seq_registro is null then 'REGISTRO'
                when regexp_matches(upper(depois.ds_hemocomponente), 'PLAQUETA|HEMACIA') is not true then 'TIPO'
                when (regexp_full_match(volume, '[0-9]{1,4}([mM][lL])?') and millilitres > 0) is not true then 'VOLUME'
           end as ds_erro
    from log_alteracao
    where nm_tabela = 'HEMOCOMPONENTE' and ie_operacao in ('INSERT', 'UPDATE')
)
select distinct nr_alteracao, nr_seq_registro, if(ds_erro is null, 'S', 'E') as ie_tipo, ds_erro,
       if(ds_erro is null, millilitres, null) as qt_volume_ml,
       depois.nr_seq_emprestimo, depois.nr_seq_producao, depois.nr_seq_reserva, depois.nr_seq_reserva_item
from checked
