-- Each spelling of a blood component and whether the load accepts it.
select depois.ds_hemocomponente as ds_hemocomponente,
       if(regexp_matches(upper(depois.ds_hemocomponente), 'PLAQUETA|HEMACIA'), 'S', 'N') as ie_valido,
       count(distinct nr_alteracao) as qt_alteracoes
from log_alteracao
where nm_tabela = 'HEMOCOMPONENTE' and ie_operacao <> 'DELETE'
group by all
