-- The units in stock once the whole feed has arrived.
select nr_seq_registro, nr_alteracao, dt_alteracao, depois.ds_hemocomponente, depois.nr_seq_reserva,
       depois.nr_seq_reserva_item
from log_alteracao
where nm_tabela = 'HEMOCOMPONENTE' and nr_seq_registro is not null
qualify row_number() over (partition by nr_seq_registro order by nr_alteracao desc) = 1
    and ie_operacao <> 'DELETE' and regexp_matches(upper(depois.ds_hemocomponente), 'PLAQUETA|HEMACIA')
