-- Each appointment's first check-in and whether it was on time.
select nr_sequencia, list_min(dt_chegadas) as dt_chegada, if(dt_chegada <= dt_agenda, 'S', 'N') as ie_pontual
from agenda_cliente
