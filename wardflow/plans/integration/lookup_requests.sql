-- Each user's newest lookup as a JSON body.
select nm_usuario_solicitante as nm_usuario, nr_sequencia,
       json_object('nm_login', nm_usuario_solicitante, 'cpf', coalesce(cpf, ''))::text as payload,
       length(payload)::integer as content_length
from tbl_agendamento_consulta
where nm_usuario_solicitante <> ''
qualify row_number() over (partition by nm_usuario_solicitante order by nr_sequencia desc) = 1
