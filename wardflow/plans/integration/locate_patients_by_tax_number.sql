-- The patients whom each user's last lookup finds.
with asked as (
    select nm_usuario_solicitante as nm_usuario, nr_sequencia, regexp_replace(cpf, '[^0-9]', '', 'g') as tax,
           coalesce(length(tax) = 11 and tax <> '00000000000', false) as is_valid
    from tbl_agendamento_consulta
    where nm_usuario <> ''
    qualify nr_sequencia = max(nr_sequencia) over (partition by nm_usuario)
)
select nm_usuario, nr_sequencia,
       case when cd_pessoa is not null then 'ENCONTRADO' when is_valid then 'NAO_ENCONTRADO' else 'CPF_INVALIDO' end
           as ds_resultado,
       cd_pessoa, nm_pessoa, dt_nascimento, nr_prontuario
from asked left join pessoa on if(is_valid, tax, null) = regexp_replace(cpf, '[^0-9]', '', 'g')
