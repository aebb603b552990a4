-- Each appointment's guidance for the patient.
with guided as (
    select a.nr_sequencia, coalesce(g.ie_remoto = 'S', false) as remote,
           if(remote, null, coalesce(c.nr_min_antecedencia, g.nr_min_antecedencia)) as minutes,
           case when remote then null
                when tp_agenda = 'TRATAMENTO' and s.ds_endereco_tratamento is not null then s.ds_endereco_tratamento
                else s.ds_endereco end as address
    from agenda_cliente a
    left join cadastro c on c.nm_tabela = 'CLASSIFICACAO' and c.nr_sequencia = a.cd_classificacao
    left join cadastro g on g.nm_tabela = 'GRUPO' and g.nr_sequencia = c.cd_grupo
    left join cadastro s on s.nm_tabela = 'SETOR' and s.nr_sequencia = a.cd_setor
)
select nr_sequencia, if(remote, 'S', 'N') as ie_remoto, minutes as nr_min_antecedencia, address as ds_endereco,
       if(remote, 'Atendimento remoto: aguarde o contato da equipe no horário marcado.',
          concat('Atendimento presencial: compareça ', if(address is null, 'à unidade', 'ao endereço ' || address),
                 if(minutes is null, ' no horário marcado.', concat(' com ', minutes, ' minutos de antecedência.'))))
           as ds_orientacao
from guided
