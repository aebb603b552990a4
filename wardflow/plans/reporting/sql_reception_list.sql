-- The coming appointments with their guidance, and whether the patient was on time at their last visit.
with visits as (
    select cd_pessoa, nr_sequencia as nr_seq_ultima_visita,
           if(list_min(dt_chegadas) <= dt_agenda, 'S', 'N') as ie_pontual
    from agenda_cliente
    where dt_agenda < date '2025-04-01' and list_min(dt_chegadas) is not null
    qualify row_number() over (partition by cd_pessoa order by dt_agenda desc, nr_sequencia desc) = 1
)
select a.nr_sequencia, a.cd_pessoa, dt_agenda,
       if(g.ie_remoto = 'S', 'Atendimento remoto: aguarde o contato da equipe no horário marcado.',
          'Atendimento presencial: compareça '
          || coalesce('ao endereço ' || if(tp_agenda = 'TRATAMENTO', s.ds_endereco_tratamento, null),
                      'ao endereço ' || s.ds_endereco, 'à unidade')
          || coalesce(' com ' || coalesce(c.nr_min_antecedencia, g.nr_min_antecedencia) || ' minutos de antecedência.',
                      ' no horário marcado.')) as ds_orientacao,
       nr_seq_ultima_visita, ie_pontual
from agenda_cliente a
left join visits using (cd_pessoa)
left join cadastro c on c.nm_tabela = 'CLASSIFICACAO' and c.nr_sequencia = a.cd_classificacao
left join cadastro g on g.nm_tabela = 'GRUPO' and g.nr_sequencia = c.cd_grupo
left join cadastro s on s.nm_tabela = 'SETOR' and s.nr_sequencia = a.cd_setor
where dt_agenda >= date '2025-04-01' and ie_status_agenda is distinct from 'C'
