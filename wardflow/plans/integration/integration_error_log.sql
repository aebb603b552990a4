-- The staged bookings that cannot be loaded, with the first check that each fails.
with cards as (
    select nr_cns, min(cd_pessoa) as by_card from pessoa where nr_cns > 0 group by all
), taxes as (
    select regexp_replace(cpf, '[^0-9]', '', 'g') as tax, min(cd_pessoa) as by_tax
    from pessoa
    where length(tax) = 11 and tax <> '00000000000'
    group by all
), parsed as (
    select b.*, coalesce(by_card, by_tax) as cd_pessoa,
           if(regexp_full_match(dt_agenda, '\d\d/\d\d/\d{4}|\d{4}-\d\d-\d\d'),
              try_strptime(dt_agenda, ['%d/%m/%Y', '%Y-%m-%d'])::date, null) as day,
           if(regexp_full_match(hr_ini, '\d\d:\d\d(:\d\d)?') and hr_ini < '24', try_cast(hr_ini as time), null) opens,
           if(regexp_full_match(hr_fim, '\d\d:\d\d(:\d\d)?') and hr_fim < '24', try_cast(hr_fim as time), null) closes
    from tbl_agendamento_consulta b
    left join cards using (nr_cns)
    left join taxes on tax = regexp_replace(cpf, '[^0-9]', '', 'g')
), phases(ds_fase, ds_observacao) as (
    values ('CHAVE', 'Agendamento sem o identificador do horário.'),
           ('DATA', 'Data do agendamento ausente, inexistente ou fora dos formatos dd/mm/aaaa e aaaa-mm-dd.'),
           ('HORA', 'Hora de início ou de fim ausente ou inválida, ou fim que não é posterior ao início.'),
           ('CLIENTE', 'Nenhum paciente cadastrado com o CNS ou o CPF informado.')
)
select nr_sequencia, id_age_consulta_hor, dt_agenda, hr_ini, cd_cliente, nm_cliente, dt_nasc, ds_fase, ds_observacao
from parsed
join phases on ds_fase = case when id_age_consulta_hor is null then 'CHAVE' when day is null then 'DATA'
                              when (closes > opens) is not true then 'HORA' when cd_pessoa is null then 'CLIENTE' end
