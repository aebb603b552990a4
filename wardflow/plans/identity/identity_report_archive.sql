-- The report lines of a quarter's weekly identity runs.
with runs as (
    select range + 1 as nr_processamento, timestamp '2025-01-07 12:00' + to_weeks(range) as moment from range(13)
), lacking as (
    select pessoa.*, concat(nr_cliente, nr_cliente_dv) as code,
           (select list(distinct id_ident) from identificacao where cd_cliente = code and id_ident <> 0) as identities
    from pessoa
    where nr_prontuario is not null and dt_obito is null and coalesce(identificador_dw, 0) = 0
), judged as (
    select *, case when code in ('', '0') then 'Paciente sem COD_IDENT no sistema'
                   when identities is null then 'IDENTIFICACAO nao encontrada na base.'
                   when len(identities) > 1 then 'Erro Oracle - TI observar logs.' end as reason
    from lacking
), due as (
    select distinct nr_processamento, cd_pessoa
    from runs join agenda_cliente on dt_agenda >= moment and (dt_agendamento > moment) is not true
    where ie_status_agenda = 'N'
), logged as (
    select * from due join judged using (cd_pessoa)
    qualify reason is not null or nr_processamento = min(nr_processamento) over (partition by cd_pessoa)
)
select nr_processamento, cd_pessoa, if(reason is null, identities[1], null) as id_ident,
       row_number() over (partition by nr_processamento order by reason is not null, cd_pessoa desc) as nr_linha,
       concat(nm_pessoa, ' - Dta. nasc.: ', strftime(dt_nascimento, '%d/%m/%Y'), ' - COD CLIENTE: ', nr_prontuario,
              nr_pront_dv, '<br>', 'Motivo: <i>' || reason || '</i><br>') as ds_linha
from logged
