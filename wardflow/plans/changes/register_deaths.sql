-- Each patient's date of death after going through their changes one by one.
with recursive changes as (
    select cd_pessoa, nr_alteracao, depois.dt_obito as given,
           row_number() over (partition by cd_pessoa order by nr_alteracao) as step,
           not exists (from cadastro where nm_tabela = 'PERMISSAO_OBITO' and ds_nome = nm_usuario)
           or exists (from atendimento a where a.cd_pessoa = c.cd_pessoa and dt_entrada <= dt_alteracao
                                           and (dt_alta is null or dt_alta > dt_alteracao)) as fails
    from (select distinct * from log_alteracao) c
    where nm_tabela = 'PESSOA' and ie_operacao = 'UPDATE' and antes.dt_obito is distinct from depois.dt_obito
), replay(cd_pessoa, step, dt_obito, nr_alteracao, qt_rejeitadas) as (
    select cd_pessoa, 0::bigint, dt_obito, null::bigint, 0::bigint from pessoa
    union all
    select cd_pessoa, step + 1, if(rejected, dt_obito, given), if(rejected, nr_alteracao, number),
           qt_rejeitadas + rejected::int
    from (select r.*, given, c.nr_alteracao as number, fails and given is not null and dt_obito is null as rejected
          from replay r join changes c on c.cd_pessoa = r.cd_pessoa and c.step = r.step + 1)
)
select cd_pessoa, dt_obito, nr_alteracao, qt_rejeitadas,
       (select count(*) from agenda_cliente a
        where a.cd_pessoa = r.cd_pessoa and dt_obito is not null and dt_agenda >= timestamp '2025-04-01 12:00:00'
          and ie_status_agenda is distinct from 'C') as qt_liberados
from (from replay qualify step = max(step) over (partition by cd_pessoa)) r
