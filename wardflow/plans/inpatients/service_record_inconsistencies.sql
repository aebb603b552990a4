-- One row per service record and rule that it breaks.
with stays as (
    select nr_ficha, cd_pessoa, dt_entrada as since, coalesce(dt_alta, 'infinity') as till
    from atendimento
    where ie_tipo = 'I' and till > since
)
select nr_ficha, 'SEM_PACIENTE' as ds_regra from atendimento anti join pessoa using (cd_pessoa)
union
select nr_ficha, 'SEM_ENTRADA' from atendimento where dt_entrada is null
union
select nr_ficha, 'ALTA_ANTES_DA_ENTRADA' from atendimento where dt_alta < dt_entrada
union
select nr_ficha, 'ENTRADA_APOS_OBITO' from atendimento join pessoa using (cd_pessoa) where dt_entrada > dt_obito
union
select nr_ficha, 'ALTA_COM_PENDENCIA'
from atendimento
where ie_tipo = 'I' and dt_alta is not null
  and len([r for r in solicitacoes if r.tp_item in ('EXAME', 'CONSULTA') and r.dt_conclusao is null]) > 0
union
select a.nr_ficha, 'INTERNACAO_SOBREPOSTA'
from stays a join stays b using (cd_pessoa)
where a.nr_ficha <> b.nr_ficha and a.since < b.till and b.since < a.till
