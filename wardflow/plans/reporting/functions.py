"""The hospital's views and lookups, implemented as SQL UDFs.

    select * from inpatients_on(date '2025-03-01') where ds_clinica = 'Geral'
    select nr_ficha, record_methods(nr_ficha, 'T') from atendimento

Spark inlines the function body at each call site, so predicates are pushed down to the scans and a per-row lookup is
rewritten as a single join. Function bodies and their underlying views are stored as SQL text and resolved for each
query, so queries always see the current state of the tables.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from wardflow.functions.text import sql_literal
from wardflow.plans.inpatients.stays import (
    BLOCKING_REQUEST_TYPES,
    IS_INPATIENT,
    WARD_ENTRIES,
)
from wardflow.plans.scheduling.appointments import (
    IS_ATTENDED,
    BOOKED_MINUTES,
    IS_CANCELLED,
    IS_ACTIVE,
)
from wardflow.plans.scheduling.guidance import (
    REMOTE_GUIDANCE_TEXT,
    in_person_guidance_sql,
)
from wardflow.plans.scheduling.methods import (
    INVALID_OPTION_MESSAGE,
    METHOD_CODES_SQL,
    method_label_sql,
)
from wardflow.sources.extract import register_temp_views


@dataclass(frozen=True)
class SqlFunction:
    """A SQL UDF's source tables and definition (the DDL that follows `CREATE FUNCTION`)."""

    tables: tuple[str, ...]
    definition: str


# Snapshot of inpatients and their discharge blockers as of noon on a given day. Grouping patients by the join key tells
# Spark that it is unique, so the join can be eliminated when a query uses no patient columns.
INPATIENTS_ON = SqlFunction(
    ("atendimento", "pessoa"),
    f"""inpatients_on(p_day date) returns table return
    with records as (
        select *, cast(p_day as timestamp_ntz) + interval 12 hours as noon from atendimento where {IS_INPATIENT}
    ), stays as (
        select *, filter({WARD_ENTRIES}, entry -> entry.since <= noon).ward as wards
        from records
        where dt_entrada <= noon and (dt_alta is null or dt_alta > noon)
    ), patients as (
        select cd_pessoa, any_value(nullif(concat_ws('', nr_prontuario, nr_pront_dv), '')) as nr_registro,
               any_value(nm_pessoa) as nm_cliente, any_value(dt_nascimento) as dt_nasc
        from pessoa
        group by cd_pessoa
    )
    select nr_registro, nm_cliente, dt_nasc, nr_ficha, ds_cid,
           try_element_at(wards, 1) as ds_prim_setor, try_element_at(wards, -1) as ds_setor_atual, ds_clinica,
           bigint(datediff(date(noon), date(dt_entrada))) as qt_dias_inter,
           string(datediff(date(dt_prev_alta), date(noon))) as qt_dias_prev_alta,
           if(dt_pedido_alta <= noon, 'S', 'N') as ie_pedido_alta_med,
           if(exists(solicitacoes, r -> r.tp_item in {BLOCKING_REQUEST_TYPES} and r.dt_solicitacao <= noon
                                        and (r.dt_conclusao is null or r.dt_conclusao > noon)),
              'S', 'N') as ie_entrave_alta,
           ds_espec_med
    from stays left join patients using (cd_pessoa)""",
)

# Total minutes by location, day and status, using `p_today` as the reference date.
OCCUPANCY_AS_OF = SqlFunction(
    ("agenda_cliente", "agenda_turno"),
    f"""occupancy_as_of(p_today date) returns table return
    with minutes as (
        select nr_seq_local, date(dt_agenda) as dt_agenda,
               if({IS_CANCELLED}, {BOOKED_MINUTES}, null) as cancelled,
               if({IS_ACTIVE} and {IS_ATTENDED}, {BOOKED_MINUTES}, null) as attended,
               if({IS_ACTIVE} and not {IS_ATTENDED}, {BOOKED_MINUTES}, null) as unattended,
               null as capacity
        from agenda_cliente
        union all
        select nr_seq_local, dt_agenda, null, null, null, bigint(cast(hr_fim - hr_ini as interval minute))
        from (select distinct nr_seq_local, dt_agenda, hr_ini, hr_fim from agenda_turno where hr_fim > hr_ini)
    ), days as (
        select nr_seq_local, dt_agenda, sum(cancelled) as cancelled, sum(attended) as attended,
               sum(unattended) as unattended, sum(capacity) - sum(coalesce(attended, unattended, 0)) as vacant
        from minutes
        where nr_seq_local is not null and dt_agenda is not null
        group by nr_seq_local, dt_agenda
    ), statuses as (
        select nr_seq_local, dt_agenda,
               stack(4, 'Cancelado', cancelled, 'Atendido', attended, 'Agendado', unattended,
                        'Horário vago', if(vacant > 0, vacant, null)) as (status, nr_minuto_duracao)
        from days
    ), places as (
        select nr_seq_local, max(ds_local) as ds_local from agenda_turno group by nr_seq_local
    )
    select nr_seq_local, ds_local, dt_agenda,
           if(status = 'Agendado' and dt_agenda < p_today, 'Não compareceu', status) as ds_status_agendamento,
           nr_minuto_duracao
    from statuses left join places using (nr_seq_local)
    where nr_minuto_duracao is not null""",
)

# Concatenate a service record's method labels: P for principal, A for additional, T for both. Labels are pre-aggregated
# by appointment ID range to spread a very large record across tasks and avoid skew.
RECORD_METHODS = SqlFunction(
    ("agenda_cliente", "cadastro"),
    f"""record_methods(p_record bigint, p_option string) returns string return
    case when p_option in ('P', 'A', 'T') then (
        with uses as (
            select nr_ficha, nr_sequencia, posexplode({METHOD_CODES_SQL}) as (place, code) from agenda_cliente
        ), labels as (
            select nr_sequencia as code, {method_label_sql("ds_nome")} as as_principal,
                   {method_label_sql("ds_proc_exame")} as as_additional
            from cadastro
            where nm_tabela = 'METODO'
        ), parts as (
            select nr_ficha, place > 0 as is_additional, shiftright(nr_sequencia, 16) as part,
                   array_join(sort_array(collect_list(struct(nr_sequencia, place, label))).label, '') as text
            from (select *, if(place > 0, as_additional, as_principal) as label from uses join labels using (code))
            group by all
        )
        select map('P', listagg(if(is_additional, null, text)) within group (order by part),
                   'A', listagg(if(is_additional, text, null)) within group (order by part),
                   'T', listagg(text) within group (order by is_additional, part))
        from parts
        where nr_ficha = p_record
    )[p_option] else raise_error({sql_literal(INVALID_OPTION_MESSAGE)}) end""",
)

# Look up a client code's master identity; null unless the index has exactly one. The null-safe `<=>` forces a separate
# shuffle for the join, which lets Spark split skewed keys.
MASTER_IDENTITY = SqlFunction(
    ("identificacao",),
    """master_identity(p_code string) returns bigint return
    select if(min(id_ident) = max(id_ident), min(id_ident), null)
    from identificacao
    where cd_cliente <=> p_code and cd_cliente not in ('', '0') and id_ident != 0""",
)

# `guidance_for` uses three separate scalar subqueries because function parameters are not visible in nested subqueries.
_CLASSIFICATION_FROM_CLAUSE = """
    from cadastro own left join cadastro parent on parent.nm_tabela = 'GRUPO' and parent.nr_sequencia = own.cd_grupo
    where own.nm_tabela = 'CLASSIFICACAO' and own.nr_sequencia = p_classification"""
_IS_REMOTE_SQL = (
    f"(select bool_or(parent.ie_remoto = 'S') {_CLASSIFICATION_FROM_CLAUSE})"
)
_MINUTES_EARLY_SQL = f"(select min(nvl(own.nr_min_antecedencia, parent.nr_min_antecedencia)) {_CLASSIFICATION_FROM_CLAUSE})"
_ADDRESS_SQL = """(
    select map(false, min(ds_endereco), true, min(nvl(ds_endereco_tratamento, ds_endereco)))
    from cadastro
    where nm_tabela = 'SETOR' and nr_sequencia = p_sector
)[p_kind <=> 'TRATAMENTO']"""

# Patient guidance for a classification, sector and appointment type. It takes these codes rather than an appointment
# ID, so it works for appointments that are not booked yet and joins only the small lookup tables.
GUIDANCE_FOR = SqlFunction(
    ("cadastro",),
    f"""guidance_for(p_classification bigint, p_sector bigint, p_kind string) returns string return
    if({_IS_REMOTE_SQL}, {sql_literal(REMOTE_GUIDANCE_TEXT)}, {in_person_guidance_sql(_ADDRESS_SQL, _MINUTES_EARLY_SQL)})""",
)

# Whether the patient checked in by the start time plus a tolerance in minutes. Returns 'N' for an unknown appointment.
ARRIVED_ON_TIME = SqlFunction(
    ("agenda_cliente",),
    """arrived_on_time(p_appointment bigint, p_tolerance int default 0) returns string return
    if((select min(array_min(dt_chegadas) - dt_agenda) from agenda_cliente where nr_sequencia = p_appointment)
       <= p_tolerance * interval 1 minute, 'S', 'N')""",
)

ALL_FUNCTIONS = (
    INPATIENTS_ON,
    OCCUPANCY_AS_OF,
    RECORD_METHODS,
    MASTER_IDENTITY,
    GUIDANCE_FOR,
    ARRIVED_ON_TIME,
)


def register_sql_functions(
    spark: SparkSession, data_dir: str, *functions: SqlFunction
) -> None:
    """Register the given SQL UDFs (all by default) in the session, with their source tables as temporary views."""
    functions = functions or ALL_FUNCTIONS
    register_temp_views(
        spark, data_dir, *{table for function in functions for table in function.tables}
    )
    for function in functions:
        spark.sql(f"create or replace temporary function {function.definition}")
