"""Spark SQL reports built on session-scoped SQL UDFs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardflow.defaults import EXTRACT_DATE, DEFAULT_START_DATE
from wardflow.plans.reporting.functions import (
    ARRIVED_ON_TIME,
    GUIDANCE_FOR,
    INPATIENTS_ON,
    MASTER_IDENTITY,
    OCCUPANCY_AS_OF,
    RECORD_METHODS,
    register_sql_functions,
)
from wardflow.plans.scheduling.appointments import IS_ACTIVE
from wardflow.sources.extract import register_temp_views

DAILY_BOARD_SQL = """
    with days as (
        select explode(sequence(:first_day, :last_day)) as day
    ), beds as (
        select day, count(*) as inpatients, count_if(ie_entrave_alta = 'S') as blocked,
               count_if(ie_entrave_alta = 'S' and ie_pedido_alta_med = 'S') as held_up
        from days, lateral inpatients_on(day)
        group by day
    ), minutes as (
        select day,
               sum(nr_minuto_duracao) filter (where ds_status_agendamento = 'Cancelado') as cancelled,
               sum(nr_minuto_duracao) filter (where ds_status_agendamento = 'Atendido') as attended,
               sum(nr_minuto_duracao) filter (where ds_status_agendamento = 'Agendado') as booked,
               sum(nr_minuto_duracao) filter (where ds_status_agendamento = 'Horário vago') as vacant
        from days, lateral occupancy_as_of(day)
        where dt_agenda = day
        group by day
    )
    select day as dt_referencia, nvl(inpatients, 0) as qt_internados, nvl(blocked, 0) as qt_entraves,
           nvl(held_up, 0) as qt_altas_travadas, nvl(cancelled, 0) as qt_min_cancelados,
           nvl(attended, 0) as qt_min_atendidos, nvl(booked, 0) as qt_min_agendados, nvl(vacant, 0) as qt_min_vagos
    from days left join beds using (day) left join minutes using (day)"""

SERVICE_RECORD_SUMMARY_SQL = """
    with patients as (
        select cd_pessoa, master_identity(concat_ws('', nr_cliente, nr_cliente_dv)) as id_ident from pessoa
    )
    select nr_ficha, cd_pessoa, record_methods(nr_ficha, 'T') as ds_metodos, id_ident
    from atendimento left join patients using (cd_pessoa)"""

RECEPTION_LIST_SQL = f"""
    with last_visits as (
        select cd_pessoa, max(struct(dt_agenda, nr_sequencia)).nr_sequencia as nr_seq_ultima_visita
        from agenda_cliente
        where dt_agenda < :today and array_min(dt_chegadas) is not null and cd_pessoa is not null
        group by cd_pessoa
    )
    select nr_sequencia, coming.cd_pessoa, dt_agenda,
           guidance_for(cd_classificacao, cd_setor, tp_agenda) as ds_orientacao, nr_seq_ultima_visita, ie_pontual
    from agenda_cliente coming
    left join (select *, arrived_on_time(nr_seq_ultima_visita, :tolerance) as ie_pontual from last_visits) visits
        on coming.cd_pessoa <=> visits.cd_pessoa
    where dt_agenda >= :today and {IS_ACTIVE}"""


def sql_daily_board(
    spark: SparkSession,
    data_dir: str,
    first_day: date = DEFAULT_START_DATE,
    last_day: date = EXTRACT_DATE,
) -> DataFrame:
    """Build the daily management report of inpatients, blocked discharges, and booked and vacant minutes.

    Registers `inpatients_on(day)` and `occupancy_as_of(day)` in the session. Calling them for every day does not
    rescan the tables: Spark broadcasts the date range and evaluates each stay against it.
    """
    register_sql_functions(spark, data_dir, INPATIENTS_ON, OCCUPANCY_AS_OF)
    return spark.sql(DAILY_BOARD_SQL, {"first_day": first_day, "last_day": last_day})


def sql_service_record_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every service record with its exam methods and its patient's master identity.

    Registers `record_methods(record, option)` and `master_identity(code)` in the session.
    """
    register_temp_views(spark, data_dir, "atendimento", "pessoa")
    register_sql_functions(spark, data_dir, RECORD_METHODS, MASTER_IDENTITY)
    return spark.sql(SERVICE_RECORD_SUMMARY_SQL)


def sql_reception_list(
    spark: SparkSession,
    data_dir: str,
    today: date = EXTRACT_DATE,
    tolerance_minutes: int = 0,
) -> DataFrame:
    """List upcoming appointments with patient guidance and a punctuality flag for the patient's last visit.

    The last visit is the patient's latest appointment before `today` that has a check-in. If there is none, both
    last-visit columns are null. Registers `guidance_for(classification, sector, kind)` and
    `arrived_on_time(appointment, minutes)` in the session.
    """
    register_sql_functions(spark, data_dir, GUIDANCE_FOR, ARRIVED_ON_TIME)
    return spark.sql(
        RECEPTION_LIST_SQL, {"today": today, "tolerance": tolerance_minutes}
    )
