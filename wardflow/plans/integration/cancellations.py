"""Reconcile the scheduler's cancellations and find subsequent rebookings."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from wardflow.defaults import EXTRACT_TIME
from wardflow.operators.keyed import earliest_per_key
from wardflow.operators.temporal import join_next_other_event
from wardflow.plans.integration.bookings import CANCELLATION_COLUMNS, SLOT_KEY
from wardflow.plans.integration.errors import log_failures
from wardflow.sources.extract import read_tables
from wardflow.sources.warehouse import Table, Warehouse

# Every slot that the scheduler ever sent a booking for, valid or not.
BOOKED_SLOTS = Table(
    "booked_slots",
    f"""{SLOT_KEY} bigint, dt_primeiro_agendamento timestamp_ntz, ie_status_agenda string, nr_seq_cancelamento bigint,
    id_motivo int""",
    key=(SLOT_KEY,),
)


def compute_slot_states(bookings: DataFrame, cancellations: DataFrame) -> DataFrame:
    """Return each booked slot with its first booking's arrival time, its status and its latest cancellation."""
    return (
        bookings.selectExpr(SLOT_KEY, "dt_atualizacao", "true as booked")
        .unionByName(
            cancellations.selectExpr(*CANCELLATION_COLUMNS), allowMissingColumns=True
        )
        .groupBy(SLOT_KEY)
        .agg(
            expr("any(booked) as booked"),
            expr("min(dt_atualizacao) as dt_primeiro_agendamento"),
            expr("if(count(nr_seq_cancelamento) = 0, 'N', 'C') as ie_status_agenda"),
            expr("max(nr_seq_cancelamento) as nr_seq_cancelamento"),
            expr("max_by(id_motivo, nr_seq_cancelamento) as id_motivo"),
        )
        .filter(f"booked and {SLOT_KEY} is not null")
    )


def reconcile_cancellations(cancellations: DataFrame, slots: DataFrame) -> DataFrame:
    """Classify each cancellation's outcome and flag whether it arrived before its slot's first booking."""
    return cancellations.join(slots.drop("id_motivo"), SLOT_KEY, "left").selectExpr(
        "nr_sequencia",
        SLOT_KEY,
        "id_motivo",
        f"""case when {SLOT_KEY} is null then 'SEM_CHAVE'
                 when ie_status_agenda is null then 'DESCONHECIDO'
                 when nr_sequencia < nr_seq_cancelamento then 'SUBSTITUIDO'
                 else 'APLICADO' end as ds_resultado""",
        "if(dt_atualizacao < dt_primeiro_agendamento, 'S', 'N') as ie_antecipado",
        "cd_cliente",
    )


def find_rebookings(cancellations: DataFrame, bookings: DataFrame) -> DataFrame:
    """Join each cancelled slot to the patient's next booking of a different slot, ignoring resent records."""

    def deduplicate_by_slot(staged: DataFrame) -> DataFrame:
        non_null_rows = staged.select(
            SLOT_KEY, "nr_sequencia", "cd_cliente", "dt_atualizacao"
        ).dropna()
        return earliest_per_key(non_null_rows, [SLOT_KEY], ["nr_sequencia"])

    order_by = ("dt_atualizacao", "nr_sequencia")
    cancelled = deduplicate_by_slot(cancellations)
    booked = deduplicate_by_slot(bookings)
    return join_next_other_event(
        cancelled,
        booked,
        ["cd_cliente"],
        order_by,
        order_by,
        SLOT_KEY,
        strictly_later=True,
    ).selectExpr(
        SLOT_KEY,
        "cd_cliente",
        "dt_atualizacao as dt_cancelamento",
        f"event.{SLOT_KEY} as id_nova_consulta",
        "datediff(date(event.dt_atualizacao), date(dt_atualizacao)) as qt_dias",
    )


def apply_cancellations(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    now: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Apply cancellations to booked slots, log the unmatched ones, and return every cancellation's outcome."""
    warehouse = Warehouse(spark, warehouse_dir)
    cancellations, bookings = read_tables(
        spark, data_dir, "tbl_cancel_consulta", "tbl_agendamento_consulta"
    )
    warehouse.replace(BOOKED_SLOTS, compute_slot_states(bookings, cancellations))
    results = reconcile_cancellations(cancellations, warehouse.read(BOOKED_SLOTS))
    failed = results.filter(
        "ds_resultado in ('SEM_CHAVE', 'DESCONHECIDO')"
    ).withColumnRenamed("ds_resultado", "ds_fase")
    log_failures(warehouse, failed, "apply_cancellations", now)
    return results.drop("cd_cliente")


def rebooking_after_cancellation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether, and how soon, the patient was rebooked after each cancelled external booking."""
    return find_rebookings(
        *read_tables(spark, data_dir, "tbl_cancel_consulta", "tbl_agendamento_consulta")
    )
