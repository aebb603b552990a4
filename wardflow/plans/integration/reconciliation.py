"""Daily totals of the records received from the external scheduler, for reconciliation against its own totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from wardflow.functions.times import parse_timestamp
from wardflow.operators.keyed import earliest_per_key
from wardflow.plans.integration.bookings import SLOT_KEY
from wardflow.sources.extract import read_tables

_UNIT_DAY_KEYS = ("cd_unidade_solicitante", "date(dt_atualizacao) as dt_chegada")


def compute_daily_totals(
    bookings: DataFrame, cancellations: DataFrame, late_hours: int
) -> DataFrame:
    """Count bookings, cancellations, resends, undated rows and late rows per requesting unit and arrival date.

    A resend is any booking for a slot after the first one. An undated row has no valid source timestamp.
    """

    def flag_arrivals(staged: DataFrame, kind: str) -> DataFrame:
        return staged.withColumn(
            "sent", parse_timestamp("dt_ultima_atualiz")
        ).selectExpr(
            *_UNIT_DAY_KEYS,
            f"'{kind}' as kind",
            f"{SLOT_KEY} is not null as has_slot",
            "sent is null as undated",
            f"dt_atualizacao > sent + interval {late_hours} hours as late",
        )

    slot_bookings = bookings.filter(f"{SLOT_KEY} is not null").selectExpr(
        SLOT_KEY, "nr_sequencia", *_UNIT_DAY_KEYS
    )
    first_bookings = earliest_per_key(
        slot_bookings, [SLOT_KEY], ["nr_sequencia"]
    ).withColumn("kind", lit("first"))
    return (
        flag_arrivals(bookings, "booking")
        .unionByName(flag_arrivals(cancellations, "cancellation"))
        .unionByName(first_bookings, allowMissingColumns=True)
        .groupBy("cd_unidade_solicitante", "dt_chegada")
        .agg(
            expr("count_if(kind = 'booking') as qt_agendamentos"),
            expr("count_if(kind = 'cancellation') as qt_cancelamentos"),
            expr(
                "count_if(kind = 'booking' and has_slot) - count_if(kind = 'first') as qt_reenvios"
            ),
            expr("count_if(undated) as qt_sem_hora"),
            expr("count_if(late) as qt_atrasados"),
        )
    )


def integration_reconciliation(
    spark: SparkSession, data_dir: str, late_hours: int = 24
) -> DataFrame:
    """Reconcile bookings, resends, cancellations and late arrivals per requesting unit and day."""
    return compute_daily_totals(
        *read_tables(
            spark, data_dir, "tbl_agendamento_consulta", "tbl_cancel_consulta"
        ),
        late_hours,
    )
