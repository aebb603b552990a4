"""Apply date-of-death changes to the patient register and cancel deceased patients' upcoming appointments."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, struct, when

from wardflow.defaults import EXTRACT_TIME
from wardflow.functions.times import instant
from wardflow.operators.keyed import lookup_join
from wardflow.operators.ordered import nearest, add_running_measures
from wardflow.plans.changes import guards
from wardflow.plans.changes.feed import filter_changes
from wardflow.plans.identity.register import PatientRegister
from wardflow.sources.extract import read_tables
from wardflow.sources.schemas import SCHEMAS
from wardflow.sources.scratch import materialize
from wardflow.sources.warehouse import Table, Warehouse

# Appointment schedule. `ie_liberado` flags appointments that were cancelled because the patient died.
SCHEDULE = Table(
    "schedule",
    f"{SCHEMAS['agenda_cliente']}, ie_liberado string",
    key=("nr_sequencia",),
)


def replay_death_changes(
    feed: DataFrame,
    patients: DataFrame,
    encounters: DataFrame,
    reference_data: DataFrame,
) -> DataFrame:
    """Return date-of-death changes for known patients, with `records_death` and any rejection reason in `ds_motivo`.

    Only a change that sets a date for a living patient can be rejected, which appears to require sequential
    processing. However, a change that fails validation never affects whether the patient is deceased: it either
    corrects an existing date or is rejected. The prior status therefore comes from the latest earlier change that
    passed validation or did not need it.
    """
    changes = filter_changes(feed, "PESSOA", "UPDATE").filter(
        "not antes.dt_obito <=> depois.dt_obito"
    )
    initial_status = patients.selectExpr(
        "cd_pessoa", "dt_obito is not null as registered_dead"
    )
    validated = materialize(
        guards.validate_deaths(
            lookup_join(changes, initial_status, "cd_pessoa", "inner"),
            encounters,
            reference_data,
        )
    )
    is_deceased_after = expr(
        "case when depois.dt_obito is null then false when ds_motivo is null then true end"
    )
    return (
        add_running_measures(
            validated,
            ["cd_pessoa"],
            ["nr_alteracao"],
            before={"was_dead": nearest(is_deceased_after)},
        )
        .withColumn(
            "records_death",
            expr("depois.dt_obito is not null and not nvl(was_dead, registered_dead)"),
        )
        .withColumn("ds_motivo", expr("if(records_death, ds_motivo, null)"))
    )


def cancel_deceased_appointments(
    appointments: DataFrame, deceased: DataFrame, now: datetime
) -> DataFrame:
    """Return all appointments, cancelling and flagging those of deceased patients at or after `now`."""
    should_cancel = expr("is_dead and not ie_status_agenda <=> 'C'") & (
        col("dt_agenda") >= instant(now)
    )
    status = when(should_cancel, "C").otherwise(col("ie_status_agenda"))
    flagged = lookup_join(
        appointments, deceased.selectExpr("cd_pessoa", "true as is_dead"), "cd_pessoa"
    )
    return flagged.withColumns(
        {"ie_status_agenda": status, "ie_liberado": when(should_cancel, "S")}
    )


def apply_death_dates(patients: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return updated rows for the stored patients whose date of death or its source change differs after the replay."""
    columns = "dt_obito", "dt_obito_extraido", "nr_alteracao_obito"
    updates = outcomes.withColumnRenamed("nr_alteracao", columns[-1]).select(
        "cd_pessoa", struct(*columns).alias("new")
    )
    changed = patients.join(updates, "cd_pessoa").filter(struct(*columns) != col("new"))
    return changed.withColumns({name: col(f"new.{name}") for name in columns})


def register_deaths(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    now: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Replay date-of-death changes into the register, cancel affected appointments, and return one row per patient.

    Every run replays from the dates in the extract, so late-arriving changes are applied in the correct order.
    If that turns a later change into a date correction, its rejection or follow-up is retracted.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    job = "register_deaths"
    register = PatientRegister(warehouse, data_dir)
    feed, patients, encounters, reference_data, appointments = read_tables(
        spark,
        data_dir,
        "log_alteracao",
        "pessoa",
        "atendimento",
        "cadastro",
        "agenda_cliente",
    )
    changes = materialize(
        replay_death_changes(feed, patients, encounters, reference_data)
    )
    rejected = changes.filter("ds_motivo is not null")
    summaries = changes.groupBy("cd_pessoa").agg(
        expr(
            "max(if(ds_motivo is null, struct(nr_alteracao, depois.dt_obito), null)) as last"
        ),
        expr("count(ds_motivo) as rejections"),
    )
    outcomes = materialize(
        patients.join(summaries, "cd_pessoa", "left").selectExpr(
            "cd_pessoa",
            "if(last is null, dt_obito, last.dt_obito) as dt_obito",
            "if(last is null, null, dt_obito) as dt_obito_extraido",
            "last.nr_alteracao",
            "nvl(rejections, 0) as qt_rejeitadas",
        )
    )
    corrections = changes.filter("was_dead")

    def update_follow_ups() -> None:
        guards.retract_changes(warehouse, guards.DEATH_FOLLOW_UPS, corrections, job)
        guards.queue_death_follow_ups(
            warehouse, changes.filter("records_death and ds_motivo is null"), job, now
        )

    def update_quarantine() -> None:
        guards.retract_changes(warehouse, guards.REJECTED_CHANGES, corrections, job)
        guards.quarantine_changes(
            warehouse, rejected, guards.DEATH_REJECTION_REASONS, job, now
        )

    schedule = cancel_deceased_appointments(
        appointments, outcomes.filter("dt_obito is not null"), now
    )
    warehouse.together(
        lambda: register.update(lambda stored: apply_death_dates(stored, outcomes)),
        lambda: warehouse.replace(SCHEDULE, schedule),
        update_follow_ups,
        update_quarantine,
    )
    cancellations = (
        warehouse.read(SCHEDULE)
        .filter("ie_liberado = 'S'")
        .groupBy("cd_pessoa")
        .count()
    )
    result = outcomes.drop("dt_obito_extraido")
    return result.join(cancellations, "cd_pessoa", "left").selectExpr(
        *result.columns, "nvl(count, 0) as qt_liberados"
    )
