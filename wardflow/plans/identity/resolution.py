"""Resolve patient identities against the master identity index."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    expr,
    isnull,
    size,
    struct,
    when,
    zeroifnull,
)

from wardflow.functions.text import yes_no_flag
from wardflow.functions.times import instant
from wardflow.operators.keyed import lookup_join
from wardflow.plans.identity.register import IS_RESOLVED, IS_UNRESOLVED
from wardflow.sources.extract import read_tables

# Reasons logged when a patient cannot be resolved.
NO_CODE = "Paciente sem COD_IDENT no sistema"
NOT_FOUND = "IDENTIFICACAO nao encontrada na base."
AMBIGUOUS = "IDENTIFICACAO ambigua."

_IS_BOOKED = "ie_status_agenda = 'N'"
_LACKS_IDENTITY = (
    f"nr_prontuario is not null and dt_obito is null and ({IS_UNRESOLVED})"
)
# The patient's join key for the index; an empty string and '0' are both treated as null.
_CLIENT_CODE = (
    "nullif(nullif(concat_ws('', nr_cliente, nr_cliente_dv), ''), '0') as cd_cliente"
)


def find_unresolved_patients(
    patients: DataFrame, appointments: DataFrame, now: datetime
) -> DataFrame:
    """Return living patients with a medical record number and an upcoming appointment but no master identity."""
    upcoming = appointments.filter(
        expr(_IS_BOOKED) & (col("dt_agenda") >= instant(now))
    )
    return patients.filter(_LACKS_IDENTITY).join(
        upcoming.select("cd_pessoa").distinct(), "cd_pessoa", "left_semi"
    )


def resolve_identities_for_runs(
    patients: DataFrame,
    appointments: DataFrame,
    index: DataFrame,
    run_times: Sequence[datetime],
) -> DataFrame:
    """Apply `resolve_identities` to successive runs in one pass, using the appointments booked as of each run.

    A patient is a candidate in every run between an appointment's booking and its start. Patients that the index
    resolves appear only in the first run for which they are a candidate. The `run` column is an index into `run_times`.
    """
    timestamps = array(*map(instant, run_times))
    first_run = size(F.filter(timestamps, lambda ts: ts < col("dt_agendamento")))
    last_run = size(F.filter(timestamps, lambda ts: ts <= col("dt_agenda"))) - 1
    run_ranges = (
        appointments.filter(
            expr(_IS_BOOKED) & (col("dt_agenda") >= instant(run_times[0]))
        )
        .groupBy("cd_pessoa")
        .agg(
            collect_set(
                when(
                    first_run <= last_run,
                    struct(first_run.alias("first"), last_run.alias("last")),
                )
            ).alias("spans")
        )
    )
    runs_expr = "sort_array(array_distinct(flatten(transform(spans, span -> sequence(span.first, span.last)))))"
    outcomes = resolve_identities(
        patients.filter(_LACKS_IDENTITY).join(run_ranges, "cd_pessoa"), index, "spans"
    )
    return outcomes.selectExpr(
        "* except (spans)",
        f"explode(if(id_ident is null, {runs_expr}, slice({runs_expr}, 1, 1))) as run",
    )


def resolve_identities(
    patients: DataFrame, index: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Return each patient's identity if the index has exactly one for their code, or the failure reason otherwise.

    Multiple identities indicate an error in the index. It is flagged for IT on that patient's row and affects no others.
    """
    by_code = _valid_index_entries(index).groupBy("cd_cliente")
    id_bounds = by_code.agg(expr("min(id_ident) as low"), expr("max(id_ident) as high"))
    return lookup_join(
        patients.selectExpr("cd_pessoa", _CLIENT_CODE, *passthrough_cols),
        id_bounds,
        "cd_cliente",
    ).select(
        "cd_pessoa",
        *passthrough_cols,
        expr("if(low = high, low, null) as id_ident"),
        yes_no_flag("low = high").alias("id_ident_atual"),
        when(isnull("cd_cliente"), NO_CODE)
        .when(isnull("low"), NOT_FOUND)
        .when(expr("low < high"), AMBIGUOUS)
        .alias("ds_observacao"),
        expr("if(low < high, 'E', null) as ie_atualizacao_sistema"),
    )


def apply_outcomes(patients: DataFrame, log: DataFrame) -> DataFrame:
    """Return the stored patients resolved in the log, updated with their identity and the resolving run's number."""
    resolved = log.filter("id_ident_atual = 'S'")
    updates = resolved.selectExpr(
        "cd_pessoa", "id_ident as identificador_dw", "nr_processamento"
    )
    return patients.drop(*updates.columns[1:]).join(updates, "cd_pessoa")


def find_identity_conflicts(patients: DataFrame, index: DataFrame) -> DataFrame:
    """Return resolved patients whose identity differs from the index, is ambiguous in it, or is shared with others."""
    resolved = patients.filter(IS_RESOLVED).selectExpr(
        "cd_pessoa", "identificador_dw", _CLIENT_CODE
    )
    entries = _valid_index_entries(index).distinct()
    confirmed = entries.selectExpr(
        "cd_cliente", "id_ident as identificador_dw", "true as confirmed"
    )
    shared_identities = (
        resolved.groupBy("identificador_dw")
        .agg(expr("count(*) as holders"))
        .filter("holders > 1")
    )
    audited = lookup_join(
        resolved,
        entries.groupBy("cd_cliente").agg(expr("count(*) as qt_identidades")),
        "cd_cliente",
    )
    audited = lookup_join(audited, confirmed, ["cd_cliente", "identificador_dw"])
    audited = lookup_join(audited, shared_identities, "identificador_dw").select(
        "cd_pessoa",
        "identificador_dw",
        zeroifnull("qt_identidades").alias("qt_identidades"),
        yes_no_flag("qt_identidades > 0 and confirmed is null").alias("ie_divergente"),
        expr("coalesce(holders, 1) as qt_cadastros"),
    )
    return audited.filter(
        "ie_divergente = 'S' or qt_identidades > 1 or qt_cadastros > 1"
    )


def identity_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the master identities in the register against the index and against each other."""
    return find_identity_conflicts(
        *read_tables(spark, data_dir, "pessoa", "identificacao")
    )


def _valid_index_entries(index: DataFrame) -> DataFrame:
    return index.filter("cd_cliente is not null and id_ident != 0")
