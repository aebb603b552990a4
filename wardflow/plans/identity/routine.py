"""The identity resolution routine: assign a run number, log the lookups, update the register and email a report."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, get, isnull, lit, struct

from wardflow.defaults import EXTRACT_TIME
from wardflow.functions.text import yes_no_flag
from wardflow.functions.times import instant
from wardflow.operators.ordered import add_row_number
from wardflow.plans.identity.register import IS_NOT_DELETED, PATIENTS, PatientRegister
from wardflow.plans.identity.report import (
    FILE_NAME_TEMPLATE,
    HEADING,
    SECTIONS,
    build_report_lines,
    write_html_reports,
)
from wardflow.plans.identity.resolution import (
    apply_outcomes,
    find_unresolved_patients,
    resolve_identities,
    resolve_identities_for_runs,
)
from wardflow.plans.outreach.outboxes import EMAIL_OUTBOX, queue_email_with_attachment
from wardflow.sources.extract import read_tables
from wardflow.sources.files import list_names
from wardflow.sources.scratch import materialize
from wardflow.sources.warehouse import Table, Warehouse

WEEKLY_SCHEDULE = tuple(EXTRACT_TIME - timedelta(weeks=weeks) for weeks in (2, 1, 0))
RUNS_PER_QUARTER = 13
QUARTER_START = EXTRACT_TIME - timedelta(weeks=RUNS_PER_QUARTER - 1)
DEFAULT_RECIPIENT = "cadastro@hospital.example"

IDENTITY_LOG = Table(
    "identity_log",
    """nr_processamento bigint, cd_pessoa string, id_ident bigint, id_ident_atual string, ds_observacao string,
    ie_atualizacao_sistema string, dt_atualizacao timestamp_ntz""",
    key=("nr_processamento", "cd_pessoa"),
)
_RUN_LABEL_PREFIX = "identity-run-"


@dataclass(frozen=True)
class Run:
    """A single run of the identity routine."""

    number: int
    time: datetime

    @property
    def label(self) -> str:
        """The idempotency key for this run's writes to the register and the outbox."""
        return f"{_RUN_LABEL_PREFIX}{self.number}"


class IdentityRoutine:
    """Steps of the identity routine. Each is a single labelled write, which makes it idempotent per run.

    The log is written first and the other steps derive from it. Each log write is labelled with the run's number and
    time (for a series, those of the first run plus the run count and interval), so a run number is allocated atomically
    with storing its outcomes.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
    ):
        self.warehouse = Warehouse(spark, warehouse_dir)
        self.register = PatientRegister(self.warehouse, data_dir)
        self.reports_dir = f"{self.warehouse.path}/reports"
        self._appointments, self._index = read_tables(
            spark, data_dir, "agenda_cliente", "identificacao"
        )

    def runs(self) -> list[Run]:
        """Return all logged runs, including incomplete ones."""
        runs = []
        for number, timestamp, *series in (
            label.split("-") for label in self.warehouse.labels(IDENTITY_LOG)
        ):
            num_runs, every_days = map(int, series or (1, 0))
            start_time = datetime.fromisoformat(timestamp)
            runs += [
                Run(int(number) + i, start_time + timedelta(days=i * every_days))
                for i in range(num_runs)
            ]
        return runs

    def log(self, *runs: Run) -> DataFrame:
        """Return the log rows for the given runs."""
        return self.warehouse.read(IDENTITY_LOG).filter(
            col("nr_processamento").isin([run.number for run in runs])
        )

    def lines(self, *runs: Run) -> DataFrame:
        """Return the report lines for the given runs."""
        return materialize(
            build_report_lines(self.log(*runs), self.register.patients())
        )

    def resolve(
        self,
        now: datetime,
        run_number: int | None = None,
        ignore_later_bookings: bool = False,
    ) -> Run:
        """Allocate the next run number and log each candidate's outcome, unless a run already exists for `now`.

        An explicit `run_number` for a new run must exceed all earlier ones. The previous run's outcomes are applied to
        the register first, so that no patient is resolved twice.
        """
        runs = self.runs()
        for run in runs:
            if run.time == now and run_number in (None, run.number):
                return run
        last_number = runs[-1].number if runs else 0
        if run_number is not None and run_number <= last_number:
            raise ValueError(
                f"A new run's number must be above {last_number}, not {run_number}"
            )
        if runs:
            self.update_register(runs[-1])
        run = Run(run_number or last_number + 1, now)
        appointments = self._appointments
        if ignore_later_bookings:
            appointments = appointments.filter(
                isnull("dt_agendamento") | (col("dt_agendamento") <= instant(now))
            )
        outcomes = resolve_identities(
            find_unresolved_patients(
                self.register.patients().filter(IS_NOT_DELETED), appointments, now
            ),
            self._index,
        )
        self._log_series(outcomes.withColumn("run", lit(0)), runs, run)
        return run

    def resolve_series(
        self, start_time: datetime, num_runs: int, every_days: int
    ) -> list[Run]:
        """Backfill a schedule in one pass, resuming after its last logged run, and return all of its logged runs."""
        if num_runs < 1 or every_days < 1:
            raise ValueError(
                "A series has at least one run, and its runs are at least a day apart"
            )
        run_times = [
            start_time + timedelta(days=i * every_days) for i in range(num_runs)
        ]
        runs = self.runs()
        last_run_time = max(
            (run.time for run in runs if run.time in run_times), default=datetime.min
        )
        if pending_times := [
            run_time for run_time in run_times if run_time > last_run_time
        ]:
            if runs:
                self.update_register(runs[-1])
            outcomes = resolve_identities_for_runs(
                self.register.patients().filter(IS_NOT_DELETED),
                self._appointments,
                self._index,
                pending_times,
            )
            self._log_series(
                outcomes,
                runs,
                Run(runs[-1].number + 1 if runs else 1, pending_times[0]),
                len(pending_times),
                every_days,
            )
        return [run for run in self.runs() if run.time in run_times]

    def update_register(self, run: Run) -> None:
        """Upsert the patients resolved by this run or any earlier unapplied run. No other rows are written."""
        labels = (
            label
            for label in self.warehouse.labels(PATIENTS)
            if label.startswith(_RUN_LABEL_PREFIX)
        )
        last_applied = max(
            (int(label.removeprefix(_RUN_LABEL_PREFIX)) for label in labels), default=0
        )
        if last_applied < run.number:
            log = self.warehouse.read(IDENTITY_LOG).filter(
                col("nr_processamento").between(last_applied + 1, run.number)
            )
            self.register.update(
                lambda patients: apply_outcomes(patients, log), run.label
            )

    def publish_reports(self, runs: Sequence[Run], lines: DataFrame) -> None:
        """Write an HTML report for each run that does not have one yet."""
        spark = self.warehouse.spark
        published = set(list_names(spark, self.reports_dir))
        if pending_runs := [
            run
            for run in runs
            if FILE_NAME_TEMPLATE.format(run.number) not in published
        ]:
            write_html_reports(
                _runs_to_df(spark, pending_runs), lines, self.reports_dir
            )

    def mail_report(self, run: Run, lines: DataFrame, recipient: str) -> None:
        """Publish the run's report and queue it as an email attachment, once per run."""
        self.publish_reports([run], lines)
        report_path = f"{self.reports_dir}/{FILE_NAME_TEMPLATE.format(run.number)}"
        queue_email_with_attachment(
            self.warehouse,
            run.label,
            HEADING.format(number=run.number),
            report_path,
            recipient,
            run.time,
        )

    def run(self, now: datetime, recipient: str = DEFAULT_RECIPIENT) -> Run:
        """Complete any interrupted runs, then run every step for `now`, using the appointments booked as of that time."""
        self._finish_open_runs(recipient)
        run = self.resolve(now, ignore_later_bookings=True)
        self._finish_open_runs(recipient)
        return run

    def _finish_open_runs(self, recipient: str) -> None:
        queued_labels = set(self.warehouse.labels(EMAIL_OUTBOX))
        for run in self.runs():
            if run.label not in queued_labels:
                self.update_register(run)
                self.mail_report(run, self.lines(run), recipient)

    def _log_series(
        self,
        outcomes: DataFrame,
        prior_runs: list[Run],
        first_run: Run,
        num_runs: int = 1,
        every_days: int = 0,
    ) -> None:
        """Log the outcomes of `num_runs` runs, `every_days` days apart. Column `run` is the offset from `first_run`."""
        run_time = instant(first_run.time) + col("run") * lit(
            timedelta(days=every_days)
        )
        log_rows = outcomes.withColumns(
            {
                "nr_processamento": col("run") + first_run.number,
                "dt_atualizacao": run_time,
            }
        )

        def get_rows_if_no_conflict() -> DataFrame:
            if self.runs() != prior_runs:
                raise RuntimeError(
                    "Another identity run was logged meanwhile. Nothing was added; run this one again."
                )
            return log_rows

        label = f"{first_run.number}-{first_run.time:%Y%m%dT%H%M%S.%f}-{num_runs}-{every_days}"
        self.warehouse.extend(IDENTITY_LOG, get_rows_if_no_conflict, label)


def resolve_missing_identity(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    now: datetime = EXTRACT_TIME,
    nr_processamento: int | None = None,
) -> DataFrame:
    """Look up missing master identities for patients with upcoming appointments, and return the run's log.

    This is only the first step of a run. The register is updated by a later step or by the next run.
    The run number is `nr_processamento` if given, or the next in sequence otherwise.
    """
    routine = IdentityRoutine(spark, data_dir, warehouse_dir)
    return routine.log(routine.resolve(now, nr_processamento)).drop("dt_atualizacao")


def identity_register_update(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    now: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Write a run's resolved identities to the register, and return all patients, flagging those the run updated."""
    routine = IdentityRoutine(spark, data_dir, warehouse_dir)
    run = routine.resolve(now)
    routine.update_register(run)
    updated_flag = yes_no_flag(col("nr_processamento") == run.number).alias(
        "ie_atualizado"
    )
    patients = routine.register.patients().filter(IS_NOT_DELETED)
    return patients.select(
        "cd_pessoa", "nm_pessoa", "nr_prontuario", "identificador_dw", updated_flag
    )


def identity_run_report(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    now: datetime = EXTRACT_TIME,
    recipient: str = DEFAULT_RECIPIENT,
) -> DataFrame:
    """Execute a run, queue its HTML report, and return the report lines with their section and line number."""
    routine = IdentityRoutine(spark, data_dir, warehouse_dir)
    run = routine.resolve(now)
    routine.update_register(run)
    lines = routine.lines(run)
    routine.mail_report(run, lines, recipient)
    numbered = add_row_number(
        lines, ["section"], ["cd_pessoa"], "nr_linha", descending=True
    )
    return numbered.select(
        "cd_pessoa",
        get(lit(list(SECTIONS)), "section").alias("ds_secao"),
        "nr_linha",
        "ds_linha",
    )


def identity_scheduled_runs(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    schedule: Sequence[datetime] = WEEKLY_SCHEDULE,
    recipient: str = DEFAULT_RECIPIENT,
) -> DataFrame:
    """Run the full routine for each scheduled time not yet processed, and return the totals for every run."""
    routine = IdentityRoutine(spark, data_dir, warehouse_dir)
    for run_time in sorted(schedule):
        routine.run(run_time, recipient)
    totals = (
        routine.warehouse.read(IDENTITY_LOG)
        .groupBy("nr_processamento")
        .agg(
            expr("count_if(id_ident_atual = 'S') as qt_atualizados"),
            expr("count_if(id_ident_atual = 'N') as qt_nao_atualizados"),
        )
    )
    return (
        _runs_to_df(spark, routine.runs())
        .join(totals, "nr_processamento", "left")
        .fillna(0)
    )


def identity_report_archive(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    first_run: datetime = QUARTER_START,
    runs: int = RUNS_PER_QUARTER,
    every_days: int = 7,
) -> DataFrame:
    """Backfill a series of runs in one pass, publish an HTML report for each, and return all report lines.

    The log and the register end up as if each run had executed on schedule. Files go to the warehouse's `reports` folder.
    """
    routine = IdentityRoutine(spark, data_dir, warehouse_dir)
    series = routine.resolve_series(first_run, runs, every_days)
    routine.update_register(series[-1])
    lines = routine.lines(*series)
    routine.publish_reports(series, lines)
    flagged = lines.withColumn("is_updated", col("section") == 0)
    numbered = add_row_number(
        flagged,
        ["nr_processamento"],
        ["is_updated", "cd_pessoa"],
        "nr_linha",
        descending=True,
    )
    return numbered.select(
        "nr_processamento", "cd_pessoa", "id_ident", "nr_linha", "ds_linha"
    )


def _runs_to_df(spark: SparkSession, runs: Sequence[Run]) -> DataFrame:
    run_structs = array(*(struct(lit(run.number), instant(run.time)) for run in runs))
    return spark.tvf.inline(
        run_structs.cast(
            "array<struct<nr_processamento: bigint, dt_execucao: timestamp_ntz>>"
        )
    )
