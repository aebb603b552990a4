"""Queue and send patient lookups by tax number to the master register's web service."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wardflow.defaults import EXTRACT_TIME
from wardflow.functions.text import yes_no_flag
from wardflow.functions.times import instant
from wardflow.operators.keyed import latest_per_key
from wardflow.sources.extract import read_table
from wardflow.sources.warehouse import Table, Warehouse
from wardflow.sources.web import JsonEndpoint, Transport, post_rows

# A request is keyed by its staged row's sequence number. Manual requests use the latest one plus a call number.
_REQUEST_KEY = "concat_ws('.', nr_sequencia, nr_chamada) as request"
_PAYLOAD_COLUMNS = (
    "to_json(struct(nm_usuario as nm_login, coalesce(cpf, '') as cpf)) as payload",
    "length(payload) as content_length",
)

LOOKUP_OUTBOX = Table(
    "lookup_outbox",
    "nm_usuario string, nr_sequencia bigint, nr_chamada int, payload string, content_length int",
    key=("nm_usuario",),
    merge=lambda rows: latest_per_key(
        rows, ["nm_usuario"], ["nr_sequencia", "nr_chamada"]
    ),
)
LOOKUP_RESULTS = Table(
    "lookup_results",
    """nr_envio int, nm_usuario string, nr_sequencia bigint, nr_chamada int, ie_enviado string, nr_status int,
    qt_tentativas int, ds_erro string, dt_envio timestamp_ntz""",
    key=("nr_envio", "nm_usuario"),
)


def get_latest_lookups(bookings: DataFrame) -> DataFrame:
    """Return each user's latest lookup: the `nr_sequencia` and `cpf` of their most recently staged booking."""
    lookups = bookings.filter("nm_usuario_solicitante != ''").selectExpr(
        "nm_usuario_solicitante as nm_usuario", "nr_sequencia", "cpf"
    )
    return latest_per_key(lookups, ["nm_usuario"], ["nr_sequencia"])


def build_lookup_requests(bookings: DataFrame) -> DataFrame:
    """Build the JSON request payload for each user's latest lookup."""
    return get_latest_lookups(bookings).selectExpr(
        "nm_usuario", "nr_sequencia", *_PAYLOAD_COLUMNS
    )


def queue_lookup(
    spark: SparkSession, warehouse_dir: str, login: str, cpf: str | None
) -> None:
    """Queue a manual tax number lookup for `send_lookups` to post, replacing the user's previous request.

    It stays in the outbox until the user requests another lookup, or until one of their bookings is queued that is
    newer than all those queued so far.
    """
    if not login:
        raise ValueError("A lookup needs the login of the user who asks")
    warehouse = Warehouse(spark, warehouse_dir)

    def build_request() -> DataFrame:
        key_exprs = (
            "nvl(max(nr_sequencia), 0) as nr_sequencia",
            "nvl(max(nr_chamada), 0) + 1 as nr_chamada",
        )
        request_columns = {"nm_usuario": lit(login), "cpf": lit(cpf)}
        return (
            warehouse.read(LOOKUP_OUTBOX)
            .selectExpr(*key_exprs)
            .withColumns(request_columns)
            .selectExpr("*", *_PAYLOAD_COLUMNS)
        )

    warehouse.extend(LOOKUP_OUTBOX, build_request)


def lookup_requests(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    users: Sequence[str] | None = None,
) -> DataFrame:
    """Upsert each user's latest lookup into the outbox and return the outbox.

    If `users` is given, only those users' requests are updated.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    bookings = read_table(spark, data_dir, "tbl_agendamento_consulta")
    if users is not None:
        bookings = bookings.filter(col("nm_usuario_solicitante").isin(*users))
    warehouse.upsert(LOOKUP_OUTBOX, build_lookup_requests(bookings))
    return warehouse.read(LOOKUP_OUTBOX).drop("nr_chamada")


def send_lookups(
    spark: SparkSession,
    data_dir: str,
    service: str | Transport,
    warehouse_dir: str | None = None,
    now: datetime = EXTRACT_TIME,
    tasks: int = 4,
    attempts: int = 3,
    pause_seconds: float = 1.0,
) -> DataFrame:
    """Post the queued lookups to `service` (a URL or a transport) and return this run's result for each.

    Failed requests are recorded without aborting the run. The next run posts only requests not yet accepted.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    lookup_requests(spark, data_dir, warehouse.path)
    accepted = (
        warehouse.read(LOOKUP_RESULTS)
        .filter("ie_enviado = 'S'")
        .selectExpr(_REQUEST_KEY)
    )
    pending = (
        warehouse.read(LOOKUP_OUTBOX)
        .selectExpr("*", _REQUEST_KEY)
        .join(accepted, "request", "left_anti")
    )
    transport = JsonEndpoint(service) if isinstance(service, str) else service
    results = post_rows(
        pending, "request", "payload", transport, tasks, attempts, pause_seconds
    )
    run_id = len(warehouse.labels(LOOKUP_RESULTS)) + 1
    audit_columns = {
        "nr_envio": lit(run_id),
        "ie_enviado": yes_no_flag("ds_erro is null"),
        "dt_envio": instant(now),
    }
    warehouse.append(
        LOOKUP_RESULTS, results.withColumns(audit_columns), label=str(run_id)
    )
    return (
        warehouse.read(LOOKUP_RESULTS)
        .filter(col("nr_envio") == run_id)
        .drop("nr_envio")
    )
