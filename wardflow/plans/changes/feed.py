"""Read, compact and audit the change feed.

`nr_alteracao` identifies a change and orders the changes to a source row. The feed can deliver duplicate and
out-of-order changes, so no job relies on arrival order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from wardflow.operators.keyed import latest_per_key
from wardflow.operators.ordered import nearest, add_running_measures
from wardflow.sources.extract import read_table
from wardflow.sources.schemas import IMAGE_FIELDS, SCHEMAS
from wardflow.sources.scratch import materialize
from wardflow.sources.warehouse import Table, Warehouse

ROW_KEYS = ("cd_pessoa", "nr_seq_marca", "cd_equipamento", "nr_seq_registro")
SOURCE_ROW_KEY = ("nm_tabela", *ROW_KEYS)

_MICROSECOND_JSON_OPTIONS = "map('timestampNTZFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSS')"

COMPACTED_FEED = Table(
    "compacted_feed",
    f"{SCHEMAS['log_alteracao']}, qt_alteracoes bigint, qt_entregas bigint",
    key=SOURCE_ROW_KEY,
)


def filter_changes(feed: DataFrame, table: str, *operations: str) -> DataFrame:
    """Filter the feed to one source table and, optionally, to the given operations. Duplicates are kept."""
    changes = feed.filter(col("nm_tabela") == table)
    return (
        changes.filter(col("ie_operacao").isin(*operations)) if operations else changes
    )


def deduplicate_changes(changes: DataFrame) -> DataFrame:
    """Drop duplicate deliveries, keeping one row per change."""
    return changes.dropDuplicates(["nr_alteracao"])


def compact_feed(feed: DataFrame) -> DataFrame:
    """Return the latest change for each source row, with counts of its distinct changes and total deliveries."""
    counts = expr("count(distinct nr_alteracao) as qt_alteracoes"), expr(
        "count(*) as qt_entregas"
    )
    return latest_per_key(
        feed.dropna("all", subset=ROW_KEYS), SOURCE_ROW_KEY, ["nr_alteracao"], *counts
    )


def explode_changed_fields(feed: DataFrame) -> DataFrame:
    """Return one row per update and changed field, with the old and new values as strings."""

    def to_string_sql(image: str, field: str) -> str:
        cast_expr = f"string({image}.{field})"
        return (
            f"substring_index({cast_expr}, '.', 1)"
            if IMAGE_FIELDS[field] == "timestamp_ntz"
            else cast_expr
        )

    stack_args = ", ".join(
        f"'{field}', antes.{field} <=> depois.{field}, {to_string_sql('antes', field)}, {to_string_sql('depois', field)}"
        for field in IMAGE_FIELDS
    )
    unpivoted = feed.filter("ie_operacao = 'UPDATE'").selectExpr(
        "*",
        f"stack({len(IMAGE_FIELDS)}, {stack_args}) as (nm_campo, unchanged, ds_antes, ds_depois)",
    )
    # Deduplicate last so that unchanged fields, including long reports, are never shuffled.
    changed = unpivoted.filter("not unchanged")
    return changed.select(
        "nr_alteracao", "nm_campo", "nm_tabela", "nm_usuario", "ds_antes", "ds_depois"
    ).distinct()


def find_feed_gaps(feed: DataFrame) -> DataFrame:
    """Return changes that are inconsistent with the source row's previous change, along with the missing operation.

    Row images are compared by hash to avoid shuffling long reports.
    """
    hashes = (
        f"sha2(to_json({image}, {_MICROSECOND_JSON_OPTIONS}), 256) as {image}"
        for image in ("antes", "depois")
    )
    keyed_feed = feed.dropna("all", subset=ROW_KEYS)
    changes = materialize(
        keyed_feed.selectExpr(
            *SOURCE_ROW_KEY, "nr_alteracao", "ie_operacao", *hashes
        ).distinct()
    )
    previous = nearest(
        expr("struct(nr_alteracao, ie_operacao = 'DELETE' as deleted, depois)")
    )
    gap_type = """case when previous.deleted then if(ie_operacao = 'INSERT', null, 'INSERCAO_PERDIDA')
                  when previous is null then null
                  when ie_operacao = 'INSERT' then 'EXCLUSAO_PERDIDA'
                  when not antes <=> previous.depois then 'ALTERACAO_PERDIDA' end"""
    return (
        add_running_measures(
            changes, SOURCE_ROW_KEY, ["nr_alteracao"], before={"previous": previous}
        )
        .selectExpr(
            "nr_alteracao",
            "nm_tabela",
            "previous.nr_alteracao as nr_alteracao_anterior",
            f"{gap_type} ds_lacuna",
        )
        .filter("ds_lacuna is not null")
    )


def latest_change_per_row(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compact the feed to the latest change per source row, so new consumers can skip a full replay.

    The stored table keeps the before and after images; the returned DataFrame omits them.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.replace(
        COMPACTED_FEED, compact_feed(read_table(spark, data_dir, "log_alteracao"))
    )
    return warehouse.read(COMPACTED_FEED).select(
        *SOURCE_ROW_KEY,
        "nr_alteracao",
        "ie_operacao",
        "dt_alteracao",
        "qt_alteracoes",
        "qt_entregas",
    )


def changed_fields_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a field-level audit trail of the feed's updates, with the user and the old and new values."""
    return explode_changed_fields(read_table(spark, data_dir, "log_alteracao"))


def change_feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect changes missing from the feed, which leave the affected row incorrect in every downstream table."""
    return find_feed_gaps(read_table(spark, data_dir, "log_alteracao"))
