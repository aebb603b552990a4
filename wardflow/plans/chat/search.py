"""Search the chat log for text or wildcard patterns using an incrementally maintained trigram index."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, coalesce, col, explode, lit, when

from wardflow.operators.text_index import (
    POSTING_SCHEMA,
    find_candidate_keys,
    build_key_range_filter,
    grams_of,
    contains_pattern,
    build_postings,
)
from wardflow.plans.chat.history import (
    HOSPITAL_PHONE,
    PHONE_HISTORY,
    extract_history_entries,
)
from wardflow.sources.extract import read_table
from wardflow.sources.schemas import SCHEMAS
from wardflow.sources.scratch import materialize
from wardflow.sources.warehouse import Table, Warehouse

# Patterns the contact centre commonly searches for.
DEFAULT_PATTERNS = (
    "remarcar",
    "dia%jejum",
    "n_o vou",
    "55_09%CANCELAR",
    "8\\%horas",
    "👍",
)

# Log rows sorted by key and tagged with their ingestion batch ID, and the trigram index over them.
INDEXED_LOG = Table(
    "indexed_chat_log",
    f"{SCHEMAS['tbl_whatsapp_log']}, nr_lote int",
    key=("nr_sequencia",),
)
LOG_TRIGRAMS = Table("chat_log_trigrams", POSTING_SCHEMA)
SEARCH_RESULTS = Table(
    "search_results",
    f"ds_padrao string, {PHONE_HISTORY.schema}",
    key=("ds_padrao", "nr_sequencia"),
)


def update_index(warehouse: Warehouse, log: DataFrame) -> None:
    """Index new rows, even if their sequence numbers are out of order. Only keys are read for already indexed rows."""
    new_rows = log.filter("nr_sequencia is not null")
    if warehouse.exists(INDEXED_LOG):
        new_keys = materialize(
            warehouse.unseen(INDEXED_LOG, new_rows.select("nr_sequencia"))
        )
        new_rows = new_rows.filter(build_key_range_filter(new_keys, "nr_sequencia"))

    def build_next_batch() -> DataFrame:
        partitioned = warehouse.unseen(INDEXED_LOG, new_rows).repartitionByRange(
            "nr_sequencia"
        )
        return partitioned.sortWithinPartitions("nr_sequencia").withColumn(
            "nr_lote", lit(batch_id)
        )

    # If concurrent searches race for a batch ID, the losing writer retries any remaining rows with the next ID.
    while not warehouse.unseen(INDEXED_LOG, new_rows).isEmpty():
        batch_id = len(warehouse.labels(INDEXED_LOG)) + 1
        warehouse.extend(INDEXED_LOG, build_next_batch, label=str(batch_id))
    for label in set(warehouse.labels(INDEXED_LOG)) - set(
        warehouse.labels(LOG_TRIGRAMS)
    ):
        batch_rows = warehouse.read(INDEXED_LOG).filter(col("nr_lote") == int(label))
        warehouse.append(
            LOG_TRIGRAMS, build_postings(batch_rows, "nr_sequencia", "ds_json"), label
        )


def search_log(warehouse: Warehouse, patterns: Sequence[str]) -> DataFrame:
    """Return each indexed row once per distinct pattern its raw document matches, with the pattern in `ds_padrao`."""
    patterns = list(dict.fromkeys(patterns))
    log = warehouse.read(INDEXED_LOG).filter("ds_json != ''")
    candidate_keys = materialize(
        find_candidate_keys(warehouse.read(LOG_TRIGRAMS), patterns, "nr_sequencia")
    )
    candidates = log.filter(
        build_key_range_filter(candidate_keys, "nr_sequencia")
    ).join(candidate_keys, "nr_sequencia")
    if full_scan_pattern_ids := [
        pattern_id
        for pattern_id, pattern in enumerate(patterns)
        if not grams_of(pattern)
    ]:
        candidates = candidates.unionByName(
            log.withColumn("pattern", explode(lit(full_scan_pattern_ids)))
        )
    match_exprs = (
        when(
            (col("pattern") == pattern_id) & contains_pattern("ds_json", pattern),
            pattern,
        )
        for pattern_id, pattern in enumerate(patterns)
    )
    return candidates.withColumn("ds_padrao", coalesce(*match_exprs, lit(None))).filter(
        "ds_padrao is not null"
    )


def message_search_by_pattern(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    patterns: Sequence[str] = DEFAULT_PATTERNS,
    hospital_phone: str = HOSPITAL_PHONE,
) -> DataFrame:
    """Rebuild the results table from the documents matching each pattern and return it in log order per pattern.

    `%` matches any sequence of characters and `_` matches a single character. Matching is case- and accent-sensitive,
    and an empty pattern matches every document. The first search in a warehouse indexes the whole log, and later
    searches index only new rows.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    update_index(warehouse, read_table(spark, data_dir, "tbl_whatsapp_log"))
    warehouse.replace(
        SEARCH_RESULTS,
        extract_history_entries(
            search_log(warehouse, patterns), hospital_phone, ["ds_padrao"]
        ),
    )
    report = warehouse.read(SEARCH_RESULTS).orderBy(
        "ds_padrao", asc_nulls_last("dt_registro"), "nr_sequencia"
    )
    return report.drop("dt_registro")
