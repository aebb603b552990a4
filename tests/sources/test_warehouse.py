import threading
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.support import get_final_plan, make_df, collect_sorted_rows
from wardflow.sources import warehouse as warehouse_module
from wardflow.sources.warehouse import Table, Warehouse

SCHEMA = "id int, amount bigint"
LOG_TABLE = Table("log", SCHEMA, key=("id",))
TOTALS_TABLE = Table(
    "totals",
    SCHEMA,
    ("id",),
    lambda df: df.groupBy("id").agg(F.sum("amount").alias("amount")),
)


def test_missing_table_reads_as_empty(warehouse):
    assert not warehouse.exists(LOG_TABLE)
    assert warehouse.read(LOG_TABLE).dtypes == [("id", "int"), ("amount", "bigint")]
    assert warehouse.read(LOG_TABLE).collect() == []


def test_append_conforms_rows_to_table_schema(spark, warehouse):
    warehouse.append(LOG_TABLE, make_df(spark, "extra string, id bigint", [("x", 1)]))
    assert collect_sorted_rows(warehouse.read(LOG_TABLE)) == [(1, None)]


def test_append_is_idempotent_per_label(spark, warehouse):
    for label, amount in [("run.1", 1), ("run.1", 2), ("run.2", 3)]:
        warehouse.append(LOG_TABLE, make_df(spark, SCHEMA, [(1, amount)]), label)
    assert collect_sorted_rows(warehouse.read(LOG_TABLE)) == [(1, 1), (1, 3)]
    assert warehouse.labels(LOG_TABLE) == ["run.1", "run.2"]


def test_append_new_skips_existing_keys_and_pushes_down_key_range(spark, warehouse):
    warehouse.append_new(LOG_TABLE, make_df(spark, SCHEMA, [(1, 1), (5, 1)]))
    incoming_df = make_df(spark, SCHEMA, [(5, 2), (7, 2)])
    assert "GreaterThanOrEqual(id,5), LessThanOrEqual(id,7)" in get_final_plan(
        warehouse.unseen(LOG_TABLE, incoming_df)
    )
    warehouse.append_new(LOG_TABLE, incoming_df)
    assert collect_sorted_rows(warehouse.read(LOG_TABLE)) == [(1, 1), (5, 1), (7, 2)]


def test_replace_from_same_table_preserves_reader_snapshot(spark, warehouse):
    warehouse.append(LOG_TABLE, make_df(spark, SCHEMA, [(1, 1)]))
    snapshot_df = warehouse.read(LOG_TABLE)
    warehouse.replace(LOG_TABLE, snapshot_df.selectExpr("id", "amount + 1 as amount"))
    assert (
        collect_sorted_rows(snapshot_df),
        collect_sorted_rows(warehouse.read(LOG_TABLE)),
    ) == ([(1, 1)], [(1, 2)])


def test_failure_before_commit_leaves_table_unchanged(
    spark, warehouse, stop_before_commit
):
    warehouse.append(LOG_TABLE, make_df(spark, SCHEMA, [(1, 1)]))
    stop_before_commit(LOG_TABLE)
    with pytest.raises(RuntimeError):
        warehouse.replace(LOG_TABLE, make_df(spark, SCHEMA, [(2, 2)]), "again")
    assert collect_sorted_rows(warehouse.read(LOG_TABLE)) == [(1, 1)]
    warehouse.replace(LOG_TABLE, make_df(spark, SCHEMA, [(2, 2)]), "again")
    assert collect_sorted_rows(warehouse.read(LOG_TABLE)) == [(2, 2)]


def test_replace_fails_on_conflict_and_preserves_concurrent_write(
    spark, warehouse, monkeypatch
):
    original_write = DataFrameWriter.parquet

    def write_with_conflict(writer, path: str) -> None:
        monkeypatch.undo()
        warehouse.append(LOG_TABLE, make_df(spark, SCHEMA, [(2, 2)]))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_with_conflict)
    with pytest.raises(RuntimeError, match="Another job"):
        warehouse.replace(LOG_TABLE, make_df(spark, SCHEMA, [(1, 1)]))
    assert collect_sorted_rows(warehouse.read(LOG_TABLE)) == [(2, 2)]


def test_rebuild_retries_from_latest_snapshot_on_conflict(spark, warehouse):
    def double_amounts_with_conflict():
        doubled_df = warehouse.read(LOG_TABLE).selectExpr("id", "2 * amount as amount")
        Warehouse(spark, warehouse.path).append(
            LOG_TABLE, make_df(spark, SCHEMA, [(2, 2)]), "rival"
        )
        return doubled_df

    warehouse.append(LOG_TABLE, make_df(spark, SCHEMA, [(1, 1)]))
    warehouse.rebuild(LOG_TABLE, double_amounts_with_conflict)
    assert collect_sorted_rows(warehouse.read(LOG_TABLE)) == [(1, 2), (2, 4)]


@pytest.mark.parametrize(
    ("method", "ids"),
    [(Warehouse.append, [0, 0, 1, 2]), (Warehouse.append_new, [0, 1, 2])],
)
def test_concurrent_appends_both_commit(spark, warehouse, monkeypatch, method, ids):
    original_claim = warehouse_module.claim
    barrier = threading.Barrier(2, timeout=60)

    def claim_after_barrier(spark, version_path: str, marker: str) -> bool:
        if version_path.endswith("01"):
            barrier.wait()
        return original_claim(spark, version_path, marker)

    def make_writer(writer_id: int):
        return lambda: method(
            Warehouse(spark, warehouse.path),
            LOG_TABLE,
            make_df(spark, SCHEMA, [(0, 0), (writer_id, 0)]),
        )

    monkeypatch.setattr(warehouse_module, "claim", claim_after_barrier)
    warehouse.together(make_writer(1), make_writer(2))
    assert collect_sorted_rows(warehouse.read(LOG_TABLE), "id") == [
        (row_id,) for row_id in ids
    ]


def test_compaction_preserves_rows(spark, warehouse, monkeypatch):
    monkeypatch.setattr(warehouse_module, "COMPACTION_FACTOR", 2)
    for i in range(1, 7):
        df = make_df(spark, SCHEMA, [(i % 2, i)])
        warehouse.append(LOG_TABLE, df, str(i))
        warehouse.upsert(TOTALS_TABLE, df, str(i))
    warehouse.upsert(TOTALS_TABLE, make_df(spark, SCHEMA, [(1, 3)]), "3")
    assert collect_sorted_rows(warehouse.read(LOG_TABLE), "amount") == [
        (i,) for i in range(1, 7)
    ]
    assert collect_sorted_rows(warehouse.read(TOTALS_TABLE)) == [(0, 12), (1, 9)]
    assert (
        len({Path(file).parent for file in warehouse.read(LOG_TABLE).inputFiles()}) == 2
    )


def test_concurrent_write_failure_is_raised_after_other_writes_finish(
    spark, warehouse, stop_before_commit
):
    df = make_df(spark, SCHEMA, [(1, 1)])
    stop_before_commit(LOG_TABLE)
    with pytest.raises(RuntimeError):
        warehouse.together(
            lambda: warehouse.append(LOG_TABLE, df),
            lambda: warehouse.upsert(TOTALS_TABLE, df),
        )
    assert (warehouse.exists(LOG_TABLE), warehouse.exists(TOTALS_TABLE)) == (
        False,
        True,
    )


def test_warehouse_accepts_uri_with_spaces_and_commas(spark, tmp_path):
    warehouse = Warehouse(spark, f"file://{tmp_path}/a b,ç/")
    warehouse.append(LOG_TABLE, make_df(spark, SCHEMA, [(1, 1)]))
    assert collect_sorted_rows(warehouse.read(LOG_TABLE)) == [(1, 1)]
