"""Parquet output tables with atomic commits, so that jobs are safe to interrupt and retry.

Each write goes to a new folder under its table and is committed only when it claims the table's next version number
in `_commits`, using a marker that names the folder. Readers therefore never see a partial write, a job can rebuild a
table from its own rows, and no data is ever overwritten or deleted. Concurrency is optimistic: only one writer can
claim a version, and a conflicting append retries with the next one.
"""

import re
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from wardflow.sources.bucketed import read_bucketed, write_bucketed
from wardflow.sources.files import claim, list_names, list_nested_names
from wardflow.sources.scratch import new_scratch_path

# Every 16th write compacts the previous 15, every 256th the previous 255, and so on. This keeps a streaming table
# at a few dozen folders while rewriting each row only a few times.
COMPACTION_FACTOR = 16

# Matches `<version>/<marker>` under `_commits`. Conflicting or interrupted commit attempts do not match.
_COMMIT_MARKER_PATTERN = re.compile(r"\d+/(\d+\.\d+\..+)")


@dataclass(frozen=True)
class Table:
    """A warehouse table definition.

    `key` lists the primary key columns. `merge` enables upserts: it reduces any mix of existing and new rows to one
    row per key, and its result must not depend on how the rows are batched or ordered.
    A `bucketed` table is hash-bucketed by its key, so merges and joins on that key avoid a shuffle.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    merge: Callable[[DataFrame], DataFrame] | None = None
    bucketed: bool = False

    def conform(self, rows: DataFrame) -> DataFrame:
        """Select and cast columns to match the table schema, filling missing columns with null."""
        input_columns = set(rows.columns)
        return rows.selectExpr(
            *(
                f"cast({field.name if field.name in input_columns else 'null'} as {field.dataType.simpleString()}) {field.name}"
                for field in StructType.fromDDL(self.schema)
            )
        )


@dataclass(frozen=True)
class _Commit:
    """A committed data folder covering table versions `first` through `last`."""

    folder: str
    first: int
    last: int
    label: str

    @classmethod
    def named(cls, folder: str) -> "_Commit":
        first_version, last_version, _attempt_id, *label = folder.split(".", 3)
        return cls(folder, int(first_version), int(last_version), "".join(label))


class Warehouse:
    """A directory of tables. Defaults to a new scratch directory that lasts for the lifetime of the application.

    A write may carry a `label`, such as a micro-batch ID, as an idempotency key. Each label is committed at most once
    per table, so a replayed step skips the writes it has already completed.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = path or new_scratch_path(spark)
        self._known_commits: dict[str, list[_Commit]] = {}

    def exists(self, table: Table) -> bool:
        """Return whether the table has any commit, even an empty one."""
        return bool(self._commits(table))

    def labels(self, table: Table) -> list[str]:
        """Return the table's commit labels, oldest first."""
        return [commit.label for commit in self._commits(table) if commit.label]

    def read(self, table: Table) -> DataFrame:
        """Return the table's current snapshot, or an empty DataFrame if it has never been written."""
        active_commits = _filter_active_commits(self._commits(table))
        rows = self._scan(table, active_commits)
        return table.merge(rows) if table.merge and len(active_commits) > 1 else rows

    def unseen(self, table: Table, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is not yet in the table.

        The scan is limited to the input's min/max range on the first key column. If that column increases over time,
        Parquet statistics let a small batch skip nearly all of a large table.
        """
        if not self.exists(table):
            return rows
        in_range = col(table.key[0]).between(*get_min_max_literals(rows, table.key[0]))
        return rows.join(
            self.read(table).filter(in_range), list(table.key), "left_anti"
        )

    def append(self, table: Table, rows: DataFrame, label: str = "") -> None:
        """Append the rows to the table."""
        self.extend(table, lambda: rows, label)

    def extend(
        self, table: Table, build_rows: Callable[[], DataFrame], label: str = ""
    ) -> None:
        """Append rows that depend on the table's contents, recomputing them and retrying on a write conflict."""
        while not self._write(table, build_rows, label, replace=False):
            pass

    def append_new(self, table: Table, rows: DataFrame) -> None:
        """Append the rows whose key is not yet in the table. The input must already be deduplicated by key."""
        self.extend(table, lambda: self.unseen(table, rows))

    def upsert(self, table: Table, rows: DataFrame, label: str = "") -> None:
        """Upsert by key using merge-on-read: write only the incoming rows, to be merged with existing ones on read."""
        self.append(table, table.merge(table.conform(rows)), label)

    def replace(self, table: Table, rows: DataFrame, label: str = "") -> None:
        """Replace the table's contents. Raises on a write conflict rather than discarding the concurrent write."""
        if not self._write(table, lambda: rows, label, replace=True):
            raise RuntimeError(
                f"Another job wrote to {table.name} meanwhile. Nothing was changed; run this one again."
            )

    def rebuild(
        self, table: Table, build_rows: Callable[[], DataFrame], label: str = ""
    ) -> None:
        """Replace the table with rows derived from it, recomputing them and retrying on a write conflict."""
        while not self._write(table, build_rows, label, replace=True):
            pass

    def together(self, *writes: Callable[[], None]) -> None:
        """Run writes to different tables as concurrent Spark jobs, and wait for all of them."""
        with ThreadPoolExecutor(len(writes)) as pool:
            for future in [
                pool.submit(inheritable_thread_target(self.spark)(write))
                for write in writes
            ]:
                future.result()

    def _write(
        self,
        table: Table,
        build_rows: Callable[[], DataFrame],
        label: str,
        replace: bool,
    ) -> bool:
        commits = self._commits(table)
        if label and any(commit.label == label for commit in commits):
            return True
        version = commits[-1].last + 1 if commits else 1
        first_version = 1 if replace else version
        rows = table.conform(build_rows())
        commits_to_compact = [
            commit
            for commit in _filter_active_commits(commits)
            if commit.first > version - _compaction_span(version)
        ]
        if commits_to_compact and not replace:
            first_version = min(commit.first for commit in commits_to_compact)
            rows = rows.unionByName(self._scan(table, commits_to_compact))
            rows = table.merge(rows) if table.merge else rows
        folder = f"{first_version:010d}.{version:010d}.{uuid.uuid4().hex[:8]}.{label}".rstrip(
            "."
        )
        if table.bucketed:
            write_bucketed(rows, table.key, f"{self.path}/{table.name}", folder)
        else:
            rows.write.parquet(f"{self.path}/{table.name}/{folder}")
        return claim(
            self.spark, f"{self.path}/{table.name}/_commits/{version:010d}", folder
        )

    def _commits(self, table: Table) -> list[_Commit]:
        """Return the table's commits in order. They are immutable and cached, so later calls list only new versions."""
        commits_dir = f"{self.path}/{table.name}/_commits"
        commits = self._known_commits.get(table.name) or _parse_commit_markers(
            list_nested_names(self.spark, commits_dir)
        )
        while commits:
            version = f"{commits[-1].last + 1:010d}"
            if not (
                new_commits := _parse_commit_markers(
                    f"{version}/{name}"
                    for name in list_names(self.spark, f"{commits_dir}/{version}")
                )
            ):
                break
            commits = commits + new_commits
        self._known_commits[table.name] = commits
        return commits

    def _scan(self, table: Table, commits: list[_Commit]) -> DataFrame:
        table_dir = f"{self.path}/{table.name}"
        folders = [commit.folder for commit in commits]
        if not folders:
            return table.conform(self.spark.range(1).limit(0))
        if table.bucketed:
            return read_bucketed(
                self.spark, table.schema, table.key, table_dir, folders
            )
        return self.spark.read.schema(table.schema).parquet(
            *(f"{table_dir}/{folder}" for folder in folders)
        )


def get_min_max_literals(rows: DataFrame, column: str) -> tuple[Column, Column]:
    """Return a column's min and max as literals suitable for predicate pushdown."""
    bounds = rows.agg(
        F.min(column).cast("string"), F.max(column).cast("string")
    ).first()
    min_value, max_value = (
        lit(bound).cast(rows.schema[column].dataType) for bound in bounds
    )
    return min_value, max_value


def _parse_commit_markers(paths: Iterable[str]) -> list[_Commit]:
    return [
        _Commit.named(match[1])
        for path in paths
        if (match := _COMMIT_MARKER_PATTERN.fullmatch(path))
    ]


def _filter_active_commits(commits: list[_Commit]) -> list[_Commit]:
    """Return the commits that have not been compacted or replaced by a later commit."""
    active_commits = []
    for commit in reversed(commits):
        if not active_commits or commit.last < active_commits[-1].first:
            active_commits.append(commit)
    return active_commits


def _compaction_span(number: int) -> int:
    span = 1
    while number % (span * COMPACTION_FACTOR) == 0:
        span *= COMPACTION_FACTOR
    return span
