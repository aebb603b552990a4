"""A hash-partitioned table that replaces groups of rows by rewriting only the affected partitions."""

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from wardflow.operators.keyed import lookup_join
from wardflow.sources.bucketed import get_or_init_partition_count
from wardflow.sources.scratch import materialize
from wardflow.sources.warehouse import Table, Warehouse

MIN_PARTITIONS = 16


@dataclass(frozen=True)
class PartitionedTable:
    """A table hash-partitioned on its first key column, which identifies a row's group.

    A refresh is a dynamic partition overwrite: it rewrites only partitions that have new rows. Unlike Spark's overwrite
    mode, which deletes a partition before moving the new files in, it writes them alongside the old ones and then swaps
    a small manifest. Refreshes are therefore atomic for readers, and concurrent refreshes cannot cause lost updates.
    """

    warehouse: Warehouse
    table: Table

    def read(self, groups: DataFrame | None = None) -> DataFrame:
        """Read the current rows. If `groups` is given, scan only the partitions containing those groups."""
        folders = dict(self.warehouse.read(self._directory).collect())
        if groups is not None and folders:
            partition_ids = {
                partition_id
                for (partition_id,) in groups.select(self._partition)
                .distinct()
                .collect()
            }
            folders = {
                partition_id: folder
                for partition_id, folder in folders.items()
                if partition_id in partition_ids
            }
        if not folders:
            return self.table.conform(self.warehouse.spark.range(1).limit(0))
        paths = (
            f"{self._path}/{folder}/nr_particao={partition_id}"
            for partition_id, folder in folders.items()
        )
        return self.warehouse.spark.read.schema(self.table.schema).parquet(*paths)

    def refresh(self, compute_updates: Callable[[], DataFrame]) -> None:
        """Replace all rows of the groups returned by `compute_updates`, recomputing if another refresh commits first."""

        def write_partitions_and_build_manifest() -> DataFrame:
            updates = materialize(self.table.conform(compute_updates()))
            folder = uuid.uuid4().hex
            group_key = self.table.key[0]
            unchanged = lookup_join(
                self.read(updates),
                updates.select(group_key).distinct(),
                group_key,
                "left_anti",
            )
            merged = updates.unionByName(unchanged).withColumn(
                "nr_particao", self._partition
            )
            merged.hint("rebalance", "nr_particao").write.partitionBy(
                "nr_particao"
            ).parquet(f"{self._path}/{folder}")
            new_entries = updates.select(
                self._partition.alias("nr_particao"), lit(folder).alias("ds_pasta")
            ).distinct()
            return (
                self.warehouse.read(self._directory)
                .join(new_entries, "nr_particao", "left_anti")
                .union(new_entries)
            )

        self.warehouse.rebuild(self._directory, write_partitions_and_build_manifest)

    @property
    def _path(self) -> str:
        return f"{self.warehouse.path}/{self.table.name}"

    @property
    def _directory(self) -> Table:
        return Table(
            f"{self.table.name}_partitions",
            "nr_particao int, ds_pasta string",
            key=("nr_particao",),
        )

    @property
    def _partition(self) -> Column:
        return pmod(
            F.hash(self.table.key[0]),
            get_or_init_partition_count(
                self.warehouse.spark, self._path, MIN_PARTITIONS
            ),
        )
