"""Cached lookup tables for streaming jobs, refreshed when the source table changes."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from wardflow.sources.extract import read_table, get_table_version
from wardflow.sources.files import TemporaryFolder
from wardflow.sources.scratch import materialize, get_shared_folder


@contextmanager
def current_lookup(
    spark: SparkSession,
    data_dir: str,
    name: str,
    derive: Callable[[DataFrame], DataFrame],
) -> Iterator[Callable[[], DataFrame]]:
    """Yield a function that returns `derive` applied to the current snapshot of a source table.

    While the table's files are unchanged, a call costs only a file listing. When they change, the old copy is deleted
    and a new one materialized, so a result is valid only until the next call and a long-running stream keeps one copy.
    """
    cached_version, cache_dir, cached_df = None, None, None

    def get_lookup() -> DataFrame:
        nonlocal cached_version, cache_dir, cached_df
        # Get the version before reading, so that a file arriving in between triggers a refresh on the next call.
        source_version = get_table_version(spark, data_dir, name)
        if source_version != cached_version:
            if cache_dir:
                cache_dir.remove()
            cached_version, cache_dir = None, TemporaryFolder(
                spark, get_shared_folder(spark)
            )
            cached_version, cached_df = source_version, materialize(
                derive(read_table(spark, data_dir, name)), f"{cache_dir.path}/{name}"
            )
        return cached_df

    try:
        yield get_lookup
    finally:
        if cache_dir:
            cache_dir.remove()
