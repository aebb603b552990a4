"""Deduplication by key and skew-resistant lookup joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by, min_by, struct


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the last row per key according to `order_by`, plus any `aggregates` over all of the key's rows.

    Uses an aggregation instead of a window, so each task reduces a key to one row before the shuffle.
    """
    return _pick_row_per_key(max_by, df, keys, order_by, aggregates)


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the first row per key according to `order_by`; otherwise the same as `latest_per_key`."""
    return _pick_row_per_key(min_by, df, keys, order_by, aggregates)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table with one or a few rows per key.

    Spark broadcasts the lookup table if it is small enough, and otherwise splits hot keys across tasks. However, skew
    splitting applies only if the join has its own shuffles, and Spark shares them with an aggregation on the same key
    directly before or after the join. Also joining on the key's hash prevents that sharing without changing the result.

    Rows with a null key never match, so they need not share a partition. They are distributed by the hash of the first
    non-key integer or string column, which is usually the row ID.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if any(dict(df.dtypes)[key] != dict(lookup_df.dtypes)[key] for key in keys):
        raise TypeError(
            f"{keys} must have the same types on both sides, or equal keys would hash differently"
        )
    left_hash = key_hash = f"hash({', '.join(keys)})"
    salt_cols = [
        name
        for name, dtype in df.dtypes
        if name not in keys and dtype in ("bigint", "int", "string")
    ]
    if salt_cols and how in ("left", "left_anti"):
        left_hash = f"if({' or '.join(f'{key} is null' for key in keys)}, hash(`{salt_cols[0]}`), {key_hash})"
    hashed = df.selectExpr("*", f"{left_hash} as _key_hash")
    return hashed.join(
        lookup_df.selectExpr("*", f"{key_hash} as _key_hash"), [*keys, "_key_hash"], how
    ).drop("_key_hash")


def semi_join(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of `df` whose key exists in `other_df`. If `other_df` is small, `df` is not shuffled."""
    return lookup_join(df, other_df.select(*keys).distinct(), keys, "left_semi")


def _pick_row_per_key(agg_func, df, keys, order_by, aggregates) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    aggregated = df.groupBy(*keys).agg(
        agg_func(struct(*value_cols), struct(*order_by)).alias("_row"), *aggregates
    )
    return aggregated.selectExpr(
        *("_row.*" if name == "_row" else name for name in aggregated.columns)
    )
