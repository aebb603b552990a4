"""Skew-resistant running aggregates and ordered string concatenation.

A window or `collect_list` processes each group in a single task, which fails on heavily skewed keys. This module uses
a fixed-size sample to detect oversized groups and choose split points that divide each into blocks of roughly equal
size. Blocks are processed in parallel and merged using one summary row per block. If no group needs splitting, a
plain window or aggregate is used.

Split points are materialized before use, so a retried task assigns its rows to the same blocks.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    expr,
    greatest,
    last,
    lit,
    max_by,
    min_by,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from wardflow.functions import ColumnOrName, as_column
from wardflow.sources.scratch import materialize

# About one in this many rows is a candidate for the sample.
SAMPLING_INTERVAL = 1024
# Number of a group's sampled rows per split point.
SAMPLES_PER_BLOCK = 16
# The sample is capped to yield at most this many split points per shuffle partition, regardless of input size.
BLOCKS_PER_PARTITION = 8


@dataclass(frozen=True)
class RunningMeasure:
    """An aggregate over the rows preceding or following the current row."""

    value: Column
    fold: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    depends_on_order: bool = False


def total(value: ColumnOrName) -> RunningMeasure:
    """Return a running sum measure that defaults to 0 when there are no values."""
    return RunningMeasure(
        as_column(value),
        F.sum,
        lambda local, carry: zeroifnull(local) + zeroifnull(carry),
    )


def highest(value: ColumnOrName) -> RunningMeasure:
    """Return a running maximum measure."""
    return RunningMeasure(as_column(value), F.max, greatest)


def nearest(value: ColumnOrName) -> RunningMeasure:
    """Return a measure that takes the nearest non-null value."""
    return RunningMeasure(
        as_column(value), lambda column: last(column, ignorenulls=True), coalesce, True
    )


def add_running_measures(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    before: Mapping[str, RunningMeasure] | None = None,
    after: Mapping[str, RunningMeasure] | None = None,
) -> DataFrame:
    """Add measures computed over the rows strictly before, or strictly after, each row in its group.

    Null keys are grouped like any other value. `order_by` sorts ascending with nulls first and should be unique
    within a group, because tied rows cannot be split across blocks. The input is read more than once, so materialize
    it first if it is expensive to compute.
    """
    measures = [(name, measure, False) for name, measure in (before or {}).items()]
    measures += [(name, measure, True) for name, measure in (after or {}).items()]

    def apply_windows(
        rows: DataFrame, partition_by: Sequence[ColumnOrName]
    ) -> DataFrame:
        windows = {
            desc: _preceding_window(partition_by, order_by, desc)
            for desc in {desc for _, _, desc in measures}
        }
        return rows.withColumns(
            {name: m.fold(m.value).over(windows[desc]) for name, m, desc in measures}
        )

    split_points = _compute_split_points(rows, keys, order_by)
    if keys and split_points.isEmpty():
        null = lit(None)
        return apply_windows(rows, keys).withColumns(
            {name: m.combine(col(name), null) for name, m, _ in measures}
        )

    block_keys = [*keys, "_block"]
    # Lead with a hash: Spark sorts fastest when the first sort column is a well-distributed number.
    partials = apply_windows(
        _assign_blocks(rows, keys, order_by, split_points, "left"),
        [xxhash64(*block_keys), *block_keys],
    )
    block_summaries = (
        _assign_blocks(rows, keys, order_by, split_points, "inner")
        .groupBy("_group", *block_keys)
        .agg(
            *(
                _aggregate_measure(measure, order_by, desc).alias(name)
                for name, measure, desc in measures
            )
        )
    )
    carry_over = block_summaries.select(
        struct(*block_keys).alias("_carried_to"),
        *(
            measure.fold(col(name))
            .over(_preceding_window(["_group", *keys], ["_block"], desc))
            .alias(f"_carried_{name}")
            for name, measure, desc in measures
        ),
    )
    # Safe to broadcast: one row per block of a split group, so at most twice the number of split points.
    joined = partials.join(
        broadcast(carry_over), struct(*block_keys) == col("_carried_to"), "left"
    )
    return joined.select(
        *rows.columns,
        *(
            measure.combine(col(name), col(f"_carried_{name}")).alias(name)
            for name, measure, _ in measures
        ),
    )


def add_row_number(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    name: str,
    descending: bool = False,
) -> DataFrame:
    """Add a 1-based row number within each group, or across all rows if `keys` is empty."""
    row_count = {name: total(lit(1))}
    counted = (
        add_running_measures(rows, keys, order_by, after=row_count)
        if descending
        else add_running_measures(rows, keys, order_by, before=row_count)
    )
    return counted.withColumn(name, col(name) + 1)


def concat_in_order(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    text_cols: Mapping[str, Column],
    separator: str = "",
    descending: bool = False,
    aggregates: (
        Mapping[str, tuple[Callable[[ColumnOrName], Column], ColumnOrName]] | None
    ) = None,
    part: str | None = None,
) -> DataFrame:
    """Return one row per group, with each of `text_cols` concatenated in order.

    Nulls are skipped, and a group with only nulls yields null. Blocks are sorted and concatenated in parallel, so
    the final task for a large group only merges partial results. `aggregates` are computed in the same pass; each
    pairs a function that can be reapplied to its partial results (sum, min, max) with its argument.

    If `part` is set, the partial results are returned unmerged, with their sort position in that column. Merge them
    with `ordered_string_agg` when the full text is needed.
    """
    aggregates = aggregates or {}
    split_points = _compute_split_points(rows, keys, order_by)
    agg_exprs = [
        *(
            ordered_string_agg(text, order_by, separator, descending).alias(name)
            for name, text in text_cols.items()
        ),
        *(
            agg_func(column).alias(name)
            for name, (agg_func, column) in aggregates.items()
        ),
    ]
    if split_points.isEmpty():
        result = rows.groupBy(*keys).agg(*agg_exprs)
        return result.withColumn(part, lit(0)) if part else result
    partials = (
        _assign_blocks(rows, keys, order_by, split_points, "left")
        .groupBy(*keys, "_block")
        .agg(*agg_exprs)
    )
    if part:
        return partials.withColumn(
            part, col("_block") * (-1 if descending else 1)
        ).drop("_block")
    return partials.groupBy(*keys).agg(
        *(
            ordered_string_agg(name, ["_block"], separator, descending).alias(name)
            for name in text_cols
        ),
        *(agg_func(name).alias(name) for name, (agg_func, _) in aggregates.items()),
    )


def ordered_string_agg(
    text: ColumnOrName,
    order_by: Sequence[str],
    separator: str,
    descending: bool = False,
) -> Column:
    """Return an aggregate expression that concatenates a group's strings in order, in a single task."""
    text = as_column(text)
    entries = collect_list(
        when(text.isNotNull(), struct(*order_by, text.alias("_text")))
    )
    return when(
        size(entries) > 0,
        array_join(sort_array(entries, not descending)["_text"], separator),
    )


def _max_split_points(rows: DataFrame) -> int:
    return BLOCKS_PER_PARTITION * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )


def _group_hash(keys: Sequence[str], order_by: Sequence[str]) -> str:
    # Without keys, every row is in group 0. A literal 0 would turn the hash join into a nested loop join.
    return f"xxhash64({', '.join(keys)})" if keys else f"xxhash64({order_by[0]}) % 1"


def _position(order_by: Sequence[str]) -> str:
    return f"struct({', '.join(order_by)})"


def _compute_split_points(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return one row per oversized group with its sorted split points, at most `_max_split_points` in total."""
    candidates = rows.selectExpr(
        f"{_group_hash(keys, order_by)} as _group",
        f"{_position(order_by)} as _position",
        "xxhash64(_group, _position) as _draw",
    ).filter(f"_draw % {SAMPLING_INTERVAL} = 0")
    # Keep one candidate per hash bucket. The fixed bucket count bounds the sample without counting the rows first.
    bucket = expr(
        f"pmod(xxhash64(_draw), {SAMPLES_PER_BLOCK * _max_split_points(rows)})"
    )
    sample = candidates.groupBy(bucket).agg(
        expr("min(struct(_draw, _group, _position)) as winner")
    )
    every_nth = f"filter(sort_array(collect_list(winner._position)), (p, i) -> (i + 1) % {SAMPLES_PER_BLOCK} = 0)"
    return materialize(
        sample.groupBy("winner._group")
        .agg(expr(f"{every_nth} as _cuts"))
        .filter("size(_cuts) > 0")
    )


def _assign_blocks(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    split_points: DataFrame,
    how: str,
) -> DataFrame:
    """Add `_block`, the number of the group's split points at or before the row.

    An inner join keeps only the groups that were split.
    """
    assigned = rows.join(
        broadcast(split_points), expr(f"{_group_hash(keys, order_by)} = _group"), how
    )
    assigned = assigned.selectExpr(
        "*",
        f"if(_cuts is null, null, {_position(order_by)}) as _position",
        "0 as _block",
    )
    # Binary search unrolled into one projection per step; a higher-order function would disable whole-stage codegen.
    for power in reversed(range(_max_split_points(rows).bit_length())):
        step = 1 << power
        should_advance = f"get(_cuts, _block + {step - 1}) <= _position"
        assigned = assigned.withColumn(
            "_block", expr(f"_block + if({should_advance}, {step}, 0)")
        )
    return assigned.drop("_cuts", "_position")


def _preceding_window(
    partition_by: Sequence[ColumnOrName], order_by: Sequence[str], descending: bool
) -> WindowSpec:
    # Reverse the sort to look ahead, because Spark rescans an UNBOUNDED FOLLOWING frame for every row.
    sort_cols = [F.desc(name) for name in order_by] if descending else order_by
    return (
        Window.partitionBy(*partition_by)
        .orderBy(*sort_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _aggregate_measure(
    measure: RunningMeasure, order_by: Sequence[str], descending: bool
) -> Column:
    if not measure.depends_on_order:
        return measure.fold(measure.value)
    agg_func = min_by if descending else max_by
    return agg_func(measure.value, when(measure.value.isNotNull(), struct(*order_by)))
