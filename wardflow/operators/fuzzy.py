"""Fuzzy join on edit distance, using signature blocking to avoid comparing all pairs.

Each text is split into segments. An edit changes at most one segment, so a text within k edits contains all but k of
the segments unchanged, each shifted by at most k positions (Li, Deng, Wang and Feng, "Pass-Join", VLDB 2011). Two texts
form a candidate pair only if they share a hash of unchanged segments, and edit distance is computed only for candidates.

Many distinct texts can share a signature, such as placeholder names with a long common prefix. These fall back to a
costlier but more selective symmetric-delete rule: deleting at most k characters from each must make them equal.
"""

from collections.abc import Sequence
from itertools import combinations, product

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, levenshtein

from wardflow.operators.keyed import lookup_join
from wardflow.sources.scratch import materialize

# Maximum number of probes that can share a segment signature before falling back to deletion signatures.
PROBES_PER_SIGNATURE = 32


def fuzzy_join(
    probes: DataFrame, reference: DataFrame, keys: Sequence[str], max_distance: int
) -> DataFrame:
    """Return all (`probe`, `known`) text pairs with equal keys and a Levenshtein `distance` of at most `max_distance`.

    `probes` has the keys and `probe`; `reference` has the keys, `known` and any other columns, which are preserved. Both
    should be unique by keys and text. Texts are split so that at least two segments must match, which is far more
    selective than one when many names share a first name or a surname.
    """
    num_segments = max_distance + 2
    segment_pairs = list(combinations(range(num_segments), 2))
    reference_layouts = [(first, second, 0, 0, 0) for first, second in segment_pairs]
    probe_layouts = [
        (*pair, *shifts)
        for pair in segment_pairs
        for shifts in _enumerate_shifts(*pair, num_segments, max_distance)
    ]
    join_keys = [*keys, "_signature"]
    probe_signatures = materialize(
        _segment_signatures(probes, "probe", probe_layouts, num_segments)
    )
    reference_signatures = _segment_signatures(
        reference, "known", reference_layouts, num_segments
    )

    hot_keys = materialize(
        probe_signatures.groupBy(*join_keys)
        .count()
        .filter(col("count") > PROBES_PER_SIGNATURE)
    )
    if not hot_keys.isEmpty():

        def refine_hot_signatures(signatures: DataFrame, text: str) -> DataFrame:
            hot_rows = materialize(
                lookup_join(signatures, hot_keys, join_keys, "left_semi")
                .drop("_signature")
                .distinct()
            )
            return lookup_join(
                signatures, hot_keys, join_keys, "left_anti"
            ).unionByName(_deletion_signatures(hot_rows, text, max_distance))

        probe_signatures = refine_hot_signatures(probe_signatures, "probe")
        reference_signatures = refine_hot_signatures(reference_signatures, "known")

    # Force a sort-merge join: Spark's size estimate ignores the many signatures per text and could trigger a broadcast.
    candidates = reference_signatures.hint("merge").join(probe_signatures, join_keys)
    with_distance = candidates.withColumn(
        "distance", levenshtein("probe", "known", max_distance)
    )
    return with_distance.filter("distance >= 0").drop("_signature").distinct()


def _deletion_signatures(rows: DataFrame, text: str, max_deletions: int) -> DataFrame:
    """Return one row per way to delete up to `max_deletions` characters, with the hash of the resulting text."""
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    variants = rows.repartition(num_partitions, text).selectExpr(
        "*", f"{text} as _left", f"length({text}) as _place"
    )
    for _ in range(max_deletions):
        # Delete from right to left to generate each set of positions once; position 0 means no further deletions.
        variants = variants.withColumn(
            "_place", expr("explode(sequence(0, _place))")
        ).selectExpr(
            *rows.columns,
            "if(_place = 0, _left, overlay(_left placing '' from _place for 1)) as _left",
            "greatest(_place - 1, 0) as _place",
        )
    return variants.selectExpr(*rows.columns, "xxhash64(_left) as _signature")


def _enumerate_shifts(
    first: int, second: int, num_segments: int, max_distance: int
) -> list[tuple[int, int, int]]:
    """List the possible shifts of two unchanged segments and of the text's end, given edits to the other segments."""
    gap_sizes = (first, second - first - 1, num_segments - second - 1)
    length_deltas = [
        range(-max_distance, max_distance + 1) if gap_size else (0,)
        for gap_size in gap_sizes
    ]
    return [
        (before, before + between, before + between + after)
        for before, between, after in product(*length_deltas)
        if abs(before) + abs(between) + abs(after) <= max_distance
    ]


def _segment_signatures(
    rows: DataFrame, text: str, layouts: list[tuple[int, ...]], num_segments: int
) -> DataFrame:
    """Return one row per text and layout, with the hash of the two segments a matching reference text would have."""

    def segment_sql(index: str, shift: str) -> str:
        start, end = (
            f"int({boundary} * _length div {num_segments})"
            for boundary in (index, f"({index} + 1)")
        )
        return f"substring({text}, {start} + {shift} + 1, {end} - {start})"

    layouts_sql = f"inline(array({', '.join(f'struct{layout}' for layout in layouts)}))"
    with_layouts = rows.selectExpr(
        "*", f"{layouts_sql} as (_first, _second, _first_move, _second_move, _growth)"
    )
    segment_pair_sql = f"{segment_sql('_first', '_first_move')}, {segment_sql('_second', '_second_move')}"
    return with_layouts.withColumn(
        "_length", expr(f"length({text}) - _growth")
    ).selectExpr(
        *rows.columns,
        f"xxhash64(_length, _first, _second, {segment_pair_sql}) as _signature",
    )
