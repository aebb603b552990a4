"""Deduplicate passages using a sparse suffix array.

Only suffixes that start at an anchor are indexed, about one in eighteen. Sorting them and comparing neighbours gives
the longest common prefix (LCP) of any two. Doing the same on the preceding words extends each match to the left.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, pmod

from wardflow.llm.batches import map_groups
from wardflow.llm.frames import NULL_ID_SENTINEL, broadcast_if_small
from wardflow.llm.passages import MIN_WORDS, WindowShape, remove_duplicate_passages
from wardflow.llm.words import TokenizedTexts, sort_with_lcp
from wardflow.sources.scratch import materialize

SUFFIXES_PER_BLOCK = 10_000


def dedup_by_suffix_array(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Remove passages of at least `min_words` words that also occur in a document with a smaller id.

    Replaces `text` and adds `n_words`, `n_removed` and `removed`. See `remove_duplicate_passages` for details.
    """
    return remove_duplicate_passages(docs, min_words, _find_repeats)


def _find_repeats(segments: DataFrame, shape: WindowShape) -> DataFrame:
    """Find duplicate windows by sorting the suffix array in blocks, co-locating suffixes that can match.

    Suffixes are partitioned by `core`: the words common to every window that starts between `low` and `high` words
    before the anchor. Initially this is the anchor itself. Skewed cores are split by halving the range, which extends
    the core to the right for one half and to the left for the other.
    """
    initial_columns = {
        "core": col("anchor"),
        "low": lit(0),
        "high": lit(shape.anchor_places - 1),
    }
    suffixes = materialize(segments.withColumns(initial_columns).drop("anchor"))
    unskewed_dfs, duplicate_dfs = [], []
    while not (skewed_cores := _find_skewed_cores(suffixes)).isEmpty():
        unskewed_dfs.append(suffixes.join(skewed_cores, "core", "left_anti"))
        skewed_suffixes = suffixes.join(skewed_cores, "core")
        # Once a core spans a full window, all of its suffixes match, so no sort is needed.
        duplicate_dfs.append(
            skewed_suffixes.filter("low = high and first > earliest").selectExpr(
                "segment", "lead - low as offset"
            )
        )
        suffixes = materialize(
            _explode_range_halves(skewed_suffixes.filter("low < high"), shape)
        )
    suffixes = reduce(DataFrame.unionByName, unskewed_dfs, suffixes)
    partitioned = suffixes.withColumn(
        "block", pmod("core", lit(suffixes.count() // SUFFIXES_PER_BLOCK + 1))
    )
    matches = map_groups(
        partitioned,
        ["block"],
        lambda block: _extend_matches(block, shape),
        "segment long, offset int",
    )
    return reduce(DataFrame.union, duplicate_dfs, matches)


def _find_skewed_cores(suffixes: DataFrame) -> DataFrame:
    core_stats = suffixes.groupBy("core").agg(
        count("*").alias("count"), F.min("first").alias("earliest")
    )
    return broadcast_if_small(
        materialize(core_stats.filter(f"count > {SUFFIXES_PER_BLOCK}"))
    )


def _explode_range_halves(suffixes: DataFrame, shape: WindowShape) -> DataFrame:
    """Split each suffix's range in two and emit a row, with a recomputed core, for each half that contains a window."""
    midpoint_sql = "int((low + high) div 2)"
    halves_sql = (
        f"stack(2, low, {midpoint_sql}, {midpoint_sql} + 1, high) as (low, high)"
    )
    core_sql = f"xxhash64(low, high, slice(split(text, ' '), lead - low + 1, {shape.words} - high + low))"
    exploded = suffixes.selectExpr(
        "segment", "first", "lead", "windows", "text", halves_sql
    )
    return exploded.filter("low <= lead and lead - high < windows").withColumn(
        "core", expr(core_sql)
    )


def _extend_matches(block: pa.Table, shape: WindowShape) -> list[np.ndarray]:
    """For each window alignment around the anchor, find the windows that also occur in an earlier document."""
    words = TokenizedTexts.of(block["text"].combine_chunks())
    segment, first, lead, windows = (
        block[name].to_numpy() for name in ("segment", "first", "lead", "windows")
    )
    low = np.maximum(block["low"].to_numpy(), lead - windows + 1)
    high = np.minimum(block["high"].to_numpy(), lead)
    forward_index = _SortedSegments(words, lead, np.arange(shape.words))
    backward_index = _SortedSegments(words, lead, -np.arange(shape.anchor_places))
    segments, offsets = [], []
    for anchor_offset in range(shape.anchor_places):
        rows = np.flatnonzero((low <= anchor_offset) & (anchor_offset <= high))
        right_ids = forward_index.matching(shape.words - anchor_offset)[rows]
        left_ids = backward_index.matching(anchor_offset + 1)[rows]
        _, group_ids = np.unique(right_ids * len(block) + left_ids, return_inverse=True)
        min_doc_ids = np.full(len(rows), NULL_ID_SENTINEL)
        np.minimum.at(min_doc_ids, group_ids, first[rows])
        duplicate_rows = rows[first[rows] > min_doc_ids[group_ids]]
        segments.append(segment[duplicate_rows])
        offsets.append(lead[duplicate_rows] - anchor_offset)
    return [np.concatenate(segments), np.concatenate(offsets)]


class _SortedSegments:
    """Segments sorted by the words at the given offsets from the anchor, with the corresponding LCP array."""

    def __init__(
        self, words: TokenizedTexts, anchor_positions: np.ndarray, offsets: np.ndarray
    ):
        positions = anchor_positions[:, None] + offsets
        in_bounds = (positions >= 0) & (positions < words.lengths[:, None])
        symbols = np.where(
            in_bounds,
            words.codes.take(words.bounds[:-1, None] + positions, mode="clip"),
            -1,
        )
        order, self._common = sort_with_lcp(symbols)
        self._ranks = np.argsort(order)

    def matching(self, length: int) -> np.ndarray:
        """Return a group id per segment, shared by segments whose words match at the first `length` offsets."""
        return (np.cumsum(self._common < length) - 1)[self._ranks]
