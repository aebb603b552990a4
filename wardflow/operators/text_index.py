"""Wildcard text search backed by an inverted index of byte trigrams.

In a pattern, `%` matches any sequence of code points and `_` matches exactly one, including newlines. All other
characters, including the backslash, are literals. A pattern can match anywhere in the text. The index only returns
candidates, which must be verified with `contains_pattern`.
"""

import operator
import re
import zlib
from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    bit_or,
    broadcast,
    col,
    count,
    explode,
    expr,
    length,
    lit,
    sequence,
    shiftright,
)

GRAM_BYTES = 3
POSTING_SCHEMA = "gram bigint, block bigint, members bigint"

# A block is 64 consecutive keys, one for each bit of a bigint.
_BLOCK_BITS = 6
# A scan filter covers a set of keys with at most about 2 ** 6 ranges.
_RANGE_BITS = 6


def build_postings(df: DataFrame, key_col: str, text_col: str) -> DataFrame:
    """Build one posting per trigram and block of integer keys, with a `members` bitmask of keys whose text contains it.

    A trigram common to all texts, such as part of a document's field name, therefore takes only one row per block.
    Each partition is sorted by trigram so that searches of the stored index can skip irrelevant pages. Postings can
    be appended incrementally.
    """
    documents = df.selectExpr(
        f"shiftright({key_col}, {_BLOCK_BITS}) as block",
        f"shiftleft(1L, int({key_col} & {2**_BLOCK_BITS - 1})) as member",
        f"binary({text_col}) as bytes",
    ).filter(f"length(bytes) >= {GRAM_BYTES}")
    return (
        documents.withColumn(
            "start", explode(sequence(lit(1), length("bytes") - (GRAM_BYTES - 1)))
        )
        .groupBy(expr(f"crc32(substring(bytes, start, {GRAM_BYTES})) as gram"), "block")
        .agg(bit_or("member").alias("members"))
        .sortWithinPartitions("gram", "block")
    )


def grams_of(pattern: str) -> set[int]:
    """Return the hashes of the trigrams that every match must contain. If there are none, a full scan is required."""
    chunks = [chunk.encode() for chunk in re.split("[%_]", pattern)]
    return {
        zlib.crc32(chunk[end - GRAM_BYTES : end])
        for chunk in chunks
        for end in range(GRAM_BYTES, len(chunk) + 1)
    }


def find_candidate_keys(
    index: DataFrame, patterns: Sequence[str], key_col: str
) -> DataFrame:
    """Return, for each pattern, the keys whose text contains all of its trigrams.

    The `pattern` column is the pattern's position in `patterns`. Patterns without trigrams produce no rows.
    """
    query_grams = [
        (gram, pattern_id, len(grams))
        for pattern_id, grams in enumerate(map(grams_of, patterns))
        for gram in grams
    ]
    columns = ["gram", "pattern", "needed"]
    lookup = pa.table(
        {
            name: pa.array([row[i] for row in query_grams], pa.int64())
            for i, name in enumerate(columns)
        }
    )
    member_expr = f"explode(filter(sequence(0, {2**_BLOCK_BITS - 1}), member -> getbit(members, member) = 1)) as member"
    return (
        index.filter(col("gram").isin(sorted({gram for gram, _, _ in query_grams})))
        .join(broadcast(index.sparkSession.createDataFrame(lookup)), "gram")
        .repartition("pattern", "block")
        .groupBy("pattern", "block", "needed", "gram")
        .agg(bit_or("members").alias("members"))
        .groupBy("pattern", "block", "needed")
        .agg(bit_and("members").alias("members"), count("*").alias("found"))
        .filter("found = needed")
        .selectExpr("pattern", "block", member_expr)
        .selectExpr("pattern", f"shiftleft(block, {_BLOCK_BITS}) + member as {key_col}")
    )


def contains_pattern(text_col: str, pattern: str) -> Column:
    """Return whether `text_col` contains a match for the pattern.

    Each `%`-separated segment is an atomic group, so it matches at its first occurrence without backtracking.
    """
    parts = (
        "".join("." if char == "_" else rf"\x{{{ord(char):x}}}" for char in part)
        for part in pattern.split("%")
    )
    return col(text_col).rlike(
        r"(?s)\A" + "".join(f"(?>.*?{part})" for part in parts if part)
    )


def build_key_range_filter(keys_df: DataFrame, key_col: str) -> Column:
    """Build a compact range predicate that covers all the given integer keys.

    When pushed down to a scan of data sorted by key, it skips most other rows.
    """
    min_key, max_key = keys_df.agg(F.min(key_col), F.max(key_col)).first()
    if min_key is None:
        return lit(False)
    bucket = shiftright(key_col, max((max_key - min_key).bit_length() - _RANGE_BITS, 0))
    ranges = keys_df.groupBy(bucket).agg(F.min(key_col), F.max(key_col)).collect()
    return reduce(
        operator.or_, (col(key_col).between(lower, upper) for _, lower, upper in ranges)
    )
