"""Deduplicate passages using a suffix tree partitioned into subtrees of bounded size.

Suffixes are partitioned by variable-length prefix: a prefix is extended while too many suffixes share it. A subtree's
internal nodes are derived from the branching depths of its sorted leaves. A node at least one window deep whose leaves
are not all preceded by the same word is a maximal repeat, and is removed from all but its earliest document.
Near-duplicates produce many nested repeats, so only those not contained in a longer removed repeat are emitted.

Each subtree is built in two passes, so that only a few bytes of most suffixes are shuffled. The first pass builds to
window depth, using a one-byte symbol for each leading word followed by the window's 64-bit hash. The second fetches
full suffixes only for branches that can contain a maximal repeat, encoding each further word as the hash of the window
ending at it. Suffixes stop at segment boundaries, and repeats in adjacent segments are merged.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    expr,
    isnull,
    length,
    lit,
    pmod,
    substring,
    when,
    xxhash64,
)

from wardflow.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    map_groups,
    map_slices,
    concat_ranges,
)
from wardflow.llm.frames import NULL_ID_SENTINEL, broadcast_if_small
from wardflow.llm.passages import MIN_WORDS, WindowShape, remove_duplicate_passages
from wardflow.llm.words import TokenizedTexts, rolling_reduce, sort_with_lcp
from wardflow.sources.scratch import materialize

SUFFIXES_PER_SUBTREE = 200_000

_WORD_SYMBOLS = 8
_HEAD_SYMBOLS = _WORD_SYMBOLS + 8
_LEAF_COLUMNS = ["bundle", "segment", "first", "offset", "before"]
_LEAF_SCHEMA = "bundle long, segment long, first long, offset int, before long"
# Unique placeholder for a suffix's preceding word, used where a repeat cannot be extended to the left.
_UNIQUE_SENTINEL_SQL = "xxhash64(segment, offset)"


@dataclass(frozen=True)
class Subtree:
    """A suffix subtree stored as sorted `leaves` and internal nodes, each with a depth and leaf range [start, end)."""

    leaves: np.ndarray
    depths: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, suffixes: np.ndarray, lengths: np.ndarray, min_depth: int) -> Self:
        """Build the nodes at `min_depth` or deeper from a zero-padded matrix with one suffix per row."""
        leaves, lcp = sort_with_lcp(suffixes)
        branch_depths = np.minimum(
            lcp, np.minimum(lengths[leaves], np.roll(lengths[leaves], 1))
        )
        nodes = [np.empty((3, 0), np.int64)]
        for depth in np.unique(branch_depths[branch_depths >= min_depth]):
            bounds = np.append(np.flatnonzero(branch_depths < depth), len(leaves))
            end_indices = np.unique(
                np.searchsorted(bounds, np.flatnonzero(branch_depths == depth))
            )
            nodes.append(
                [
                    np.full(len(end_indices), depth),
                    bounds[end_indices - 1],
                    bounds[end_indices],
                ]
            )
        return cls(leaves, *np.hstack(nodes))

    def maximal_repeats(
        self, documents: np.ndarray, before: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find the leaves of nodes that span multiple documents and have more than one distinct preceding word.

        Returns each leaf, its node's depth, and whether the node contains an earlier document than the leaf's.
        """
        sizes = self.ends - self.starts
        leaves = self.leaves[concat_ranges(self.starts, sizes)]

        def min_max_per_node(values: np.ndarray) -> list[np.ndarray]:
            node_offsets = lengths_to_offsets(sizes)[:-1]
            return [
                np.repeat(ufunc.reduceat(values[leaves], node_offsets), sizes)
                for ufunc in (np.minimum, np.maximum)
            ]

        min_doc_ids, max_doc_ids = min_max_per_node(documents)
        is_maximal = (min_doc_ids < max_doc_ids) & np.less(*min_max_per_node(before))
        return (
            leaves[is_maximal],
            np.repeat(self.depths, sizes)[is_maximal],
            (documents[leaves] > min_doc_ids)[is_maximal],
        )

    def longest_repeats(
        self, documents: np.ndarray, before: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the leaf and depth of each maximal duplicate not contained in a longer one, at most once per leaf.

        A leaf's repeat is its deepest ancestor that contains an earlier document. If that repeat also has the same
        preceding word in an earlier document, it is covered by the repeat that starts one word to the left.
        """
        _, before = np.unique(before, return_inverse=True)
        repeat_depths = np.zeros(len(self.leaves), np.int64)
        # Nodes at the same depth have disjoint leaves, and deeper nodes overwrite their ancestors' results.
        for depth in np.unique(self.depths):
            starts = self.starts[self.depths == depth]
            ends = self.ends[self.depths == depth]
            leaves = self.leaves[concat_ranges(starts, ends - starts)]
            node_ids = np.repeat(starts, ends - starts)
            is_duplicate = _has_earlier_document(documents[leaves], node_ids)
            is_covered = _has_earlier_document(
                documents[leaves], node_ids * len(before) + before[leaves]
            )
            repeat_depths[leaves[is_duplicate]] = np.where(
                is_covered[is_duplicate], 0, depth
            )
        return np.flatnonzero(repeat_depths), repeat_depths[repeat_depths > 0]


def dedup_by_suffix_tree(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Remove passages of at least `min_words` words that also occur in a document with a smaller id.

    Replaces `text` and adds `n_words`, `n_removed` and `removed`. See `remove_duplicate_passages` for details.
    """
    return remove_duplicate_passages(docs, min_words, _find_repeats)


def _find_repeats(segments: DataFrame, shape: WindowShape) -> DataFrame:
    encoded = materialize(_encode_segments(materialize(segments), shape))
    leaves, skewed_prefixes = _partition_suffixes(_generate_suffixes(encoded, shape))
    # A prefix still skewed at window depth is already a full-window match, so its leaves need not be co-located.
    skewed_duplicates = (
        leaves.join(skewed_prefixes, "prefix")
        .filter("first > earliest")
        .select("segment", "offset")
    )
    if has_skew := not skewed_prefixes.isEmpty():
        leaves = (
            leaves.join(skewed_prefixes, "prefix", "left_anti")
            .join(
                skewed_prefixes.selectExpr("window as before", "count"),
                "before",
                "left",
            )
            .withColumn(
                "before", expr(f"if(count is null, before, {_UNIQUE_SENTINEL_SQL})")
            )
        )
    candidates = materialize(
        map_groups(
            leaves.select(*_LEAF_COLUMNS, "head"),
            ["bundle"],
            _find_candidate_leaves,
            _LEAF_SCHEMA,
        )
    )
    full_suffixes = candidates.join(encoded.select("segment", "windows"), "segment")
    full_suffixes = full_suffixes.selectExpr(
        *_LEAF_COLUMNS, "slice(windows, offset + 1, size(windows)) as suffix"
    )
    duplicates = map_groups(
        full_suffixes, ["bundle"], _find_repeat_boundaries, "segment long, offset int"
    )
    return duplicates.union(skewed_duplicates) if has_skew else duplicates


def _encode_segments(segments: DataFrame, shape: WindowShape) -> DataFrame:
    """Encode each segment as one symbol per word and one hash per window."""

    def encode(batch: pa.RecordBatch) -> list:
        words = TokenizedTexts.of(batch["text"])
        symbols = [
            part.tobytes()
            for part in np.split(words.hashes.astype(np.uint8), words.bounds[1:-1])
        ]
        hashes = rolling_reduce(words.hashes, shape.words)[
            words.run_starts(shape.words)
        ].view(np.int64)
        return [
            batch["segment"],
            batch["first"],
            symbols,
            to_list_array(hashes, lengths_to_offsets(batch["windows"].to_numpy())),
        ]

    return map_slices(
        segments,
        encode,
        "segment long, first long, symbols binary, windows array<long>",
    )


def _generate_suffixes(encoded: DataFrame, shape: WindowShape) -> DataFrame:
    """Emit one row per suffix with its `head` up to window depth, its `window` hash and the previous one (`before`)."""
    leading_symbols_sql = f"rpad(substring(symbols, offset + 1, {min(shape.words, _WORD_SYMBOLS)}), {_WORD_SYMBOLS})"
    return encoded.selectExpr(
        "*", "posexplode(windows) as (offset, window)"
    ).selectExpr(
        "* except (symbols, windows)",
        f"{leading_symbols_sql} || lpad(unhex(hex(window)), 8) as head",
        f"nvl(get(windows, offset - 1), {_UNIQUE_SENTINEL_SQL}) as before",
    )


def _partition_suffixes(suffixes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the suffixes with their subtree `prefix` and partition key `bundle`, and the prefixes still skewed."""
    # `trunk` is a suffix's longest skewed prefix, and `load` is the number of suffixes that share it.
    partitioned = suffixes.withColumns(
        {"trunk": lit(b""), "load": lit(suffixes.count()), "prefix": _prefix(1)}
    )
    depth = 1
    while (
        not (skewed_prefixes := _find_skewed_prefixes(partitioned, depth)).isEmpty()
        and depth < _HEAD_SYMBOLS
    ):
        depth *= 2
        updates = {
            "trunk": col("prefix"),
            "load": col("count"),
            "prefix": _prefix(depth),
        }
        updates = {
            name: when(isnull("count"), col(name)).otherwise(value)
            for name, value in updates.items()
        }
        partitioned = (
            partitioned.join(
                skewed_prefixes.select("prefix", "count"), "prefix", "left"
            )
            .withColumns(updates)
            .drop("count")
        )
    # Bucket small subtrees with the same `trunk` together to avoid tiny tasks.
    bucket = pmod(xxhash64("prefix"), ceil(col("load") / SUFFIXES_PER_SUBTREE))
    return partitioned.withColumn("bundle", xxhash64("trunk", bucket)), skewed_prefixes


def _prefix(depth: int) -> Column:
    return substring("head", 1, depth)


def _find_skewed_prefixes(suffixes: DataFrame, depth: int) -> DataFrame:
    """Return the prefixes of length `depth` that exceed the subtree size limit, each with its earliest document."""
    by_prefix = suffixes.filter(length("prefix") == depth).groupBy("prefix")
    prefix_stats = by_prefix.agg(
        *map(
            expr,
            ["count(*) as count", "min(first) as earliest", "min(window) as window"],
        )
    )
    return broadcast_if_small(
        materialize(prefix_stats.filter(f"count > {SUFFIXES_PER_SUBTREE}"))
    )


def _find_candidate_leaves(leaves: pa.Table) -> list[pa.ChunkedArray]:
    """Build the subtrees to window depth and return the leaves that may belong to a maximal repeat."""
    heads = leaves["head"].combine_chunks().cast(pa.binary(_HEAD_SYMBOLS))
    symbols = np.frombuffer(
        heads.buffers()[1], np.uint8, len(leaves) * _HEAD_SYMBOLS
    ).reshape(-1, _HEAD_SYMBOLS)
    tree = Subtree.of(symbols, np.full(len(leaves), _HEAD_SYMBOLS), _HEAD_SYMBOLS)
    rows, _, _ = tree.maximal_repeats(
        leaves["first"].to_numpy(), leaves["before"].to_numpy()
    )
    return leaves.select(_LEAF_COLUMNS).take(rows).columns


def _find_repeat_boundaries(leaves: pa.Table) -> list[np.ndarray]:
    """Build the subtrees beyond window depth and return the first and last window of each longest repeat."""
    segments, documents, offsets, before = (
        leaves[name].to_numpy() for name in _LEAF_COLUMNS[1:]
    )
    lengths = pc.list_value_length(leaves["suffix"]).to_numpy()
    symbols = np.zeros((len(leaves), lengths.max()), np.int64)
    symbols[np.arange(lengths.max()) < lengths[:, None]] = pc.list_flatten(
        leaves["suffix"]
    ).to_numpy()
    rows, depths = Subtree.of(symbols, lengths, 1).longest_repeats(documents, before)
    return [
        np.tile(segments[rows], 2),
        np.concatenate([offsets[rows], offsets[rows] + depths - 1]),
    ]


def _has_earlier_document(documents: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the rows whose group contains a smaller document id than their own."""
    unique_groups, group_ids = np.unique(group_ids, return_inverse=True)
    min_doc_ids = np.full(len(unique_groups), NULL_ID_SENTINEL)
    np.minimum.at(min_doc_ids, group_ids, documents)
    return documents > min_doc_ids[group_ids]
