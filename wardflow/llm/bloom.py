"""A log-frequency Bloom filter (Talbot and Osborne, 2007), built by Spark in independent shards.

A key with count c has level 1 + floor(log2 c) and is stored as the events (key, 1) to (key, level). A lookup probes
successive events until one is missing, so the level is never underestimated and rarely overestimated.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull

from wardflow.llm.batches import to_list_array, lengths_to_offsets, concat_ranges
from wardflow.llm.words import GOLDEN_RATIO_64, mix64
from wardflow.session import ship_library

# An event's bits share one 64-bit word, so a probe is one memory access. The false positive rate is about 1%.
BITS_PER_EVENT = 12
NUM_HASHES = 5
_MAX_LEVEL = 63
# Cap on the average number of shards built or probed per task, so task input does not grow with the corpus.
SHARDS_PER_TASK = 16


@dataclass(frozen=True)
class LogFrequencyFilter:
    """A Bloom filter sharded into equal key ranges. Shard i is stored in `words[bounds[i]:bounds[i + 1]]`."""

    words: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, counts: np.ndarray) -> Self:
        """Build a single-shard filter sized for the given distinct keys and their counts."""
        levels = np.frexp(counts)[1]
        num_words = int(levels.sum()) * BITS_PER_EVENT // 64 + 1
        shard = cls(np.zeros(num_words, np.uint64), lengths_to_offsets([num_words]))
        np.bitwise_or.at(
            shard.words,
            *shard._locate(
                np.repeat(keys, levels), concat_ranges(np.ones_like(levels), levels)
            )
        )
        return shard

    @classmethod
    def collect(cls, shards: DataFrame, num_shards: int) -> Self:
        """Collect the shards into one filter, one partition at a time. An empty shard is a single zero word."""
        sizes = dict(shards.select("shard", "size").collect())
        offsets = lengths_to_offsets(
            [sizes.get(shard_id, 1) for shard_id in range(num_shards)]
        )
        words = np.zeros(offsets[-1], np.uint64)
        for shard_id, shard_bytes in shards.select("shard", "words").toLocalIterator():
            words[offsets[shard_id] : offsets[shard_id + 1]] = np.frombuffer(
                shard_bytes, np.uint64
            )
        return cls(words, offsets)

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's estimated level, or 0 if the key is not found."""
        levels = np.zeros(len(keys), np.int8)
        active_idx = np.arange(len(keys))
        for level in range(1, _MAX_LEVEL + 1):
            word_idx, masks = self._locate(keys[active_idx], np.array([level]))
            active_idx = active_idx[self.words[word_idx] & masks == masks]
            if not len(active_idx):
                break
            levels[active_idx] = level
        return levels

    def _locate(
        self, keys: np.ndarray, levels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the word index and bit mask for each (key, level) event."""
        event_hashes = mix64(keys + levels.astype(np.uint64) * GOLDEN_RATIO_64)
        shard_ids = _scale_hashes(keys, len(self.bounds) - 1)
        masks = np.zeros(len(keys), np.uint64)
        for i in range(NUM_HASHES):
            masks |= np.uint64(1) << (event_hashes >> 6 * i & 63)
        return (
            self.bounds[shard_ids]
            + _scale_hashes(event_hashes, np.diff(self.bounds)[shard_ids]),
            masks,
        )


def levels_to_counts(levels: np.ndarray) -> np.ndarray:
    """Estimate the count for each level as the geometric mean of its minimum and maximum counts."""
    limits = 2.0 ** np.arange(_MAX_LEVEL + 1)
    return np.sqrt(limits / 2 * (limits - 1))[levels]


def pack_by_shard(num_shards: int, keys: np.ndarray, *values: np.ndarray) -> list:
    """Group sorted keys and their values into one row of lists per non-empty shard."""
    shard_ids, sizes = np.unique(_scale_hashes(keys, num_shards), return_counts=True)
    return [
        shard_ids,
        *(
            to_list_array(column, lengths_to_offsets(sizes))
            for column in (keys.view(np.int64), *values)
        ),
    ]


def build_shards(partial_counts: DataFrame, num_shards: int) -> DataFrame:
    """Aggregate (shard, keys, counts) rows into one (shard, size, words) row per shard.

    Batches are merged incrementally, so a task holds each key once regardless of its frequency.
    """

    def build_shard(
        group_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        keys, counts = np.empty(0, np.uint64), np.empty(0)
        for batch in batches:
            keys, inverse = np.unique(
                np.concatenate([keys, _keys(batch["keys"])]), return_inverse=True
            )
            counts = np.bincount(
                inverse, np.concatenate([counts, batch["counts"].flatten().to_numpy()])
            )
        words = LogFrequencyFilter.of(keys, counts).words
        yield pa.record_batch(
            {
                "shard": [group_key[0].as_py()],
                "size": [len(words)],
                "words": [words.tobytes()],
            }
        )

    ship_library(partial_counts.sparkSession.sparkContext)
    return (
        _repartition_by_shard(partial_counts, num_shards)
        .groupBy("shard")
        .applyInArrow(build_shard, "shard long, size long, words binary")
    )


def probe_shards(shards: DataFrame, num_shards: int, requests: DataFrame) -> DataFrame:
    """Look up (asker, shard, keys) requests in a filter too large to broadcast, returning (asker, keys, levels).

    Each shard sorts before its requests, so it is loaded once and the requests are streamed against it.
    """

    def probe_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_cache = {}
        for batch in batches:
            shard_runs = np.unique(
                batch["shard"].to_numpy(), return_index=True, return_counts=True
            )
            for shard_id, start, size in zip(*shard_runs):
                rows = batch.slice(start, size)
                if rows["words"][0].is_valid:
                    words = np.frombuffer(rows["words"][0].as_py(), np.uint64)
                    rows = rows.slice(1)
                    shard_cache = {
                        shard_id: LogFrequencyFilter(
                            words, lengths_to_offsets([len(words)])
                        )
                    }
                keys = _keys(rows["keys"])
                levels = (
                    shard_cache[shard_id].levels(keys)
                    if shard_id in shard_cache
                    else np.zeros(len(keys), np.int8)
                )
                levels = to_list_array(
                    levels, lengths_to_offsets(rows["keys"].value_lengths().to_numpy())
                )
                yield pa.record_batch(
                    {"asker": rows["asker"], "keys": rows["keys"], "levels": levels}
                )

    ship_library(shards.sparkSession.sparkContext)
    combined = shards.drop("size").unionByName(requests, allowMissingColumns=True)
    combined = _repartition_by_shard(combined, num_shards).sortWithinPartitions(
        "shard", isnull("words")
    )
    return combined.mapInArrow(
        probe_partition, "asker long, keys array<long>, levels array<byte>"
    )


def _repartition_by_shard(df: DataFrame, num_shards: int) -> DataFrame:
    """Repartition by shard, using more partitions than the session default if the shard count requires it."""
    num_partitions = num_shards // SHARDS_PER_TASK + 1
    if num_partitions > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return df.repartition(num_partitions, "shard")
    return df.repartition("shard")


def _keys(key_lists: pa.ListArray) -> np.ndarray:
    return key_lists.flatten().to_numpy().view(np.uint64)


def _scale_hashes(hashes: np.ndarray, limits: int | np.ndarray) -> np.ndarray:
    """Map hashes to the range [0, limit), preserving their order."""
    return (hashes >> 32).view(np.int64) * limits >> 32
