"""Helpers for locating tokenizer files and broadcasting the most frequent words of a vocabulary."""

import os
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, log2

from wardflow.llm.words import TokenizedTexts, hash_strings

FREQUENT_WORD_BYTES = 32 << 20


def resolve_tokenizer_path(name: str) -> str:
    """Return the path of a vocabulary file, resolving relative names against TOKENIZER_DIR.

    Only the driver reads the file; executors receive its content by broadcast.
    """
    return os.path.join(os.environ.get("TOKENIZER_DIR", ""), name)


@dataclass(frozen=True)
class FrequentWords:
    """Rows of (word, count, ...) in descending count order, with a hash index built once for all tasks."""

    table: pa.Table
    sorted_hashes: np.ndarray
    rows_by_hash: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> Self:
        """Sort the rows by descending count and index them by word hash."""
        table = table.sort_by([("count", "descending")]).combine_chunks()
        hashes = hash_strings(table["word"].combine_chunks())
        order = np.argsort(hashes).astype(np.int32)
        return cls(table, hashes[order], order)

    def rows(self, words: TokenizedTexts) -> np.ndarray:
        """Return each word's row index, or -1 if the word is not in the table."""
        if not len(self.table):
            return np.full(len(words.codes), -1)
        row_indices = self.rows_by_hash.take(
            np.searchsorted(self.sorted_hashes, hash_strings(words.vocabulary)),
            mode="clip",
        )
        found = pc.equal(
            self.table["word"].take(row_indices), words.vocabulary
        ).to_numpy()
        return np.where(found, row_indices, -1)[words.codes]


def broadcast_frequent_words(
    word_counts: DataFrame, row_bytes: Column, max_bytes: int
) -> Broadcast:
    """Broadcast the result of `collect_frequent_words`, including all its columns."""
    return word_counts.sparkSession.sparkContext.broadcast(
        collect_frequent_words(word_counts, row_bytes, max_bytes)
    )


def collect_frequent_words(
    word_counts: DataFrame, row_bytes: Column, max_bytes: int
) -> FrequentWords:
    """Collect the most frequent rows of `word_counts` (word, count, ...) that fit in `max_bytes`.

    These are the hot keys that would skew a shuffle, so a join on the remaining words is small and balanced. The cutoff
    comes from a histogram with four buckets per doubling of the count, which avoids sorting the table.
    """
    bucket = floor(4 * log2("count"))
    histogram = sorted(
        word_counts.groupBy(bucket).agg(F.sum(row_bytes)).collect(), reverse=True
    )
    cumulative_bytes = np.cumsum([size for _, size in histogram])
    selected_buckets = [
        bucket_id
        for (bucket_id, _), total in zip(histogram, cumulative_bytes)
        if total <= max_bytes
    ]
    frequent_words = (
        word_counts.filter(bucket >= selected_buckets[-1])
        if selected_buckets
        else word_counts.limit(0)
    )
    return FrequentWords.of(frequent_words.toArrow())
