"""Vectorized word tokenization and shingle hashing for batches of texts."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from wardflow.llm.batches import lengths_to_offsets, concat_ranges

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


@dataclass(frozen=True)
class TokenizedTexts:
    """Flattened, dictionary-encoded words of a batch: text i has `vocabulary[codes[bounds[i]:bounds[i + 1]]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Tokenize on ASCII whitespace (space, and the characters from tab to carriage return)."""
        return cls.from_lists(pc.ascii_split_whitespace(texts))

    @classmethod
    def from_lists(cls, token_lists: pa.ListArray) -> Self:
        """Build from pre-tokenized texts, dropping empty tokens."""
        tokens = token_lists.flatten().dictionary_encode()
        codes = tokens.indices.to_numpy()
        is_word = (pc.binary_length(tokens.dictionary).to_numpy() > 0)[codes]
        return cls(
            tokens.dictionary,
            codes[is_word],
            lengths_to_offsets(is_word)[
                lengths_to_offsets(token_lists.value_lengths().to_numpy())
            ],
        )

    @cached_property
    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The hash of each word."""
        return hash_strings(self.vocabulary)[self.codes]

    def run_starts(self, ngram_size: int) -> np.ndarray:
        """Return the start positions of all n-grams of `ngram_size` words that do not cross a text boundary."""
        return concat_ranges(
            self.bounds[:-1], np.maximum(self.lengths - ngram_size + 1, 0)
        )

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word values within each text."""
        return np.bincount(self.owners, values, len(self.lengths))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is deterministic across tasks."""
    byte_strings = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def chain(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hashes into one order-sensitive hash."""
    return mix64(first * GOLDEN_RATIO_64 + second)


def rolling_reduce(
    values: np.ndarray, window_size: int, combine: Callable = chain
) -> np.ndarray:
    """Reduce each sliding window of values, by default to its hash, in log2(window_size) vectorized steps."""
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        values = combine(values[:-step], values[step:])
        covered += step
    return values


def shingle_hashes(words: TokenizedTexts, shingle_size: int) -> list[np.ndarray]:
    """Return each text's shingle hashes. A non-empty text shorter than `shingle_size` words yields one shingle."""
    padding = np.where(
        words.lengths > 0, np.maximum(shingle_size - words.lengths, 0), 0
    )
    hashes = rolling_reduce(
        np.insert(words.hashes, np.repeat(words.bounds[1:], padding), 0), shingle_size
    )
    padded_lengths = words.lengths + padding
    return [
        hashes[start : start + max(size - shingle_size + 1, 0)]
        for start, size in zip(lengths_to_offsets(padded_lengths), padded_lengths)
    ]


def sort_with_lcp(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the rows' bytewise sort order and each sorted row's longest common prefix length with the previous row."""
    rows = np.ascontiguousarray(rows)
    order = np.argsort(rows.view(f"S{rows.shape[1] * rows.itemsize}").ravel())
    mismatches = rows[order[1:]] != rows[order[:-1]]
    return order, np.concatenate(
        [[0], np.where(mismatches.any(1), mismatches.argmax(1), rows.shape[1])]
    )
