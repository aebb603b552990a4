"""Tokenize texts within a Spark task using the tokenizers library, with a word-level cache to limit re-encoding."""

import os
import re
import string
from array import array
from collections.abc import Callable, Iterable
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, decoders, models, pre_tokenizers

from wardflow.llm.batches import to_list_array, lengths_to_offsets, concat_ranges
from wardflow.llm.words import chain

# Per-worker memory budget for the word cache, and the bytes of budget per hash table slot.
CACHE_BYTES = 160 << 20
_BYTES_PER_SLOT = 20
# Approximate overhead of a dict entry, excluding the word's own bytes.
_ENTRY_BYTES = 130
_WORDS_PER_LOOKUP = 1 << 17
_WORDS_PER_CALL = 64
# A space followed by letters, which the pre-tokenizer never splits. Letters longer than two bytes are excluded
# because Unicode versions disagree on some of them.
_PLAIN_WORD_PATTERN = r"\A [^\PL\x{800}-\x{10FFFF}]+\z"
# Row n is a mask that keeps the first n of 16 bytes.
_PREFIX_BYTE_MASKS = (np.tri(17, 16, -1, np.uint8) * 0xFF).view(np.uint64)

# Flattened token ids and the token count of each word.
WordIds = tuple[np.ndarray, np.ndarray]


class Encoder:
    """Broadcastable encoder for a tokenizer file. Does not add special tokens, truncate or pad."""

    def __init__(self, path: str, memo_bytes: int = CACHE_BYTES):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._memo_bytes = memo_bytes

    def encode(self, texts: pa.Array, eos_id: int | None) -> pa.ListArray:
        """Return the token ids of each text, appending `eos_id` if given."""
        if self._token_lengths is None:
            parts = [
                (ids, [len(ids)])
                for ids in (_ids(self._tokenizer, [text]) for text in texts.to_pylist())
            ]
            offsets = np.arange(len(texts) + 1)
        else:
            words, offsets = self._split(texts)
            parts = [
                self._memo.recall(chunk, self._ids_of_each)
                for chunk in _split_into_chunks(words, _WORDS_PER_LOOKUP)
            ]
        ids, counts = map(
            np.concatenate, zip((np.empty(0, np.int32), np.empty(0, np.int64)), *parts)
        )
        offsets = lengths_to_offsets(counts)[offsets]
        if eos_id is not None:
            ids, offsets = np.insert(ids, offsets[1:], eos_id), offsets + np.arange(
                len(offsets)
            )
        return to_list_array(ids, offsets)

    @cached_property
    def _memo(self) -> "_Memo":
        return _Memo(self._memo_bytes)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_lengths(self) -> np.ndarray | None:
        """Byte length per token id, or None unless this is plain byte-level BPE, which encodes words independently."""
        tokenizer = self._tokenizer
        pre_tokenizer = tokenizer.pre_tokenizer
        model = tokenizer.model
        vocabulary = tokenizer.get_vocab()
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        if (
            tokenizer.normalizer is not None
            or not (
                isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
                and isinstance(model, models.BPE)
            )
            or (pre_tokenizer.add_prefix_space or not pre_tokenizer.use_regex)
            or (
                model.dropout
                or model.continuing_subword_prefix
                or model.end_of_word_suffix
            )
            or not vocabulary.keys() >= set(pre_tokenizer.alphabet())
            or any(
                token.lstrip
                or token.rstrip
                or not re.fullmatch("[!-~]+", token.content)
                for token in added_tokens
            )
        ):
            return None
        return np.bincount(
            list(vocabulary.values()), list(map(len, vocabulary))
        ).astype(np.int64)

    @cached_property
    def _unsplit_tokenizer(self) -> Tokenizer:
        """Tokenizer for concatenated plain words. Skips the expensive regex split if no token can span two words."""
        tokenizer = self._tokenizer
        decode = decoders.ByteLevel().decode
        if (
            tokenizer.model.ignore_merges
            # Byte-level vocabularies represent a space as Ġ.
            or any(
                re.search(r"\S ", decode([token]))
                for token in tokenizer.get_vocab()
                if "Ġ" in token[1:]
            )
            or any(
                token.content.isalpha()
                for token in tokenizer.get_added_tokens_decoder().values()
            )
        ):
            return tokenizer
        unsplit_tokenizer = Tokenizer(tokenizer.model)
        unsplit_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
            add_prefix_space=False, use_regex=False
        )
        return unsplit_tokenizer

    @cached_property
    def _is_mark(self) -> bytes:
        """Byte lookup table flagging ASCII punctuation that does not appear in any added token."""
        added_chars = {
            char
            for token in self._tokenizer.get_added_tokens_decoder().values()
            for char in token.content
        }
        punctuation = set(string.punctuation) - added_chars
        return bytes(chr(byte) in punctuation for byte in range(256))

    @cached_property
    def _ends_letter(self) -> np.ndarray:
        """Lookup table flagging byte pairs that end with a one- or two-byte UTF-8 letter."""
        table = np.zeros((256, 256), bool)
        table[:, list(string.ascii_letters.encode())] = True
        for letter in filter(str.isalpha, map(chr, range(0x80, 0x800))):
            table[tuple(letter.encode())] = True
        return table

    def _split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into words, returning the flattened words and each text's offset into them.

        Splits only at boundaries no token can span: before a space or line feed that follows non-whitespace, and
        between a letter and punctuation.
        """
        data, text_offsets = _to_bytes_and_offsets(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = ((data[1:] == ord(" ")) | (data[1:] == ord("\n"))) & (
            data[:-1] > ord(" ")
        )
        # In UTF-8, non-ASCII whitespace starts with byte C2, E1, E2 or E3.
        is_boundary[2:] &= data[:-1] != 0xC2
        is_boundary[3:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
        punct_indices = np.flatnonzero(
            np.frombuffer(data.tobytes().translate(self._is_mark), bool)
        )
        second_last, last = (
            data.take(punct_indices - lag, mode="clip") for lag in (2, 1)
        )
        is_boundary[punct_indices] = self._ends_letter[second_last, last]
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
        )
        return words, word_offsets.searchsorted(text_offsets)

    def _ids_of_each(self, words: pa.Array) -> WordIds:
        """Encode words in batches, joining plain words into one text, then split the ids at the words' byte offsets."""
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        strings = words.to_numpy(zero_copy_only=False)
        other_chunks, plain_chunks = (
            _split_into_chunks(strings[mask].tolist(), _WORDS_PER_CALL)
            for mask in (~is_plain, is_plain)
        )
        ids = np.concatenate(
            [
                _ids(self._tokenizer, other_chunks),
                _ids(self._unsplit_tokenizer, map("".join, plain_chunks)),
            ]
        )
        order = np.argsort(is_plain, kind="stable")
        offsets = lengths_to_offsets(self._token_lengths[ids]).searchsorted(
            lengths_to_offsets(pc.binary_length(words).to_numpy()[order])
        )
        inverse_order = np.argsort(order, kind="stable")
        counts = np.diff(offsets)[inverse_order]
        return ids[concat_ranges(offsets[inverse_order], counts)], counts


class _Memo:
    """Direct-mapped cache from words to token ids, stored in flat arrays for vectorized lookups.

    A word's hash only selects a candidate entry, whose key is then compared. Colliding words evict each other, and
    the cache is cleared when it exceeds its budget. In both cases, evicted words are simply re-encoded.
    """

    def __init__(self, max_bytes: int):
        self._budget = max_bytes
        self._slot_bits = max(max_bytes // _BYTES_PER_SLOT, 2).bit_length() - 1
        self._forget()

    def recall(self, words: pa.Array, encode: Callable[[pa.Array], WordIds]) -> WordIds:
        """Return the token ids of `words`, calling `encode` only on the distinct cache misses."""
        if self._used_bytes > self._budget:
            self._forget()
        keys = self._keys_of(words)
        slots = (chain(*keys.T) >> (64 - self._slot_bits)).view(np.int64)
        entries = self._entry_in.take(slots).astype(np.int64)
        mismatches = (
            np.frombuffer(self._keys, np.uint64).reshape(-1, 2).take(entries, axis=0)
            != keys
        )
        misses = np.flatnonzero(mismatches[:, 0] | mismatches[:, 1])
        if len(misses):
            uncached = words.take(misses).dictionary_encode()
            codes = uncached.indices.to_numpy()
            first_entry = self._add(
                keys[misses[np.unique(codes, return_index=True)[1]]],
                *encode(uncached.dictionary),
            )
            entries[misses] = self._entry_in[slots[misses]] = first_entry + codes
        starts, counts = (
            np.frombuffer(self._spans, np.int64).reshape(-1, 2).take(entries, axis=0).T
        )
        return (
            np.frombuffer(self._ids, np.int32).take(concat_ranges(starts, counts)),
            counts.copy(),
        )

    def _keys_of(self, words: pa.Array) -> np.ndarray:
        """Build a unique uint64 pair per word: its bytes and length, or a surrogate id for words over 15 bytes."""
        data, offsets = _to_bytes_and_offsets(words)
        lengths = np.minimum(np.diff(offsets), 16)
        windows = np.ndarray(len(data), "V16", np.pad(data, (0, 16)), strides=1)
        keys = windows[offsets[:-1]].view(np.uint64).reshape(
            -1, 2
        ) & _PREFIX_BYTE_MASKS.take(lengths, axis=0)
        long_indices = np.flatnonzero(lengths == 16)
        long_words = (
            words.take(long_indices)
            .cast(pa.large_binary())
            .to_numpy(zero_copy_only=False)
        )
        keys[long_indices, 0] = list(map(self._number_of, long_words))
        keys.view(np.uint8)[:, 15] = lengths
        return keys

    def _number_of(self, word: bytes) -> int:
        if (word_id := self._long_words.get(word)) is None:
            word_id = self._long_words[word] = len(self._long_words)
            self._used_bytes += _ENTRY_BYTES + len(word)
        return word_id

    def _add(self, keys: np.ndarray, ids: np.ndarray, counts: np.ndarray) -> int:
        """Append a cache entry for each word and return the index of the first new entry."""
        first_entry = len(self._keys) // 16
        spans = np.column_stack(
            [len(self._ids) // 4 + lengths_to_offsets(counts)[:-1], counts]
        )
        for buffer, values in (
            (self._keys, keys),
            (self._spans, spans),
            (self._ids, ids),
        ):
            buffer.extend(values.tobytes())
            self._used_bytes += values.nbytes
        return first_entry

    def _forget(self) -> None:
        # Empty slots point to entry 0, a sentinel whose key matches no word.
        self._entry_in = np.zeros(1 << self._slot_bits, np.int32)
        self._keys, self._spans, self._ids = bytearray(16), bytearray(16), bytearray()
        self._long_words: dict[bytes, int] = {}
        self._used_bytes = self._entry_in.nbytes


def _ids(tokenizer: Tokenizer, inputs: Iterable[str | list[str]]) -> np.ndarray:
    """Return the flattened token ids of `inputs`. Each input is a text or a list of independently encoded words."""
    ids = array("i")
    for sequence in inputs:
        options = {
            "is_pretokenized": isinstance(sequence, list),
            "add_special_tokens": False,
        }
        ids.fromlist(tokenizer.encode_batch_fast([sequence], **options)[0].ids)
    return np.frombuffer(ids, np.int32)


def _split_into_chunks(values: pa.Array | list, chunk_size: int) -> list:
    return [
        values[start : start + chunk_size]
        for start in range(0, len(values), chunk_size)
    ]


def _to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of `values` and their start offsets, followed by the final end offset."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
