"""Count tokens per section or field from a single encoding of the whole document.

Encoding sections separately would not match the tokens a model sees, because tokens merge across section boundaries.
Instead, each document is encoded once and its tokens' character spans are interval-joined to the section spans. Both
sides of the join come from the same row, so it runs as a merge within the task and needs no shuffle.
"""

import base64
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    length,
    lit,
    make_valid_utf8,
    struct,
)

from wardflow.llm.batches import to_list_array, lengths_to_offsets, make_sliced_udf
from wardflow.llm.frames import text_or_empty, with_struct_fields
from wardflow.llm.vocabulary import resolve_tokenizer_path

DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"
# Standard byte-level BPE pre-tokenisation pattern. Whitespace is consumed in blocks first, which matches the same text
# but prevents a regex stack overflow on very long runs, such as a million spaces.
SPLIT_PATTERN = r"(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|(?:\s{256})*\s+(?!\S)|\s+"

# Patterns that end a section.
SENTENCE_DELIMITER = r"[.!?]\s+|\n\s*"
LINE_DELIMITER = r"\n"
PARAGRAPH_DELIMITER = r"\n\n+"

_RESULT_SCHEMA = "n_tokens long, sections array<struct<start: long, end: long, n_tokens: double, n_crossing: long>>"

Spans = tuple[np.ndarray, np.ndarray]


def count_tokens(
    docs: DataFrame,
    sections: Column | str = SENTENCE_DELIMITER,
    rule: str = "last",
    ranks_file: str = DEFAULT_RANKS_FILE,
) -> DataFrame:
    """Add `n_tokens` and `sections`, an array of (start, end, n_tokens, n_crossing) with zero-based character offsets.

    `sections` is a delimiter regex or an array column of structs with `start` and `end`, which may overlap or leave
    gaps. Spans are clipped to the text, null bounds default to its start or end, and reversed spans are empty.

    `n_crossing` counts the tokens that partially overlap a section. `rule` controls their attribution: "first" and
    "last" assign a token to the section containing its first or last character, and "share" prorates it by character.
    Under every rule, counts sum to `n_tokens` if the sections cover the text without gaps or overlaps. Special tokens
    are treated as ordinary text.
    """
    return with_struct_fields(
        docs, _token_count_column(docs, text_or_empty(), sections, rule, ranks_file)
    )


def count_field_tokens(
    df: DataFrame,
    fields: Sequence[str],
    separator: str = "\n",
    rule: str = "last",
    ranks_file: str = DEFAULT_RANKS_FILE,
) -> DataFrame:
    """Like `count_tokens`, but for concatenated columns. Each field and its trailing separator form one section."""
    parts = [coalesce(col(name).cast("string"), lit("")) for name in fields]
    parts = [*(concat(part, lit(separator)) for part in parts[:-1]), parts[-1]]
    spans, start = [], lit(0)
    for part in parts:
        spans.append(struct(start.alias("start"), (start + length(part)).alias("end")))
        start += length(part)
    return with_struct_fields(
        df, _token_count_column(df, concat(*parts), array(*spans), rule, ranks_file)
    )


@dataclass(frozen=True)
class _Encoder:
    """A byte-level BPE vocabulary, compiled once per worker."""

    ranks: dict[bytes, int]

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "ranks",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        return np.bincount(
            list(self.ranks.values()), list(map(len, self.ranks))
        ).astype(np.int32)

    def spans(self, texts: list[str]) -> tuple[list[int], Spans]:
        """Return each text's token count and every token's character span in the concatenated texts.

        A token that contains only part of a multi-byte character spans the whole character.
        """
        token_ids = [
            self._encoding.encode_to_numpy(text, disallowed_special=())
            for text in texts
        ]
        byte_offsets = lengths_to_offsets(self._token_bytes[np.concatenate(token_ids)])
        is_char_start = np.frombuffer("".join(texts).encode(), np.uint8) & 0xC0 != 0x80
        cumulative_chars = np.cumsum(is_char_start, dtype=np.int64)
        return list(map(len, token_ids)), (
            cumulative_chars[byte_offsets[:-1]] - 1,
            cumulative_chars[byte_offsets[1:] - 1],
        )


def _token_count_column(
    df: DataFrame, text: Column, sections: Column | str, rule: str, ranks_file: str
) -> Column:
    if rule not in _ATTRIBUTION_RULES:
        raise ValueError(
            f"rule must be one of {sorted(_ATTRIBUTION_RULES)}, not {rule!r}"
        )
    lines = map(
        bytes.split, Path(resolve_tokenizer_path(ranks_file)).read_bytes().splitlines()
    )
    encoder = df.sparkSession.sparkContext.broadcast(
        _Encoder({base64.b64decode(token): int(rank) for token, rank in lines})
    )
    pattern = re.compile(sections) if isinstance(sections, str) else None

    def count_section_tokens(
        texts: pa.Array, explicit_spans: pa.Array | None = None
    ) -> pa.Array:
        strings = texts.to_pylist()
        offsets = lengths_to_offsets(list(map(len, strings)))
        section_counts, spans = (
            _spans_from_pattern(strings, offsets, pattern)
            if pattern
            else _spans_from_column(explicit_spans, offsets)
        )
        token_counts, tokens = encoder.value.spans(strings)
        text_starts = np.repeat(offsets[:-1], section_counts)
        columns = [
            spans[0] - text_starts,
            spans[1] - text_starts,
            _ATTRIBUTION_RULES[rule](tokens, spans) * 1.0,
            _count_crossing_tokens(tokens, spans),
        ]
        section_structs = pa.StructArray.from_arrays(
            columns, ["start", "end", "n_tokens", "n_crossing"]
        )
        return pa.StructArray.from_arrays(
            [
                token_counts,
                to_list_array(section_structs, lengths_to_offsets(section_counts)),
            ],
            ["n_tokens", "sections"],
        )

    return make_sliced_udf(
        count_section_tokens,
        _RESULT_SCHEMA,
        make_valid_utf8(text),
        *([] if pattern else [sections]),
    )


def _spans_from_pattern(
    texts: list[str], offsets: np.ndarray, pattern: re.Pattern
) -> tuple[list[int], Spans]:
    ends = [
        sorted({len(text), *(match.end() for match in pattern.finditer(text))} - {0})
        for text in texts
    ]
    counts = list(map(len, ends))
    bounds = np.concatenate(
        [[0], np.concatenate(ends) + np.repeat(offsets[:-1], counts)]
    ).astype(np.int64)
    return counts, (bounds[:-1], bounds[1:])


def _spans_from_column(
    sections: pa.ListArray, offsets: np.ndarray
) -> tuple[np.ndarray, Spans]:
    counts = sections.value_lengths().fill_null(0).to_numpy()
    text_starts = np.repeat(offsets[:-1], counts)
    text_lengths = np.repeat(np.diff(offsets), counts)
    starts, ends = (
        pc.struct_field(sections.flatten(), name).cast(pa.int64())
        for name in ("start", "end")
    )
    starts = np.clip(starts.fill_null(0).to_numpy(), 0, text_lengths)
    ends = np.clip(ends.fill_null(offsets[-1]).to_numpy(), starts, text_lengths)
    return counts, (text_starts + starts, text_starts + ends)


def _count_crossing_tokens(tokens: Spans, sections: Spans) -> np.ndarray:
    (token_starts, token_ends), (starts, ends) = tokens, sections
    n_overlapping = np.searchsorted(token_starts, ends) - np.searchsorted(
        token_ends, starts, "right"
    )
    n_contained = np.searchsorted(token_ends, ends, "right") - np.searchsorted(
        token_starts, starts
    )
    return np.where(ends > starts, n_overlapping - np.maximum(n_contained, 0), 0)


def _count_positions_in_sections(positions: np.ndarray, sections: Spans) -> np.ndarray:
    return np.searchsorted(positions, sections[1]) - np.searchsorted(
        positions, sections[0]
    )


def _prorate_tokens(tokens: Spans, sections: Spans) -> np.ndarray:
    starts, ends = tokens
    weights = 1 / (ends - starts)
    size = ends.max(initial=0) + 1
    tokens_per_char = np.cumsum(
        np.bincount(starts, weights, size) - np.bincount(ends, weights, size)
    )
    prefix_sums = np.concatenate([[0], np.cumsum(tokens_per_char)])
    return np.round(prefix_sums[sections[1]] - prefix_sums[sections[0]], 6)


_ATTRIBUTION_RULES: dict[str, Callable[[Spans, Spans], np.ndarray]] = {
    "first": lambda tokens, sections: _count_positions_in_sections(tokens[0], sections),
    "last": lambda tokens, sections: _count_positions_in_sections(
        tokens[1] - 1, sections
    ),
    "share": _prorate_tokens,
}
