"""Passage deduplication logic shared by both suffix indexes: selecting the text to index and removing duplicate spans.

A window is `min_words` consecutive words. Its anchor is its minimiser: the short word n-gram in it with the smallest
hash. Identical windows have the same anchor regardless of position, so a window whose anchor occurs in only one
document cannot repeat in another and is not indexed. Consecutive windows with the same anchor form a segment. Duplicate
text yields identical segments, and each distinct segment is indexed once, under the first document that contains it.
Segments are considered equal if two 64-bit hashes match: one of the anchor and one of all their words.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    isnotnull,
    lit,
    monotonically_increasing_id,
    regexp_count,
    when,
)

from wardflow.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    map_slices,
    make_sliced_udf,
    concat_ranges,
)
from wardflow.llm.frames import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    join_on_document_key,
    broadcast_if_small,
    select_key_and_text,
    text_or_empty,
    workspace,
)
from wardflow.llm.words import TokenizedTexts, chain, rolling_reduce
from wardflow.operators.keyed import earliest_per_key, lookup_join
from wardflow.sources.scratch import materialize

MIN_WORDS = 50

_SEGMENT_KEY = ["anchor", "digest"]
_WORD_PATTERN = r"[^ \t-\r]+"
_WORD_AND_SPACE_PATTERN = re.compile(rb"\S+\s*")


@dataclass(frozen=True)
class WindowShape:
    """The window length in words and the anchor parameters derived from it."""

    words: int

    @property
    def anchor_words(self) -> int:
        """The anchor length in words: long enough to avoid chance matches, short enough to keep the anchor count low."""
        return self.words // 3 + 1

    @property
    def anchor_places(self) -> int:
        """The number of possible anchor positions in a window, which is also the maximum number of windows per segment."""
        return self.words - self.anchor_words + 1


# Takes distinct segments: segment (an id), first (a document id), anchor, lead (the word count before the anchor),
# windows and text. Returns (segment, offset) for windows that also occur in a segment with a smaller `first`. It must
# include at least the first and last such window of each segment.
RepeatFinder = Callable[[DataFrame, WindowShape], DataFrame]


def remove_duplicate_passages(
    docs: DataFrame, min_words: int, find_repeats: RepeatFinder
) -> DataFrame:
    """Remove from `text` every word in a window that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared verbatim. Windows are matched against the input, so the first
    document keeps a passage, and repeats within a single document are ignored. A word is removed with its trailing
    whitespace; everything else, including null text, is preserved. Adds `n_words` (the input word count), `n_removed`,
    and `removed`, the maximal duplicate spans as 0-based (start, end) word offsets.
    """
    shape = WindowShape(min_words)
    with workspace(docs.sparkSession) as keep_result:
        occurrences = _find_shared_segments(docs, shape)
        segments = earliest_per_key(occurrences, _SEGMENT_KEY, [*KEY_COLUMNS, "start"])
        segments = materialize(
            segments.withColumn("segment", monotonically_increasing_id())
        )
        repeats = materialize(
            find_repeats(_fetch_segment_words(docs, segments, shape), shape)
        )
        spans = keep_result(_spans(occurrences, segments, repeats, shape))
    text = col("text").cast("string")
    # Only texts with spans to remove are serialized to Python, and filtering on the counts does not need the UDF.
    cleaned_text = make_sliced_udf(
        _remove_spans, "string", when(isnotnull("removed"), text), "removed"
    )
    output_columns = {
        "text": coalesce(cleaned_text, text),
        "n_words": regexp_count(text_or_empty(), lit(_WORD_PATTERN)).cast("long"),
        "n_removed": expr(
            "nvl(aggregate(removed, 0L, (total, span) -> total + span.end - span.start), 0)"
        ),
        "removed": coalesce("removed", array()),
    }
    return join_on_document_key(docs, broadcast_if_small(spans, "removed")).withColumns(
        output_columns
    )


def _find_shared_segments(docs: DataFrame, shape: WindowShape) -> DataFrame:
    """Return all occurrences of segments whose anchor appears in more than one document."""

    def extract_segments(batch: pa.RecordBatch) -> list:
        tokens = TokenizedTexts.of(batch["text"])
        ngram_hashes = rolling_reduce(tokens.hashes, shape.anchor_words)
        window_starts = tokens.run_starts(shape.words)
        # Pack the position into the low 32 bits of each hash so that ties resolve to the leftmost n-gram.
        packed_hashes = ngram_hashes >> 32 << 32 | np.arange(
            len(ngram_hashes), dtype=np.uint64
        )
        anchors = (
            rolling_reduce(packed_hashes, shape.anchor_places, np.minimum)[
                window_starts
            ]
            & 0xFFFFFFFF
        ).view(np.int64)
        boundaries = np.flatnonzero(np.diff(anchors, prepend=-1))
        anchors = anchors[boundaries]
        segment_starts = window_starts[boundaries]
        window_counts = np.diff(boundaries, append=len(window_starts))
        window_hashes = rolling_reduce(tokens.hashes, shape.words)
        digests = chain(
            chain(
                window_hashes[segment_starts],
                window_hashes[segment_starts + window_counts - 1],
            ),
            window_counts.view(np.uint64),
        )
        doc_indices = tokens.owners[segment_starts]
        segment_columns = [
            ngram_hashes[anchors].view(np.int64),
            digests.view(np.int64),
            anchors - segment_starts,
            window_counts,
        ]
        return [
            *batch.select(KEY_COLUMNS).take(doc_indices).columns,
            segment_starts - tokens.bounds[doc_indices],
            *segment_columns,
        ]

    schema = f"{KEY_SCHEMA}, start int, anchor long, digest long, lead int, windows int"
    with workspace(docs.sparkSession) as keep_result:
        segments = materialize(
            map_slices(select_key_and_text(docs), extract_segments, schema)
        )
        shared_anchors = (
            segments.groupBy("anchor")
            .agg(expr("min(id) < max(id) as shared"))
            .filter("shared")
            .drop("shared")
        )
        return keep_result(
            lookup_join(segments, materialize(shared_anchors), "anchor", "left_semi")
        )


def _fetch_segment_words(
    docs: DataFrame, segments: DataFrame, shape: WindowShape
) -> DataFrame:
    """Fetch each distinct segment's words from its first document."""

    def extract_segment_texts(batch: pa.RecordBatch) -> list:
        tokens = TokenizedTexts.of(batch["text"])
        doc_indices = np.repeat(np.arange(len(batch)), batch["wanted"].value_lengths())
        starts, *segment_columns, window_counts = batch["wanted"].flatten().flatten()
        lengths = window_counts.to_numpy() + shape.words - 1
        segment_words = tokens.vocabulary.take(
            tokens.codes[
                concat_ranges(tokens.bounds[doc_indices] + starts.to_numpy(), lengths)
            ]
        )
        texts = pc.binary_join(
            to_list_array(segment_words, lengths_to_offsets(lengths)), " "
        )
        return [batch["id"].take(doc_indices), *segment_columns, window_counts, texts]

    segments_by_doc = segments.groupBy(*KEY_COLUMNS).agg(
        expr("collect_list(struct(start, segment, anchor, lead, windows)) as wanted")
    )
    source_docs = (
        select_key_and_text(docs)
        .join(segments_by_doc, KEY_COLUMNS)
        .dropDuplicates(KEY_COLUMNS)
    )
    return map_slices(
        source_docs,
        extract_segment_texts,
        "first long, segment long, anchor long, lead int, windows int, text string",
    )


def _spans(
    occurrences: DataFrame, segments: DataFrame, repeats: DataFrame, shape: WindowShape
) -> DataFrame:
    """Return each document's duplicate spans: whole segments seen in an earlier document, otherwise the matched windows."""
    # Any two windows of a segment overlap, so the matched windows form one contiguous span.
    repeat_ranges = repeats.groupBy("segment").agg(
        F.min("offset").alias("lowest"), F.max("offset").alias("highest")
    )
    segment_ranges = segments.selectExpr(*_SEGMENT_KEY, "segment", "id as first").join(
        repeat_ranges, "segment", "left"
    )

    def span_sql(first_offset: str, last_offset: str) -> str:
        return f"named_struct('start', start + {first_offset}, 'end', start + {last_offset} + {shape.words})"

    duplicate_span_sql = f"if(id > first, {span_sql('0', 'windows - 1')}, {span_sql('lowest', 'highest')})"
    return (
        lookup_join(occurrences, segment_ranges, _SEGMENT_KEY, "inner")
        .filter("id > first or lowest is not null")
        .groupBy(*KEY_COLUMNS)
        .agg(expr(f"sort_array(collect_set({duplicate_span_sql})) as spans"))
        .select(*KEY_COLUMNS, _merge_spans("spans").alias("removed"))
    )


def _merge_spans(spans: str) -> Column:
    """Merge overlapping or adjacent spans. Starts and ends are both sorted, so only consecutive spans are compared."""
    starts = f"filter({spans}, (span, i) -> nvl(get({spans}, i - 1).end < span.start, true)).start"
    ends = f"filter({spans}, (span, i) -> nvl(span.end < get({spans}, i + 1).start, true)).end"
    return expr(
        f"zip_with({starts}, {ends}, (first, last) -> named_struct('start', first, 'end', last))"
    )


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> pa.Array:
    def remove_from_text(
        text: bytes | None, text_spans: list[dict] | None
    ) -> bytes | None:
        if not text_spans:
            return text
        words = _WORD_AND_SPACE_PATTERN.findall(text)
        for span in reversed(text_spans):
            del words[span["start"] : span["end"]]
        return text[: len(text) - len(text.lstrip())] + b"".join(words)

    return pa.array(
        map(remove_from_text, texts.cast(pa.binary()).to_pylist(), spans.to_pylist()),
        pa.binary(),
    ).view(pa.string())
