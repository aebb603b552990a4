import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import words_of
from tests.support import make_df, collect_sorted_rows
from wardflow.llm.batches import map_slices, make_sliced_udf
from wardflow.llm.words import TokenizedTexts, rolling_reduce, shingle_hashes


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab é\t\n\x0b\x1f ", max_size=12), min_size=1, max_size=5))
def test_splits_words_on_ascii_whitespace_only(texts):
    tokenized = TokenizedTexts.of(pa.array(["left out", *texts])[1:])
    decoded_words = tokenized.vocabulary.take(tokenized.codes).to_pylist()
    assert [
        decoded_words[start:end]
        for start, end in zip(tokenized.bounds, tokenized.bounds[1:])
    ] == list(map(words_of, texts))


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 1), max_size=60), st.integers(1, 13))
def test_rolling_hashes_match_iff_windows_are_equal(values, window_size):
    windows = [
        tuple(values[start : start + window_size])
        for start in range(len(values) - window_size + 1)
    ]
    hashes = rolling_reduce(np.array(values, np.uint64), window_size).tolist()
    assert (
        len(set(windows))
        == len(set(hashes))
        == len(set(zip(windows, hashes, strict=True)))
    )


def test_short_text_yields_one_shingle_independent_of_next_text():
    short, empty, longer, duplicate = shingle_hashes(
        TokenizedTexts.of(pa.array(["a b", "", "a b c d", "a  b"])), 3
    )
    assert (len(short), len(empty), len(longer)) == (1, 0, 2)
    assert short[0] == duplicate[0] not in longer


def test_batch_slicing_keeps_texts_intact_and_preserves_all_rows(spark):
    df = make_df(
        spark, "text string", [("x" * size,) for size in (0, 3, 50, 4, 4, 4, 0)]
    ).coalesce(1)
    slice_size_col = make_sliced_udf(
        lambda texts: pa.array([len(texts)] * len(texts)),
        "long",
        "text",
        slice_bytes=10,
    )
    actual = df.select(
        slice_size_col,
        make_sliced_udf(lambda texts: texts, "string", "text") == df.text,
    ).collect()
    assert actual == [(size, True) for size in (3, 3, 3, 2, 2, 2, 2)]
    assert collect_sorted_rows(
        map_slices(df, lambda batch: batch.columns, "text string", slice_bytes=10)
    ) == collect_sorted_rows(df)
