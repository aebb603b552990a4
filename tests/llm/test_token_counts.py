import pytest
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_ROWS, documents, collect_and_check_rows
from tests.support import make_df
from wardflow.llm.token_counts import LINE_DELIMITER, count_field_tokens, count_tokens
from wardflow.llm.vocabulary import resolve_tokenizer_path


@pytest.fixture(scope="module")
def offsets():
    """Return a function that computes token offsets using an independent tokenizer with the same vocabulary."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).offsets


def test_sentence_spans_cover_text_and_token_counts_sum_to_total(spark, offsets):
    rows = [*EDGE_CASE_ROWS, (1, "Hello there. General\n\nquestion?")]
    actual = collect_and_check_rows(count_tokens(documents(spark, rows, "sections")))
    assert len(actual) == len(rows)
    for row in actual:
        assert (
            row["n_tokens"]
            == len(offsets(row["text"]))
            == sum(section["n_tokens"] for section in row["sections"])
        )
        assert "".join(
            row["text"][section["start"] : section["end"]]
            for section in row["sections"]
        ) == (row["text"] or "")
    (sections,) = (row["sections"] for row in actual if row["doc_id"] == 1)
    assert [tuple(section.values()) for section in sections] == [
        (0, 13, 3, 1),
        (13, 22, 3, 1),
        (22, 31, 2, 0),
    ]


@pytest.mark.parametrize("rule", ["first", "last", "share"])
def test_span_token_counts_follow_attribution_rule(spark, offsets, rule):
    texts = ["unbelievable é😀 ok", "", "internationalisation"]
    spans = [
        {"start": start, "end": end} for start in range(22) for end in range(start, 22)
    ]
    df = make_df(
        spark,
        "text string, spans array<struct<start int, end int>>",
        [(text, spans) for text in texts],
    )
    for row in count_tokens(df.coalesce(1), col("spans"), rule).collect():
        for start, end, n_tokens, n_crossing in row.sections:
            in_span_masks = [
                [start <= pos < end for pos in range(*token)]
                for token in offsets(row.text)
            ]
            weight_fns = {
                "first": lambda mask: mask[0],
                "last": lambda mask: mask[-1],
                "share": lambda mask: sum(mask) / len(mask),
            }
            assert n_tokens == pytest.approx(
                sum(map(weight_fns[rule], in_span_masks)), abs=1e-5
            )
            assert n_crossing == sum(
                any(mask) and not all(mask) for mask in in_span_masks
            )


def test_handles_null_and_reversed_spans(spark):
    spans = [
        {"start": None, "end": None},
        {"start": 5, "end": 2},
        {"start": -3, "end": 99},
    ]
    df = make_df(
        spark,
        "text string, spans array<struct<start int, end int>>",
        [("one two", spans), ("x", None)],
    )
    row_with_spans, row_without_spans = count_tokens(df, col("spans")).collect()
    assert list(map(tuple, row_with_spans.sections)) == [
        (0, 7, 2, 0),
        (5, 5, 0, 0),
        (0, 7, 2, 0),
    ]
    assert (row_without_spans.n_tokens, row_without_spans.sections) == (1, [])


def test_token_spanning_two_fields_is_counted_once(spark):
    df = make_df(
        spark, "title string, note string, body string", [("hel", None, "lo world")]
    )
    (row,) = count_field_tokens(
        df, ["title", "note", "body"], separator="", rule="share"
    ).collect()
    assert (row.n_tokens, [section.n_tokens for section in row.sections]) == (
        2,
        [0.6, 0, 1.4],
    )


def test_handles_long_whitespace_run_and_empty_input(spark):
    assert (
        collect_and_check_rows(
            count_tokens(documents(spark, [(1, " " * 1_100_000 + "a")]), LINE_DELIMITER)
        )[0]["n_tokens"]
        == 1_100_000
    )
    assert collect_and_check_rows(count_tokens(documents(spark, []))) == []


def test_rejects_unknown_rule(spark):
    with pytest.raises(ValueError, match="rule"):
        count_tokens(documents(spark, []), rule="middle")
