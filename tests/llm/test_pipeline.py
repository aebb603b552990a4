import pytest

import corpus_pipeline
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    documents,
    random_words,
    collect_and_check_rows,
    text,
)
from tests.support import make_arrow_table, append_to_extract, collect_sorted_rows
from wardflow.sources.scratch import materialize

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"
LEAK = random_words(1001, 12)
PASSAGE = random_words(1002, 60)


def write_corpus(extract: str, texts: dict[int, str], labels: list[tuple]) -> str:
    return append_to_extract(
        extract,
        documents=make_arrow_table(
            DOCUMENTS_SCHEMA,
            [
                (doc_id, content, "xx", "test", len(content))
                for doc_id, content in texts.items()
            ],
        ),
        labels=make_arrow_table(LABELS_SCHEMA, labels),
        benchmark=make_arrow_table("item_id bigint, text string", [(1, text(LEAK))]),
    )


def test_pipeline_applies_all_stages_and_keeps_clean_documents(spark, extract):
    clean = {n: text(random_words(n, 60 + n)) for n in range(60)}
    low_quality = {n: " | ".join(random_words(n, n)).upper() for n in range(60, 90)}
    overlap_cases = {
        100: clean[1],
        101: clean[59] + " ba",
        102: text(random_words(102, 50), PASSAGE),
        103: text(PASSAGE, random_words(103, 50)),
        104: text(PASSAGE),
        105: text(random_words(105, 70), LEAK),
    }
    write_corpus(
        extract,
        clean | low_quality | overlap_cases,
        [(n, int(n in clean), 0) for n in range(80)],
    )
    encoded_df = corpus_pipeline.run(spark, extract)
    expected = clean | {102: overlap_cases[102], 103: text(random_words(103, 50))}
    assert collect_sorted_rows(encoded_df, "doc_id", "n_chars") == [
        (doc_id, len(content)) for doc_id, content in expected.items()
    ]
    for doc_id, n_tokens, token_ids, decoded in collect_sorted_rows(
        encoded_df, "doc_id", "n_tokens", "token_ids", "decoded"
    ):
        assert (n_tokens, decoded.count("</w>")) == (
            len(token_ids),
            len(expected[doc_id].split()),
        )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_stages_preserve_schema_and_drop_only_duplicate_edge_case_rows(
    spark, extract, rows
):
    write_corpus(extract, {}, [])
    docs = documents(spark, rows, "n_removed", "others", "class_id", "score")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs, input_docs = materialize(stage(spark, docs, extract)), docs
        assert docs.dtypes == input_docs.dtypes
    actual = collect_and_check_rows(corpus_pipeline.encode_tokens(spark, docs, extract))
    assert len(actual) == len(set(rows))
    assert all(
        row[name] == "own"
        for row in actual
        for name in ["n_removed", "others", *CONFLICTING_COLUMN_NAMES]
    )


def test_trained_classifier_scores_edge_case_rows_independently(spark, extract):
    texts = {
        n: (
            text(random_words(n, 60 + n))
            if n % 2
            else " | ".join(random_words(n, n // 4)).upper()
        )
        for n in range(80)
    }
    write_corpus(extract, texts, [(n, n % 2, 0) for n in texts])
    filtered_df = corpus_pipeline.keep_good_documents(
        spark, documents(spark, EDGE_CASE_ROWS), extract
    )
    retained_ids = [row["doc_id"] for row in collect_and_check_rows(filtered_df)]
    assert [retained_ids.count(doc_id) for doc_id in (900, 901, 905, 906, None)] == [
        0,
        0,
        2,
        2,
        1,
    ]


def test_encode_tokens_overwrites_conflicting_input_columns(spark, extract):
    docs = documents(spark, [(1, "Hello")], "n_tokens", "decoded", "token_ids")
    (row,) = collect_and_check_rows(corpus_pipeline.encode_tokens(spark, docs, extract))
    assert (row["n_tokens"], row["decoded"], len(row["token_ids"])) == (
        1,
        "hello</w>",
        1,
    )
