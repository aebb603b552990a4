import re

import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    documents,
    random_words,
    collect_and_check_rows,
    text,
)
from tests.support import make_df, sort_nulls_first
from wardflow.llm import decontamination
from wardflow.llm.decontamination import drop_contaminated, find_contamination

BENCHMARK_ITEM_WORDS = random_words(1, 25)
BENCHMARK_ITEMS = [
    (10, text(BENCHMARK_ITEM_WORDS)),
    (10, text(BENCHMARK_ITEM_WORDS)),
    (9, text(random_words(2, 4), BENCHMARK_ITEM_WORDS[5:17])),
    (3, "ÉCOLE école"),
    (4, "one"),
    (5, "la " * 12),
    (6, "red green blue black"),
    (7, " ?! "),
    (8, None),
    (None, text(random_words(3, 10))),
]
ROWS = [
    *EDGE_CASE_ROWS,
    (
        1,
        text(
            random_words(4, 30),
            BENCHMARK_ITEM_WORDS,
            random_words(5, 3),
            BENCHMARK_ITEM_WORDS[:10],
        ),
    ),
    (2, ", ".join(BENCHMARK_ITEM_WORDS[3:13]).replace("b", "B")),
    (3, text(BENCHMARK_ITEM_WORDS[:9], ["other"], BENCHMARK_ITEM_WORDS[10:19])),
    (4, text(BENCHMARK_ITEM_WORDS[5:10], BENCHMARK_ITEM_WORDS[:7])),
    (5, "Red-green_blue BLACK; red green blue"),
    (6, "école école"),
    (7, text(random_words(3, 10))),
    (8, "la " * 9),
]


def reference_contamination_search(
    content: str | None,
) -> tuple[int, list[int], list[int]]:
    def tokenize(value: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(value))

    words = tokenize(content)
    hit_positions = set()
    item_ids = set()
    for item_id, item in BENCHMARK_ITEMS:
        item = tokenize(item)
        for ngram in (
            item[start : start + 10] for start in range(max(len(item) - 9, 1)) if item
        ):
            for start in (
                start
                for start in range(len(words))
                if words[start : start + len(ngram)] == ngram
            ):
                hit_positions.update(range(start, start + len(ngram)))
                item_ids.add(item_id)
    return len(words), sorted(hit_positions), sorted(item_ids - {None})


@pytest.fixture
def benchmark(spark):
    return make_df(spark, "item_id bigint, text string", BENCHMARK_ITEMS)


@pytest.mark.parametrize("broadcast_bytes", [decontamination.BROADCAST_BYTES, 0])
def test_find_contamination_matches_reference(
    spark, benchmark, monkeypatch, settings, broadcast_bytes
):
    settings({"spark.sql.autoBroadcastJoinThreshold": str(broadcast_bytes or -1)})
    monkeypatch.setattr(decontamination, "BROADCAST_BYTES", broadcast_bytes)
    actual = collect_and_check_rows(
        find_contamination(documents(spark, ROWS, "n_words"), benchmark)
    )
    assert len(actual) == len(ROWS)
    for row in actual:
        assert (
            row["n_words"],
            row["hit_words"],
            row["item_ids"],
        ) == reference_contamination_search(row["text"])
    assert {row["doc_id"] for row in actual if row["hit_words"]} == {
        -5,
        1,
        2,
        5,
        7,
        903,
        904,
    }


def test_drop_contaminated_keeps_only_clean_rows(spark, benchmark):
    actual = collect_and_check_rows(
        drop_contaminated(documents(spark, ROWS), benchmark)
    )
    expected = [row for row in ROWS if not reference_contamination_search(row[1])[1]]
    assert sort_nulls_first(
        (row["doc_id"], row["text"]) for row in actual
    ) == sort_nulls_first(expected)


def test_handles_empty_inputs(spark, benchmark):
    assert (
        collect_and_check_rows(find_contamination(documents(spark, []), benchmark))
        == []
    )
    (row,) = collect_and_check_rows(
        find_contamination(documents(spark, [(1, "one two")]), benchmark.limit(0))
    )
    assert (row["n_words"], row["hit_words"], row["item_ids"]) == (2, [], [])
