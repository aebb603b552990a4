import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    documents,
    id_sort_key,
    random_words,
    collect_and_check_rows,
    text,
    words_of,
)
from tests.support import sort_nulls_first
from wardflow.llm import near_duplicates
from wardflow.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from wardflow.llm.probminhash import probability_jaccard, compute_signature
from wardflow.llm.words import mix64
from wardflow.sources.scratch import materialize


def reference_probability_jaccard(x: Counter, y: Counter) -> float:
    return sum(
        1 / sum(max(x[j] / x[i], y[j] / y[i]) for j in x.keys() | y.keys())
        for i in x.keys() & y.keys()
    )


def apply_random_edits(words: list[str], seed: int, n_edits: int) -> list[str]:
    words, rng = list(words), random.Random(seed)
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 2)] = [f"edit{seed}"] * rng.randint(0, 1)
    return words


def make_corpus() -> list:
    variants = [
        text(apply_random_edits(random_words(1, 100), seed, seed % 6))
        for seed in range(40)
    ]
    overlapping = [
        text(random_words(2, 200)[start : start + 60]) for start in range(0, 100, 5)
    ]
    boilerplate = [
        text(random_words(3, 70), random_words(100 + seed, 12)) for seed in range(15)
    ]
    # Sharing 40 of 50 shingles exactly meets the similarity threshold; 39 of 50 falls below it.
    borderline = [
        text(random_words(4, 54)),
        text(random_words(4, 44)),
        text(random_words(5, 54)),
        text(random_words(5, 43)),
    ]
    reweighted = [
        text(random_words(6, 8) * 12, random_words(7, 30)),
        text(random_words(6, 8) * 2, random_words(7, 30)),
    ]
    texts = (
        variants
        + overlapping
        + boilerplate
        + borderline
        + reweighted
        + ["ONE", "one two", text(random_words(908, 60))]
    )
    return [
        *zip(random.Random(0).sample(range(len(texts)), len(texts)), texts),
        *EDGE_CASE_ROWS,
    ]


@pytest.fixture(scope="module")
def classes() -> list[list]:
    """Group the corpus rows into near-duplicate classes by brute-force pairwise comparison."""
    rows = make_corpus()
    tokenized = [words_of(ascii_lower(content)) for _, content in rows]
    shingles = [
        Counter(
            tuple(words[pos : pos + 5])
            for pos in range(max(len(words) - 4, 1))
            if words
        )
        for words in tokenized
    ]
    labels = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if (
            labels[a] != labels[b]
            and reference_probability_jaccard(shingles[a], shingles[b]) >= 0.8 - 1e-9
        ):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    groups = (
        [row for row, row_label in zip(rows, labels) if row_label == label]
        for label in set(labels)
    )
    return [sorted(group, key=lambda row: id_sort_key(row[0])) for group in groups]


def test_signatures_approximate_probability_jaccard():
    rng = random.Random(1)
    x, y = (
        Counter({n: rng.choice([1, 1, 2, 20]) for n in range(start, start + 60)})
        for start in (1, 16)
    )
    weighted_sets = [
        np.unique_counts(mix64(np.array(list(weights.elements()), np.uint64)))
        for weights in (x, y)
    ]
    assert probability_jaccard(*weighted_sets) == pytest.approx(
        reference_probability_jaccard(x, y)
    )
    assert np.mean(
        compute_signature(weighted_sets[0], 8000)
        == compute_signature(weighted_sets[1], 8000)
    ) == pytest.approx(reference_probability_jaccard(x, y), abs=0.02)


@pytest.mark.parametrize(
    "limits", [{}, {"LINKS_PER_TASK": 20}, {"FIRST_PARTNERS": 0.2}], ids=str
)
def test_classes_match_brute_force(spark, classes, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(near_duplicates, name, value)
    actual = collect_and_check_rows(
        group_near_duplicates(documents(spark, make_corpus(), "class_id"))
    )
    expected = [(*row, group[0][0], len(group)) for group in classes for row in group]
    assert sort_nulls_first(
        (r["doc_id"], r["text"], r["class_id"], r["class_size"]) for r in actual
    ) == sort_nulls_first(expected)


def test_drop_near_duplicates_keeps_one_row_per_class(spark, classes):
    actual = collect_and_check_rows(
        drop_near_duplicates(documents(spark, make_corpus()))
    )
    assert sort_nulls_first(
        (row["doc_id"], row["text"]) for row in actual
    ) == sort_nulls_first(group[0] for group in classes)


def test_large_groups_avoid_all_pairs_comparison(spark, monkeypatch):
    def make_variant(seed: int, n_replacements: int) -> str:
        positions = random.Random(seed).sample(range(5, 140, 5), n_replacements)
        return text(
            [
                f"own{seed}" if pos in positions else word
                for pos, word in enumerate(random_words(1, 150))
            ]
        )

    texts = [make_variant(n, 1) for n in range(700)] + [
        make_variant(n, 5) for n in range(700, 1000)
    ]
    texts += [text(random_words(2, 80), random_words(1000 + n, 20)) for n in range(500)]
    pair_counts = []
    original_verify = near_duplicates._verified
    monkeypatch.setattr(
        near_duplicates,
        "_verified",
        lambda *args: pair_counts.append(args[0].count()) or original_verify(*args),
    )
    actual = collect_and_check_rows(
        group_near_duplicates(documents(spark, list(enumerate(texts))))
    )
    assert Counter(row["class_size"] for row in actual) == {700: 700, 1: 800}
    assert sum(pair_counts) < 20 * len(texts)


def test_templated_documents_are_grouped_exactly_at_linear_cost(spark, monkeypatch):
    def make_spy(step: str):
        def spy(pairs, *args, original=getattr(near_duplicates, step)):
            pairs = materialize(pairs)
            pair_counts[step, n_docs] += pairs.count()
            return original(pairs, *args)

        return spy

    pair_counts = Counter()
    for n_docs in (300, 900):
        field_values = np.random.default_rng(0).integers(3, size=(n_docs, 30))
        texts = [
            text(
                [
                    f"{pos}-{doc_values[pos // 20] if pos % 20 == 9 else 'fixed'}"
                    for pos in range(600)
                ]
            )
            for doc_values in field_values
        ]
        with monkeypatch.context() as patch:
            for step in ("_screened", "_verified"):
                patch.setattr(near_duplicates, step, make_spy(step))
            actual = collect_and_check_rows(
                group_near_duplicates(documents(spark, list(enumerate(texts))))
            )

        # Each field appears in 5 of 596 shingles, so two documents reach 0.8 similarity if at most 13 fields differ.
        adjacency = (field_values[:, None] != field_values).sum(2) <= 13
        labels = np.arange(n_docs)
        while (
            (min_labels := np.where(adjacency, labels, n_docs).min(1)) < labels
        ).any():
            labels = min_labels
        assert sorted((row["doc_id"], row["class_id"]) for row in actual) == list(
            enumerate(labels)
        )
        assert pair_counts["_verified", n_docs] < 4 * n_docs, pair_counts
    assert (
        pair_counts["_screened", 900] < 4 * pair_counts["_screened", 300]
    ), pair_counts


def test_doc_id_ties_are_broken_by_smallest_text_hash(spark):
    docs = documents(
        spark,
        [(1, text(random_words(1, 100), [suffix])) for suffix in "abc"]
        + [(2, text(random_words(1, 100)))],
    )
    expected = (
        docs.filter("doc_id = 1").selectExpr("min_by(text, xxhash64(text))").first()[0]
    )
    assert [
        (row["doc_id"], row["text"])
        for row in collect_and_check_rows(drop_near_duplicates(docs))
    ] == [(1, expected)]


def test_empty_input_returns_no_rows(spark):
    assert collect_and_check_rows(group_near_duplicates(documents(spark, []))) == []
