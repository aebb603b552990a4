import math
import random

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from xxhash import xxh3_64_intdigest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    random_words,
    collect_and_check_rows,
    text,
)
from tests.support import make_df, collect_sorted_rows
from wardflow.llm import additive_model, toxicity
from wardflow.llm.additive_model import AdditiveModel
from wardflow.llm.labelled import sample_labelled_docs
from wardflow.llm.quality import (
    FEATURE_NAMES,
    quality_score,
    extract_text_features,
    train_quality,
)
from wardflow.llm.toxicity import toxicity_score, train_toxicity

LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"
EDGE_CASE_LABELS = [
    (None, 0, 1),
    (900, None, None),
    (905, 1, 0),
    (905, 1, 0),
    (77777, 0, 1),
]
# Made-up words used as placeholders for insults.
INSULTS = ["grok", "Blarg!", "snivelwit", "dunderpate,"]


def scores_by_id(spark, rows, score_col) -> dict:
    scored_rows = collect_and_check_rows(
        documents(spark, rows).withColumn("score", score_col)
    )
    assert len(scored_rows) == len(rows)
    assert all(0 <= row["score"] <= 1 for row in scored_rows)
    return {row["doc_id"]: row["score"] for row in scored_rows}


def make_toxic_text(seed: int, num_words: int) -> str:
    words = random_words(seed, num_words)
    rng = random.Random(seed)
    for _ in range(2 + num_words // 60):
        words.insert(rng.randrange(num_words + 1), rng.choice(INSULTS))
    return text(words)


def test_toxicity_model_classifies_held_out_texts(spark):
    rows = [
        (
            n,
            (
                make_toxic_text(n, 20 + n % 300)
                if n % 5 == 0
                else text(random_words(n, 20 + n % 300))
            ),
        )
        for n in range(600)
    ]
    near_duplicates = [
        (1000 + n, f"harmless neighbours {make_toxic_text(1, 200)} copy{n}")
        for n in range(40)
    ]
    hard_negatives = [
        (2000, "groking unblarg snivelwitty dunderpates"),
        (2001, "harmless neighbours " * 3),
    ]
    labels = (
        [(n, None, int(n % 5 == 0)) for n in range(400)]
        + [(n, None, 1) for n, _ in near_duplicates]
        + EDGE_CASE_LABELS
    )
    rows += near_duplicates + hard_negatives + EDGE_CASE_ROWS
    model = train_toxicity(
        documents(spark, rows), make_df(spark, LABELS_SCHEMA, labels)
    )
    scores = scores_by_id(spark, rows, toxicity_score(model))
    assert sum((scores[n] >= 0.5) == (n % 5 == 0) for n in range(400, 600)) >= 196
    assert scores[900] == scores[901] == scores[2000] == scores[2001] < 0.5


def pack_word_hashes(words: list[str]) -> bytes:
    return b"".join(
        xxh3_64_intdigest(word.lower().strip("!,").encode()).to_bytes(8, "little")
        for word in words
    )


def test_downweights_near_duplicates_but_not_texts_sharing_a_footer(spark):
    rows_with_footer = [
        (n, text(random_words(n, 30), random_words(5000, 12))) for n in range(1000)
    ]
    near_duplicates = [
        (1000 + n, text(random_words(5001, 200), [f"copy{n % 2}"])) for n in range(8)
    ]
    sample = make_df(
        spark,
        "doc_id bigint, text string, label int",
        [(*row, 1) for row in rows_with_footer + near_duplicates],
    )
    weights = collect_sorted_rows(
        toxicity._add_duplicate_weights(sample), "doc_id", "weight"
    )
    assert [weight / toxicity._WEIGHT_SCALE for _, weight in weights] == [1] * 1000 + [
        1 / 8
    ] * 8


def test_toxicity_scores_match_windowed_compression_with_configured_dictionary_size(
    spark,
):
    rows = [
        (n, make_toxic_text(n, 5 + n) if n % 3 == 0 else text(random_words(n, 5 + n)))
        for n in range(150)
    ]
    labels = make_df(
        spark, LABELS_SCHEMA, [(n, None, int(n % 3 == 0)) for n in range(150)]
    )
    model = train_toxicity(
        documents(spark, rows), labels, favoured_words=3, common_words=20
    )
    toxic_dict = model.dictionaries.toxic
    ordinary_dict = model.dictionaries.ordinary
    assert (
        len(toxic_dict) == len(ordinary_dict) == 8 * 23
        and toxic_dict[24:] == ordinary_dict[24:]
    )
    assert {toxic_dict[offset : offset + 8] for offset in (0, 8, 16)} < {
        pack_word_hashes([insult]) for insult in INSULTS
    }

    def compressed_size(words: list[str], dict_bytes: bytes) -> int:
        params = zstandard.ZstdCompressionParameters(
            strategy=zstandard.STRATEGY_GREEDY,
            min_match=6,
            window_log=17,
            hash_log=17,
            chain_log=16,
            search_log=4,
        )
        dictionary = zstandard.ZstdCompressionDict(
            dict_bytes, zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(compression_params=params)
        compressor = zstandard.ZstdCompressor(
            dict_data=dictionary, compression_params=params
        )
        return len(compressor.compress(pack_word_hashes(words) + bytes(64)))

    expected = {}
    for doc_id, content in rows:
        windows = [
            content.split()[start : start + 32]
            for start in range(0, len(content.split()), 32)
        ]
        savings = [
            compressed_size(window, ordinary_dict) - compressed_size(window, toxic_dict)
            for window in windows
        ]
        bytes_saved = sum(saving for saving in savings if saving >= model.threshold)
        features = (
            1,
            math.log(1 + bytes_saved),
            math.log(1 + len(windows)) if bytes_saved else 0,
        )
        expected[doc_id] = 1 / (
            1
            + math.exp(
                -sum(
                    weight * feature for weight, feature in zip(model.weights, features)
                )
            )
        )
    assert scores_by_id(spark, rows, toxicity_score(model)) == pytest.approx(expected)
    assert min(expected.values()) < 0.5 < max(expected.values())


def test_quality_model_classifies_held_out_texts(spark):
    def make_text(n: int) -> str:
        words = random_words(n, 20 + n % 200)
        low_quality_texts = [
            " | ".join(words),
            text(words).upper(),
            text(words[:1] * len(words)),
        ]
        return low_quality_texts[n % 3] if n % 5 == 0 else text(words)

    rows = [(n, make_text(n)) for n in range(600)] + EDGE_CASE_ROWS
    labels = [(n, int(n % 5 > 0), None) for n in range(400)] + EDGE_CASE_LABELS
    model = train_quality(documents(spark, rows), make_df(spark, LABELS_SCHEMA, labels))
    scores = scores_by_id(spark, rows, quality_score(model))
    assert sum((scores[n] >= 0.7) == (n % 5 > 0) for n in range(400, 600)) >= 198
    assert scores[900] == scores[901]


@pytest.mark.parametrize("rows", [[], [(1, "some words"), (2, None)]])
def test_scores_default_to_high_quality_and_non_toxic_without_labels(spark, rows):
    docs = documents(spark, rows)
    labels = make_df(spark, LABELS_SCHEMA, [])
    assert set(
        scores_by_id(spark, rows, quality_score(train_quality(docs, labels))).values()
    ) <= {1}
    assert set(
        scores_by_id(spark, rows, toxicity_score(train_toxicity(docs, labels))).values()
    ) <= {0}


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    docs = documents(spark, [(n // 2, f"text {n}") for n in range(400)])
    labels = make_df(spark, LABELS_SCHEMA, [(n, n % 2, 0) for n in range(200)])
    first, second = (
        collect_sorted_rows(
            sample_labelled_docs(
                docs, labels.repartition(num_partitions), "quality", 30
            )
        )
        for num_partitions in (1, 3)
    )
    assert first == second
    assert len({doc_id for doc_id, _, _ in first}) == len(first) == 30


def test_extracts_features_from_short_and_empty_texts():
    features, empty_text_features = extract_text_features(
        pa.array(["Go go go go go go | 42\n", ""])
    )
    expected = {
        "capitals": 1 / 23,
        "digits": 2 / 23,
        "symbols": 1 / 23,
        "line_ends": 1 / 23,
        "words": 8,
    }
    expected |= {
        "word_length": 15 / 8,
        "short_words": 1,
        "letterless_words": 2 / 8,
        "distinct_words": 4 / 8,
    }
    expected |= {
        "commonest_word": 5 / 8,
        "doubled_words": 4 / 8,
        "repeated_phrases": 1 / 8,
    }
    assert {
        name: value
        for name, value in zip(FEATURE_NAMES, features, strict=True)
        if value
    } == pytest.approx(expected)
    assert not empty_text_features.any()


def test_additive_model_learns_pairwise_interaction():
    features = np.random.default_rng(0).uniform(-1, 1, (3000, 8))
    labels = (features[:, 2] * features[:, 5] > 0).astype(int)
    model = AdditiveModel.fit(features[:2000], labels[:2000])
    assert (2, 5) in model.tables
    assert np.mean((model.probability(features[2000:]) > 0.5) == labels[2000:]) > 0.93


def test_additive_model_matches_reference_gradient_boosting(monkeypatch):
    monkeypatch.setattr(additive_model, "CYCLES", 4)
    rng = random.Random(0)
    rows = [[rng.randrange(5) for _ in range(3)] for _ in range(201)]
    labels = [int(row[0] * row[1] + row[2] + rng.gauss(0, 2) > 6) for row in rows]
    model = AdditiveModel.fit(np.array(rows, float), np.array(labels))
    log_odds = [math.log(sum(labels) / labels.count(0))] * len(rows)

    def grow_tree(
        row_indices: list[int],
        features: tuple[int, ...],
        probs: list[float],
        depth: int,
    ) -> None:
        def sum_residuals(subset: list[int]) -> float:
            return sum(labels[i] - probs[i] for i in subset)

        def leaf_value(subset: list[int]) -> float:
            return sum_residuals(subset) / (
                sum(probs[i] * (1 - probs[i]) for i in subset)
                + additive_model.LEAF_L2_PENALTY
            )

        split_points = [
            (feature, threshold)
            for feature in features
            for threshold in range(4)
            if depth
        ]
        splits = [
            [
                [i for i in row_indices if (rows[i][f] > threshold) == side]
                for side in (0, 1)
            ]
            for f, threshold in split_points
        ]
        best_split = max(
            [[row_indices], *splits],
            key=lambda split: sum(
                sum_residuals(subset) * leaf_value(subset) for subset in split
            ),
        )
        if len(best_split) == 1:
            step = additive_model.LEARNING_RATE * leaf_value(row_indices)
            for i in row_indices:
                log_odds[i] += step
        else:
            for subset in best_split:
                grow_tree(subset, features, probs, depth - 1)

    for terms in (
        [term for term in model.tables if len(term) == order] for order in (1, 2)
    ):
        assert len(terms) == 3
        for term in terms * 4:
            grow_tree(
                list(range(len(rows))),
                term,
                [1 / (1 + math.exp(-logit)) for logit in log_odds],
                2,
            )
    expected = [1 / (1 + math.exp(-logit)) for logit in log_odds]
    assert model.probability(np.array(rows, float)).tolist() == pytest.approx(expected)
