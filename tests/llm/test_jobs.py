import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import ascii_lower, words_of
from tests.support import (
    assert_matches_sql,
    append_to_extract,
    collect_sorted_rows,
    sample_extract_path,
)
from wardflow.jobs import load_reference_sql
from wardflow.llm import jobs
from wardflow.llm.__main__ import run_corpus_job
from wardflow.llm.vocabulary import resolve_tokenizer_path


def read_sample_column(table: str, key: str, column: str = "text") -> dict:
    rows = pq.read_table(f"{sample_extract_path('sf0.001')}/{table}.parquet").sort_by(
        key
    )
    return dict(zip(rows[key].to_pylist(), rows[column].to_pylist(), strict=True))


def sliding_windows(words: list[str], length: int) -> list[tuple]:
    return [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts() -> dict[int, str]:
    return read_sample_column("documents", "doc_id")


@pytest.fixture
def result(spark):
    return lambda job, *columns: collect_sorted_rows(
        job(spark, sample_extract_path("sf0.001")), *columns
    )


@pytest.mark.parametrize(
    "job",
    [
        jobs.benchmark_contamination,
        jobs.repeated_substring_report,
        jobs.infilling_round_trip,
    ],
)
def test_reports_match_reference_sql(spark, job):
    extract = sample_extract_path("sf0.001")
    assert assert_matches_sql(job(spark, extract), load_reference_sql(job), extract) > 0


@pytest.mark.parametrize(
    ("job", "label", "fold", "least_accuracy"),
    [
        (jobs.quality_scores, "quality", jobs.QUALITY_HOLDOUT_FOLD, 0.97),
        (jobs.toxicity_scores, "toxic", jobs.TOXICITY_HOLDOUT_FOLD, 0.95),
    ],
)
def test_classifiers_meet_holdout_accuracy_without_label_leakage(
    spark, extract, job, label, fold, least_accuracy
):
    def is_holdout(doc_id: int) -> bool:
        return zlib.crc32(str(doc_id).encode()) % fold[0] == fold[1]

    sample_path = sample_extract_path("sf0.01")
    true_labels = {
        row["doc_id"]: row[label]
        for row in pq.read_table(f"{sample_path}/labels.parquet").to_pylist()
    }
    scored = collect_sorted_rows(job(spark, sample_path))
    assert all(
        holdout_flag == is_holdout(doc_id) for doc_id, holdout_flag, _, _ in scored
    )
    correct = [
        predicted == true_labels[doc_id]
        for doc_id, holdout_flag, _, predicted in scored
        if holdout_flag and doc_id in true_labels
    ]
    assert sum(correct) >= least_accuracy * len(correct)

    flipped_labels = pa.Table.from_pylist(
        [
            {"doc_id": doc_id, label: value ^ is_holdout(doc_id)}
            for doc_id, value in true_labels.items()
        ]
    )
    append_to_extract(
        extract,
        documents=pq.read_table(f"{sample_path}/documents.parquet"),
        labels=flipped_labels,
    )
    assert [
        row[2] for row in collect_sorted_rows(job(spark, extract))
    ] == pytest.approx([row[2] for row in scored], abs=1e-12)


def test_contamination_matches_reference(result, texts):
    def tokenize(text: str) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in read_sample_column("benchmark", "item_id").items():
        for ngram in sliding_windows(tokenize(text), min(len(tokenize(text)), 10) or 1):
            item_ids_by_ngram[ngram].add(str(item_id))
    expected = []
    for doc_id, words in zip(texts, map(tokenize, texts.values()), strict=True):
        hits = [
            hit
            for size in set(map(len, item_ids_by_ngram))
            for hit in enumerate(sliding_windows(words, size))
            if hit[1] in item_ids_by_ngram
        ]
        hit_positions = {
            start + offset for start, ngram in hits for offset in range(len(ngram))
        }
        item_ids = sorted(
            {item for _, ngram in hits for item in item_ids_by_ngram[ngram]}
        )
        expected.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                len(item_ids),
                sha256(",".join(item_ids)),
                bool(hits),
            )
        )
    assert result(jobs.benchmark_contamination) == expected


def test_unigram_baseline_is_fit_on_training_fold(result, texts):
    tokens = {
        doc_id: [*words_of(ascii_lower(text)), None] for doc_id, text in texts.items()
    }
    is_holdout = {doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 1 for doc_id in texts}
    counts = Counter(
        token
        for doc_id, doc_tokens in tokens.items()
        if not is_holdout[doc_id]
        for token in doc_tokens
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    scored = result(jobs.language_model_scores)
    n_in_vocab = {
        doc_id: sum(token in counts for token in doc_tokens)
        for doc_id, doc_tokens in tokens.items()
    }
    assert [row[:5] for row in scored] == [
        (
            doc_id,
            is_holdout[doc_id],
            len(tokens[doc_id]),
            n_in_vocab[doc_id],
            counts.total(),
        )
        for doc_id in texts
    ]
    expected = [
        sum(math.log10((counts[token] + 0.5) / smoothed_total) for token in doc_tokens)
        for doc_tokens in tokens.values()
    ]
    assert [row[5] for row in scored] == pytest.approx(expected)


def test_near_duplicate_classes_match_brute_force(result, texts):
    def similarity(x: Counter, y: Counter) -> float:
        weights = Counter(
            (x[shingle], y[shingle]) for shingle in x.keys() | y.keys()
        ).items()
        return sum(
            n / sum(m * max(c / a, d / b) for (c, d), m in weights)
            for (a, b), n in weights
            if a and b
        )

    words = {doc_id: words_of(ascii_lower(text)) for doc_id, text in texts.items()}
    shingles = {
        doc_id: Counter(sliding_windows(doc_words, 5) or [tuple(doc_words)])
        for doc_id, doc_words in words.items()
        if doc_words
    }
    labels = {doc_id: doc_id for doc_id in texts}
    for (left_id, x), (right_id, y) in combinations(shingles.items(), 2):
        if x.keys() & y.keys() and similarity(x, y) >= 0.8 - 1e-9:
            low, high = sorted((labels[left_id], labels[right_id]))
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    assert result(jobs.near_duplicate_classes, "doc_id", "class_id") == list(
        labels.items()
    )


def test_passage_dedup_jobs_match_reference(result, texts):
    expected, seen_ngrams = [], set()
    for doc_id, words in zip(texts, map(words_of, texts.values()), strict=True):
        starts = [
            start
            for start, ngram in enumerate(sliding_windows(words, 50))
            if ngram in seen_ngrams
        ]
        removed = {start + offset for start in starts for offset in range(50)}
        deduped_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )
        expected.append((doc_id, len(words), len(removed), sha256(deduped_text)))
        seen_ngrams.update(sliding_windows(words, 50))
    assert result(jobs.repeated_substring_report) == expected
    deduped_rows = result(
        jobs.without_repeated_passages, "doc_id", "n_words", "n_removed", "text"
    )
    assert [
        (*counts, sha256(" ".join(words_of(text)))) for *counts, text in deduped_rows
    ] == expected


def test_tokenization_jobs_match_tokenizers_library(result, texts):
    word_bpe, byte_bpe = (
        Tokenizer.from_file(resolve_tokenizer_path(f"{name}.json"))
        for name in ("word_bpe_49k", "byte_bpe_50k")
    )
    encoded = [
        word_bpe.encode(text, add_special_tokens=False).ids for text in texts.values()
    ]
    assert result(jobs.bpe_round_trip) == [
        (
            doc_id,
            len(ids),
            sha256(" ".join(map(str, ids))),
            sha256(word_bpe.decode(ids, skip_special_tokens=False)),
        )
        for doc_id, ids in zip(texts, encoded, strict=True)
    ]
    token_arrays = [
        np.array([*byte_bpe.encode(text, add_special_tokens=False).ids, 0], "<u4")
        for text in texts.values()
    ]
    offsets = accumulate(map(len, token_arrays), initial=0)
    assert result(jobs.token_file_checksums) == list(
        zip(texts, offsets, map(len, token_arrays), map(zlib.crc32, token_arrays))
    )


def test_finds_nearest_neighbours_for_every_fiftieth_embedding(result):
    vectors = read_sample_column("embeddings", "vec_id", "embedding")
    unit_vectors = {
        vec_id: np.array(vector) / np.linalg.norm(vector)
        for vec_id, vector in vectors.items()
    }
    queries = [vec_id for vec_id in unit_vectors if vec_id % 50 == 0]
    actual = result(jobs.similar_embeddings)
    assert [row[:2] for row in actual] == [
        (query, rank) for query in queries for rank in range(1, 6)
    ]
    assert [score for *_, score in actual] == pytest.approx(
        [
            unit_vectors[query] @ unit_vectors[neighbour]
            for query, _, neighbour, _ in actual
        ]
    )
    fifth_best_scores = {
        query: sorted(unit_vectors[query] @ vector for vector in unit_vectors.values())[
            -6
        ]
        for query in queries
    }
    assert sum(
        score >= fifth_best_scores[query] - 1e-12 for query, _, _, score in actual
    ) >= 0.9 * len(actual)


def test_repaired_conversations_alternate_roles(result):
    role_initials = defaultdict(str)
    for conv_id, _, role in result(
        jobs.repaired_conversations, "conv_id", "position", "role"
    ):
        role_initials[conv_id] += role[0]
    assert role_initials and all(
        re.fullmatch("s?(ua)+", roles) for roles in role_initials.values()
    )


def test_job_runs_from_cli(spark, tmp_path):
    output = str(tmp_path / "result")
    run_corpus_job(
        [
            "sentence_token_counts",
            "--data-dir",
            sample_extract_path("sf0.001"),
            "--output",
            output,
        ]
    )
    assert spark.read.parquet(output).columns == ["doc_id", "n_tokens", "sections"]
