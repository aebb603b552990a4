import random
from collections import defaultdict

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    id_sort_key,
    random_words,
    collect_and_check_rows,
    text,
    words_of,
)
from tests.support import get_final_plan
from wardflow.llm import frames, suffix_array, suffix_tree
from wardflow.llm.suffix_array import dedup_by_suffix_array
from wardflow.llm.suffix_tree import Subtree, dedup_by_suffix_tree

parametrize_dedup_methods = pytest.mark.parametrize(
    "dedup", [dedup_by_suffix_array, dedup_by_suffix_tree]
)


def assert_matches_reference(actual: list[dict], rows: list, length: int) -> None:
    def get_ngrams(content: str | None):
        words = words_of(content)
        return [
            tuple(words[start : start + length])
            for start in range(len(words) - length + 1)
        ]

    rows_by_id_desc = sorted(rows, key=lambda row: -id_sort_key(row[0]))
    first_seen = {
        ngram: id_sort_key(doc_id)
        for doc_id, content in rows_by_id_desc
        for ngram in get_ngrams(content)
    }
    assert len(actual) == len(rows)
    for row in actual:
        words, sort_key = words_of(row["original"]), id_sort_key(row["doc_id"])
        starts = [
            pos
            for pos, ngram in enumerate(get_ngrams(row["original"]))
            if first_seen[ngram] < sort_key
        ]
        removed = {pos for start in starts for pos in range(start, start + length)}
        assert (row["n_words"], row["n_removed"]) == (len(words), len(removed))
        assert [
            pos for span in row["removed"] for pos in range(span["start"], span["end"])
        ] == sorted(removed)
        assert words_of(row["text"]) == [
            word for pos, word in enumerate(words) if pos not in removed
        ]
        assert removed or row["text"] == row["original"]


def run_dedup(spark, dedup, rows: list, length: int = 50) -> list[dict]:
    docs = documents(spark, rows, "removed")
    actual = collect_and_check_rows(
        dedup(docs.withColumn("original", docs.text), length)
    )
    assert_matches_reference(actual, rows, length)
    return actual


@parametrize_dedup_methods
def test_removes_only_passages_seen_in_earlier_documents(spark, dedup):
    passage = random_words(1, 120)
    rows = [
        *EDGE_CASE_ROWS,
        (1, text(random_words(2, 30), passage)),
        (2, " intro\n\n" + "\t".join(passage[10:60]) + "\noutro\n"),
        (3, text(["before"], passage[10:59], ["after"])),
        (4, text(passage[:55], ["changed"], passage[56:], random_words(3, 60))),
        (5, text(passage[90:], random_words(3, 25))),
        (6, text(random_words(4, 60), random_words(4, 60))),
        (7, text(passage).upper()),
        (8, "la " * 70),
        (2000, text(random_words(909, 30_000)[-50:], random_words(908, 60))),
    ]
    actual = {row["doc_id"]: row for row in run_dedup(spark, dedup, rows)}
    assert [actual[doc_id]["n_removed"] for doc_id in range(1, 9)] == [
        0,
        50,
        0,
        119,
        55,
        0,
        0,
        70,
    ]
    assert actual[2]["text"] == " intro\n\noutro\n"


@parametrize_dedup_methods
@pytest.mark.parametrize("capacity", [10_000, 6])
def test_handles_dense_repeats_and_skew_from_two_word_vocabulary(
    spark, monkeypatch, dedup, capacity
):
    monkeypatch.setattr(suffix_array, "SUFFIXES_PER_BLOCK", 10 * capacity)
    monkeypatch.setattr(suffix_tree, "SUFFIXES_PER_SUBTREE", capacity)
    rng = random.Random(1)
    rows = [
        (rng.randrange(100), text(rng.choices("ab", [3, 1], k=rng.randrange(90))))
        for _ in range(80)
    ]
    actual = run_dedup(spark, dedup, rows, length=12)
    assert sum(0 < row["n_removed"] < row["n_words"] for row in actual) > 20


def test_subtree_nodes_and_maximal_repeats_match_naive_suffix_tree():
    rng = random.Random(2)
    texts = [
        tuple(rng.choices([1, 2, 3], [5, 2, 1], k=rng.randint(1, 14)))
        for _ in range(25)
    ]
    leaves = [
        (doc_id, tokens[pos:], tokens[pos - 1] if pos else -doc_id)
        for doc_id, tokens in enumerate(texts)
        for pos in range(len(tokens))
    ]
    leaves_by_path = defaultdict(set)
    children = defaultdict(set)
    for leaf, (_, suffix, _) in enumerate(leaves):
        for depth in range(3, len(suffix) + 1):
            leaves_by_path[suffix[:depth]].add(leaf)
            children[suffix[:depth]].add(suffix[depth : depth + 1] or leaf)
    nodes = [
        (len(path), sorted(leaves_by_path[path]))
        for path in leaves_by_path
        if len(children[path]) > 1
    ]

    doc_ids, suffixes, prev_tokens = zip(*leaves)
    padded = np.array([suffix + (0,) * (14 - len(suffix)) for suffix in suffixes])
    tree = Subtree.of(padded, np.array(list(map(len, suffixes))), 3)
    spans = zip(tree.depths, tree.starts, tree.ends, strict=True)
    assert sorted(
        (depth, sorted(tree.leaves[start:end])) for depth, start, end in spans
    ) == sorted(nodes)
    maximal_nodes = [
        node
        for node in nodes
        if all(
            len({values[leaf] for leaf in node[1]}) > 1
            for values in (doc_ids, prev_tokens)
        )
    ]
    expected = [
        (leaf, depth, doc_ids[leaf] > doc_ids[members[0]])
        for depth, members in maximal_nodes
        for leaf in members
    ]
    assert sorted(
        zip(*tree.maximal_repeats(np.array(doc_ids), np.array(prev_tokens)))
    ) == sorted(expected)
    assert 0 < len(maximal_nodes) < len(nodes)


def test_subtree_longest_repeats_excludes_nested_repeats():
    rng = random.Random(3)
    texts = [
        (
            rng.randrange(20),
            bytes(rng.choices([1, 2, 3], [5, 2, 1], k=rng.randint(1, 14))),
        )
        for _ in range(60)
    ]
    leaves = [
        (doc_id, tokens, pos) for doc_id, tokens in texts for pos in range(len(tokens))
    ]

    def longest_match_length(doc_id: int, tokens: bytes, pos: int) -> int:
        earlier_texts = [other for other_id, other in texts if other_id < doc_id]
        depths = range(3, len(tokens) - pos + 1)
        return max(
            (
                depth
                for depth in depths
                if any(tokens[pos : pos + depth] in other for other in earlier_texts)
            ),
            default=0,
        )

    expected = [
        (leaf, depth)
        for leaf, (doc_id, tokens, pos) in enumerate(leaves)
        if (depth := longest_match_length(doc_id, tokens, pos))
        and (pos == 0 or longest_match_length(doc_id, tokens, pos - 1) <= depth)
    ]
    padded = np.array(
        [list(tokens[pos:].ljust(14, b"\0")) for _, tokens, pos in leaves]
    )
    tree = Subtree.of(padded, np.count_nonzero(padded, axis=1), 3)
    prev_tokens = np.array(
        [
            tokens[pos - 1] if pos else -leaf
            for leaf, (_, tokens, pos) in enumerate(leaves)
        ]
    )
    assert (
        list(
            zip(
                *tree.longest_repeats(
                    np.array([doc_id for doc_id, _, _ in leaves]), prev_tokens
                )
            )
        )
        == expected
    )
    assert 0 < len(expected) < sum(longest_match_length(*leaf) > 0 for leaf in leaves)


@pytest.mark.parametrize("copies", [20, 100])
def test_repeats_per_segment_do_not_grow_with_near_duplicate_count(
    spark, monkeypatch, copies
):
    repeat_counts = []
    original_find_repeats = suffix_tree._find_repeats

    def spy_find_repeats(*args):
        repeats_df = original_find_repeats(*args)
        repeat_counts.extend(
            row["count"] for row in repeats_df.groupBy("segment").count().collect()
        )
        return repeats_df

    monkeypatch.setattr(suffix_tree, "_find_repeats", spy_find_repeats)
    passage = random_words(1, 200)
    edit_positions = random.Random(4).sample(range(200), copies)
    rows = [
        (n, text(passage[:pos], [f"changed{n}"], passage[pos + 1 :]))
        for n, pos in enumerate(edit_positions, 1)
    ]
    run_dedup(spark, dedup_by_suffix_tree, [(0, text(passage)), *rows])
    assert max(repeat_counts) == 2


def test_frequent_passage_in_distinct_contexts_is_sorted_in_bounded_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr(suffix_array, "SUFFIXES_PER_BLOCK", 20)
    group_sizes = []
    original_map_groups = suffix_array.map_groups

    def spy_map_groups(df, keys, *args):
        group_sizes.extend(row["count"] for row in df.groupBy(keys).count().collect())
        return original_map_groups(df, keys, *args)

    monkeypatch.setattr(suffix_array, "map_groups", spy_map_groups)
    rows = [
        (
            n,
            text(
                random_words(300 + n, 9),
                random_words(1, 11 + n % 2),
                [f"end{n % 50}"],
                random_words(600 + n, 9),
            ),
        )
        for n in range(300)
    ]
    actual = run_dedup(spark, dedup_by_suffix_array, rows, length=12)
    assert {0, 12, 13} <= {row["n_removed"] for row in actual}
    assert max(group_sizes) < 80


def test_spans_over_broadcast_limit_are_shuffled_and_filter_does_not_rerun_udf(
    spark, monkeypatch, settings
):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 2)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    passage_a, passage_b, passage_c = (random_words(seed, 50) for seed in range(3))
    rows = [
        (1, text(passage_a)),
        (2, text(passage_b)),
        (3, text(passage_c)),
        (4, text(passage_a, passage_b, ["kept"], passage_c)),
        (5, text(passage_b)),
    ]
    result_df = dedup_by_suffix_array(documents(spark, rows)).filter(
        "n_removed > 0 and n_removed < n_words"
    )
    result_df = result_df.select("doc_id", "text", "removed")
    plan = get_final_plan(result_df)
    assert (plan.count("ArrowEvalPython"), plan.count("Broadcast")) == (1, 0)
    assert result_df.collect() == [(4, "kept ", [(0, 100), (101, 151)])]


@parametrize_dedup_methods
def test_empty_input_returns_no_rows(spark, dedup):
    assert run_dedup(spark, dedup, []) == []
