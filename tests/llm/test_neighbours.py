from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.support import make_df, collect_sorted_rows
from wardflow.llm import neighbours
from wardflow.llm.hilbert import hilbert_index
from wardflow.llm.neighbours import nearest_neighbours

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


@pytest.mark.parametrize(("axes", "bits"), [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(2**bits), repeat=axes)))
    index = hilbert_index(cells.T, bits)
    assert sorted(index) == list(range(len(cells)))
    assert np.all(np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(1) == 1)


@pytest.mark.parametrize(
    ("noise", "widest_reach"), [(0.2, 150), (100, 1000)], ids=["clustered", "shapeless"]
)
def test_meets_recall_target_with_bounded_search_windows(
    spark, monkeypatch, noise, widest_reach
):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(200, 24))[
        rng.integers(200, size=10_000)
    ] + noise * rng.normal(size=(10_000, 24))
    window_radii = []
    original_search = neighbours._search_windows
    monkeypatch.setattr(
        neighbours,
        "_search_windows",
        lambda *args: window_radii.append(args[-2]) or original_search(*args),
    )
    vectors_df = make_df(spark, VECTORS_SCHEMA, list(enumerate(points.tolist())))
    actual = collect_sorted_rows(
        nearest_neighbours(vectors_df, col("vec_id") % 10 == 0, 5)
    )

    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    ground_truth = {
        (query, neighbour)
        for query in range(0, 10_000, 10)
        for neighbour in np.argsort(-unit_vectors @ unit_vectors[query])[1:6]
    }
    assert [(query, rank) for query, rank, _, _ in actual] == list(
        product(range(0, 10_000, 10), range(1, 6))
    )
    assert [score for *_, score in actual] == pytest.approx(
        [unit_vectors[a] @ unit_vectors[b] for a, _, b, _ in actual], abs=1e-12
    )
    assert len(
        ground_truth & {(query, neighbour) for query, _, neighbour, _ in actual}
    ) >= 0.93 * len(ground_truth)
    assert window_radii[0] <= widest_reach


def test_hot_block_is_searched_in_bounded_groups(spark, monkeypatch):
    for name, value in {
        "LEAST_REACH": 300,
        "RANKS_PER_BLOCK": 50,
        "QUERIES_PER_GROUP": 40,
    }.items():
        monkeypatch.setattr(neighbours, name, value)
    group_sizes = []
    original_map_groups = neighbours.map_groups

    def spy_map_groups(df, keys, *args):
        group_sizes.extend(row["count"] for row in df.groupBy(keys).count().collect())
        return original_map_groups(df, keys, *args)

    monkeypatch.setattr(neighbours, "map_groups", spy_map_groups)
    points = np.random.default_rng(1).normal(size=(300, 8))
    result_df = nearest_neighbours(
        make_df(spark, VECTORS_SCHEMA, list(enumerate(points.tolist()))),
        lit(True),
        3,
        curves=2,
    )
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    assert [row[2] for row in collect_sorted_rows(result_df)] == np.argsort(
        -unit_vectors @ unit_vectors.T
    )[:, 1:4].ravel().tolist()
    assert max(group_sizes) <= 50 + 1.5 * 40


def test_exact_search_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "RANKS_PER_BLOCK", 700)
    points = np.random.default_rng(2).normal(size=(3000, 32))
    result_df = nearest_neighbours(
        make_df(spark, VECTORS_SCHEMA, list(enumerate(points.tolist()))),
        lit(True),
        5,
        exact=True,
    )
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    assert [row[2] for row in collect_sorted_rows(result_df)] == np.argsort(
        -unit_vectors @ unit_vectors.T
    )[:, 1:6].ravel().tolist()


def test_handles_ties_duplicates_and_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (None, [1.0, 0.0]),
        *((vec_id, [1.0, 0.0]) for vec_id in range(10, 60)),
    ]
    rows += [(7, [2e200]), (70, [0.0, 1.0]), (70, [0.0, 1.0]), (71, [3.0, 4.0])]
    vectors_df = make_df(spark, VECTORS_SCHEMA, rows).withColumns(
        dict.fromkeys(["vector", "asked", "score", "rank"], lit("own"))
    )
    actual = collect_sorted_rows(
        nearest_neighbours(vectors_df, col("vec_id").isin(0, 2, 4, 10, 59, 70), 3)
    )
    assert [(query, neighbour) for query, _, neighbour, _ in actual] == [
        *((10, neighbour) for neighbour in (7, 11, 12)),
        *((59, neighbour) for neighbour in (7, 10, 11)),
        *((70, neighbour) for neighbour in (71, 7, 10)),
    ]
    assert [score for *_, score in actual] == pytest.approx([1] * 6 + [0.8, 0, 0])


def test_handles_fewer_than_k_candidates_no_queries_and_empty_input(spark):
    vectors_df = make_df(spark, VECTORS_SCHEMA, [(1, [1.0, 0.0]), (2, [-1.0, 0.0])])
    assert collect_sorted_rows(
        nearest_neighbours(vectors_df, col("vec_id") == 1, 5)
    ) == [(1, 1, 2, -1.0)]
    assert collect_sorted_rows(nearest_neighbours(vectors_df, lit(False), 5)) == []
    assert (
        collect_sorted_rows(nearest_neighbours(vectors_df.limit(0), lit(True), 5)) == []
    )
