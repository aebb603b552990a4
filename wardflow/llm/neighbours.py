"""Approximate nearest neighbour search using shifted Hilbert curves.

Every distinct vector is ranked along several curves. A query's candidates are the vectors within a window of ranks
around it on each curve; they are merged and reranked by exact cosine similarity. The required window size depends on
how clustered the data is, so it is calibrated: a sample of queries is answered exactly, and the window is made just
wide enough to achieve the target recall on that sample.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    percentile,
    shiftright,
    sort_array,
    xxhash64,
)

from wardflow.llm.batches import (
    LARGE_SLICE_BYTES,
    lengths_to_offsets,
    map_groups,
    map_slices,
)
from wardflow.llm.frames import workspace
from wardflow.llm.hilbert import HilbertCurve
from wardflow.operators.keyed import lookup_join
from wardflow.sources.scratch import materialize

NUM_CURVES = 8
TARGET_RECALL = 0.97
# Maximum sample sizes for fitting the curves and for calibrating the search window.
FIT_SAMPLE_SIZE = 4096
CALIBRATION_QUERIES = 256
# Minimum search radius, in ranks on either side of a query.
LEAST_REACH = 128
RANKS_PER_BLOCK = 8192
# Approximate maximum number of queries per group. Blocks that can receive more are salted into several groups.
QUERIES_PER_GROUP = 16_384
_QUERIES_PER_MATMUL = 64
_EPSILON = 1e-12

_SCORED_SCHEMA = "asker long, entry long, score double"
_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"


def nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    k: int,
    recall: float = TARGET_RECALL,
    curves: int = NUM_CURVES,
    exact: bool = False,
) -> DataFrame:
    """Find the approximate `k` most similar other rows for each row of `vectors` (vec_id, embedding) matching `is_query`.

    Returns query_id, rank (1-based), vec_id and score (double-precision cosine similarity). Ties go to the smaller id,
    and if there are fewer than `k` other rows, all are returned. Rows are excluded if their id is null, or their vector
    is null, zero, or contains a null or non-finite value. Short vectors are zero-padded, and duplicate ids keep their
    smallest vector. Other columns are ignored regardless of name, and empty input returns no rows.

    With `exact`, the window covers every rank of a single curve, so each pair is scored once and no neighbour is missed.
    """
    spark = vectors.sparkSession
    with workspace(spark) as keep_result:
        valid_vectors = materialize(_filter_valid_vectors(vectors, is_query))
        entries = materialize(_deduplicate_vectors(valid_vectors, k))
        num_entries, num_dimensions = entries.agg(
            count("*"), F.max(F.size("vector"))
        ).first()
        if not num_entries:
            return spark.createDataFrame([], _RESULT_SCHEMA)
        ranks = materialize(
            _ranks(
                entries,
                num_entries,
                _sample_vectors(entries, FIT_SAMPLE_SIZE, num_dimensions)[1],
                1 if exact else curves,
            )
        )
        search_radius = (
            num_entries
            if exact
            else max(
                _calibrate_search_radius(entries, ranks, num_dimensions, k, recall),
                LEAST_REACH,
                k,
            )
        )
        top_entries = _select_top_k(
            _search_windows(
                entries, ranks, num_entries, num_dimensions, search_radius, k
            ).distinct(),
            "asker",
            "entry",
            k + 1,
        )
        queries = lookup_join(
            valid_vectors.filter("asked"),
            entries.selectExpr("vector", "entry as asker"),
            "vector",
        )
        neighbours = top_entries.join(entries, "entry").select(
            "asker", explode("ids").alias("vec_id"), "score"
        )
        candidates = lookup_join(
            queries.selectExpr("vec_id as query_id", "asker"),
            neighbours,
            "asker",
            "inner",
        )
        ranked = _select_top_k(
            candidates.filter("vec_id != query_id"), "query_id", "vec_id", k
        )
        return keep_result(ranked.select("query_id", "rank", "vec_id", "score"))


def _filter_valid_vectors(vectors: DataFrame, is_query: Column) -> DataFrame:
    rows = vectors.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>"), is_query
    )
    return (
        rows.toDF("vec_id", "vector", "asked")
        .filter(
            "vec_id is not null and forall(vector, x -> abs(x) < double('inf')) and exists(vector, x -> x != 0)"
        )
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"), expr("bool_or(asked) is true as asked"))
    )


def _deduplicate_vectors(rows: DataFrame, k: int) -> DataFrame:
    """Return one entry per distinct vector with its k + 1 smallest ids, since tie-breaking excludes all larger ids."""
    row_number = F.row_number().over(
        Window.partitionBy("vector", "asked").orderBy("vec_id")
    )
    return (
        rows.withColumn("place", row_number)
        .filter(col("place") <= k + 1)
        .groupBy("vector")
        .agg(
            F.min("vec_id").alias("entry"),
            F.slice(sort_array(collect_list("vec_id")), 1, k + 1).alias("ids"),
            bool_or("asked").alias("asked"),
        )
    )


def _sample_vectors(
    entries: DataFrame, size: int, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sample up to `size` entries by hash and return their ids and unit vectors."""
    sample = (
        entries.orderBy(xxhash64("entry"))
        .limit(size)
        .select("entry", "vector")
        .toArrow()
    )
    return sample["entry"].to_numpy(), _to_unit_vectors(sample["vector"], width)


def _ranks(
    entries: DataFrame, size: int, sample: np.ndarray, num_curves: int
) -> DataFrame:
    """Return each entry's 0-based rank along each curve as (curve, entry, position), using a range-partitioned sort."""
    curves = [HilbertCurve.fit(sample, seed) for seed in range(num_curves)]

    def compute_sort_keys(batch: pa.RecordBatch) -> list:
        unit_vectors = _to_unit_vectors(batch["vector"], sample.shape[1])
        keys = np.concatenate([curve.keys(unit_vectors) for curve in curves])
        # Within a cell, sort by the projection onto the curve's first direction to keep similar vectors close.
        projections = np.concatenate(
            [unit_vectors @ curve.directions[:, 0] for curve in curves]
        )
        return [
            np.repeat(np.arange(num_curves), len(batch)),
            keys,
            projections,
            np.tile(batch["entry"].to_numpy(), num_curves),
        ]

    keys = materialize(
        map_slices(
            entries,
            compute_sort_keys,
            "curve int, key long, along double, entry long",
            "vector",
        )
    )
    sorted_keys = keys.repartitionByRange(*keys.columns).sortWithinPartitions(
        *keys.columns
    )
    # The generated id has the partition id in the upper 31 bits and the row index within the partition in the lower 33.
    numbered = materialize(
        sorted_keys.select(
            "curve", "entry", monotonically_increasing_id().alias("number")
        )
    )
    partition_id = shiftright("number", 33).cast("int")
    row_index = col("number") % 2**33
    partition_sizes = dict(numbered.groupBy(partition_id).count().collect())
    partition_offsets = lit(
        lengths_to_offsets(
            [partition_sizes.get(i, 0) for i in range(max(partition_sizes))]
        )
    )
    return numbered.select(
        "curve",
        "entry",
        ((get(partition_offsets, partition_id) + row_index) % size).alias("position"),
    )


def _calibrate_search_radius(
    entries: DataFrame, ranks: DataFrame, width: int, k: int, recall: float
) -> int:
    """Return the rank radius that achieves `recall` on sampled queries, using each true neighbour's closest curve."""
    query_ids, query_vectors = _sample_vectors(
        entries.filter("asked"), CALIBRATION_QUERIES, width
    )

    def find_exact_neighbours(batch: pa.RecordBatch) -> list:
        scores = query_vectors @ _to_unit_vectors(batch["vector"], width).T
        top_indices = np.argpartition(-scores, min(k, len(batch) - 1), axis=1)[
            :, : k + 1
        ]
        neighbour_ids = batch["entry"].to_numpy()[top_indices]
        return [
            np.repeat(query_ids, top_indices.shape[1]),
            neighbour_ids.ravel(),
            np.take_along_axis(scores, top_indices, 1).ravel(),
        ]

    ground_truth = map_slices(
        entries, find_exact_neighbours, _SCORED_SCHEMA, "vector", LARGE_SLICE_BYTES
    ).filter("asker != entry")
    # Both broadcasts hold at most CALIBRATION_QUERIES * k rows per curve.
    ground_truth = ranks.join(
        broadcast(materialize(_select_top_k(ground_truth, "asker", "entry", k))),
        "entry",
    )
    rank_distances = (
        ranks.toDF("curve", "asker", "origin")
        .join(broadcast(materialize(ground_truth)), ["curve", "asker"])
        .groupBy("asker", "entry")
        .agg(expr("min(abs(position - origin)) as gap"))
    )
    return rank_distances.agg(ceil(percentile("gap", recall))).first()[0] or 0


def _search_windows(
    entries: DataFrame, ranks: DataFrame, size: int, width: int, reach: int, k: int
) -> DataFrame:
    """Route each query to the rank blocks that its window overlaps, and return its top k + 1 entries per block.

    Wider windows send more queries to each block, so queries are salted and the block is replicated for each salt.
    """
    num_salts = (
        min(entries.filter("asked").count(), RANKS_PER_BLOCK + 2 * reach)
        // QUERIES_PER_GROUP
        + 1
    )

    def block_id_sql(offset: int) -> str:
        return (
            f"least(greatest(position + {offset}, 0), {size - 1}) div {RANKS_PER_BLOCK}"
        )

    replicas_sql = f"transform(sequence(0, {num_salts - 1}), n -> struct({block_id_sql(0)} as block, n as share, false as asks))"
    query_blocks_sql = (
        f"if(asked, sequence({block_id_sql(-reach)}, {block_id_sql(reach)}), array())"
    )
    probes_sql = f"transform({query_blocks_sql}, n -> struct(n as block, pmod(hash(entry), {num_salts}) as share, true as asks))"
    salted_rows = ranks.join(entries, "entry").selectExpr(
        *ranks.columns, "vector", f"inline({replicas_sql} || {probes_sql})"
    )
    return map_groups(
        salted_rows,
        ["curve", "block", "share"],
        lambda rows: _rerank(rows, width, reach, k + 1),
        _SCORED_SCHEMA,
    )


def _rerank(rows: pa.Table, width: int, reach: int, top_k: int) -> list[np.ndarray]:
    """For each query row (flagged by `asks`), return the block's `top_k` most similar entries within its window."""
    rows = rows.sort_by([("asks", "ascending"), ("position", "ascending")])
    entry_ids, positions, is_query = (
        rows[name].to_numpy() for name in ("entry", "position", "asks")
    )
    unit_vectors = _to_unit_vectors(rows["vector"], width)
    first_query = np.count_nonzero(~is_query)
    starts, ends = np.searchsorted(
        positions[:first_query], [positions - reach, positions + reach + 1]
    )
    results = [(entry_ids[:0], entry_ids[:0], np.empty(0))]
    for batch_start in range(first_query, len(rows), _QUERIES_PER_MATMUL):
        query_slice = slice(batch_start, batch_start + _QUERIES_PER_MATMUL)
        offset = starts[batch_start]
        for query, dot_products in enumerate(
            unit_vectors[query_slice] @ unit_vectors[offset : ends[query_slice][-1]].T,
            batch_start,
        ):
            window_scores = dot_products[starts[query] - offset : ends[query] - offset]
            cutoff = max(len(window_scores) - top_k, 0)
            candidates = starts[query] + np.flatnonzero(
                window_scores >= np.partition(window_scores, cutoff)[cutoff] - _EPSILON
            )
            # Unlike the matrix product, einsum gives a pair exactly the same score in every window.
            scores = np.einsum("ij,j->i", unit_vectors[candidates], unit_vectors[query])
            top_indices = np.lexsort((entry_ids[candidates], -scores))[:top_k]
            results.append(
                (
                    np.full(len(top_indices), entry_ids[query]),
                    entry_ids[candidates[top_indices]],
                    scores[top_indices],
                )
            )
    return [np.concatenate(column) for column in zip(*results)]


def _select_top_k(
    scored_pairs: DataFrame, asker: str, candidate_column: str, top_k: int
) -> DataFrame:
    rank_window = Window.partitionBy(asker).orderBy(desc("score"), candidate_column)
    return scored_pairs.withColumn("rank", F.row_number().over(rank_window)).filter(
        col("rank") <= top_k
    )


def _to_unit_vectors(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), width))
    matrix[np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    # Scale first to avoid overflow or underflow when squaring very large or very small components.
    matrix /= np.abs(matrix).max(1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
