"""Cluster near-duplicate documents using ProbMinHash, LSH banding and exact verification.

Comparing all pairs in a bucket is quadratic in the number of duplicates, so the work is split into stages:

1. Deduplicate texts with the same words into a single node.
2. Verify every node in a bucket against the bucket's most central node. This resolves most buckets.
3. Apply an exact prefix filter to the nodes of buckets that still span several clusters. It only pairs nodes from
   different clusters that can meet the threshold. These pairs are also verified, so no edge within a bucket is missed.
4. Templated texts make that filter ineffective, so compare a node with the nodes sharing a frequent shingle a few at a
   time, and stop once it has joined their cluster.

At every stage, a small sketch prunes most dissimilar pairs, with no false negatives, before any text is shuffled.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)
from xxhash import xxh3_128_digest

from wardflow.llm.batches import to_list_array, map_groups, map_slices
from wardflow.llm.frames import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    NULL_ID_SENTINEL,
    join_on_document_key,
    broadcast_if_small,
    select_key_and_text,
    workspace,
)
from wardflow.llm.probminhash import WeightedSet, probability_jaccard, compute_signature
from wardflow.llm.words import TokenizedTexts, chain, shingle_hashes
from wardflow.operators.graph import connected_components
from wardflow.operators.keyed import earliest_per_key, lookup_join
from wardflow.sources.scratch import materialize

SLOTS_PER_BAND = 5
# Probability that two texts exactly at the threshold share no band. It drops quickly as similarity increases.
MISS_RATE = 1e-5
LINKS_PER_TASK = 1_000_000
# If a shingle would generate more pairs per node than this, the first pass uses only a sample of its nodes. Each later
# pass resamples and triples the limit, until all nodes are included.
FIRST_PARTNERS = 3
_PARITY_BITS = 4096
_EPSILON = 1e-9

_PROFILE_COLUMNS = ["shingle", "remaining", "rest", "total"]
_OTHER_PROFILE_COLUMNS = [
    "shingle",
    *(f"other_{name}" for name in _PROFILE_COLUMNS[1:]),
]


@dataclass(frozen=True)
class SimilarityConfig:
    """Matching settings: two texts match if the probability Jaccard similarity of their shingles is at least `threshold`.

    A shingle is `shingle_words` consecutive words, or the whole text if it is shorter. Words are split on ASCII
    whitespace, with A-Z lowercased. A shingle's weight is its frequency in the text.
    """

    threshold: float = 0.8
    shingle_words: int = 5

    @property
    def bands(self) -> int:
        """The minimum number of LSH bands needed to stay within `MISS_RATE`."""
        return math.ceil(
            math.log(MISS_RATE)
            / math.log(max(1 - self.threshold**SLOTS_PER_BAND, MISS_RATE))
        )

    def weighted_shingles(self, texts: pa.Array) -> list[WeightedSet]:
        """Return each text's distinct shingles and their weights."""
        tokens = TokenizedTexts.of(pc.ascii_lower(texts))
        return [
            np.unique_counts(hashes)
            for hashes in shingle_hashes(tokens, self.shingle_words)
        ]


def group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add `class_id`, the smallest id in each cluster of directly or transitively matching documents, and `class_size`.

    A text with no words matches nothing and forms a singleton cluster. Duplicate rows count towards the size.
    """
    clusters = _find_duplicate_clusters(docs, similarity).select(
        *KEY_COLUMNS, "class_id", "class_size"
    )
    defaults = {"class_id": col("doc_id"), "class_size": lit(1)}
    return join_on_document_key(docs, clusters).withColumns(
        {name: coalesce(name, value) for name, value in defaults.items()}
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one unchanged row with the smallest id from each `group_near_duplicates` cluster.

    If different texts in a cluster share that id, keep the one with the smallest xxhash64.
    """
    clusters = _find_duplicate_clusters(docs, similarity)
    unique_docs = join_on_document_key(
        docs,
        broadcast_if_small(
            clusters.filter("not is_first or copies > 1").select(*KEY_COLUMNS)
        ),
        "left_anti",
    )
    duplicate_keys = clusters.filter("is_first and copies > 1").select(*KEY_COLUMNS)
    if duplicate_keys.isEmpty():
        return unique_docs
    return unique_docs.union(
        join_on_document_key(
            docs, broadcast_if_small(duplicate_keys), "left_semi"
        ).dropDuplicates(["doc_id", "text"])
    )


def _find_duplicate_clusters(
    docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the keys in multi-row clusters, with class_id, class_size, is_first and the row count per key (`copies`)."""
    with workspace(docs.sparkSession) as keep_result:
        signatures = materialize(_compute_signatures(docs, similarity))
        nodes = earliest_per_key(
            signatures, ["digest"], KEY_COLUMNS, count("*").alias("rows")
        )
        nodes = materialize(nodes.withColumn("node", monotonically_increasing_id()))
        bucket_members = materialize(_find_shared_buckets(nodes))
        candidates = broadcast_if_small(
            bucket_members.filter("is_first_bucket").select(*KEY_COLUMNS, "node")
        )
        texts = materialize(
            select_key_and_text(docs)
            .join(candidates, KEY_COLUMNS)
            .select("node", "text")
            .distinct()
        )
        sketches = materialize(_compute_parity_sketches(texts, similarity))

        def find_matching_pairs(pairs: DataFrame, node_texts: DataFrame) -> DataFrame:
            candidate_pairs = _screened(pairs, sketches, similarity.threshold)
            return materialize(
                _verified(
                    candidate_pairs, node_texts.select("node", "text"), similarity
                )
            )

        links = find_matching_pairs(_pair_with_bucket_centres(bucket_members), texts)
        components = _find_components(links)
        unresolved_nodes = materialize(
            _find_unresolved_nodes(bucket_members, components).join(texts, "node")
        )
        if not unresolved_nodes.isEmpty():
            prefixes = materialize(_build_prefixes(unresolved_nodes, similarity))
            verify = partial(find_matching_pairs, node_texts=unresolved_nodes)
            components = _settled(
                prefixes, links, components, verify, similarity.threshold
            )

        labelled_nodes = _assign_components(nodes, components)
        cluster_stats = labelled_nodes.groupBy("component").agg(
            F.min(struct(*KEY_COLUMNS)).alias("head"), F.sum("rows").alias("size")
        )
        clusters = lookup_join(
            labelled_nodes.select("digest", "component"),
            cluster_stats.filter("size > 1"),
            "component",
            "inner",
        )
        return keep_result(
            lookup_join(
                signatures.groupBy(*KEY_COLUMNS, "digest").count(),
                clusters,
                "digest",
                "inner",
            ).selectExpr(
                *KEY_COLUMNS,
                f"nullif(head.id, {NULL_ID_SENTINEL}) as class_id",
                "size as class_size",
                "head = struct(id, version) as is_first",
                "count as copies",
            )
        )


def _compute_signatures(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute a digest of the weighted shingles and one LSH bucket per band for each text with at least one word."""
    num_bands = similarity.bands

    def hash_batch(batch: pa.RecordBatch) -> list:
        shingle_sets = similarity.weighted_shingles(batch["text"])
        digests = [
            (
                xxh3_128_digest(shingles[0].tobytes() + shingles[1].tobytes())
                if len(shingles[0])
                else None
            )
            for shingles in shingle_sets
        ]
        slots = np.stack(
            [
                compute_signature(shingles, num_bands * SLOTS_PER_BAND)
                for shingles in shingle_sets
            ]
        ).reshape(-1, SLOTS_PER_BAND)
        buckets = np.tile(np.arange(num_bands, dtype=np.uint64), len(shingle_sets))
        for column in slots.T:
            buckets = chain(buckets, column)
        return [
            *batch.select(KEY_COLUMNS).columns,
            digests,
            to_list_array(
                buckets.view(np.int64), np.arange(len(shingle_sets) + 1) * num_bands
            ),
        ]

    return map_slices(
        select_key_and_text(docs),
        hash_batch,
        f"{KEY_SCHEMA}, digest binary, buckets array<long>",
    ).dropna(subset="digest")


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return the members of multi-node buckets: bucket, size, node, its key, and the sum of its bucket sizes (`mates`)."""
    bucket_members = nodes.select(explode("buckets").alias("bucket"), "node")
    bucket_sizes = (
        bucket_members.groupBy("bucket")
        .agg(count("*").alias("size"))
        .filter("size > 1")
    )
    node_window = Window.partitionBy("node")
    return (
        lookup_join(bucket_members, bucket_sizes, "bucket", "inner")
        .withColumn("mates", F.sum("size").over(node_window))
        .withColumn(
            "is_first_bucket", col("bucket") == F.min("bucket").over(node_window)
        )
        .join(nodes.select("node", *KEY_COLUMNS), "node")
    )


def _pair_with_bucket_centres(bucket_members: DataFrame) -> DataFrame:
    """Pair each node with its buckets' centres: the nodes with the most collisions, typically the unedited originals."""
    centres = bucket_members.groupBy("bucket").agg(
        expr("max(struct(mates, node)).node as centre")
    )
    return (
        lookup_join(bucket_members, centres, "bucket")
        .filter("node != centre")
        .selectExpr("centre as a", "node as b")
        .distinct()
    )


def _verified(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the pairs (a, b) whose exact full-text similarity meets the threshold."""

    def verify_batch(batch: pa.RecordBatch) -> list:
        scores = map(
            probability_jaccard,
            *(
                similarity.weighted_shingles(batch[column])
                for column in ("other", "text")
            ),
        )
        return (
            batch.select(["a", "b"])
            .filter([score >= similarity.threshold - _EPSILON for score in scores])
            .columns
        )

    text_pairs = lookup_join(
        lookup_join(pairs, texts.toDF("a", "other"), "a", "inner"),
        texts.toDF("b", "text"),
        "b",
        "inner",
    )
    return map_slices(text_pairs, verify_batch, "a long, b long")


def _find_unresolved_nodes(
    bucket_members: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the nodes of buckets that have unverified pairs and span several clusters."""
    labelled_members = _assign_components(bucket_members.filter("size > 2"), components)
    mixed_buckets = (
        labelled_members.groupBy("bucket")
        .agg(expr("min(component) < max(component) as mixed"))
        .filter("mixed")
    )
    return (
        lookup_join(labelled_members, mixed_buckets, "bucket", "left_semi")
        .select("node", "component", "mates")
        .distinct()
    )


def _settled(
    prefixes: DataFrame,
    links: DataFrame,
    components: DataFrame,
    verify: Callable,
    threshold: float,
) -> DataFrame:
    """Merge components until `verify` has checked every cross-cluster pair that passes the prefix filter."""
    max_pairs_per_node = FIRST_PARTNERS
    while not (
        candidates := materialize(_filter_by_similarity_bound(prefixes, threshold))
    ).isEmpty():
        sample_rates = candidates.groupBy("shingle").agg(
            (max_pairs_per_node * F.max("holders") / F.sum("count")).alias("share")
        )
        hot_shingles = broadcast_if_small(materialize(sample_rates.filter("share < 1")))
        sample_hash = (
            pmod(xxhash64("node", lit(max_pairs_per_node)), lit(2**32)) / 2**32
        )
        sampled_prefixes = prefixes.join(hot_shingles, "shingle", "left").filter(
            sample_hash < coalesce("share", lit(1))
        )
        if not (
            new_links := verify(_pair_by_prefix(candidates, sampled_prefixes))
        ).isEmpty():
            links = links.union(new_links)
            components = _find_components(links)
        if hot_shingles.isEmpty():
            break
        prefixes = materialize(
            _update_prefix_clusters(
                prefixes.join(hot_shingles, "shingle", "left_semi"), components
            )
        )
        max_pairs_per_node *= 3
    return components


def _build_prefixes(
    unresolved_nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each node's prefix: the shingles that could be the rarest it shares with a similar node in another cluster.

    Each row has the count (`remaining`) and weight (`rest`) of the node's shingles that are at least as frequent, which
    bound the pair's overlap, and the node's `total` weight. `is_outsider` flags nodes outside the shingle's main
    cluster. That is the cluster of its most central node, which approximates its largest cluster.
    """

    def explode_shingles(batch: pa.RecordBatch) -> list:
        shingles, weights = zip(*similarity.weighted_shingles(batch["text"]))
        row_indices = np.repeat(np.arange(len(batch)), list(map(len, shingles)))
        nodes = batch.drop_columns("text").take(row_indices)
        total_weights = np.array(list(map(np.sum, weights)))
        return [
            *nodes.columns,
            total_weights[row_indices],
            np.concatenate(shingles).view(np.int64),
            np.concatenate(weights),
        ]

    schema = (
        "node long, component long, mates long, total long, shingle long, weight long"
    )
    shingles = materialize(map_slices(unresolved_nodes, explode_shingles, schema))
    shingle_stats = shingles.groupBy("shingle").agg(
        count("*").alias("holders"),
        expr("min(component) < max(component) as mixed"),
        # Break ties with a single number instead of a struct so that Spark avoids a sort-based aggregation.
        expr(
            f"max_by(component, cast(mates as decimal(17)) * {2**63} + component) as main"
        ),
    )
    frequency_window = Window.partitionBy("node").orderBy(desc("holders"), "shingle")
    frequency_window = frequency_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        lookup_join(shingles, shingle_stats.filter("holders > 1"), "shingle", "inner")
        .withColumns(
            {
                "remaining": count("*").over(frequency_window),
                "rest": F.sum("weight").over(frequency_window),
            }
        )
        .filter(
            col("mixed")
            & (col("rest") >= (similarity.threshold - _EPSILON) * col("total"))
        )
        .selectExpr(
            "node",
            "component",
            *_PROFILE_COLUMNS,
            "holders",
            "component != main as is_outsider",
        )
    )


def _update_prefix_clusters(prefixes: DataFrame, components: DataFrame) -> DataFrame:
    """Relabel prefixes with their current clusters, setting `is_outsider` for nodes outside a shingle's largest cluster."""
    labelled_prefixes = _assign_components(
        prefixes.drop("component", "is_outsider"), components
    )
    cluster_sizes = labelled_prefixes.groupBy("shingle", "component").count()
    largest_clusters = cluster_sizes.groupBy("shingle").agg(
        expr("max(struct(count, component)).component as main")
    )
    return (
        lookup_join(labelled_prefixes, largest_clusters, "shingle")
        .withColumn("is_outsider", expr("component != main"))
        .drop("main")
    )


def _filter_by_similarity_bound(prefixes: DataFrame, threshold: float) -> DataFrame:
    """Join each `is_outsider` prefix row to the profiles that could meet the threshold, with their node `count`.

    If the shared shingles make up fractions X and Y of two texts' weights, the similarity is at most 1 / (1/X + 1/Y - 1).
    This bound only needs each side's (remaining, rest, total) profile, so it is evaluated against a shingle's distinct
    profiles, whose cardinality stays low regardless of the number of nodes.
    """

    def inverse_overlap_sql(column_prefix: str) -> str:
        return f"{column_prefix}total / ({column_prefix}rest - {column_prefix}remaining + least(remaining, other_remaining))"

    profiles = (
        prefixes.groupBy(*_PROFILE_COLUMNS)
        .count()
        .toDF(*_OTHER_PROFILE_COLUMNS, "count")
    )
    can_meet_threshold = expr(
        f"{inverse_overlap_sql('')} + {inverse_overlap_sql('other_')} - 1"
    ) <= 1 / (threshold - _EPSILON)
    return (
        prefixes.filter("is_outsider")
        .join(profiles, "shingle")
        .filter(can_meet_threshold)
        .drop(*_PROFILE_COLUMNS[1:], "is_outsider")
    )


def _pair_by_prefix(reach: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Pair each node in `reach` with the nodes in other clusters that have one of its candidate profiles.

    Every pair has a node outside the shingle's main cluster, which avoids self-joining a large cluster.
    """
    other_prefixes = prefixes.select("node", "component", *_PROFILE_COLUMNS).toDF(
        "other_node", "other_component", *_OTHER_PROFILE_COLUMNS
    )
    return (
        lookup_join(reach, other_prefixes, _OTHER_PROFILE_COLUMNS, "inner")
        .filter("component != other_component")
        .selectExpr("least(node, other_node) as a", "greatest(node, other_node) as b")
        .distinct()
    )


def _compute_parity_sketches(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compute each node's total weight and parity sketch, a bit vector in which each distinct shingle flips one bit."""

    def sketch_batch(batch: pa.RecordBatch) -> list:
        shingles, weights = zip(*similarity.weighted_shingles(batch["text"]))
        flip_counts = (
            np.bincount((hashes % _PARITY_BITS).view(np.int64), minlength=_PARITY_BITS)
            for hashes in shingles
        )
        return [
            batch["node"],
            list(map(np.sum, weights)),
            [np.packbits(counts & 1).view(np.int64) for counts in flip_counts],
        ]

    return map_slices(texts, sketch_batch, "node long, total long, parity array<long>")


def _screened(pairs: DataFrame, sketches: DataFrame, threshold: float) -> DataFrame:
    """Filter out the pairs whose parity sketches prove that they cannot meet the threshold.

    Each differing bit implies a shingle present in only one of the two texts. With Hamming distance h and T the larger
    total weight, the similarity is at most (2T - h) / (2T + h).
    """
    sketch_pairs = lookup_join(
        pairs, sketches.withColumnRenamed("node", "a"), "a", "inner"
    )
    sketch_pairs = lookup_join(
        sketch_pairs, sketches.toDF("b", "other_total", "other_parity"), "b", "inner"
    )
    hamming_distance = expr(
        "aggregate(zip_with(parity, other_parity, (x, y) -> bit_count(x ^ y)), 0, (sum, n) -> sum + n)"
    )
    max_distance = (
        2
        * greatest("total", "other_total")
        * ((1 - threshold) / (1 + threshold) + _EPSILON)
    )
    return sketch_pairs.filter(hamming_distance <= max_distance).select("a", "b")


def _find_components(links: DataFrame) -> DataFrame:
    """Return (node, component) for materialized edges by contracting bounded partitions to stars in memory, then merging."""
    num_partitions = links.count() // LINKS_PER_TASK + 1
    partitioned_links = links.withColumn(
        "part", pmod(xxhash64("a", "b"), lit(num_partitions))
    )
    stars = materialize(
        map_groups(
            partitioned_links, ["part"], _contract_to_stars, "node long, component long"
        )
    )
    return broadcast_if_small(
        stars
        if num_partitions == 1
        else materialize(connected_components(stars.toDF("a", "b")))
    )


def _contract_to_stars(links: pa.Table) -> list[np.ndarray]:
    nodes, endpoints = np.unique(
        [links["a"].to_numpy(), links["b"].to_numpy()], return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while np.any(roots[endpoints[0]] != roots[endpoints[1]]):
        np.minimum.at(roots, roots[endpoints].max(0), roots[endpoints].min(0))
        while np.any(roots != roots[roots]):
            roots = roots[roots]
    return [nodes, nodes[roots]]


def _assign_components(nodes: DataFrame, components: DataFrame) -> DataFrame:
    return nodes.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
