"""Iterative graph operators. Each pass is checkpointed to shared storage, so a lost executor costs at most one pass."""

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, expr, lit

from wardflow.operators.keyed import lookup_join
from wardflow.sources.scratch import materialize, new_scratch_path

# Maximum number of equidistant label pools per node before they are merged into a single pool.
POOLS_PER_NODE = 8
# Maximum number of search passes (one per distance) before restarting on a graph with contracted junctions.
DIRECT_PASSES = 24
# Maximum degree of a contracted junction, which bounds the number of shortcuts that replace it.
MAX_CONTRACTION_DEGREE = 16


def find_roots(links: DataFrame) -> DataFrame:
    """Find each node's root by following `links` (node, parent; one row per node).

    Returns node, root and steps; root and steps are null if the path leads into a cycle. Pointer jumping quadruples
    the distance covered in each pass, so a chain of n links takes log4(n) passes.
    """
    pending = links.selectExpr("node", "parent as root", "1L as steps", "false as done")
    resolved = []
    while True:
        pointers = _union_all([pending, *resolved]).toDF(
            "root", "next_root", "next_steps", "next_done"
        )
        updated = pending
        for _ in range(3):
            updated = lookup_join(updated, pointers, "root").selectExpr(
                "node",
                "coalesce(next_root, root) as root",
                "steps + coalesce(next_steps, 0) as steps",
                "coalesce(next_done, true) as done",
            )
        updated = materialize(updated)
        resolved.append(updated.filter("done"))
        pending = updated.filter("not done")
        # Each pass resolves at least the shortest pending path to a root. If none resolved, the rest lead into cycles.
        if pending.isEmpty() or resolved[-1].isEmpty():
            return (
                _union_all(resolved)
                .drop("done")
                .unionByName(pending.select("node"), allowMissingColumns=True)
            )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node of `edges` (a, b) to `component`, the smallest node in its component, which itself gets no row.

    Each pass links every node to its smallest lower-valued neighbour and contracts the resulting trees to their roots.
    Two passes at least halve a component regardless of its diameter, and fully contracted components drop out.
    """
    merges = []
    edges = _canonicalize_edges(edges)
    while not edges.isEmpty():
        parent_links = edges.groupBy(col("b").alias("node")).agg(
            F.min("a").alias("parent")
        )
        merges.append(
            find_roots(materialize(parent_links)).selectExpr(
                "node", "root as component"
            )
        )
        edges = _canonicalize_edges(
            _relabel(_relabel(edges, "a", merges[-1]), "b", merges[-1])
        )
    components = merges.pop() if merges else edges.toDF("node", "component")
    while merges:
        components = _relabel(merges.pop(), "component", components).unionByName(
            components
        )
        components = materialize(components) if merges else components
    return components


def find_nearest_labels(
    edges: DataFrame, labels: DataFrame, starts: DataFrame
) -> DataFrame:
    """Find the nearest labels in an undirected graph for each query, identified by `asker`.

    `edges` has (a, b), `labels` has (node, label), and `starts` has (asker, node) with a few start nodes per query.
    Returns, for each query that reaches a label: `distance`, the fewest edges from one of its start nodes to a labelled
    node; `labels`, the number of distinct labels at that distance; and `label`, the smallest of them.

    Chains of degree-2 nodes are compressed and traversed in one step. Chains that end in neither a label nor a junction
    (a node of degree > 2) are pruned, which turns junctions into chain nodes; each pass halves the number of dead ends.
    The shortest-path search visits only the remaining junctions, and contracts them too if they form a long ladder. It
    propagates the ID of a pool (a set of labels) instead of the labels themselves, so a node with many labels and many
    neighbours does not produce their cross product.
    """
    pools = materialize(labels.selectExpr("node as pool", "label").distinct())
    labelled = pools.selectExpr("pool as node", "pool", "0L as distance").distinct()
    bidirectional_arcs = edges.filter("a != b").selectExpr(
        "stack(2, a, b, b, a) as (node, neighbour)"
    )
    exits = _compress_chains(
        lookup_join(bidirectional_arcs, labelled, "node", "left_anti").distinct()
    )
    starts = starts.selectExpr("asker", "node", "0L as walked")
    while not exits.filter("is_junction and is_blind").isEmpty():
        starts, arcs = _prune_dead_ends(starts, exits)
        exits = _compress_chains(arcs)
    reached, pools = _search_junctions(exits.filter("is_junction"), labelled, pools)

    entry_points = starts.union(
        _advance_to_exits(starts, exits.filter("not is_junction"))
    )
    nearest_pools = materialize(
        lookup_join(entry_points, reached, "node", "inner")
        .withColumn("distance", expr("distance + walked"))
        .groupBy("asker")
        .agg(
            F.min("distance").alias("distance"),
            expr("collect_set(struct(distance, pool)) as near"),
        )
        .selectExpr(
            "asker",
            "distance",
            "sort_array(filter(near, n -> n.distance = distance).pool) as pools",
        )
    )
    return lookup_join(
        nearest_pools,
        _count_labels(nearest_pools.select("pools").distinct(), pools),
        "pools",
    ).drop("pools")


def _advance_to_exits(starts: DataFrame, exits: DataFrame) -> DataFrame:
    return lookup_join(starts, exits, "node", "inner").selectExpr(
        "asker", "exit as node", "walked + length as walked"
    )


def _prune_dead_ends(
    starts: DataFrame, exits: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Prune dead-end chains and move start nodes out of them. Return the updated starts and the remaining arcs."""
    pruned_nodes = materialize(
        exits.filter("is_dead_end or is_blind and not is_junction")
        .select("node")
        .distinct()
    )
    outgoing_arcs = lookup_join(
        exits.filter("not is_blind"), pruned_nodes, "node", "left_semi"
    )
    starts = lookup_join(starts, pruned_nodes, "node", "left_anti").unionByName(
        _advance_to_exits(starts, outgoing_arcs)
    )
    arcs = lookup_join(exits.filter("not is_blind"), pruned_nodes, "node", "left_anti")
    return materialize(starts.select("asker", "node", "walked")), arcs.select(
        "node", "neighbour"
    )


def _compress_chains(arcs: DataFrame) -> DataFrame:
    """For each arc (node, neighbour) from an unlabelled node, find its chain's endpoint `exit` and the `length` to it.

    `is_junction` flags nodes with degree > 2, `is_dead_end` flags nodes with degree 1, and `is_blind` flags arcs
    whose exit is a dead end.
    """

    def arc_sql(tail: str, head: str) -> str:
        return f"struct({tail} as tail, {head} as head)"

    arcs = materialize(arcs)
    nodes = arcs.groupBy("node").agg(
        *map(expr, ["count(*) degree", "min(neighbour) one", "max(neighbour) other"])
    )
    # Link each arc into a degree-2 node to the outgoing arc to its other neighbour.
    transitions = (
        arc_sql("one", "node"),
        arc_sql("node", "other"),
        arc_sql("other", "node"),
        arc_sql("node", "one"),
    )
    links = materialize(
        nodes.filter("degree = 2").selectExpr(
            f"stack(2, {', '.join(transitions)}) as (node, parent)"
        )
    )
    chain_ends = find_roots(links).withColumnRenamed("node", "arc")
    exits = (
        lookup_join(arcs, nodes, "node")
        .join(chain_ends, expr(f"arc = {arc_sql('node', 'neighbour')}"), "left")
        .selectExpr(
            "node",
            "neighbour",
            "degree > 2 as is_junction",
            "degree = 1 as is_dead_end",
            "nvl(root.head, neighbour) as exit",
            "nvl(steps, 0) + 1 as length",
        )
    )
    dead_ends = nodes.filter("degree = 1").selectExpr(
        "node as exit", "true as is_blind"
    )
    return materialize(lookup_join(exits, dead_ends, "exit").fillna(False, "is_blind"))


def _search_junctions(
    exits: DataFrame, labelled: DataFrame, pools: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the distance and nearest pools of each labelled node and reachable junction, and the updated pools."""
    arcs = exits.select("node", "exit", "length")
    search = _SearchState(labelled, pools)
    if not search.spread(arcs, DIRECT_PASSES):
        (arcs, contracted_layers), search = _contract_junctions(arcs), _SearchState(
            labelled, pools
        )
        search.spread(arcs)
        for layer in reversed(contracted_layers):
            candidates = _relax_arcs(layer, search.reached()).distinct()
            candidates = candidates.withColumn(
                "least", expr("min(distance) over (partition by node)")
            )
            search.settle(
                materialize(candidates.filter("distance = least").drop("least"))
            )
    return search.reached(), search.pools


class _SearchState:
    """Tracks junctions whose nearest pools are known. Batches are appended to a scratch directory, never rewritten."""

    def __init__(self, labelled: DataFrame, pools: DataFrame):
        self.pools = pools
        self._labelled = labelled
        self._settled = labelled.limit(0)
        self._folder = new_scratch_path(labelled.sparkSession)

    def reached(self) -> DataFrame:
        """Return the labelled and settled nodes as (node, pool, distance)."""
        return self._labelled.unionByName(self._settled)

    def settle(self, nodes: DataFrame) -> DataFrame:
        """Record the nodes' distances and pools as final and return the rows written."""
        nodes, self.pools = _merge_large_pool_sets(nodes, self.pools)
        nodes.write.mode("append").parquet(self._folder)
        self._settled = nodes.sparkSession.read.schema(nodes.schema).parquet(
            self._folder
        )
        return nodes

    def spread(self, arcs: DataFrame, remaining_passes: float = math.inf) -> bool:
        """Settle junctions nearest first, one distance per pass. Return whether the search finished within the limit."""
        frontier = self._labelled
        pending = self._labelled.limit(0)
        while remaining_passes:
            candidates = pending.unionByName(_relax_arcs(arcs, frontier)).distinct()
            pending = materialize(candidates.join(self._settled, "node", "left_anti"))
            min_distance = pending.agg(F.min("distance")).first()[0]
            if min_distance is None:
                return True
            frontier = self.settle(pending.filter(col("distance") == min_distance))
            remaining_passes = remaining_passes - 1
        return False


def _relax_arcs(arcs: DataFrame, reached: DataFrame) -> DataFrame:
    """Return the pools reachable through each arc, with the distance via that arc."""
    joined = lookup_join(
        arcs, reached.withColumnRenamed("node", "exit"), "exit", "inner"
    )
    return joined.selectExpr("node", "pool", "distance + length as distance")


def _contract_junctions(arcs: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Replace junctions with distance-preserving shortcuts. Return the remaining arcs and those removed in each pass.

    Each pass contracts the junctions with a lower degree than all adjacent junctions, breaking ties by hash. This is a
    constant fraction of a ladder graph of any length. Contraction stops when a pass would remove at most 1/64 of the arcs.
    """
    layers = []
    while True:
        arcs = materialize(
            arcs.filter("node != exit")
            .groupBy("node", "exit")
            .agg(F.min("length").alias("length"))
        )
        rank_sql = f"struct(count(*) as degree, xxhash64(node, {len(layers)}) as draw, node) as rank"
        junctions = materialize(arcs.groupBy("node").agg(expr(rank_sql)))
        min_neighbour_ranks = (
            lookup_join(arcs, junctions.toDF("exit", "rank"), "exit")
            .groupBy("node")
            .agg(F.min("rank").alias("lowest"))
        )
        to_contract = junctions.join(min_neighbour_ranks, "node").filter(
            f"rank.degree <= {MAX_CONTRACTION_DEGREE} and (lowest < rank) is not true"
        )
        layer = materialize(lookup_join(arcs, to_contract, "node", "left_semi"))
        if 64 * layer.count() <= arcs.count():
            return arcs, layers
        layers.append(layer)
        incoming_arcs = lookup_join(
            layer.toDF("via", "node", "before"), junctions, "node", "left_semi"
        )
        shortcuts = incoming_arcs.join(
            layer.toDF("via", "exit", "after"), "via"
        ).selectExpr("node", "exit", "before + after")
        contracted_nodes = layer.select("node").distinct()
        remaining_arcs = lookup_join(
            lookup_join(arcs, contracted_nodes, "node", "left_anti"),
            contracted_nodes.toDF("exit"),
            "exit",
            "left_anti",
        )
        arcs = remaining_arcs.select("node", "exit", "length").union(shortcuts)


def _merge_large_pool_sets(
    frontier: DataFrame, pools: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Merge the pools of each node exceeding `POOLS_PER_NODE` into one keyed by the node, so only one ID propagates."""
    oversized_nodes = (
        frontier.groupBy("node", "distance").count().filter(f"count > {POOLS_PER_NODE}")
    )
    if oversized_nodes.isEmpty():
        return frontier, pools
    merged_pools = (
        lookup_join(frontier, oversized_nodes, "node", "left_semi")
        .join(pools, "pool")
        .selectExpr("node as pool", "label")
    )
    remapped_nodes = oversized_nodes.selectExpr("node", "node as pool", "distance")
    frontier = lookup_join(frontier, oversized_nodes, "node", "left_anti").unionByName(
        remapped_nodes
    )
    return materialize(frontier), pools.unionByName(
        materialize(merged_pools.distinct())
    )


def _count_labels(pool_sets: DataFrame, pools: DataFrame) -> DataFrame:
    """Count distinct labels per pool set: the size of its largest pool (never expanded) plus the others' extra labels."""
    pool_sizes = pools.groupBy("pool").agg(
        expr("count(*) as size"), expr("min(label) as label")
    )
    largest_pools = (
        lookup_join(pool_sets.withColumn("pool", explode("pools")), pool_sizes, "pool")
        .groupBy("pools")
        .agg(expr("max(struct(size, pool)) as largest"), expr("min(label) as label"))
    )
    largest_pools = materialize(
        largest_pools.selectExpr(
            "pools", "largest.pool as largest", "largest.size as labels", "label"
        )
    )
    extra_labels = (
        largest_pools.selectExpr(
            "pools", "largest", "explode(array_remove(pools, largest)) as pool"
        )
        .join(pools, "pool")
        .select("pools", "largest", "label")
        .distinct()
        .join(pools.toDF("largest", "label"), ["largest", "label"], "left_anti")
        .withColumn("labels", lit(1))
    )
    return (
        largest_pools.unionByName(extra_labels)
        .groupBy("pools")
        .agg(expr("sum(labels) as labels"), expr("min(label) as label"))
    )


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, orient edges so that a < b, and deduplicate them."""
    return materialize(
        edges.filter("a != b")
        .selectExpr("least(a, b) as a", "greatest(a, b) as b")
        .distinct()
    )


def _relabel(rows: DataFrame, node_col: str, components: DataFrame) -> DataFrame:
    joined = lookup_join(
        rows,
        components.selectExpr(f"node as {node_col}", "component as _component"),
        node_col,
    )
    return joined.withColumn(node_col, coalesce("_component", node_col)).select(
        *rows.columns
    )


def _union_all(dfs: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
