"""Algorithms on undirected graphs, represented as an edge DataFrame with columns `src` and `dst`.

Each iteration is a join and an aggregation. State is checkpointed to shared storage, so losing an
executor only recomputes work since the last checkpoint. Adjacency lists are never collected, so a
high-degree node only adds rows.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import count, islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradetrail.frames import union_all
from tradetrail.operators.groups import salted_join
from tradetrail.storage.scratch import ScratchSpace, materialize

# Nodes with a higher degree than this have their edges sharded across multiple tasks.
EDGES_PER_SHARD = 200_000

# Iterations per Spark plan, between checkpoints and termination checks.
RANK_STEPS_PER_SAVE = 7
HOPS_PER_SAVE = 4


def symmetrize_edges(edges: DataFrame, with_loops: bool = False) -> DataFrame:
    """Return each distinct edge in both directions, optionally with a self-loop per node."""
    endpoints = [("src", "dst"), ("dst", "src")]
    if with_loops:
        endpoints += [("src", "src"), ("dst", "dst")]
    links = [
        F.struct(F.col(src).alias("src"), F.col(dst).alias("dst"))
        for src, dst in endpoints
    ]
    return edges.select(F.inline(F.array(*links))).distinct()


def _assign_merge_labels(links: DataFrame, seed: int) -> DataFrame:
    """Assign each `node` a `label` shared with the nearby nodes it will be merged with.

    Each node points to its lowest-hash neighbour. Its label is either that neighbour or that
    neighbour's target, whichever has the lower hash. A star of any size thus gets a single label.
    """

    def sort_key(name: str) -> Column:
        return F.struct(F.xxhash64(F.lit(seed), name), F.col(name).alias("node"))

    pointers = links.groupBy("src").agg(F.min_by("dst", F.xxhash64(F.lit(seed), "dst")))
    label = F.least(sort_key("near"), sort_key("far"))["node"].alias("label")
    first_hop = pointers.toDF("node", "near")
    second_hop = pointers.toDF("near", "far")
    return salted_join(first_hop, second_hop, ["near"], ["node"], salts=2).select(
        "node", label
    )


def _contract_edges(links: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace edge endpoints with their labels, dropping self-loops and duplicates."""
    for col in ("src", "dst"):
        links = (
            links.join(labels.toDF(col, "label"), col)
            .drop(col)
            .withColumnRenamed("label", col)
        )
    return links.filter("src != dst").distinct()


def _resolve_final_labels(merges: Sequence[DataFrame], step: int = 0) -> DataFrame:
    """Map each `node` at `step` to its `final` label and the step where that became isolated."""
    labels = merges[step]
    final_label = F.struct(F.lit(step).alias("step"), "label")
    if step + 1 < len(merges):
        labels = labels.join(
            _resolve_final_labels(merges, step + 1).toDF("label", "later"),
            "label",
            "left",
        )
        final_label = F.coalesce("later", final_label)
    return labels.select("node", final_label.alias("final"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` with its `component` (the smallest node in it) and `component_size`.

    Uses randomised contraction, following Bögeholz, Brand and Todor (2020). Nodes with the same
    label are merged until no edges remain; each iteration shrinks even a long chain by a constant
    factor. The final labels are then propagated back to the original nodes.
    """
    with ScratchSpace(edges.sparkSession) as scratch:
        links, merges, edge_count = scratch.save(symmetrize_edges(edges)), [], None
        while edge_count != 0:
            merges.append(scratch.save(_assign_merge_labels(links, seed=len(merges))))
            links, edge_count = scratch.save_counting(
                _contract_edges(links, merges[-1])
            )
        labels = materialize(_resolve_final_labels(merges).select("node", "final.*"))

    component_key = ["step", "label"]
    components = labels.groupBy(*component_key).agg(
        F.min("node").alias("component"), F.count("*").alias("component_size")
    )
    return salted_join(labels, components, component_key, ["node"]).drop(*component_key)


def distances(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each `node` with its `distance` in hops from the nearest source; null if unreachable.

    Runs a breadth-first search with no depth limit. Each iteration expands the frontier by several
    hops and keeps the unvisited nodes. Self-loops carry reached nodes forward at zero cost.
    """
    scratch = ScratchSpace(edges.sparkSession)
    distance = F.col("distance")
    links = scratch.save(symmetrize_edges(edges, with_loops=True))
    visited = [
        scratch.save(sources.select("node", F.lit(0).alias("distance")).distinct())
    ]
    for depth in count(0, HOPS_PER_SAVE):
        reached = visited[-1].filter(distance == depth)
        for _ in range(HOPS_PER_SAVE):
            reached = (
                salted_join(
                    links, reached.toDF("src", "distance"), ["src"], ["dst"], salts=2
                )
                .groupBy(F.col("dst").alias("node"))
                .agg(
                    F.min(distance + (F.col("src") != F.col("dst")).cast("int")).alias(
                        "distance"
                    )
                )
            )
        new = reached.join(union_all(visited), "node", "left_anti")
        saved, frontier_size = scratch.save_counting(
            new, only=distance == depth + HOPS_PER_SAVE
        )
        visited.append(saved)
        if not frontier_size:
            break
    nodes = links.filter("src = dst").select(F.col("src").alias("node"))
    return nodes.join(union_all(visited), "node", "full")


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Return each `node` with its `degree` and PageRank `score` (mean 1), ignoring self-loops.

    The company-person graph is nearly bipartite, so power iteration oscillates and shrinks the
    error only by a factor of `damping` per step. Chebyshev acceleration needs a third as many
    steps. Stops when the residual guarantees every score's relative error is within `tolerance`.
    """
    convergence_rate = damping / (1 + math.sqrt(1 - damping**2))
    with ScratchSpace(edges.sparkSession) as scratch:
        links = scratch.save(symmetrize_edges(edges.filter("src != dst")))
        nodes = links.groupBy(F.col("src").alias("node")).agg(
            F.count("*").alias("degree")
        )
        state = scratch.save(
            nodes.withColumns({"score": F.lit(1.0), "previous": F.lit(1.0)})
        )
        sharded_edges = scratch.save(_shard_edges(links, state))
        weights, error = _chebyshev_weights(damping), math.inf
        while error > tolerance:
            steps_needed = math.log(error / tolerance, 1 / convergence_rate)
            for weight in islice(
                weights, math.ceil(min(steps_needed, RANK_STEPS_PER_SAVE))
            ):
                state = _page_rank_step(sharded_edges, state, damping, weight)
            state = scratch.save(state)
            error = _error_bound(state, damping)
        return materialize(
            state.select("node", "degree", F.col("plain").alias("score"))
        )


def _chebyshev_weights(damping: float) -> Iterator[float]:
    yield 1.0
    weight = 2.0
    while True:
        weight = 1 / (1 - damping**2 * weight / 4)
        yield weight


def _shard_count() -> Column:
    return F.ceil(F.col("degree") / EDGES_PER_SHARD).cast("int")


def _shard_edges(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Assign each edge to a shard of its source and add a self-loop per node to carry its state."""
    sharded = links.join(nodes.withColumnRenamed("node", "src"), "src").select(
        "src", "dst", F.pmod(F.hash("dst"), _shard_count()).alias("shard")
    )
    return sharded.union(nodes.select("node", "node", F.lit(0)))


def _page_rank_step(
    edges: DataFrame, state: DataFrame, damping: float, weight: float
) -> DataFrame:
    """Apply one PageRank iteration. Reads `state` once, so chained steps grow the plan linearly."""
    sharded_state = state.withColumnRenamed("node", "src").withColumn(
        "shard", F.explode(F.sequence(F.lit(0), _shard_count() - 1))
    )
    is_self_loop = F.col("src") == F.col("dst")
    contribution_sum = F.sum(F.when(~is_self_loop, F.col("score") / F.col("degree")))
    state_cols = ("degree", "score", "previous")
    state_aggs = [
        F.max(F.when(is_self_loop, F.col(name))).alias(name) for name in state_cols
    ]
    return (
        edges.join(sharded_state, ["src", "shard"])
        .groupBy(F.col("dst").alias("node"))
        .agg((1 - damping + damping * contribution_sum).alias("plain"), *state_aggs)
        .select(
            "node",
            "degree",
            "plain",
            (weight * F.col("plain") + (1 - weight) * F.col("previous")).alias("score"),
            F.col("score").alias("previous"),
        )
    )


def _error_bound(state: DataFrame, damping: float) -> float:
    """Bound the relative error of all `plain` scores (the unweighted update from `previous`).

    The degree vector is an eigenvector of the iteration. If no degree-normalised score changed by
    more than `max_delta`, each is within `max_delta * damping / (1 - damping)` of its limit.
    """
    max_delta, min_score = state.agg(
        F.max(F.abs(F.col("plain") - F.col("previous")) / F.col("degree")),
        F.min(F.col("plain") / F.col("degree")),
    ).first()
    if max_delta is None:
        return 0.0
    error = max_delta * damping / (1 - damping)
    return error / (min_score - error) if min_score > error else math.inf
