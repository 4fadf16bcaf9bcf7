"""Near-duplicate vector detection using one HNSW graph per shard.

1. Exact duplicates are collapsed, and the distinct vectors are hash-partitioned into shards of
   bounded size. Each shard builds its graph. Vectors connected by graph edges that meet the
   similarity threshold form a *group*, identified by one of its members.
2. Every vector queries every shard, with one block of queries per task. The task first measures its
   recall against brute force, and doubles the beam width until it reaches the minimum recall.
3. A search hit makes two groups a candidate pair. Their vectors are compared in double precision,
   and the task emits only counts, so a large near-duplicate cluster is never written pair by pair.
4. Groups with a verified link are merged into connected components.

The cost of step 2 is proportional to the number of vectors times the number of shards, so make
shards as large as task memory allows.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tradetrail.llm.arrays import run_slices, union_find_roots
from tradetrail.llm.hnsw import NO_NODE, HnswGraph
from tradetrail.operators.graph import connected_components
from tradetrail.storage.scratch import materialize

# Searches use single precision, so they also return matches up to this far below the threshold.
_COSINE_TOLERANCE = 1e-4

# Maximum number of similarities that a brute-force comparison holds in memory at once.
_MAX_MATRIX_CELLS = 1 << 22

_TASK_KEY = ["length", "shard", "block"]
_SEARCH_SCHEMA = pa.schema(
    [
        *((name, pa.int32()) for name in [*_TASK_KEY, "beam"]),
        ("recall", pa.float64()),
        ("pairs", pa.list_(pa.struct([("src", pa.binary()), ("dst", pa.binary())]))),
    ]
)
_VERIFICATION_SCHEMA = pa.schema(
    [("node", pa.binary()), ("links", pa.int64()), ("other", pa.binary())]
)


@dataclass(frozen=True)
class SearchSettings:
    """Settings for the cosine similarity threshold, shard size and count, and recall checks."""

    threshold: float = 0.95
    shard_vectors: int = 100_000
    min_shards: int = 4
    first_beam: int = 16
    min_recall: float = 0.98
    audit_queries: int = 256


def find_near_duplicate_vectors(
    vectors: DataFrame, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Return `n_links`, `component_id` and `kept` for every (`vec_id`, `embedding`) row.

    `n_links` counts the other rows found with a cosine similarity at or above the threshold,
    including exact duplicates. `component_id` is the minimum id in the row's connected component,
    and a row is `kept` if that is its own id.

    Null, empty and zero vectors, and vectors with a null or non-finite element, match nothing.
    Vectors of different lengths never match. Rows with null or duplicate ids are still matched by
    their vectors, and a component with only null ids has a null `component_id`. Other columns are
    dropped.
    """
    index = build_index(vectors, settings)
    links = _verify_candidates(
        index, search_all_shards(index, settings), settings.threshold
    )
    edges = links.select("node", "other").dropna().toDF("src", "dst")
    components = materialize(
        connected_components(edges).toDF("group", "component", "groups")
    )

    # These joins read materialized tables, so AQE can split the skewed partition of a huge component.
    nodes = materialize(
        index.join(components, "group", "left")
        .join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .select(
            "node",
            "least_id",
            F.coalesce("component", "group").alias("component"),
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        )
    )
    min_ids = materialize(
        nodes.groupBy("component").agg(F.min("least_id").alias("component_id"))
    )
    annotated = _with_node_ids(vectors).join(
        materialize(nodes.join(min_ids, "component")), "node", "left"
    )
    component_id = F.coalesce("component_id", "vec_id")
    return annotated.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def build_index(
    vectors: DataFrame, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Build and materialize the graphs: one row per distinct vector, with `neighbours` per layer."""
    distinct = materialize(
        _with_node_ids(vectors)
        .where("node IS NOT NULL")
        .groupBy("node")
        .agg(F.first("vector"), F.count("*"), F.min("vec_id"))
        .toDF("node", "vector", "copies", "least_id")
    )
    num_shards = F.lit(
        max(settings.min_shards, math.ceil(distinct.count() / settings.shard_vectors))
    )
    sharded = distinct.withColumns(
        {
            "length": F.size("vector"),
            "shard": F.pmod(F.hash("node"), num_shards),
            "shards": num_shards,
        }
    )

    def build_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("node")
        unit_vectors = _normalize_vectors(shard["vector"])
        graph = HnswGraph.build(unit_vectors)
        groups = shard["node"].take(
            _group_similar_nodes(graph, unit_vectors, settings.threshold)
        )
        return shard.append_column("group", groups).append_column(
            "neighbours", graph.to_lists()
        )

    schema = f"{sharded.schema.toNullable().toDDL()}, group binary, neighbours array<array<int>>"
    index = _group_without_coalescing(sharded, "length", "shard").applyInArrow(
        build_shard, schema
    )
    return materialize(index)


def search_all_shards(
    index: DataFrame, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Return `beam`, measured `recall` and candidate group `pairs` per `shard` and query `block`."""
    all_shards = F.explode(F.expr("sequence(0, shards - 1)"))
    node_cols = ["node", "vector", "group"]
    graphs = index.select(
        "length", "shard", all_shards.alias("block"), *node_cols, "neighbours"
    )
    queries = index.select("length", all_shards, "shard", *node_cols).toDF(
        *_TASK_KEY, *node_cols
    )

    def search(key: tuple, shard: pa.Table, block: pa.Table) -> pa.Table:
        if not shard.num_rows or not block.num_rows:
            return _SEARCH_SCHEMA.empty_table()
        result = _search_shard(shard.sort_by("node"), block.sort_by("node"), settings)
        return pa.Table.from_pylist(
            [dict(zip(_TASK_KEY, key)) | result], _SEARCH_SCHEMA
        )

    cogrouped = _group_without_coalescing(graphs, *_TASK_KEY).cogroup(
        _group_without_coalescing(queries, *_TASK_KEY)
    )
    return materialize(
        cogrouped.applyInArrow(search, from_arrow_schema(_SEARCH_SCHEMA))
    )


def _group_without_coalescing(df: DataFrame, *keys: str) -> GroupedData:
    """Group by `keys` without letting AQE coalesce partitions, which are small but CPU-heavy."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(num_partitions, *keys).groupBy(*keys)


def _with_node_ids(vectors: DataFrame) -> DataFrame:
    """Return each row's `vector` and its digest, `node`, which is null for zero or invalid vectors."""
    vector = F.col("embedding")
    is_finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    digest = F.unhex(F.sha2(vector.cast("string"), 224))
    node = F.when(is_finite & F.exists(vector, lambda x: x != 0), digest)
    return vectors.select("vec_id", node.alias("node"), vector.alias("vector"))


def _verify_candidates(
    index: DataFrame, search_results: DataFrame, threshold: float
) -> DataFrame:
    """Verify candidate pairs and return partial link counts and edges between groups.

    Each row either adds `links` to a `node`, or connects the group `node` to the group `other`.
    A task compares the candidate groups of two shards, and receives each of their vectors once.
    """
    cross_group_pairs = search_results.select(*_TASK_KEY, F.inline("pairs")).select(
        "length",
        *(bound_fn("shard", "block") for bound_fn in (F.least, F.greatest)),
        *(bound_fn("src", "dst") for bound_fn in (F.least, F.greatest)),
    )
    self_pairs = index.where("node != group").select(
        "length", "shard", "shard", "group", "group"
    )
    pairs = materialize(
        cross_group_pairs.union(self_pairs).toDF(*_TASK_KEY, "src", "dst").distinct()
    )
    task_groups = pairs.select(
        *_TASK_KEY, F.explode(F.array("src", "dst")).alias("group")
    ).distinct()
    members = index.select("group", "node", "copies", "vector").join(
        materialize(task_groups), "group"
    )

    def verify(candidates: pa.Table, vectors: pa.Table) -> pa.Table:
        return _count_links(candidates, vectors.sort_by("group"), threshold)

    cogrouped = _group_without_coalescing(pairs, *_TASK_KEY).cogroup(
        _group_without_coalescing(members, *_TASK_KEY)
    )
    return materialize(
        cogrouped.applyInArrow(verify, from_arrow_schema(_VERIFICATION_SCHEMA))
    )


def _normalize_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """L2-normalize vectors of equal dimension, scaling first to avoid overflow and underflow."""
    matrix = (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _group_similar_nodes(
    graph: HnswGraph, unit_vectors: np.ndarray, threshold: float
) -> np.ndarray:
    base_layer = graph.layers[0]
    cosines = np.column_stack(
        [
            np.einsum("nd,nd->n", unit_vectors, unit_vectors[neighbours])
            for neighbours in base_layer.T
        ]
    )
    node, slot = np.nonzero((base_layer != NO_NODE) & (cosines >= threshold))
    return union_find_roots(len(unit_vectors), node, base_layer[node, slot])


def _search_shard(shard: pa.Table, block: pa.Table, settings: SearchSettings) -> dict:
    """Search with the first beam width that passes two recall checks, or fall back to brute force.

    One check uses real queries. Since these may have no matches, the other uses synthetic queries:
    indexed vectors rotated so that their similarity to the original is exactly the threshold.
    """
    graph = HnswGraph.from_lists(
        _normalize_vectors(shard["vector"]), shard["neighbours"]
    )
    shard_size = shard.num_rows
    queries = _normalize_vectors(block["vector"])
    min_cosine = settings.threshold - _COSINE_TOLERANCE
    sources, targets = (
        t["group"].combine_chunks().dictionary_encode() for t in (block, shard)
    )
    group_by_node = targets.indices.to_numpy()

    def find_hits(
        vectors: np.ndarray, labels: np.ndarray, beam_width: int
    ) -> np.ndarray:
        """Return the distinct (query label, matched group) pairs, each encoded as one integer."""
        matches = graph.within(vectors, min_cosine, beam_width)
        if beam_width >= shard_size:
            matches = _brute_force_search(vectors, graph.vectors, min_cosine)
        pair_codes = [
            np.unique(labels[query] * shard_size + group_by_node[node])
            for query, node in matches
        ]
        return np.unique(np.concatenate(pair_codes))

    probe_ids = np.arange(settings.audit_queries)
    probe_sets = [
        queries[: len(probe_ids)],
        _rotate_randomly(graph.vectors, settings.threshold, len(probe_ids)),
    ]
    ground_truth = [find_hits(probes, probe_ids, shard_size) for probes in probe_sets]

    def measure_recall(beam_width: int) -> float:
        hit_masks = [
            np.isin(expected, find_hits(probes, probe_ids, beam_width))
            for probes, expected in zip(probe_sets, ground_truth)
        ]
        return min((mask.mean() for mask in hit_masks if len(mask)), default=1.0)

    beam_width = settings.first_beam
    while (
        recall := measure_recall(beam_width)
    ) < settings.min_recall and beam_width < shard_size:
        beam_width *= 2
    source, target = np.divmod(
        find_hits(queries, sources.indices.to_numpy().astype(int), beam_width),
        shard_size,
    )
    pairs = zip(
        sources.dictionary.take(source).tolist(),
        targets.dictionary.take(target).tolist(),
    )
    return {
        "beam": beam_width,
        "recall": recall,
        "pairs": [(a, b) for a, b in pairs if a != b],
    }


def _rotate_randomly(unit_vectors: np.ndarray, cosine: float, count: int) -> np.ndarray:
    """Sample `count` vectors and rotate each by arccos(`cosine`) in a random direction."""
    rng = np.random.default_rng(0)
    samples = unit_vectors[rng.integers(len(unit_vectors), size=count)]
    orthogonal = rng.normal(size=samples.shape)
    orthogonal -= samples * (orthogonal * samples).sum(axis=1, keepdims=True)
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True).clip(min=1e-9)
    return cosine * samples + math.sqrt(1 - cosine**2) * orthogonal


def _iter_similarity_masks(
    left: np.ndarray, right: np.ndarray, min_cosine: float
) -> Iterator[tuple]:
    """For each chunk of `left`, yield its offset and a mask of the pairs that meet `min_cosine`."""
    chunk_size = max(1, _MAX_MATRIX_CELLS // len(right))
    for start in range(0, len(left), chunk_size):
        yield start, left[start : start + chunk_size].astype(
            right.dtype
        ) @ right.T >= min_cosine


def _brute_force_search(
    queries: np.ndarray, nodes: np.ndarray, min_cosine: float
) -> Iterator[tuple]:
    for start, is_similar in _iter_similarity_masks(queries, nodes, min_cosine):
        query, node = np.nonzero(is_similar)
        yield start + query, node


def _count_links(pairs: pa.Table, members: pa.Table, threshold: float) -> pa.Table:
    unit_vectors = _normalize_vectors(members["vector"])
    row_counts = members["copies"].to_numpy()
    groups = members["group"].combine_chunks().dictionary_encode()
    group_slices = dict(
        zip(groups.dictionary.tolist(), run_slices(groups.indices.to_numpy()))
    )
    link_counts = np.zeros(len(unit_vectors), np.int64)
    group_edges = []
    for src, dst in zip(pairs["src"].to_pylist(), pairs["dst"].to_pylist()):
        left = group_slices[src]
        right = group_slices[dst]
        is_linked = False
        for start, is_similar in _iter_similarity_masks(
            unit_vectors[left], unit_vectors[right], threshold
        ):
            rows = slice(left.start + start, left.start + start + len(is_similar))
            if src == dst:
                np.fill_diagonal(is_similar[:, start:], False)
            elif is_similar.any():
                link_counts[right] += row_counts[rows] @ is_similar
                is_linked = True
            link_counts[rows] += is_similar @ row_counts[right]
        if is_linked:
            group_edges.append({"node": src, "links": 0, "other": dst})
    counts = pa.table(
        [members["node"], link_counts, pa.nulls(len(link_counts), pa.binary())],
        schema=_VERIFICATION_SCHEMA,
    )
    return pa.concat_tables(
        [
            counts.filter(link_counts > 0),
            pa.Table.from_pylist(group_edges, _VERIFICATION_SCHEMA),
        ]
    )
