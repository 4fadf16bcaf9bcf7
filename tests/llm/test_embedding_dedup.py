import math
from collections import Counter

import numpy as np
import pyarrow as pa

from tests.llm.corpus import connected_components, id_rank
from tradetrail.frames import local_frame
from tradetrail.llm import embedding_dedup
from tradetrail.llm.embedding_dedup import SearchSettings, find_near_duplicate_vectors
from tradetrail.llm.hnsw import HnswGraph

SCHEMA = "vec_id long, embedding array<double>, node int, vector int, n_links int"


def normalize_rows(matrix):
    return matrix / np.linalg.norm(matrix, axis=-1, keepdims=True)


def table(spark, rows):
    return local_frame(spark, [(*row, 1, 2, 3) for row in rows], SCHEMA)


def normalize_vector(vector):
    is_valid = (
        vector
        and all(x is not None and math.isfinite(x) for x in vector)
        and any(vector)
    )
    return np.array(vector) / math.hypot(*vector) if is_valid else np.zeros(0)


def test_edge_counts_and_components_match_brute_force(spark):
    rng = np.random.default_rng(1)
    base_vectors = normalize_rows(rng.normal(size=(300, 16)))
    cluster = base_vectors[0] + 0.05 * rng.normal(size=(200, 16))
    near_threshold = base_vectors[:100] + 0.08 * rng.normal(size=(100, 16))
    chain = [[math.cos(step / 4), math.sin(step / 4)] for step in range(12)]
    vectors = [
        *np.vstack(
            [
                base_vectors,
                cluster,
                near_threshold,
                1e200 * base_vectors[:2],
                -base_vectors[:2],
            ]
        ).tolist(),
        *chain,
    ]
    vectors += [vectors[5]] * 30 + [[2.0], [3.0], [-1.0]]
    vectors += [
        None,
        [],
        [0.0] * 16,
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    rows = list(zip(rng.permutation(len(vectors)).tolist(), vectors))
    rows += [rows[200], (None, vectors[201]), (None, [1.0, 2.0, 3.0])]

    normalized = [normalize_vector(vector) for _, vector in rows]
    adjacency = [
        [len(a) == len(b) and a @ b >= 0.95 for b in normalized] for a in normalized
    ]
    expected = Counter()
    for i, component in enumerate(
        connected_components(len(rows), lambda a, b: adjacency[a][b])
    ):
        vec_id = rows[i][0]
        min_id = min((rows[j][0] for j in component), key=id_rank)
        expected[
            vec_id, sum(adjacency[i]) - adjacency[i][i], min_id, vec_id == min_id
        ] += 1
    settings = SearchSettings(min_shards=1, shard_vectors=250)
    actual_df = find_near_duplicate_vectors(table(spark, rows), settings)
    assert Counter(map(tuple, actual_df.collect())) == expected


def test_beam_width_increases_when_recall_is_too_low(spark):
    rows = enumerate(np.random.default_rng(2).normal(size=(3000, 48)).tolist())
    settings = SearchSettings(min_shards=2, first_beam=1)
    index = embedding_dedup.build_index(table(spark, rows), settings)
    audits = embedding_dedup.search_all_shards(index, settings).collect()
    assert index.count() == 3000 and len(audits) == 4
    assert all(
        1 < audit.beam <= 64 and audit.recall >= settings.min_recall for audit in audits
    )


def test_hnsw_graph_finds_neighbours_after_serialization_round_trip():
    rng = np.random.default_rng(3)
    vectors = normalize_rows(rng.normal(size=(2000, 32)))
    vectors[::3] = normalize_rows(vectors[0] + 0.02 * rng.normal(size=(667, 32)))
    original = HnswGraph.build(vectors)
    restored = HnswGraph.from_lists(vectors, pa.chunked_array([original.to_lists()]))
    assert len(restored.layers) == 3 and all(
        map(np.array_equal, restored.layers, original.layers)
    )

    unclustered_ids = np.flatnonzero(np.arange(2000) % 3)
    queries = normalize_rows(
        vectors[unclustered_ids] + 0.03 * rng.normal(size=(len(unclustered_ids), 32))
    )
    hits = sum(
        (unclustered_ids[query] == node).sum()
        for query, node in restored.within(queries, 0.9, beam=32)
    )
    assert hits >= 0.98 * len(unclustered_ids)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(table(spark, [])).collect() == []
