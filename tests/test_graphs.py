"""Compare graph and similarity algorithms with brute force on edge cases and issuer-owner data."""

import random
from fractions import Fraction
from itertools import combinations, pairwise

import pytest

from tests.support import brute_force
from tests.support.compare import assert_rows, sql_rows, collect_sorted_tuples
from tradetrail.analytics import queries
from tradetrail.analytics.identities import joint_filer_groups
from tradetrail.frames import local_frame
from tradetrail.operators import graph, similarity
from tradetrail.operators.sql import CLEAN_ROWS
from tradetrail.reports import sql as reports_sql


def _make_edges_df(spark, edges):
    return local_frame(spark, edges, "src bigint, dst bigint")


def _make_edge_case_graph():
    """Build a graph with a long path, large star, triangle, self-loop, duplicate and random edges."""
    rng = random.Random(5)
    return [
        *pairwise(range(300)),
        *((5000, leaf) for leaf in range(1000, 2000)),
        *combinations([-1, -2, -3], 2),
        (7000, 7000),
        (1, 0),
        (1, 0),
        *((rng.randrange(3000, 3200), rng.randrange(3000, 3200)) for _ in range(150)),
    ]


def _assert_scores(actual, edges):
    expected = brute_force.compute_pagerank(edges)
    adjacency = brute_force.build_adjacency(
        edge for edge in edges if edge[0] != edge[1]
    )
    assert {node: degree for node, degree, _ in actual} == {
        n: len(adjacency[n]) for n in expected
    }
    assert {node: score for node, _, score in actual} == pytest.approx(
        expected, rel=0.01
    )


def test_connected_components(spark):
    edges = _make_edge_case_graph()
    expected = [
        (n, min(group), len(group))
        for n, group in brute_force.connected_components(edges).items()
    ]
    assert collect_sorted_tuples(
        graph.connected_components(_make_edges_df(spark, edges))
    ) == sorted(expected)


def test_page_rank_with_sharded_high_degree_node(spark, monkeypatch):
    monkeypatch.setattr(graph, "EDGES_PER_SHARD", 64)
    edges = _make_edge_case_graph()
    _assert_scores(
        collect_sorted_tuples(graph.page_rank(_make_edges_df(spark, edges))), edges
    )


def test_distances_have_no_depth_limit(spark):
    edges = [*pairwise(range(18)), (3, 6), (50, 51)]
    sources = [0, 2, 99]
    actual_df = graph.distances(
        _make_edges_df(spark, edges), local_frame(spark, zip(sources), "node bigint")
    )
    distances = brute_force.shortest_distances(
        brute_force.build_adjacency(edges), sources
    )
    assert collect_sorted_tuples(actual_df) == sorted(
        (distances | {50: None, 51: None}).items()
    )


def test_joint_filer_groups_with_heavily_overlapping_owner_lists(spark):
    rng = random.Random(11)
    owner_lists = [
        list(range(1, 200)),
        list(range(100, 300)),
        [900],
        [901, 902],
        [901, 902],
    ]
    owner_lists += [
        sorted(rng.sample(range(1, 400), rng.randint(2, 6))) for _ in range(120)
    ]
    pairs = [pair for owners in owner_lists for pair in combinations(owners, 2)]
    partners = brute_force.build_adjacency(pairs)
    expected = [
        (cik, len(partners[cik]), min(group), len(group))
        for cik, group in sorted(brute_force.connected_components(pairs).items())
    ]
    actual_df = joint_filer_groups(
        local_frame(spark, zip(owner_lists), "owners array<bigint>")
    )
    assert collect_sorted_tuples(actual_df) == expected


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(7, 10), Fraction(1)])
@pytest.mark.parametrize("long_text", [6, similarity.LONG_TEXT])
def test_similarity_join_finds_all_matching_pairs(
    spark, monkeypatch, threshold, long_text
):
    monkeypatch.setattr(similarity, "LONG_TEXT", long_text)
    rng = random.Random(2)
    texts = {
        "".join(rng.choices("abé𝒵", [6, 6, 1, 1], k=3 + n % 14)) for n in range(400)
    }
    trigrams = {text: {text[n : n + 3] for n in range(len(text) - 2)} for text in texts}
    scored_pairs = [
        (a, b, Fraction(len(trigrams[a] & trigrams[b]), len(trigrams[a] | trigrams[b])))
        for a, b in combinations(sorted(texts), 2)
    ]
    expected = [
        (1, a, b, float(score)) for a, b, score in scored_pairs if score >= threshold
    ]
    rows = [(1, text) for text in texts] + [(2, "abab")]
    texts_df = local_frame(spark, rows, "block int, text string")
    assert expected
    assert (
        collect_sorted_tuples(
            similarity.find_similar_texts(texts_df, "block", threshold)
        )
        == expected
    )


@pytest.fixture(params=["sample_dir", "tangled_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def _pairs(data_dir):
    return {
        (row["issuer_cik"], row["owner_cik"]) for row in sql_rows(data_dir, CLEAN_ROWS)
    }


def test_insider_network_components(spark, data_dir):
    edges = [pair for pair in _pairs(data_dir) if 0 not in pair]
    issuers = {issuer for issuer, _ in edges}
    expected = [
        (cik, min(component), len(component), len(component & issuers))
        for cik, component in sorted(brute_force.connected_components(edges).items())
    ]
    assert (
        collect_sorted_tuples(queries.insider_network_components(spark, data_dir))
        == expected
    )


def test_insider_network_rank(spark, data_dir):
    edges = [pair for pair in _pairs(data_dir) if 0 not in pair]
    _assert_scores(
        collect_sorted_tuples(queries.insider_network_rank(spark, data_dir)), edges
    )


def test_linked_page_crawl(spark, data_dir):
    links = [
        (("issuer", issuer), ("owner", owner)) for issuer, owner in _pairs(data_dir)
    ]
    notable_trades = sql_rows(data_dir, reports_sql.NOTABLE_TRADES)
    top_flows = sql_rows(
        data_dir, f"FROM ({reports_sql.TOP_NET_FLOWS}) WHERE window_days = 30"
    )
    clusters = sql_rows(
        data_dir, f"FROM ({reports_sql.CLUSTER_BUYS}) WHERE window_days = 14"
    )
    seed_pages = {
        ("issuer", row["issuer_cik"]) for row in notable_trades + top_flows + clusters
    }
    seed_pages |= {("owner", row["owner_cik"]) for row in notable_trades}
    adjacency = brute_force.build_adjacency(links)
    depths = {
        page: hops + 1
        for page, hops in brute_force.shortest_distances(adjacency, seed_pages).items()
    }
    expected = [
        {"page_kind": p[0], "cik": p[1], "link_depth": depths.get(p)} for p in adjacency
    ]
    assert_rows(queries.linked_page_crawl(spark, data_dir), expected)
