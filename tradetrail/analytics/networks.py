"""Graph analytics on the issuer-owner relationships reported in filings."""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradetrail.frames import union_all
from tradetrail.operators import graph
from tradetrail.operators.groups import salted_join
from tradetrail.reports import clusters, front_page
from tradetrail.schemas import OWNER_ISSUER_KEY
from tradetrail.storage.scratch import materialize


def ties(clean_df: DataFrame) -> DataFrame:
    """Return distinct issuer-to-owner edges with nonzero CIKs. A company can have either role."""
    valid_df = clean_df.filter((F.col("issuer_cik") != 0) & (F.col("owner_cik") != 0))
    return valid_df.select("issuer_cik", "owner_cik").distinct().toDF("src", "dst")


def insider_networks(clean_df: DataFrame) -> DataFrame:
    """Return each CIK's connected component, with the component's size and issuer count."""
    edges_df = materialize(ties(clean_df))
    components_df = graph.connected_components(edges_df).toDF(
        "cik", "network_id", "network_size"
    )
    issuer_counts_df = (
        components_df.join(edges_df.select(F.col("src").alias("cik")).distinct(), "cik")
        .groupBy("network_id")
        .agg(F.count("*").alias("network_issuers"))
    )
    enriched_df = salted_join(components_df, issuer_counts_df, ["network_id"], ["cik"])
    return enriched_df.select(*components_df.columns, "network_issuers")


def compute_centrality(clean_df: DataFrame) -> DataFrame:
    """Compute the degree and PageRank score of each CIK."""
    return graph.page_rank(ties(clean_df)).toDF("cik", "neighbours", "score")


def _page_key(kind: str) -> Column:
    return F.struct(F.lit(kind).alias("page_kind"), F.col(f"{kind}_cik").alias("cik"))


def compute_click_depths(
    transactions_df: DataFrame,
    flows_df: DataFrame,
    latest_trade_date: dt.date | None,
    latest_purchase_date: dt.date | None,
) -> DataFrame:
    """Compute each issuer and owner page's click depth from the front pages' default views."""
    issuer_page = _page_key("issuer")
    owner_page = _page_key("owner")
    notable_trades_df = front_page.notable_trades(transactions_df, latest_trade_date)
    leaders_df = front_page.flow_leaders(
        flows_df, latest_trade_date, front_page.LEADER_WINDOWS[:1]
    )
    clusters_df = clusters.screen_clusters(
        transactions_df, latest_purchase_date, [clusters.DEFAULT_WINDOW_DAYS]
    )
    seed_nodes_df = union_all(
        [
            notable_trades_df.select(
                F.explode(F.array(issuer_page, owner_page)).alias("node")
            ),
            front_page.top_net_flows(leaders_df).select(issuer_page.alias("node")),
            clusters_df.select(issuer_page.alias("node")),
        ]
    )
    pairs_df = transactions_df.select(*OWNER_ISSUER_KEY).distinct()
    distances_df = graph.distances(
        pairs_df.select(issuer_page.alias("src"), owner_page.alias("dst")),
        seed_nodes_df,
    )
    return distances_df.select("node.*", (F.col("distance") + 1).alias("link_depth"))
