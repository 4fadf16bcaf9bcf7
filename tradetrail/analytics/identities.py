"""Entity resolution for related owners, who would otherwise cause false cluster-buy signals."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradetrail.operators.graph import connected_components
from tradetrail.operators.groups import latest_per_group, salted_join
from tradetrail.operators.similarity import find_similar_texts
from tradetrail.reports.clusters import (
    MIN_BUYERS,
    sessionize_purchases,
    summarise_sessions,
)
from tradetrail.schemas import OWNER_ISSUER_KEY
from tradetrail.storage.scratch import materialize

MIN_SIMILARITY = Fraction(7, 10)


def _normalize_owner_names(lake_df: DataFrame) -> DataFrame:
    """Return each issuer's owners with their latest name as lowercase alphanumeric `text`."""
    valid_df = lake_df.filter(
        (F.col("issuer_cik") != 0)
        & (F.col("owner_cik") != 0)
        & (F.col("owner_name") != "")
    )
    normalized_name = F.regexp_replace(F.lower("owner_name"), r"[^\p{L}\p{Nd}]+", "")
    return materialize(
        latest_per_group(
            valid_df,
            OWNER_ISSUER_KEY,
            ["filed_date", "accession_number", "transaction_seq"],
        )
        .select("issuer_cik", "owner_cik", normalized_name.alias("text"))
        .filter(F.length("text") >= 3)
    )


def build_similar_name_edges(
    lake_df: DataFrame, threshold: Fraction = MIN_SIMILARITY
) -> DataFrame:
    """Build edges connecting the same owners as `similar_owner_names`, without listing all pairs.

    The lowest CIK for each issuer and normalized name is its representative. Owners link to their
    representative, and representatives with similar names link to each other.
    """
    owners_df = _normalize_owner_names(lake_df)
    name_key = ["issuer_cik", "text"]
    representatives_df = materialize(
        owners_df.groupBy(*name_key).agg(F.min("owner_cik").alias("dst"))
    )
    exact_edges_df = (
        owners_df.withColumnRenamed("owner_cik", "src")
        .join(representatives_df, name_key)
        .filter("src != dst")
    )
    fuzzy_edges_df = (
        find_similar_texts(
            representatives_df.select(*name_key), "issuer_cik", threshold
        )
        .join(
            representatives_df.toDF("issuer_cik", "text_a", "src"),
            ["issuer_cik", "text_a"],
        )
        .join(
            representatives_df.toDF("issuer_cik", "text_b", "dst"),
            ["issuer_cik", "text_b"],
        )
    )
    return exact_edges_df.select("src", "dst").union(
        fuzzy_edges_df.select("src", "dst")
    )


def similar_owner_names(
    lake_df: DataFrame, threshold: Fraction = MIN_SIMILARITY
) -> DataFrame:
    """Return owner pairs within each issuer whose latest normalized names are a fuzzy match."""
    owners_df = _normalize_owner_names(lake_df)

    # Deduplicate names before comparing them, then expand only the matches into owner pairs.
    names_df = owners_df.select("issuer_cik", "text").distinct()
    exact_matches_df = names_df.select("issuer_cik", "text", "text", F.lit(1.0))
    matches_df = find_similar_texts(names_df, "issuer_cik", threshold).union(
        exact_matches_df
    )
    owner_a = F.col("owner_a")
    owner_b = F.col("owner_b")
    return (
        matches_df.join(
            owners_df.toDF("issuer_cik", "owner_a", "text_a"), ["issuer_cik", "text_a"]
        )
        .join(
            owners_df.toDF("issuer_cik", "owner_b", "text_b"), ["issuer_cik", "text_b"]
        )
        .filter((F.col("text_a") != F.col("text_b")) | (owner_a < owner_b))
        .select(
            "issuer_cik",
            F.least(owner_a, owner_b).alias("owner_cik_a"),
            F.greatest(owner_a, owner_b).alias("owner_cik_b"),
            "similarity",
        )
    )


def count_co_filers(members_df: DataFrame) -> DataFrame:
    """Count the distinct other owners who share at least one `roster` with each `owner_cik`.

    To avoid enumerating owner pairs, owners with identical sets of rosters are grouped into a
    cohort (`circle`) and counted together. Each cohort's count starts from the size of its largest
    roster, then adds the cohorts on its other rosters that are absent from the largest.
    """
    signature = F.struct(
        *(F.bit_xor(F.xxhash64(F.lit(seed), "roster")).alias(seed) for seed in "ab")
    )
    owners_df = materialize(
        members_df.groupBy("owner_cik").agg(
            signature.alias("circle"),
            F.max(F.struct("size", "roster")).alias("largest"),
        )
    )
    roster_cohorts_df = materialize(
        members_df.join(owners_df, "owner_cik")
        .groupBy("roster", "circle", F.col("largest.roster").alias("largest"))
        .agg(F.count("*").alias("people"))
    )
    other_rosters_df = roster_cohorts_df.filter(
        F.col("roster") != F.col("largest")
    ).drop("people")
    candidate_cohorts_df = roster_cohorts_df.select(
        "roster", F.col("circle").alias("visitor"), "people"
    )
    largest_roster_cohorts_df = candidate_cohorts_df.toDF(
        "largest", "visitor", "people"
    )
    extra_cohorts_df = (
        other_rosters_df.select("largest", "roster")
        .distinct()
        .join(candidate_cohorts_df, "roster")
        .join(largest_roster_cohorts_df, ["largest", "visitor"], "left_anti")
    )
    extra_counts_df = (
        other_rosters_df.join(extra_cohorts_df, ["largest", "roster"])
        .select("circle", "visitor", "people")
        .distinct()
        .groupBy("circle")
        .agg(F.sum("people").alias("extra"))
    )
    co_filer_count = F.col("largest.size") - 1 + F.zeroifnull("extra")
    owner_counts_df = salted_join(
        owners_df, extra_counts_df, ["circle"], ["owner_cik"], "left"
    )
    return owner_counts_df.select("owner_cik", co_filer_count.alias("partners"))


def joint_filer_groups(rosters_df: DataFrame) -> DataFrame:
    """Find connected components of joint filers. `rosters_df` holds each document's `owners`."""
    members_df = materialize(
        rosters_df.filter(F.size("owners") > 1)
        .select("owners")
        .distinct()
        .select(
            F.sha2(F.col("owners").cast("string"), 256).alias("roster"),
            F.size("owners").alias("size"),
            F.col("owners")[0].alias("first_owner"),
            "owners",
        )
        .select("roster", "size", "first_owner", F.explode("owners").alias("owner_cik"))
    )
    # Connect each roster as a star graph around its first owner, using only one edge per owner.
    components_df = connected_components(
        members_df.select("first_owner", "owner_cik").toDF("src", "dst")
    )
    return count_co_filers(members_df).join(
        components_df.toDF("owner_cik", "group_id", "group_size"), "owner_cik"
    )


def count_independent_buyers(
    clean_df: DataFrame, name_edges_df: DataFrame, rosters_df: DataFrame
) -> DataFrame:
    """Return cluster-buying sessions with their number of `independent_buyers`.

    Owners connected by `build_similar_name_edges` or joint filings, directly or transitively, count
    as one buyer. A session that reduces to a single buyer is a false positive.
    """
    joint_edges_df = rosters_df.filter(F.size("owners") > 1).select(
        F.col("owners")[0], F.explode("owners")
    )
    edges_df = name_edges_df.union(joint_edges_df)
    components_df = connected_components(edges_df).select(
        F.col("node").alias("owner_cik"), "component"
    )
    purchases_df = sessionize_purchases(clean_df).join(
        components_df, "owner_cik", "left"
    )
    buyer_count = F.count_distinct(F.coalesce("component", "owner_cik")).alias(
        "independent_buyers"
    )
    is_independent = F.col("independent_buyers") >= MIN_BUYERS
    return summarise_sessions(purchases_df, buyer_count).withColumn(
        "is_independent", is_independent
    )
