"""Profile the lake with mergeable, bounded-size sketches, in one pass without shuffling rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradetrail.functions.trades import gross_value, is_open_market

# 2^14 registers: about 8 KB per sketch, with a standard error of 0.8%.
HLL_PRECISION = 14
DISTINCT_COUNTS = {
    "owners": "owner_cik",
    "issuers": "issuer_cik",
    "filings": "accession_number",
}

PER_MILLE = (10, 500, 900, 990, 999)
# A KLL sketch of this size has a rank error within 0.01%, with 99% confidence.
QUANTILE_SKETCH_SIZE = 32_768

# This many counters keeps the count error below 0.04% of all rows, so the 0.15% threshold includes
# every filer with at least 0.2% of rows and excludes every filer with under 0.1%.
FREQUENCY_COUNTERS = 10_000
FREQUENT_SHARE = 0.0015

# Merge per-partition sketches into this many groups first, so no single task has to read them all.
MERGE_GROUPS = 256


def _merge_group() -> Column:
    return (F.spark_partition_id() % MERGE_GROUPS).alias("merge_group")


def daily_summaries(lake_df: DataFrame) -> DataFrame:
    """Compute the exact row count and the `DISTINCT_COUNTS` HLL sketches for each filing date."""
    return lake_df.groupBy("filed_date").agg(
        F.count("*").alias("row_count"),
        *(
            F.hll_sketch_agg(c, HLL_PRECISION).alias(name)
            for name, c in DISTINCT_COUNTS.items()
        ),
    )


def active_insiders(summaries_df: DataFrame) -> DataFrame:
    """Roll up `daily_summaries` into approximate monthly, quarterly and overall distinct counts."""
    period_kind = F.col("period_kind")
    period = F.when(
        period_kind != "all", F.call_function("trunc", "filed_date", period_kind)
    )
    return (
        summaries_df.withColumn(
            "period_kind", F.explode(F.lit(["month", "quarter", "all"]))
        )
        .groupBy(period_kind, period.alias("period"))
        .agg(
            F.min("filed_date").alias("first_day"),
            F.sum("row_count").alias("row_count"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in DISTINCT_COUNTS
            ),
        )
        .withColumn("period_start", F.coalesce("period", "first_day"))
        .select(period_kind, "period_start", "row_count", *DISTINCT_COUNTS)
    )


def trade_quantiles(
    resolved_df: DataFrame, per_mille: Sequence[int] = PER_MILLE
) -> DataFrame:
    """Estimate trade price, share count and value quantiles for setting plausibility thresholds."""
    measures_df = (
        resolved_df.filter(is_open_market())
        .withColumns({"price": F.col("price_per_share"), "value": gross_value()})
        .unpivot(
            "transaction_code", ["price", "shares", "value"], "measure_name", "amount"
        )
        .dropna(subset="amount")
    )
    group_cols = ["transaction_code", "measure_name"]
    probabilities = F.lit([n / 1000 for n in per_mille])
    estimates = F.kll_sketch_get_quantile_double("sketch", probabilities)
    return (
        measures_df.groupBy(*group_cols, _merge_group())
        .agg(
            F.count("*").alias("value_count"),
            F.kll_sketch_agg_double("amount", QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
        .groupBy(*group_cols)
        .agg(
            F.sum("value_count").alias("value_count"),
            F.kll_merge_agg_double("sketch", QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
        .select(
            *group_cols,
            "value_count",
            F.posexplode(estimates).alias("level", "estimate"),
        )
        .withColumn("per_mille", F.get(F.lit(list(per_mille)), "level"))
        .select(*group_cols, "per_mille", "value_count", "estimate")
    )


def frequent_filers(
    lake_df: DataFrame, min_fraction: float = FREQUENT_SHARE
) -> DataFrame:
    """Return issuers and owners estimated to account for at least `min_fraction` of raw rows."""
    filer_kinds = ["issuer", "owner"]

    def build_top_k_exprs(step: str) -> list[Column]:
        function_name = f"approx_top_k_{step}"
        num_counters = F.lit(FREQUENCY_COUNTERS)
        return [
            F.call_function(function_name, kind, num_counters).alias(kind)
            for kind in filer_kinds
        ]

    return (
        lake_df.select(*(F.col(f"{kind}_cik").alias(kind) for kind in filer_kinds))
        .groupBy(_merge_group())
        .agg(F.count("*").alias("total_rows"), *build_top_k_exprs("accumulate"))
        # Group by a constant so empty input yields no rows; a global combine would fail on it.
        .groupBy(F.lit("all"))
        .agg(F.sum("total_rows").alias("total_rows"), *build_top_k_exprs("combine"))
        .select("total_rows", *build_top_k_exprs("estimate"))
        .unpivot("total_rows", filer_kinds, "filer_kind", "filers")
        .select(
            "filer_kind",
            F.inline("filers").alias("cik", "estimated_rows"),
            "total_rows",
        )
        .filter(F.col("estimated_rows") >= min_fraction * F.col("total_rows"))
    )
