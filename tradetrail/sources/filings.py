"""Resolve index entries to documents, build lake rows and report on skipped filings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradetrail.functions.dates import week_start
from tradetrail.operators.groups import latest_per_group, top_per_group
from tradetrail.schemas import LAKE_SCHEMA
from tradetrail.sources import ownership
from tradetrail.sources.listings import select_documents

# A filing agent whose skip rate exceeds this threshold has probably changed its format.
DRIFT_THRESHOLD_PERCENT = 2


def resolve_entries(
    entries: DataFrame,
    listings: DataFrame,
    documents: DataFrame,
    date_format: str | None = None,
) -> DataFrame:
    """Return each entry with its `document_id`, `outcome`, `is_skipped` and, if valid, `filing`.

    Withdrawn or unparseable filings are skipped. A `fetch_error` is not: the filing may be valid,
    so its day must fail and be refetched. Each document is parsed once, however often it is
    listed, before the shuffle that selects the latest response. Both sides of the final join
    are shuffled only for that join, so AQE can split partitions skewed by a heavily listed filing.
    """
    file_key = ["filing_dir", "file_name"]
    parsed = ownership.validate_documents(documents, date_format)
    latest_documents = latest_per_group(parsed, file_key, ["fetched_at", "document_id"])
    verdict = F.col("verdict")
    outcome = F.col("outcome")
    resolved_dirs = (
        select_documents(listings)
        .join(latest_documents, file_key, "left")
        .select(
            "filing_dir",
            "document_id",
            F.when(outcome != "found", outcome)
            .when(verdict.isNull() | (verdict == "not_found"), "missing_file")
            .when(verdict == "http_error", "fetch_error")
            .otherwise(verdict)
            .alias("outcome"),
            F.when(verdict == "valid", F.col("filing")).alias("filing"),
        )
    )
    return (
        entries.join(resolved_dirs, "filing_dir", "left")
        .withColumn("outcome", F.coalesce(outcome, F.lit("missing_dir")))
        .select(
            "line_id",
            "fetch_id",
            "index_date",
            "accession_number",
            "document_id",
            "outcome",
            (~outcome.isin("valid", "fetch_error")).alias("is_skipped"),
            "filing",
        )
    )


def to_lake_rows(resolved: DataFrame) -> DataFrame:
    """Flatten resolved entries into lake rows. A filing listed twice produces duplicate rows."""
    return ownership.flatten(
        resolved,
        "accession_number",
        F.col("index_date").alias("filed_date"),
        *ownership.header_columns(F.col("filing")),
    ).select(*LAKE_SCHEMA.names)


def skipped_filings(resolved: DataFrame) -> DataFrame:
    return resolved.filter("is_skipped").select(
        "line_id",
        "index_date",
        "accession_number",
        "document_id",
        F.col("outcome").alias("reason"),
    )


def compute_fetch_counters(resolved: DataFrame) -> DataFrame:
    """Count expected lake rows, attempts, skips and errors for each index fetch with entries."""
    return resolved.groupBy("fetch_id").agg(
        F.sum(F.array_size("filing.transactions")).alias("row_count"),
        F.count("*").alias("filings_attempted"),
        F.count_if("is_skipped").alias("unparseable_filings"),
        F.count_if(F.col("outcome") == "fetch_error").alias("fetch_errors"),
    )


def compute_index_coverage(resolved: DataFrame) -> DataFrame:
    """Compute daily index coverage, classifying each filing by its first entry of the day."""
    category = (
        F.when(F.col("is_skipped"), "skipped")
        .when(F.col("outcome") == "fetch_error", "fetch_errors")
        .when(F.array_size("filing.transactions") > 0, "with_transactions")
        .when(F.array_size("filing.derivatives") > 0, "derivative_only")
        .otherwise("holdings_only")
    )
    categories = (
        "with_transactions",
        "derivative_only",
        "holdings_only",
        "skipped",
        "fetch_errors",
    )
    return (
        resolved.groupBy("index_date", "accession_number")
        .agg(F.count("*").alias("entries"), F.min_by(category, "line_id").alias("kind"))
        .groupBy("index_date")
        .agg(
            F.sum("entries").alias("index_rows"),
            F.count("*").alias("filings"),
            *(F.count_if(F.col("kind") == name).alias(name) for name in categories),
        )
        .withColumn("coverage", F.col("with_transactions") / F.col("index_rows"))
    )


def detect_skip_drift(resolved: DataFrame) -> DataFrame:
    """Compute weekly skip rates per filing agent, with the top reason and an example filing.

    One agent's format change barely affects the overall daily rate but is clear in its own rate.
    """
    fetched = resolved.filter(F.col("outcome") != "fetch_error")
    filings = top_per_group(
        fetched, ["accession_number"], ["index_date", "line_id"], 1, "place"
    )
    outcome_counts = filings.groupBy(
        F.substring_index("accession_number", "-", 1).alias("agent"),
        week_start(F.col("index_date")).alias("week_start"),
        "outcome",
        "is_skipped",
    ).agg(F.count("*").alias("cases"), F.min("accession_number").alias("example"))
    is_skipped = F.col("is_skipped")
    filing_count = F.col("cases")
    weekly_stats = outcome_counts.groupBy("agent", "week_start").agg(
        F.sum(filing_count).alias("filings"),
        F.sum(F.when(is_skipped, filing_count).otherwise(0)).alias("skipped"),
        F.min(F.when(is_skipped, F.struct(-filing_count, "outcome", "example"))).alias(
            "commonest"
        ),
    )
    return weekly_stats.select(
        "agent",
        "week_start",
        "filings",
        "skipped",
        (F.col("skipped") / F.col("filings")).alias("skip_rate"),
        (F.col("skipped") * 100 > F.col("filings") * DRIFT_THRESHOLD_PERCENT).alias(
            "is_drift"
        ),
        F.col("commonest.outcome").alias("top_reason"),
        F.col("commonest.example").alias("example_accession"),
    )
