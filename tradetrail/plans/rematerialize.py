"""Re-ingest the landing zone into an existing lake and report before/after partition counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradetrail.plans.ingest import ingest
from tradetrail.plans.lake import aggregate_partitions
from tradetrail.sources.landing import Landing
from tradetrail.storage.workspace import Workspace


def rematerialize(workspace: Workspace, landing: Landing) -> DataFrame:
    """Ingest every landed day, and report each partition as `replaced`, `added` or `kept`."""
    counts_before = aggregate_partitions(
        workspace.lake.snapshot(), F.count("*").alias("rows_before")
    )
    status = ingest(workspace, landing)
    counts_after = aggregate_partitions(
        workspace.lake.snapshot(),
        F.count("*").alias("rows_after"),
        F.count_distinct("accession_number").alias("filings_after"),
    )
    outcome = (
        F.when(~F.col("outcome").eqNullSafe("written"), "kept")
        .when(F.col("rows_before").isNull(), "added")
        .otherwise("replaced")
    )
    return (
        counts_after.join(counts_before, "filed_date", "left")
        .join(status, "filed_date", "left")
        .withColumn("outcome", outcome)
        .select("filed_date", "outcome", "rows_before", "rows_after", "filings_after")
    )
