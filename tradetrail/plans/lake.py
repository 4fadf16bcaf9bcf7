"""Load historical data into the partitioned lake and compute partition statistics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradetrail.frames import create_dates_df
from tradetrail.storage.daily import DailyPartitionedTable, TableSnapshot

LAKE_VIEW = "form4_transactions"


def load_history(
    lake: DailyPartitionedTable, raw_df: DataFrame, partitions_df: DataFrame
) -> None:
    """Write raw rows by filed date. Dates in `partitions_df` with no rows get empty partitions."""
    lake.replace_days(
        raw_df, [day for (day,) in partitions_df.select("filed_date").collect()]
    )


def aggregate_partitions(lake: TableSnapshot, *measures: Column) -> DataFrame:
    """Aggregate each stored partition. Empty partitions get 0 for counts and null otherwise."""
    dates_df = create_dates_df(lake.rows.sparkSession, lake.days)
    aggregated_df = lake.rows.groupBy("filed_date").agg(*measures)
    count_cols = [name for name, dtype in aggregated_df.dtypes if dtype == "bigint"]
    return dates_df.join(aggregated_df, "filed_date", "left").fillna(0, count_cols)


def inventory(lake: TableSnapshot) -> DataFrame:
    """Return summary statistics for each partition, before deduplication or filtering."""
    return aggregate_partitions(
        lake,
        F.count("*").alias("row_count"),
        F.count_distinct("accession_number").alias("filings"),
        F.count_if("is_amendment").alias("amendment_rows"),
        F.count_if(F.col("price_per_share").isNull()).alias("unpriced_rows"),
        F.min("transaction_date").alias("first_transaction_date"),
        F.max("transaction_date").alias("last_transaction_date"),
    )


def register_view(lake: TableSnapshot, view_name: str = LAKE_VIEW) -> None:
    """Register all partitions as a single temporary SQL view."""
    lake.rows.createOrReplaceTempView(view_name)
