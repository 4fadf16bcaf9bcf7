"""Streaming document validation, with hourly counts to detect outages and format drift.

Two queries are chained. The first parses each document once and appends its verdict to an
exactly-once file sink; the invalid documents there, with their bodies, serve as the quarantine.
The second counts that sink's rows. Its state is only a few rows per hour, so it needs no
watermark and never drops late responses.
"""

import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from pyspark.sql.streaming import StreamingQuery

from tradetrail.functions.dates import utc_date, utc_hour
from tradetrail.schemas import TABLE_SCHEMAS
from tradetrail.sources.ownership import INVALID_VERDICTS, build_validation_report
from tradetrail.storage.folders import Folder
from tradetrail.storage.keyed import KeyedTable
from tradetrail.storage.workspace import Workspace
from tradetrail.streaming.arrivals import BATCH_BYTES, build_checkpointed_writer

# Every state store partition is committed on every batch, so use only a few for the counts,
# rather than the thousands that a session sized for the lake would use.
STATE_PARTITIONS = 8

_VERDICT_SCHEMA = StructType(
    [*TABLE_SCHEMAS["filing_documents"], StructField("verdict", StringType())]
)


def _get_verdict_log_folder(workspace: Workspace) -> Folder:
    return workspace.folder / "live" / "parse_health" / "verdicts"


def get_hourly_counts_table(workspace: Workspace) -> KeyedTable:
    return workspace.table(
        "live/parse_health/result", ["fetch_date", "fetch_hour", "verdict"]
    )


def read_quarantined_documents(workspace: Workspace) -> DataFrame:
    """Return one row per invalid document received, with its body and verdict."""
    verdicts = workspace.spark.read.schema(_VERDICT_SCHEMA).parquet(
        _get_verdict_log_folder(workspace).path
    )
    return verdicts.filter(F.col("verdict").isin(*INVALID_VERDICTS))


def start_validation(
    workspace: Workspace, documents: DataFrame, every: str | None = None
) -> StreamingQuery:
    writer = build_checkpointed_writer(
        build_validation_report(documents), workspace, "validation", every
    )
    return writer.format("parquet").start(_get_verdict_log_folder(workspace).path)


def start_hourly_counts(
    workspace: Workspace, every: str | None = None
) -> StreamingQuery:
    session = workspace.spark.newSession()
    fetched_at = F.col("fetched_at")
    session.conf.set("spark.sql.shuffle.partitions", STATE_PARTITIONS)
    counts = (
        session.readStream.schema(_VERDICT_SCHEMA)
        .option("maxBytesPerTrigger", BATCH_BYTES)
        .parquet(_get_verdict_log_folder(workspace).path)
        .groupBy(
            utc_date(fetched_at).alias("fetch_date"),
            utc_hour(fetched_at).alias("fetch_hour"),
            "verdict",
        )
        .agg(
            F.count("*").alias("responses"),
            F.min("document_id").alias("example_document_id"),
        )
    )
    writer = build_checkpointed_writer(
        counts, workspace, "parse_health", every
    ).outputMode("update")
    return writer.foreachBatch(
        lambda batch_df, _: get_hourly_counts_table(workspace).upsert(batch_df)
    ).start()


def monitor_documents(
    workspace: Workspace, documents: DataFrame, every: str | None = None
) -> None:
    """Run both queries on the available data or, given a trigger interval, until either stops."""
    validation = start_validation(workspace, documents, every)
    if every is None:
        validation.awaitTermination()
        start_hourly_counts(workspace).awaitTermination()
        return
    queries = [validation, start_hourly_counts(workspace, every)]
    try:
        while all(query.isActive for query in queries):
            time.sleep(1)
    finally:
        for query in queries:
            query.stop()
    for query in queries:
        query.awaitTermination()
