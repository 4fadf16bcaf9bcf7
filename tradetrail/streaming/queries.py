"""Run each streaming job by replaying the input tables in `data_dir` into a scratch workspace.

A replay streams a copy of its table in chunks, regardless of table size, to simulate late and
out-of-order data. Use the command line to run a job on files as they land.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradetrail.frames import local_frame
from tradetrail.plans.lake import aggregate_partitions
from tradetrail.storage.workspace import Workspace
from tradetrail.streaming import live_views, parse_health
from tradetrail.streaming.arrivals import replay_table_as_stream
from tradetrail.streaming.ingest import start_ingest

REPLAY_CHUNKS = 3


def _replay_and_read_view(
    view: live_views.LiveView, spark: SparkSession, data_dir: str
) -> DataFrame:
    workspace = Workspace.fresh(spark)
    view.start(
        workspace, replay_table_as_stream(spark, data_dir, "form4_lake", REPLAY_CHUNKS)
    ).awaitTermination()
    return view.table(workspace).read()


def stream_daily_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all fetches and return each lake partition's totals and source fetch."""
    workspace = Workspace.fresh(spark)
    fetches = replay_table_as_stream(spark, data_dir, "index_fetches", REPLAY_CHUNKS)
    start_ingest(workspace, fetches, data_dir).awaitTermination()
    lake = workspace.lake.snapshot()
    lineage_rows = [(day, metadata["fetch_id"]) for day, metadata in lake.days.items()]
    lineage_df = local_frame(spark, lineage_rows, "filed_date date, fetch_id bigint")
    stats_df = aggregate_partitions(
        lake,
        F.count("*").alias("row_count"),
        F.count_distinct("accession_number").alias("filings"),
        F.sum("shares").alias("total_shares"),
    )
    return lineage_df.join(stats_df, "filed_date")


def stream_parse_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all documents and return response counts per hour and verdict."""
    workspace = Workspace.fresh(spark)
    documents = replay_table_as_stream(
        spark, data_dir, "filing_documents", REPLAY_CHUNKS
    )
    parse_health.monitor_documents(workspace, documents)
    return parse_health.get_hourly_counts_table(workspace).read()


def stream_supersession(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the lake and return the current version of each transaction."""
    return _replay_and_read_view(live_views.SUPERSESSION, spark, data_dir)


def stream_filing_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the lake and return filing and transaction counts per filed date."""
    return _replay_and_read_view(live_views.FILING_VOLUME, spark, data_dir)


def stream_insider_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the lake and return daily flows per issuer."""
    return _replay_and_read_view(live_views.INSIDER_FLOWS, spark, data_dir)


def stream_first_buys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the lake and return each insider's first purchase per issuer."""
    return _replay_and_read_view(live_views.FIRST_BUYS, spark, data_dir)


def stream_cluster_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the lake and return the cluster-buying periods."""
    return _replay_and_read_view(live_views.CLUSTER_ALERTS, spark, data_dir)
