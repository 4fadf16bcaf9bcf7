"""Parquet file stream sources, and trigger and checkpoint setup for streaming jobs."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tradetrail.schemas import TABLE_SCHEMAS
from tradetrail.sources.tables import read_table
from tradetrail.storage.scratch import create_scratch_folder
from tradetrail.storage.workspace import Workspace

# Maximum micro-batch size, unless a single file is larger. Bounds reprocessing after a restart.
BATCH_BYTES = 16 << 30


def read_file_stream(
    spark: SparkSession, folder: str, table: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream the files that land in `folder`, using the input table's fixed schema."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    return reader.parquet(str(folder))


def replay_table_as_stream(
    spark: SparkSession,
    data_dir: str,
    table: str,
    num_chunks: int,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream a copy of a table in `num_chunks` out-of-order chunks, to exercise a streaming job.

    To stream a table's files directly, without the cost of a copy, use `read_file_stream`.
    """
    df = read_table(spark, data_dir, table)
    replay_folder = create_scratch_folder(spark)
    chunk_id = F.pmod(F.hash(df.columns[0]), num_chunks)
    df.withColumn("piece", chunk_id).write.partitionBy("piece").parquet(
        replay_folder.path
    )
    if not replay_folder.names():
        df.write.parquet((replay_folder / "nothing").path)
    chunk_bytes = math.ceil(replay_folder.size() / num_chunks)
    return read_file_stream(
        spark, f"{replay_folder.path}/*/*.parquet", table, min(chunk_bytes, batch_bytes)
    )


def build_checkpointed_writer(
    stream: DataFrame, workspace: Workspace, job: str, interval: str | None
) -> DataStreamWriter:
    """Build a stream writer that resumes from the job's checkpoint in the workspace.

    It triggers at the given `interval`, such as '1 minute'. Without one, it processes all
    available data and stops.
    """
    checkpoint = workspace.folder / "checkpoints" / job
    writer = stream.writeStream.option("checkpointLocation", checkpoint.path)
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
