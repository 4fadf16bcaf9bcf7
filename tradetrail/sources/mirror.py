"""Read a file mirror of the archive as a landing zone.

    <root>/archive/daily-index/2026/QTR2/form.20260601.idx
    <root>/archive/data/<cik>/<accession without hyphens>/index.json
    <root>/archive/data/<cik>/<accession without hyphens>/<name>.xml
    <root>/market/<name>.csv

Each file is treated as a successful response fetched at its modification time. An index file with
a single blank line marks a day without filings; a missing file means the day has not landed.
Listing and opening many small files is slow, so use the landing tables for long histories.
"""

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F

from tradetrail.functions.links import ARCHIVE
from tradetrail.sources.landing import HTTP_OK, Landing

_INDEX_GLOB = f"form.{'[0-9]' * 8}.idx"
_XML_GLOB = "*.[xX][mM][lL]"

# Number of low bits in `line_id` for the position within the file. The high bits hold `fetch_id`.
_POSITION_BITS = 40


def _create_reader(spark: SparkSession, glob_pattern: str) -> DataFrameReader:
    return spark.read.options(recursiveFileLookup=True, pathGlobFilter=glob_pattern)


def _read_responses(
    spark: SparkSession, directory: str, glob_pattern: str
) -> DataFrame:
    path = F.col("path")
    return (
        _create_reader(spark, glob_pattern)
        .load(directory, "binaryFile")
        .select(
            F.xxhash64(path).alias("id"),
            F.regexp_extract(path, rf"(/{ARCHIVE}/data/[^/]+/[^/]+)/[^/]+\z", 1).alias(
                "filing_dir"
            ),
            F.substring_index(path, "/", -1).alias("file_name"),
            F.col("modificationTime").alias("fetched_at"),
            F.lit(HTTP_OK).alias("http_status"),
            F.col("content").cast("string").alias("body"),
        )
    )


def _index_date(file_name: Column) -> Column:
    return F.to_date(F.regexp_extract(file_name, "[0-9]{8}", 0), "yyyyMMdd")


def _fetch_id(file_name: Column) -> Column:
    return F.unix_date(_index_date(file_name)).cast("bigint").alias("fetch_id")


def _read_index_lines(spark: SparkSession, directory: str) -> DataFrame:
    """Read index lines, numbering them per file split so no task has to read a whole file."""
    lines = (
        _create_reader(spark, _INDEX_GLOB)
        .text(directory)
        .select(
            _fetch_id(F.col("_metadata.file_name")),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("read_order"),
            F.col("value").alias("line_text"),
        )
    )
    split_row_number = F.row_number().over(
        Window.partitionBy("fetch_id", "split").orderBy("read_order")
    )
    line_id = (
        F.shiftleft("fetch_id", _POSITION_BITS) + 2 * F.col("split") + split_row_number
    )
    return lines.select(line_id.alias("line_id"), "fetch_id", "line_text")


def read_mirror(spark: SparkSession, root: str) -> Landing:
    index_dir = f"{root}/{ARCHIVE}/daily-index"
    filings_dir = f"{root}/{ARCHIVE}/data"
    file_name = F.col("file_name")
    response_columns = ["fetched_at", "http_status"]
    return Landing(
        fetches=_read_responses(spark, index_dir, _INDEX_GLOB).select(
            _fetch_id(file_name),
            _index_date(file_name).alias("index_date"),
            *response_columns,
        ),
        lines=_read_index_lines(spark, index_dir),
        listings=_read_responses(spark, filings_dir, "index.json").select(
            F.col("id").alias("listing_id"), "filing_dir", *response_columns, "body"
        ),
        documents=_read_responses(spark, filings_dir, _XML_GLOB).withColumnRenamed(
            "id", "document_id"
        ),
    )


def read_market_files(spark: SparkSession, root: str) -> DataFrame:
    """Read the mirror's market downloads with the `market_fetches` schema."""
    return _read_responses(spark, f"{root}/market", "*.csv").select(
        F.col("id").alias("download_id"), "fetched_at", "http_status", "body"
    )
