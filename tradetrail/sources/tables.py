"""Read the input tables from a folder containing one `<name>.parquet` file or folder per table."""

from pyspark.sql import DataFrame, SparkSession

from tradetrail.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "form4_lake")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "filing_documents")
