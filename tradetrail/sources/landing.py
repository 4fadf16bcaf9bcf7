"""Landing zone tables holding the filing archive's raw response to every fetch attempt."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tradetrail.sources.tables import read_documents, read_table

HTTP_OK = 200
HTTP_FORBIDDEN = 403
HTTP_NOT_FOUND = 404


@dataclass(frozen=True)
class Landing:
    """Raw landing tables. Documents may use `date_format` (e.g. MM/dd/yyyy) or yyyy-MM-dd."""

    fetches: DataFrame
    lines: DataFrame
    listings: DataFrame
    documents: DataFrame
    date_format: str | None = None

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Landing:
        return cls(
            fetches=read_table(spark, data_dir, "index_fetches"),
            lines=read_table(spark, data_dir, "index_lines"),
            listings=read_table(spark, data_dir, "filing_listings"),
            documents=read_documents(spark, data_dir),
        )
