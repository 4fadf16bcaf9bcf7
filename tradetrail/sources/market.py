"""Parse and validate market downloads. Each is a CSV of the full history of daily index closes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradetrail.functions.text import to_decimal, to_iso_date
from tradetrail.sources.landing import HTTP_OK

# CSV column names, and the placeholder close values used on market holidays.
DATE_COLUMN = "observation_date"
CLOSE_COLUMN = "SP500"
MISSING_CLOSE_VALUES = ("", ".")

# Ten years of history is about 2500 closes. Downloads below this minimum are treated as truncated.
MIN_CLOSES = 1000

_CSV_FIELD_PATTERN = r',("(?:[^"]|"")*+"(?=,|\z)|[^,]*+)'


def _split_csv_line(line: Column) -> Column:
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CSV_FIELD_PATTERN))


def _unquote(field: Column) -> Column:
    return F.regexp_replace(field, r'(?s)\A"(.*)"\z', "$1")


def _column_index(name: str) -> Column:
    """Return the zero-based index of a column in the CSV header, or -1 if it is missing."""
    header = _split_csv_line(F.split("body", r"\r?\n", 2)[0])
    return (F.array_position(F.transform(header, _unquote), name) - 1).cast("int")


def parse_closes(downloads: DataFrame) -> DataFrame:
    """Parse CSV records into rows, excluding holidays. Missing or unparseable fields are null."""
    lines = downloads.filter(F.col("http_status") == HTTP_OK).select(
        "download_id",
        _column_index(DATE_COLUMN).alias("date_at"),
        _column_index(CLOSE_COLUMN).alias("close_at"),
        F.split("body", r"\r?\n").alias("lines"),
    )
    fields = _split_csv_line(F.col("line"))
    date = _unquote(F.get(fields, "date_at"))
    close = F.regexp_replace(
        _unquote(F.get(fields, "close_at")), r"(?U)\A\s+|\s+\z", ""
    )
    is_holiday = F.col("date").isNotNull() & F.col("close").isin(*MISSING_CLOSE_VALUES)
    return (
        lines.select("*", F.posexplode("lines").alias("line_number", "line"))
        .filter((F.col("line_number") > 0) & (F.col("line") != ""))
        .withColumns({"date": date, "close": close})
        .filter(~is_holiday.eqNullSafe(True))
        .select(
            "download_id",
            "line_number",
            to_iso_date(F.col("date")).alias("observation_date"),
            to_decimal(F.col("close")).alias("close_level"),
        )
    )


def validate_downloads(downloads: DataFrame, min_closes: int = MIN_CLOSES) -> DataFrame:
    """Assign a `verdict` to each download. Only an `ok` download may replace the snapshot."""
    is_invalid = F.col("observation_date").isNull() | F.col("close_level").isNull()
    download_stats = (
        parse_closes(downloads)
        .groupBy("download_id", "observation_date")
        .agg(
            F.count("*").alias("closes"),
            F.max("line_number").alias("last_line"),
            F.bool_or(is_invalid).alias("is_bad"),
        )
        .groupBy("download_id")
        .agg(
            F.sum("closes").alias("close_count"),
            F.count_if(F.col("closes") > 1).alias("repeated_dates"),
            F.max_by("observation_date", "last_line").alias("through_date"),
            F.bool_or("is_bad").alias("has_bad_record"),
        )
    )
    has_columns = (_column_index(DATE_COLUMN) >= 0) & (_column_index(CLOSE_COLUMN) >= 0)
    verdict = (
        F.when(F.col("http_status") != HTTP_OK, "http_error")
        .when(~F.col("has_columns") | F.col("has_bad_record"), "unreadable")
        .when(F.col("close_count") < min_closes, "too_short")
        .otherwise("ok")
    )
    is_readable = F.col("verdict").isin("too_short", "ok")
    summary_columns = ("close_count", "repeated_dates", "through_date")
    return (
        downloads.withColumn("has_columns", has_columns.eqNullSafe(True))
        .join(download_stats, "download_id", "left")
        .fillna(0, ["close_count", "repeated_dates"])
        .withColumn("verdict", verdict)
        .select(
            "download_id",
            "fetched_at",
            "verdict",
            *(F.when(is_readable, F.col(name)).alias(name) for name in summary_columns),
        )
    )
