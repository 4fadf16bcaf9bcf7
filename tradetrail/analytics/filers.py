"""Filer analytics: issuer name history and late filings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradetrail.functions.dates import is_weekday, weekdays_between
from tradetrail.operators.groups import latest_per_group

DEADLINE_BUSINESS_DAYS = 2


def issuer_name_history(lake_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of uppercased issuer names.

    Each row covers consecutive filing days on which an issuer used the same name. The name comes
    from each day's last filing, so the window processes one row per issuer and day.
    """
    valid_df = lake_df.filter((F.col("issuer_cik") != 0) & (F.col("issuer_name") != ""))
    daily_names_df = latest_per_group(
        valid_df, ["issuer_cik", "filed_date"], ["accession_number", "transaction_seq"]
    )
    issuer_window = Window.partitionBy("issuer_cik")
    ordered_window = issuer_window.orderBy("filed_date")
    name = F.upper("issuer_name")
    row_num = F.col("place")
    name_changes_df = daily_names_df.withColumns(
        {
            "is_start": ~name.eqNullSafe(F.lag(name).over(ordered_window)),
            "place": F.row_number().over(ordered_window),
            "end": F.count("*").over(issuer_window) + 1,
        }
    ).filter("is_start")
    return name_changes_df.select(
        "issuer_cik",
        F.col("filed_date").alias("valid_from"),
        F.lead("filed_date").over(ordered_window).alias("valid_until"),
        name.alias("issuer_name"),
        (
            F.coalesce(F.lead(row_num).over(ordered_window), F.col("end")) - row_num
        ).alias("filing_days"),
    )


def late_filings(lake_df: DataFrame, partitions_df: DataFrame) -> DataFrame:
    """Return original filings submitted more than two business days after their earliest trade.

    Holidays are inferred from the lake: a weekday with an empty partition counts as a holiday.
    """
    holidays_df = (
        partitions_df.filter(is_weekday(F.col("filed_date")))
        .join(lake_df.select("filed_date").distinct(), "filed_date", "left_anti")
        .agg(F.collect_set("filed_date"))
    )
    columns = ("issuer_cik", "owner_cik", "transaction_date", "filed_date")
    trade_date = F.col("transaction_date")
    filed_date = F.col("filed_date")
    weekday_count = weekdays_between(trade_date, filed_date)
    holiday_count = F.size(
        F.filter("holidays", lambda day: (day > trade_date) & (day <= filed_date))
    )
    return (
        lake_df.filter(~F.col("is_amendment"))
        .groupBy("accession_number")
        .agg(*(F.min(name).alias(name) for name in columns))
        .filter(weekday_count > DEADLINE_BUSINESS_DAYS)
        .withColumn("holidays", holidays_df.scalar())
        .select(
            "accession_number",
            *columns,
            (weekday_count - holiday_count).alias("business_days")
        )
        .filter(F.col("business_days") > DEADLINE_BUSINESS_DAYS)
    )
