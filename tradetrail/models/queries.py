"""Queries that apply each model to the input tables in `data_dir`.

Models are persisted in `store`. If it is omitted, they are retrained and saved to a scratch folder.
"""

from pyspark.sql import DataFrame, SparkSession

from tradetrail import views
from tradetrail.models.amendment_risk import score_amendment_risk
from tradetrail.models.buying_outlook import forecast_buying
from tradetrail.models.filer_errors import score_filer_errors
from tradetrail.models.footnotes import classify_footnotes
from tradetrail.models.segments import segment_insiders
from tradetrail.models.training import ModelStore
from tradetrail.sources.ownership import footnoted_prices
from tradetrail.sources.tables import read_documents, read_lake, read_table
from tradetrail.storage.keyed import KeyedTable
from tradetrail.storage.scratch import create_scratch_folder


def filer_error_model(
    spark: SparkSession, data_dir: str, store: ModelStore | None = None
) -> DataFrame:
    """Score how likely each open-market price is to be a filer error."""
    staged = views.staged(spark, data_dir)
    reviews = read_table(spark, data_dir, "price_reviews")
    return score_filer_errors(
        staged, reviews, store or ModelStore(create_scratch_folder(spark))
    )


def amendment_risk_model(
    spark: SparkSession, data_dir: str, store: ModelStore | None = None
) -> DataFrame:
    """Score how likely each original filing is to be amended within 30 days."""
    lake = read_lake(spark, data_dir)
    return score_amendment_risk(lake, store or ModelStore(create_scratch_folder(spark)))


def next_month_buying_model(
    spark: SparkSession, data_dir: str, store: ModelStore | None = None
) -> DataFrame:
    """Predict the probability of an insider purchase for each issuer and forecast month."""
    return forecast_buying(
        read_lake(spark, data_dir), store or ModelStore(create_scratch_folder(spark))
    )


def price_footnote_classes(
    spark: SparkSession, data_dir: str, store: ModelStore | None = None
) -> DataFrame:
    """Return each footnoted price with its predicted footnote class."""
    prices = footnoted_prices(read_documents(spark, data_dir))
    return classify_footnotes(prices, store or ModelStore(create_scratch_folder(spark)))


def insider_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each insider's trading profile and assigned segment."""
    return segment_insiders(
        views.load_clean_transactions(spark, data_dir),
        KeyedTable(create_scratch_folder(spark)),
    )
