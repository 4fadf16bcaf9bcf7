"""Detect filer errors in prices with a model trained on manually reviewed trades.

Static thresholds catch only extreme prices. A misplaced decimal point stays well within them, but
is an outlier relative to the issuer's other trades.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradetrail.analytics.prices import (
    filter_positive_price_trades,
    compute_peer_medians,
)
from tradetrail.models.training import ModelStore, train_and_score
from tradetrail.operators.groups import latest_per_group
from tradetrail.schemas import LINE_KEY
from tradetrail.storage.scratch import ScratchSpace

HOLDOUT_START = dt.date(2026, 1, 1)


def get_latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Return the latest non-null verdict for each reviewed transaction."""
    key = ["accession_number", "transaction_seq"]
    labelled = reviews.filter(F.col("is_error").isNotNull())
    return latest_per_group(labelled, key, ["reviewed_at", "review_id"]).select(
        *key, "is_error"
    )


def _build_features() -> dict[str, Column]:
    price = F.col("price_per_share")

    def log_distance(median_col: str) -> Column:
        """Return the absolute log ratio to the median, capped as about 20x is already an error."""
        return F.least(F.abs(F.log(price) - F.log(median_col)), F.lit(3.0))

    return {
        "from_issuer_median": log_distance("issuer_median"),
        "from_month_median": log_distance("month_median"),
        "from_both_medians": F.least(
            log_distance("issuer_median"), log_distance("month_median")
        ),
        "is_implausible": F.col("is_implausible"),
        "price_equals_shares": price == F.col("shares"),
        "few_peers": 1 / F.col("issuer_trades"),
    }


def score_filer_errors(
    staged: DataFrame,
    reviews: DataFrame,
    store: ModelStore,
    holdout_start: dt.date = HOLDOUT_START,
) -> DataFrame:
    """Compute an `error_score` for each priced open-market trade. Reviews supply only labels."""
    issuer_key = ["issuer_cik"]
    month_key = ["issuer_cik", "month"]
    is_held_out = F.col("filed_date") >= holdout_start
    with ScratchSpace(staged.sparkSession) as scratch:
        trades = scratch.save(filter_positive_price_trades(staged))
        issuer_medians = compute_peer_medians(trades, issuer_key).toDF(
            *issuer_key, "issuer_median", "issuer_trades"
        )
        month_medians = compute_peer_medians(trades, month_key).toDF(
            *month_key, "month_median", "month_trades"
        )
        examples = (
            trades.join(issuer_medians, issuer_key)
            .join(month_medians, month_key)
            .join(
                get_latest_verdicts(reviews),
                ["accession_number", "transaction_seq"],
                "left",
            )
        )
        scored = train_and_score(
            examples,
            store,
            key=LINE_KEY,
            features=_build_features(),
            label=F.col("is_error"),
            is_training=~is_held_out,
            is_held_out=is_held_out,
        )
    return scored.toDF(*LINE_KEY, "is_error", "is_held_out", "error_score")
