"""Refresh the snapshot of market index closes from the latest valid download."""

import logging

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tradetrail.sources.market import MIN_CLOSES, validate_downloads, parse_closes
from tradetrail.storage.scratch import ScratchSpace
from tradetrail.storage.workspace import Workspace

log = logging.getLogger(__name__)


def refresh_market(
    workspace: Workspace, downloads: DataFrame, min_closes: int = MIN_CLOSES
) -> Row | None:
    """Overwrite the snapshot with the latest valid download and record rejections with reasons.

    Each download contains the full history, including revisions, so no merge is needed. Returns
    the selected download with its `close_count` and `through_date`. If no download is valid,
    leaves the snapshot unchanged and returns None.
    """
    is_valid = F.col("verdict") == "ok"
    with ScratchSpace(workspace.spark) as scratch:
        validated_df = scratch.save(validate_downloads(downloads, min_closes))
        workspace.refused_downloads.upsert(validated_df.filter(~is_valid))
        latest = (
            validated_df.filter(is_valid)
            .orderBy(F.desc("fetched_at"), F.desc("download_id"))
            .first()
        )
    if latest is None:
        log.warning("no usable market download; the snapshot stays as it is")
        return None
    closes_df = parse_closes(
        downloads.filter(F.col("download_id") == latest.download_id)
    )
    workspace.market_closes.replace(closes_df.select("observation_date", "close_level"))
    log.info(
        "market snapshot: %d closes through %s", latest.close_count, latest.through_date
    )
    return latest
