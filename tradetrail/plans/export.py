"""Export each filing day's largest open-market trades as spreadsheet-compatible CSV files."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from tradetrail.functions import trades
from tradetrail.operators.groups import top_per_group
from tradetrail.reports.front_page import BOARD_SIZE, TRADE
from tradetrail.schemas import LAKE_SCHEMA
from tradetrail.storage.daily import DailyPartitionedTable
from tradetrail.storage.scratch import ScratchSpace
from tradetrail.storage.workspace import Workspace

_SCHEMA = StructType(
    [
        LAKE_SCHEMA["filed_date"],
        StructField("trade_rank", IntegerType()),
        *(LAKE_SCHEMA[name] for name in TRADE),
        StructField("trade_value", DoubleType()),
    ]
)

# RFC 4180 quoting. Preserves spaces, quotes and line breaks in names; '' is not read as null.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "multiLine": "true",
    "lineSep": "\n",
    "nullValue": "\x00",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def get_export_table(workspace: Workspace) -> DailyPartitionedTable:
    return DailyPartitionedTable(
        workspace.folder / "notable_exports",
        _SCHEMA,
        ["trade_rank"],
        "csv",
        _CSV_OPTIONS,
    )


def largest_trades_per_day(clean_df: DataFrame, top_n: int = BOARD_SIZE) -> DataFrame:
    trade_values_df = (
        clean_df.filter(trades.is_open_market() & trades.gross_value().isNotNull())
        .groupBy("filed_date", *TRADE)
        .agg(F.sum(trades.gross_value()).alias("trade_value"))
    )
    sort_cols = [F.desc("trade_value"), *TRADE]
    return top_per_group(
        trade_values_df, ["filed_date"], sort_cols, top_n, "trade_rank"
    )


def export_notable_trades(
    workspace: Workspace, clean_df: DataFrame, days: Sequence[dt.date] | None = None
) -> DailyPartitionedTable:
    """Overwrite the export for `days` (default: all), emptying partitions with no trades left."""
    table = get_export_table(workspace)
    if days is not None:
        clean_df = clean_df.filter(F.col("filed_date").isin(*days))
    with ScratchSpace(workspace.spark) as scratch:
        top_trades_df = scratch.save(largest_trades_per_day(clean_df))
        table.replace_days(top_trades_df, table.days() if days is None else days)
    return table
