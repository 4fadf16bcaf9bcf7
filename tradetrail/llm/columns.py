"""Column expressions shared by the operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ASCII whitespace only: space, tab, line feed, vertical tab, form feed and carriage return.
WHITESPACE_CHARS = r"\x20\x09-\x0D"

MAX_ID = 2**63 - 1
NUM_FOLDS = 5


def text_or_empty(text: Column | str = "text") -> Column:
    return F.coalesce(
        (F.col(text) if isinstance(text, str) else text).cast("string"), F.lit("")
    )


def collapse_whitespace(text: Column) -> Column:
    """Replace each whitespace run with one space. Single spaces need no change and are skipped."""
    return F.regexp_replace(text, rf"[{WHITESPACE_CHARS}]{{2,}}|[\x09-\x0D]", " ")


def words(text: Column) -> Column:
    return F.array_remove(F.split(text, f"[{WHITESPACE_CHARS}]+"), "")


def id_order(id_col: str = "doc_id") -> Column:
    """Return the id as a sort key that orders nulls last."""
    return F.coalesce(F.col(id_col).cast("long"), F.lit(MAX_ID))


def is_held_out(id_col: str = "doc_id") -> Column:
    """Flag rows in the 20% holdout set, excluded from classifier training. Includes null ids."""
    return F.coalesce(
        F.crc32(F.col(id_col).cast("string")) % NUM_FOLDS == 0, F.lit(True)
    )


def row_hash(row: Column) -> Column:
    """Hash a row for use as a tie-breaker. Casting to string lets it handle map columns."""
    return F.xxhash64(row.cast("string"))


def unpack_row_struct(df: DataFrame, *result_cols: str) -> DataFrame:
    """Select the `row` struct's fields, then `result_cols`, which replace fields of the same name.

    Operators nest the caller's columns in that struct to avoid collisions with internal columns.
    """
    row = F.col("row")
    reserved_names = {name.lower() for name in result_cols}
    passthrough_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in reserved_names
    ]
    return df.select(
        *(row[name].alias(name) for name in passthrough_cols), *result_cols
    )
