"""Strict parsers for text entered by filers. Invalid numbers and dates become null.

Spark's built-in casts are too lenient: they accept '12d' as a number and '2026' as a date.
"""

import math
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def to_integer(text: Column) -> Column:
    """Parse a 64-bit integer, ignoring leading zeros."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def to_decimal(text: Column) -> Column:
    """Parse a double with optional sign and exponent. Separators and suffixes are rejected."""
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def to_finite_number(text: Column) -> Column:
    """Parse like `to_decimal`, but return null if the number overflows a double."""
    return F.when(F.abs(text.try_cast("double")) < math.inf, to_decimal(text))


def to_iso_date(text: Column) -> Column:
    """Parse a valid calendar date in yyyy-MM-dd format."""
    return F.when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def to_leading_date(text: Column) -> Column:
    """Parse the ISO date at the start of a string, ignoring any UTC offset that follows."""
    return to_iso_date(F.substring(text, 1, 10))


def normalize_date_format(text: Column, date_format: str) -> Column:
    """Return a leading `date_format` date (e.g. MM/dd/yyyy) as yyyy-MM-dd, or the text as is."""
    fields = ("yyyy", "MM", "dd")
    if sorted(re.findall("y+|M+|d+", date_format)) != sorted(fields):
        raise ValueError(f"{date_format} must have yyyy, MM and dd, once each")
    pattern = r"\A" + re.sub("[yMd]", "[0-9]", re.escape(date_format))
    parts = (text.substr(date_format.index(field) + 1, len(field)) for field in fields)
    needs_conversion = text.rlike(pattern) & to_leading_date(text).isNull()
    return F.when(needs_conversion, F.concat_ws("-", *parts)).otherwise(text)


def to_flag(text: Column) -> Column:
    """Parse a boolean: true for '1' or 'true' (case-insensitive), otherwise false."""
    return F.coalesce(F.lower(text).isin("1", "true"), F.lit(False))


def null_to_empty(text: Column) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))
