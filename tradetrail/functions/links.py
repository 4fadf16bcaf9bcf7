"""Column expressions for filing archive paths and for dashboard links and badges."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ARCHIVE = "archive"
FILER_SEARCH_URL = "https://filings.example/browse"
QUOTE_URL = "https://quotes.example/quote/"


def _joined(*parts: Column | str) -> Column:
    """Concatenate string literals and columns. The result is null if any column is null."""
    return F.concat(
        *(F.lit(p) if isinstance(p, str) else p.cast("string") for p in parts)
    )


def index_path(day: Column) -> Column:
    """Build the archive path of the daily form index for `day`."""
    folder = _joined(f"/{ARCHIVE}/daily-index/", F.year(day), "/QTR", F.quarter(day))
    return _joined(folder, "/form.", F.date_format(day, "yyyyMMdd"), ".idx")


def filing_folder(cik: Column, accession_number: Column) -> Column:
    return _joined(
        f"/{ARCHIVE}/data/", cik, "/", F.replace(accession_number, F.lit("-"))
    )


def filing_link() -> Column:
    """Build the link to a filing's index page, which is stored under the issuer's CIK."""
    accession = F.col("accession_number")
    folder = filing_folder(F.col("issuer_cik"), accession)
    return _joined(folder, "/", accession, "-index.htm").alias("filing_link")


def issuer_link() -> Column:
    return _joined("/issuers/", F.col("issuer_cik")).alias("issuer_link")


def owner_link() -> Column:
    return _joined("/owners/", F.col("owner_cik")).alias("owner_link")


def filings_link(cik: Column) -> Column:
    """Build the link to the archive's list of a filer's Form 4 filings."""
    link = _joined(f"{FILER_SEARCH_URL}?action=getcompany&CIK=", cik, "&type=4")
    return link.alias("filings_link")


def quote_link() -> Column:
    return _joined(QUOTE_URL, F.col("issuer_symbol")).alias("quote_link")


def first_buy_badge() -> Column:
    return F.when(F.col("is_first_buy"), "FIRST BUY").otherwise("").alias("flag")
