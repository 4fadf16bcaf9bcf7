"""Parse JSON directory listings to find each filing's document, since file names vary by agent."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradetrail.operators.groups import latest_per_group
from tradetrail.sources.landing import HTTP_NOT_FOUND, HTTP_OK

# File name prefix of the archive's rendered copy of a filing. The filer's original is preferred.
VIEWER_PREFIX = "primary_doc"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _is_json_object(body: Column) -> Column:
    """Check that the body is a single JSON object with no trailing content.

    Spark stops parsing after one value, so append a sentinel and check that it is parsed next.
    The sentinel is the body's own hash, which the body can't contain.
    """
    sentinel = F.sha2(body, 256)
    wrapped = F.concat(F.lit("["), body, F.lit(',"'), sentinel, F.lit('"]'))
    second_element = F.get(
        F.from_json(wrapped, "array<string>", _STRICT_JSON_OPTIONS), 1
    )
    return F.coalesce(
        (second_element == sentinel) & body.rlike(r"\A\s*\{"), F.lit(False)
    )


def _extract_file_names(body: Column) -> Column:
    """Extract file names, parsing items separately so a malformed one doesn't affect the rest."""
    items = F.from_json(body, "directory struct<item:array<string>>")["directory"][
        "item"
    ]
    return F.transform(items, lambda item: F.get_json_object(item, "$.name"))


def select_documents(listings: DataFrame) -> DataFrame:
    """Select an XML file from each directory's latest listing, or give the reason in `outcome`.

    Listings are parsed in the scan stage, so only the selected name is shuffled, never the body.
    """
    body = F.col("body")
    candidates = F.col("candidates")
    status = F.col("http_status")
    xml_names = F.filter(
        _extract_file_names(body), lambda name: F.lower(name).endswith(".xml")
    )
    original_files = F.filter(
        candidates, lambda name: ~F.lower(name).startswith(VIEWER_PREFIX)
    )
    outcome = (
        F.when(status == HTTP_NOT_FOUND, "missing_dir")
        .when((status != HTTP_OK) | ~_is_json_object(body), "fetch_error")
        .when(F.get(candidates, 0).isNull(), "no_document")
        .otherwise("found")
    )
    parsed_listings = listings.withColumn("candidates", xml_names).withColumns(
        {
            "outcome": outcome,
            "choice": F.coalesce(F.get(original_files, 0), F.get(candidates, 0)),
        }
    )
    return latest_per_group(
        parsed_listings, ["filing_dir"], ["fetched_at", "listing_id"]
    ).select(
        "filing_dir",
        "listing_id",
        "outcome",
        F.when(F.col("outcome") == "found", F.col("choice")).alias("file_name"),
    )
