"""Daily form indexes: text files with one line per filer of every filing received that day."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradetrail.functions.links import ARCHIVE, filing_folder
from tradetrail.functions.text import null_to_empty, to_iso_date
from tradetrail.operators.groups import top_per_group
from tradetrail.sources.landing import HTTP_FORBIDDEN, HTTP_NOT_FOUND, HTTP_OK
from tradetrail.storage.scratch import materialize

# The form types of an insider's report and of its amendment.
OWNERSHIP_FORMS = ("4", "4/A")

# A block page shows '<html' within this many characters of its start.
PREVIEW_LENGTH = 500

# The layout of an entry. Column widths vary and headers wrap, so offsets are of no use. The
# quantifiers are possessive, which keeps matching linear on a page that is one huge line.
ENTRY_PATTERN = rf"""(?Usx) \A
    (\S++ (?:\x20\S++)*+)  \s{{2,}}+  # 1: form type, words with single spaces between them
    (\S.*?) (?<=\S)        \s++       # 2: company name, which may end in digits
    ([0-9]{{1,18}})        \s++       # 3: CIK
    ([0-9]{{8}})           \s++       # 4: date filed
    ({ARCHIVE}/\S++)       \s*+ \z    # 5: path
"""


def _to_date(digits: Column) -> Column:
    parts = (digits.substr(1, 4), digits.substr(5, 2), digits.substr(7, 2))
    return to_iso_date(F.concat_ws("-", *parts))


def parse_entries(lines: DataFrame) -> DataFrame:
    """The lines that are entries, typed. `date_filed` is null if no such date exists."""
    line, fields = F.col("line_text"), F.col("fields")
    # Only the company name can hold a tab, so it goes last. Other lines come back unchanged.
    tabbed = F.regexp_replace(line, ENTRY_PATTERN, "\t$1\t$3\t$4\t$5\t$2")
    return (
        # Behind a generator the pattern runs once per line, not again in each filter and column.
        lines.withColumn("tabbed", F.explode(F.array(tabbed)))
        .filter(F.col("tabbed") != line)
        .withColumn("fields", F.split("tabbed", "\t", 6))
        .select(
            "line_id",
            "fetch_id",
            F.get(fields, 1).alias("form_type"),
            F.get(fields, 5).alias("company_name"),
            F.get(fields, 2).try_cast("bigint").alias("cik"),
            _to_date(F.get(fields, 3)).alias("date_filed"),
            F.get(fields, 4).alias("file_name"),
        )
    )


def _extract_previews(lines: DataFrame) -> DataFrame:
    """The start of each file. Every line adds a line feed, so few lines can reach into it."""
    leading = top_per_group(
        lines, ["fetch_id"], ["line_id"], PREVIEW_LENGTH + 1, "place"
    )
    piece = F.struct("place", F.substring("line_text", 1, PREVIEW_LENGTH).alias("text"))
    text = F.array_join(F.sort_array(F.collect_list(piece))["text"], "\n")
    return leading.groupBy("fetch_id").agg(
        F.substring(text, 1, PREVIEW_LENGTH).alias("opening")
    )


def validate_fetches(fetches: DataFrame, lines: DataFrame) -> DataFrame:
    """Each fetch with its `verdict`, `entry_count` and, unless it is plainly good, `opening_text`.

    The archive answers 403 or 404 for a day without filings, and 200 with a web page when it
    blocks a client. One impossible date rejects a file, since it means that the layout changed.
    """
    line = F.col("line_text")
    digits = F.col("digits")
    count = F.col("count")
    flags = {"has_text": line.rlike(r"(?U)\S"), "has_html": line.rlike("(?i)<html")}
    contents = materialize(
        lines.groupBy(
            "fetch_id", F.regexp_extract(line, ENTRY_PATTERN, 4).alias("digits")
        )
        .agg(
            F.count("*").alias("count"),
            *(F.bool_or(t).alias(name) for name, t in flags.items()),
        )
        .groupBy("fetch_id")
        .agg(
            F.sum(F.when(digits != "", count)).alias("entries"),
            F.bool_or((digits != "") & _to_date(digits).isNull()).alias("has_bad_date"),
            *(F.bool_or(name).alias(name) for name in flags),
        )
        .join(fetches, "fetch_id", "right")
    )
    status = F.col("http_status")
    verdict = (
        F.when(status.isin(HTTP_FORBIDDEN, HTTP_NOT_FOUND), "absent")
        .when(status != HTTP_OK, "http_error")
        .when(F.lower("opening").contains("<html"), "html")
        .when(F.col("has_bad_date"), "bad_date")
        .when(F.col("entries").isNull() & F.col("has_text"), "no_rows")
        .otherwise("ok")
    )
    # Finding an opening means sorting the file's lines, which plainly good files are spared.
    is_good = (
        (status == HTTP_OK) & F.col("entries").isNotNull() & ~F.col("has_bad_date")
    )
    doubtful = lines.join(
        contents.filter(~is_good | F.col("has_html")), "fetch_id", "left_semi"
    )
    return contents.join(_extract_previews(doubtful), "fetch_id", "left").select(
        *fetches.columns,
        verdict.alias("verdict"),
        F.zeroifnull("entries").alias("entry_count"),
        null_to_empty(F.col("opening")).alias("opening_text"),
    )


def is_usable() -> Column:
    """Whether a judged fetch tells what was filed that day, even if that is nothing."""
    return F.col("verdict").isin("ok", "absent")


def with_current_flag(judged: DataFrame) -> DataFrame:
    """Add `is_current` to each day's latest usable fetch. A later bad one never displaces it."""
    recency = F.when(is_usable(), F.struct("fetched_at", "fetch_id"))
    newest = F.max(recency).over(Window.partitionBy("index_date"))
    return judged.withColumn("is_current", F.coalesce(recency == newest, F.lit(False)))


def get_rejected_files(judged: DataFrame) -> DataFrame:
    """The fetches that can't be used, with the reason and enough text to see what came instead."""
    return judged.filter(~is_usable()).select(
        "fetch_id",
        "index_date",
        "http_status",
        F.col("verdict").alias("reason"),
        "opening_text",
    )


def extract_ownership_entries(lines: DataFrame, judged: DataFrame) -> DataFrame:
    """The Form 4 and 4/A entries of those of the given fetches that are `ok`.

    A filing has an entry per filer but only one folder, so the folder comes from the entry's
    path and never from its CIK.
    """
    # A cheap test first, which spares most lines of other forms the pattern.
    likely = lines.filter(
        F.substring("line_text", 1, 1).isin(*{f[0] for f in OWNERSHIP_FORMS})
    )
    entries = parse_entries(likely).filter(F.col("form_type").isin(*OWNERSHIP_FORMS))
    readable = judged.filter(F.col("verdict") == "ok").select("fetch_id", "index_date")
    accession = F.regexp_replace(
        F.substring_index("file_name", "/", -1), r"\.txt\z", ""
    )
    return entries.join(readable, "fetch_id").select(
        "line_id",
        "fetch_id",
        "index_date",
        "form_type",
        "company_name",
        "cik",
        accession.alias("accession_number"),
        filing_folder(F.get(F.split("file_name", "/"), 2), accession).alias(
            "filing_dir"
        ),
    )
