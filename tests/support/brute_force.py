"""Row-by-row Python reference implementation of the landing zone rules, used to verify Spark jobs."""

import csv
import datetime as dt
import math
import re
from collections import Counter, defaultdict
from fractions import Fraction
from functools import cached_property
from xml.dom import minidom
from xml.parsers.expat import ExpatError

from tests.support.builders import read_tables
from tests.support.compare import sql_rows
from tradetrail.sources import sql

INVALID = object()


def grouped(rows, *columns):
    groups = defaultdict(list)
    for row in rows:
        key = tuple(row[name] for name in columns)
        groups[key if len(key) > 1 else key[0]].append(row)
    return groups


def get_latest_record(rows, id_column):
    return max(rows, key=lambda row: (row["fetched_at"], row[id_column]), default=None)


def _children(node, name):
    return (
        [child for child in node.childNodes if child.nodeName == name] if node else []
    )


def _find_node(node, path):
    for name in path.split():
        node = next(iter(_children(node, name)), None)
    return node


def _inner_text(node):
    if node.nodeType in (node.TEXT_NODE, node.CDATA_SECTION_NODE):
        return node.data
    return "".join(map(_inner_text, node.childNodes))


def _find_text(node, path):
    leaf = _find_node(node, f"{path} value") or _find_node(node, path)
    text = ""
    for child in leaf.childNodes if leaf else []:
        if child.nodeType == child.ELEMENT_NODE:
            break
        text += _inner_text(child)
    return text.strip() or None


def _parse_value(text, pattern, convert):
    if text is None:
        return None
    try:
        return convert(text) if re.fullmatch(pattern, text) else INVALID
    except ValueError:
        return INVALID


def number(text):
    return _parse_value(text, "[0-9eE.+-]+", float)


def parse_finite_number(text):
    value = number(text)
    return INVALID if value in (math.inf, -math.inf) else value


def date(text):
    return _parse_value(text, "[0-9]{4}-[0-9]{2}-[0-9]{2}", dt.date.fromisoformat)


def parse_integer(text):
    value = _parse_value(text, "[0-9+-]+", int)
    return (
        INVALID if isinstance(value, int) and not -(2**63) <= value < 2**63 else value
    )


def _parse_leading_date(node, path):
    text = _find_text(node, path)
    return date(text and text[:10])


def _parse_owner(node):
    def parse_flag(name):
        return str(_find_text(node, f"reportingOwnerRelationship {name}")).upper() in (
            "1",
            "TRUE",
        )

    return {
        "owner_cik": parse_integer(_find_text(node, "reportingOwnerId rptOwnerCik"))
        or 0,
        "owner_name": _find_text(node, "reportingOwnerId rptOwnerName") or "",
        "is_director": parse_flag("isDirector"),
        "is_officer": parse_flag("isOfficer"),
        "is_ten_percent_owner": parse_flag("isTenPercentOwner"),
        "officer_title": _find_text(node, "reportingOwnerRelationship officerTitle"),
    }


def _parse_trade(node):
    text_paths = {
        "security_title": "securityTitle",
        "transaction_code": "transactionCoding transactionCode",
        "acquired_disposed": "transactionAmounts transactionAcquiredDisposedCode",
    }
    return {name: _find_text(node, path) or "" for name, path in text_paths.items()} | {
        "transaction_date": _parse_leading_date(node, "transactionDate"),
        "shares": parse_finite_number(
            _find_text(node, "transactionAmounts transactionShares")
        ),
    }


def _parse_transaction(seq, node):
    price_path = "transactionAmounts transactionPricePerShare"
    shares_owned_path = "postTransactionAmounts sharesOwnedFollowingTransaction"
    footnote_refs = _children(_find_node(node, price_path), "footnoteId")
    return _parse_trade(node) | {
        "transaction_seq": seq,
        "price_per_share": parse_finite_number(_find_text(node, price_path)),
        "shares_owned_after": parse_finite_number(_find_text(node, shares_owned_path)),
        "ownership_form": _find_text(node, "ownershipNature directOrIndirectOwnership"),
        "notes": [
            ref.getAttribute("id") if ref.hasAttribute("id") else None
            for ref in footnote_refs
        ],
    }


def _parse_derivative(seq, node):
    fields = _parse_trade(node) | {
        "derivative_seq": seq,
        "exercise_price": parse_finite_number(
            _find_text(node, "conversionOrExercisePrice")
        ),
        "expiration_date": _parse_leading_date(node, "expirationDate"),
    }
    cleaned_fields = {
        name: None if value is INVALID else value for name, value in fields.items()
    }
    return cleaned_fields | {"has_bad_field": INVALID in fields.values()}


def parse_document(body):
    """Return a document's validation `verdict` and, if it is valid, its parsed contents."""
    try:
        root = minidom.parseString(body or "").documentElement
    except ExpatError:
        return {"verdict": "malformed"}
    if root.namespaceURI or root.tagName != "ownershipDocument":
        return {"verdict": "wrong_root"}
    owners = [_parse_owner(node) for node in _children(root, "reportingOwner")]
    if not owners or not _find_node(root, "issuer"):
        return {"verdict": "missing_party"}

    def parse_elements(tag, parser):
        return [
            parser(seq, node) for seq, node in enumerate(root.getElementsByTagName(tag))
        ]

    transactions = parse_elements("nonDerivativeTransaction", _parse_transaction)
    header = owners[0] | {
        "is_amendment": _find_text(root, "documentType") == "4/A",
        "period_of_report": _parse_leading_date(root, "periodOfReport") or INVALID,
        "issuer_cik": parse_integer(_find_text(root, "issuer issuerCik")) or 0,
        "issuer_name": _find_text(root, "issuer issuerName") or "",
        "issuer_symbol": _find_text(root, "issuer issuerTradingSymbol"),
        "transaction_count": len(transactions),
    }
    has_all_dates = all(txn["transaction_date"] for txn in transactions)
    if not has_all_dates or any(
        INVALID in record.values() for record in [header, *transactions]
    ):
        return {"verdict": "invalid_field"}
    footnotes = parse_elements(
        "footnote", lambda _, node: (node.getAttribute("id"), _inner_text(node).strip())
    )
    return {
        "verdict": "valid",
        "header": header,
        "owners": owners,
        "transactions": transactions,
        "derivatives": parse_elements("derivativeTransaction", _parse_derivative),
        "footnotes": dict(reversed(footnotes)),
    }


def read_download(download):
    """Parse a market data download into its validation `verdict`, summary fields and `closes`."""
    rejected = download | dict.fromkeys(
        ["close_count", "repeated_dates", "through_date"]
    )
    if download["http_status"] != 200:
        return rejected | {"verdict": "http_error"}
    header, *lines = csv.reader(re.split("\r?\n", download["body"] or ""))
    try:
        column_indices = header.index("observation_date"), header.index("SP500")
        fields = [[line[i] for i in column_indices] for line in lines if line]
    except (ValueError, IndexError):
        return rejected | {"verdict": "unreadable"}
    closes = [
        (date(d), number(v.strip())) for d, v in fields if v.strip() not in ("", ".")
    ]
    if any(INVALID in close for close in closes):
        return rejected | {"verdict": "unreadable"}
    return download | {
        "verdict": "ok" if len(closes) >= 1000 else "too_short",
        "close_count": len(closes),
        "repeated_dates": sum(n > 1 for n in Counter(d for d, _ in closes).values()),
        "through_date": closes[-1][0] if closes else None,
        "closes": [
            {"observation_date": d, "close_level": level} for d, level in closes
        ],
    }


class ExpectedIngestion:
    """Expected results of ingesting a directory of input tables."""

    def __init__(self, data_dir):
        self.data_dir = data_dir
        self.tables = read_tables(data_dir)

    @cached_property
    def documents(self):
        return [
            row | parse_document(row["body"]) for row in self.tables["filing_documents"]
        ]

    @cached_property
    def valid(self):
        return [
            d
            for d in self.documents
            if d["http_status"] == 200 and d["verdict"] == "valid"
        ]

    @cached_property
    def fetches(self):
        verdicts = {
            row["fetch_id"]: row for row in sql_rows(self.data_dir, sql.INDEX_VERDICTS)
        }
        return [
            fetch | verdicts[fetch["fetch_id"]]
            for fetch in self.tables["index_fetches"]
        ]

    @cached_property
    def entries_by_fetch(self):
        """Resolved index entries by fetch ID for every parseable fetch, current or not."""
        selections = {
            row["filing_dir"]: row
            for row in sql_rows(self.data_dir, sql.SELECTED_DOCUMENTS)
        }
        docs_by_file = grouped(self.documents, "filing_dir", "file_name")
        resolved = []
        for entry in sql_rows(self.data_dir, sql.READABLE_OWNERSHIP_ENTRIES):
            selection = selections.get(
                entry["filing_dir"], {"outcome": "missing_dir", "file_name": None}
            )
            document = (
                get_latest_record(
                    docs_by_file[entry["filing_dir"], selection["file_name"]],
                    "document_id",
                )
                or {}
            )
            outcome_by_status = {
                200: document.get("verdict"),
                404: "missing_file",
                None: "missing_file",
            }
            outcome = selection["outcome"]
            if outcome == "found":
                outcome = outcome_by_status.get(
                    document.get("http_status"), "fetch_error"
                )
            resolution = {
                "document_id": document.get("document_id"),
                "outcome": outcome,
                "is_skipped": outcome not in ("valid", "fetch_error"),
                "document": document if outcome == "valid" else {},
            }
            resolved.append(entry | resolution)
        return grouped(resolved, "fetch_id")

    @cached_property
    def entries(self):
        current_ids = [
            fetch["fetch_id"] for fetch in self.fetches if fetch["is_current"]
        ]
        return [
            entry
            for fetch_id in current_ids
            for entry in self.entries_by_fetch[fetch_id]
        ]

    def rows_of(self, fetch):
        """Return the lake rows for a fetch, or None if it can't be written."""
        entries = self.entries_by_fetch[fetch["fetch_id"]]
        has_error = any(entry["outcome"] == "fetch_error" for entry in entries)
        if has_error or fetch["verdict"] not in ("ok", "absent"):
            return None
        return [
            entry["document"]["header"]
            | txn
            | {
                "accession_number": entry["accession_number"],
                "filed_date": fetch["index_date"],
            }
            for entry in entries
            for txn in entry["document"].get("transactions", [])
        ]

    @cached_property
    def partitions(self):
        """Rows of each partition written by batch ingestion, keyed by filing date."""
        rows_by_date = {
            f["index_date"]: self.rows_of(f) for f in self.fetches if f["is_current"]
        }
        return {
            filed_date: rows
            for filed_date, rows in rows_by_date.items()
            if rows is not None
        }

    @cached_property
    def status(self):
        status_rows = []
        entries = grouped(self.entries, "index_date")
        for filed_date, fetches in grouped(self.fetches, "index_date").items():
            attempted = len(entries[filed_date])
            skipped = sum(e["is_skipped"] for e in entries[filed_date])
            metrics = {
                "row_count": len(self.partitions.get(filed_date, [])),
                "filings_attempted": attempted,
                "unparseable_filings": skipped,
                "skip_rate": float(round(Fraction(skipped, attempted or 1), 4)),
            }
            outcome = "written"
            if filed_date not in self.partitions:
                has_index = any(fetch["is_current"] for fetch in fetches)
                outcome = "fetch_failed" if has_index else "index_rejected"
                metrics = dict.fromkeys(metrics)
            status_rows.append(
                {"filed_date": filed_date, "outcome": outcome, **metrics}
            )
        return status_rows

    @cached_property
    def stored(self):
        """Rows of each partition that exists before ingestion, keyed by filing date."""
        empty_partitions = {
            row["filed_date"]: [] for row in self.tables["lake_partitions"]
        }
        return empty_partitions | dict(grouped(self.tables["form4_lake"], "filed_date"))

    @cached_property
    def closes(self):
        """The market snapshot after a refresh."""
        downloads = map(read_download, self.tables["market_fetches"])
        valid_downloads = [
            download for download in downloads if download["verdict"] == "ok"
        ]
        return (
            get_latest_record(valid_downloads, "download_id")["closes"]
            if valid_downloads
            else self.tables["market_closes"]
        )


def build_adjacency(edges):
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    return neighbours


def shortest_distances(neighbours, sources):
    """Return each reachable node's distance from the nearest source, using breadth-first search."""
    distances = dict.fromkeys(sources, 0)
    queue = list(sources)
    for node in queue:
        for neighbour in neighbours.get(node, set()) - distances.keys():
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


def connected_components(edges):
    """Map each node to the set of nodes in its connected component."""
    neighbours = build_adjacency(edges)
    component_by_node = {}
    for node in neighbours:
        if node not in component_by_node:
            component = set(shortest_distances(neighbours, [node]))
            component_by_node |= dict.fromkeys(component, component)
    return component_by_node


def compute_pagerank(edges):
    neighbours = build_adjacency((src, dst) for src, dst in edges if src != dst)
    scores = dict.fromkeys(neighbours, 1.0)
    for _ in range(150):
        scores = {
            node: 0.15
            + 0.85 * sum(scores[src] / len(neighbours[src]) for src in adjacent)
            for node, adjacent in neighbours.items()
        }
    return scores
