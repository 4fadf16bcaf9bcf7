"""Generate fuzz test input tables with edge-case values and deliberately corrupted responses.

Values have low cardinality to force duplicate keys, tied sums and exact matches on thresholds.
"""

import datetime as dt
import random

from tests.support.builders import (
    LandingZoneBuilder,
    day,
    document_xml,
    entry_line,
    hour,
    listing_json,
    market_csv,
    owner_xml,
    responses,
    trade,
    transaction_xml,
)

EDGE_CASE_NAMES = [
    "",
    "Vexley Ardo",
    "VEXLEY, ARDO",
    "Vexley Ardo J",
    " padded ",
    'Say "when", Jr.',
    "back\\slash",
    "two\nlines",
    "#other\r\nline\rends\r",
    '""',
    "Émile Ørn",
    "émile ørn",
    "𝒵ed Zaro",
    "ｚed Zaro",
    "Al",
]

_DAYS = [
    day("2024-12-29") + dt.timedelta(n) for n in (0, 1, 4, 13, 14, 15, 28, 29, 150, 164)
]
_DAYS += [
    day("2026-01-20") - dt.timedelta(n) for n in (0, 1, 6, 7, 13, 14, 29, 30, 89, 90)
]

DOCUMENT_BODIES = [
    document_xml(),
    document_xml([transaction_xml(code="P"), transaction_xml(price=None)], form="4/A"),
    document_xml([], extra=transaction_xml(kind="derivative", date="soon")),
    document_xml([]),
    document_xml(
        owners=[owner_xml("100"), owner_xml("101"), owner_xml("x"), owner_xml("100")]
    ),
    document_xml(owners=[owner_xml("102"), owner_xml("101")]),
    document_xml(owners=[]),
    document_xml([transaction_xml(shares="1,000")]),
    document_xml()[:200],
    "<html/>",
    "",
    None,
]


def _random_filing(choice, filing_index):
    period = choice(_DAYS)
    header = {
        "accession_number": f"0{filing_index % 3}-26-{filing_index:04d}",
        "is_amendment": choice([False, False, True]),
        "period_of_report": period,
        "issuer_cik": choice([0, 1, 1, 1, 1, 2, 100, 5_000_000_000]),
        "issuer_name": choice(["", "Quorn Mills", "QUORN MILLS", "Émile & Co"]),
        "issuer_symbol": choice([None, "QRN", "qrn", ""]),
        "owner_cik": choice([0, 1, 100, 100, 100, 101, 102, 103, 104]),
        "owner_name": choice(EDGE_CASE_NAMES),
        "is_director": choice([False, True]),
        "is_officer": choice([False, True]),
        "is_ten_percent_owner": choice([False, True]),
        "officer_title": choice([None, "", "CEO", "ceo", "Director"]),
    }
    transactions = [
        trade(
            **header,
            transaction_seq=seq,
            security_title=choice(["Common Stock", "Common Stock", ""]),
            transaction_date=choice([period] * 12 + [choice(_DAYS), day("2014-05-03")]),
            transaction_code=choice(
                ["P", "P", "P", "P", "S", "S", "A", "M", "F", "p", ""]
            ),
            shares=choice([None, 0.0, 0.5, 99.0, 100.0, 5000.0, 5000.0, 2e6, -8.0]),
            price_per_share=choice(
                [None, 0.0, 2.0, 10.0, 10.0, 10.0, 50.0, 1e4, 10000.5, 2e6, 3e6]
            ),
            acquired_disposed=choice(["A", "A", "D", "D", "a", ""]),
            shares_owned_after=choice([None, 0.0, 100.0, 100.5, 200.0, 5100.0]),
            ownership_form=choice([None, "", "D", "D"]),
        )
        for seq in range(choice([1, 1, 2, 3]))
    ]
    filed_date = period + dt.timedelta(choice([-1, 0, 0, 2, 3, 5, 30, 31, 370]))
    day_offsets = choice([[0], [0, 0], [0, 0, 0], [0, 1]])
    return [
        txn | {"filed_date": filed_date + dt.timedelta(n)}
        for n in day_offsets
        for txn in transactions
    ]


def _random_landing_tables(choice):
    builder = LandingZoneBuilder()
    accessions = [f"0{n % 3}-26-9{n:03d}" for n in range(60)]
    for accession in accessions:
        for _ in range(choice([0, 1, 1, 1, 1, 1, 2])):
            file_names = choice(
                [["form.xml"]] * 6 + [["a.txt"], ["primary_doc.xml", "FORM.xml"]]
            )
            builder.listing(
                accession,
                listing_json(*file_names),
                choice([200] * 12 + [404]),
                choice([1, 2]),
            )
        for _ in range(choice([0, 1, 1, 1, 1, 2, 3])):
            body = choice([choice(DOCUMENT_BODIES), choice(DOCUMENT_BODIES[:2])])
            builder.document(
                accession, body, choice([200] * 24 + [404, 503]), at=choice([1, 2])
            )
    dates = [str(day("2026-01-05") + dt.timedelta(n)) for n in range(18)]
    for _ in range(36):
        lines = [
            entry_line(choice(accessions), choice(["4", "4", "4/A", "424B2"]))
            for _ in range(8)
        ]
        bad_path_line = "4    SHORT PATH    7  20260601  archive/lonely.txt"
        bad_date_line = entry_line("x", form="8-K", date="20260230")
        corrupt_indexes = [
            [*lines, bad_path_line],
            [*lines, bad_date_line],
            ["<HTML>"],
            ["x"],
            [" "],
        ]
        index_lines = choice([lines] * 5 + corrupt_indexes)
        builder.index(
            choice(dates),
            *index_lines,
            status=choice([200] * 9 + [403, 500]),
            at=choice([1, 2, 3]),
        )
    builder.good_day("2026-01-02", "07-26-1").failing_day("2026-01-02", "07-26-2")
    builder.good_day("2025-06-02", "07-25-1")
    non_iso_dates = {
        "08-1": ["05/30/2025", "2025-05-29"],
        "08-2": ["02/30/2025"],
        "08-3": [],
    }
    for accession, trade_dates in non_iso_dates.items():
        builder.filing(
            accession,
            document_xml(map(transaction_xml, trade_dates), period="05/29/2025"),
        )
    builder.index("2025-06-03", *map(entry_line, [*non_iso_dates, "08-1", "07-25-1"]))
    return builder.tables


def generate_fuzz_tables(seed):
    rng = random.Random(seed)
    choice = rng.choice
    rows = [
        row
        for filing_index in range(500)
        for row in _random_filing(choice, filing_index)
    ]
    rng.shuffle(rows)
    calendar = [day("2024-12-01") + dt.timedelta(n) for n in range(410)]
    return {
        **_random_landing_tables(choice),
        "form4_lake": rows,
        "lake_partitions": [
            {"filed_date": date, "written_at": hour(0)}
            for date in rng.sample(calendar, 25)
        ],
        "market_closes": [
            {
                "observation_date": date,
                "close_level": choice([0.0, *[90.0, 100.0, 125.0] * 5]),
            }
            for date in rng.sample(calendar[:200] + calendar[220:], 350)
        ],
        "price_reviews": [
            row
            | dict(
                review_id=n,
                is_error=choice([None, False, True]),
                reviewed_at=hour(n % 3),
            )
            for n, row in enumerate(rng.choices(rows, k=400))
        ],
        "market_fetches": responses(
            "download_id",
            [
                market_csv(1000, first="2023-06-01") + "2026-01-20,7\n",
                market_csv(999),
                None,
            ],
        ),
    }
