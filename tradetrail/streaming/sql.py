"""DuckDB reference queries that give tests the expected final state of each live view."""

from tradetrail.operators.sql import (
    CLEAN_ROWS,
    FLAGGED_ROWS,
    GRAIN,
    INSIDER_FLOWS,
    STAGED_TRANSACTIONS,
)

CURRENT_VERSIONS = f"""
SELECT {GRAIN}, accession_number, is_amendment, filed_date, shares, price_per_share, filings_seen
FROM ({STAGED_TRANSACTIONS}) JOIN (
    SELECT {GRAIN}, count(DISTINCT accession_number) AS filings_seen FROM form4_lake GROUP BY ALL
) USING ({GRAIN})
"""

RAW_FILING_VOLUME = """
SELECT filed_date, count(DISTINCT (accession_number, transaction_seq)) AS transaction_count,
    count(DISTINCT accession_number) AS filings,
    count(DISTINCT accession_number) FILTER (is_amendment) AS amended_filings
FROM form4_lake GROUP BY ALL
"""

DAILY_FLOWS = f"SELECT * EXCLUDE (issuer_name, issuer_symbol) FROM ({INSIDER_FLOWS})"

FIRST_BUYS = f"""
SELECT owner_cik, issuer_cik, transaction_date AS first_buy_date, count(*) AS purchases,
    sum(amount) AS amount_bought
FROM ({FLAGGED_ROWS}) WHERE is_first_buy GROUP BY ALL
"""

CLUSTER_SPELLS = f"""
WITH gaps AS (
    SELECT *, transaction_date - lag(transaction_date)
        OVER (PARTITION BY issuer_cik ORDER BY transaction_date) AS gap
    FROM ({CLEAN_ROWS}) WHERE transaction_code = 'P'
), spells AS (
    SELECT *, count(*) FILTER (gap >= 14)
        OVER (PARTITION BY issuer_cik ORDER BY transaction_date) AS spell
    FROM gaps
)
SELECT issuer_cik, min(transaction_date) AS spell_start, max(transaction_date) AS spell_end,
    count(DISTINCT owner_cik) AS buyers, count(*) AS purchases, sum(amount) AS total_bought
FROM spells GROUP BY issuer_cik, spell HAVING buyers > 1 AND total_bought >= 100000
"""
