"""Reference DuckDB queries for the models' input rows and labels, used in tests."""

from tradetrail.operators.sql import CLEAN_ROWS, LINE, STAGED_TRANSACTIONS

REVIEWED_TRADES = f"""
SELECT {LINE}, is_error, filed_date >= DATE '2026-01-01' AS is_held_out
FROM ({STAGED_TRANSACTIONS}) LEFT JOIN (
    SELECT accession_number, transaction_seq,
        arg_max(is_error, (reviewed_at, review_id)) AS is_error
    FROM price_reviews WHERE is_error IS NOT NULL GROUP BY ALL
) USING (accession_number, transaction_seq)
WHERE transaction_code IN ('P', 'S') AND price_per_share > 0
"""

AMENDED_FILINGS = """
SELECT accession_number, filed_date,
    CASE WHEN filed_date + 30 <= (SELECT max(filed_date) FROM form4_lake) THEN EXISTS (
        FROM form4_lake a WHERE a.is_amendment AND a.filed_date - f.filed_date BETWEEN 0 AND 30
            AND a.issuer_cik = f.issuer_cik AND a.owner_cik = f.owner_cik
            AND a.period_of_report = f.period_of_report
    ) END AS was_amended,
    filed_date >= DATE '2025-11-01' AS is_held_out
FROM (
    SELECT accession_number, min(filed_date) AS filed_date, min(issuer_cik) AS issuer_cik,
        min(owner_cik) AS owner_cik, min(period_of_report) AS period_of_report
    FROM form4_lake WHERE NOT is_amendment GROUP BY ALL
) f
"""

BUYING_MONTHS = """
SELECT issuer_cik, month_start, list_contains(buying_months, month_start) IS TRUE AS had_purchase
FROM (
    SELECT issuer_cik, min(filed_date) AS first_filed,
        list(date_trunc('month', filed_date)::DATE)
            FILTER (transaction_code = 'P') AS buying_months,
        unnest(generate_series(
            DATE '2026-01-01', (SELECT max(filed_date) FROM form4_lake), INTERVAL 1 MONTH
        ))::DATE AS month_start
    FROM form4_lake GROUP BY issuer_cik
) WHERE first_filed < month_start
"""

OWNER_PROFILES = f"""
SELECT owner_cik, avg((transaction_code = 'P')::INT) AS buy_share,
    avg((transaction_code = 'S')::INT) AS sale_share,
    avg((transaction_code = 'A')::INT) AS grant_share,
    avg((transaction_code = 'M')::INT) AS exercise_share,
    avg((transaction_code = 'F')::INT) AS tax_share
FROM ({CLEAN_ROWS}) GROUP BY ALL
"""
