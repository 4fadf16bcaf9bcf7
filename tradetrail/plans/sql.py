"""DuckDB reference queries that define the batch jobs' expected output in tests."""

from tradetrail.operators.sql import (
    CLEAN_ROWS,
    INSIDER_FLOWS,
    OWNER_TRANSACTIONS,
    STAGED_TRANSACTIONS,
)


def _with_lake_filter(model_sql: str, condition: str) -> str:
    """Rewrite a model's SQL to read only the lake rows that match `condition`."""
    return model_sql.replace(
        "FROM form4_lake", f"FROM (FROM form4_lake WHERE {condition})"
    )


MISSING_PARTITIONS = """
SELECT filed_date,
    format('/archive/daily-index/{}/QTR{}/form.{}.idx',
        year(filed_date), quarter(filed_date), strftime(filed_date, '%Y%m%d')) AS index_path,
    count(fetch_id) AS fetch_count, arg_max(http_status, (fetched_at, fetch_id)) AS last_status
FROM (
    SELECT unnest(generate_series(DATE '2024-07-22', max(index_date), INTERVAL 1 DAY))::DATE
    FROM index_fetches
) calendar(filed_date)
ANTI JOIN lake_partitions USING (filed_date) LEFT JOIN index_fetches ON index_date = filed_date
WHERE isodow(filed_date) <= 5 GROUP BY filed_date
"""

LAKE_INVENTORY = """
SELECT filed_date, count(accession_number) AS row_count,
    count(DISTINCT accession_number) AS filings, count(*) FILTER (is_amendment) AS amendment_rows,
    row_count - count(price_per_share) AS unpriced_rows,
    min(transaction_date) AS first_transaction_date, max(transaction_date) AS last_transaction_date
FROM form4_lake FULL JOIN lake_partitions USING (filed_date) GROUP BY filed_date
"""

LARGEST_TRADES_PER_DAY = f"""
SELECT filed_date, (row_number() OVER (PARTITION BY filed_date ORDER BY trade_value DESC,
        accession_number, transaction_code, transaction_date, issuer_cik, owner_cik, owner_name
    ))::INT AS trade_rank, * EXCLUDE (filed_date)
FROM (
    SELECT filed_date, accession_number, transaction_code, transaction_date, issuer_cik, owner_cik,
        owner_name, sum(amount) AS trade_value
    FROM ({CLEAN_ROWS}) WHERE transaction_code IN ('P', 'S') AND amount IS NOT NULL GROUP BY ALL
) QUALIFY trade_rank <= 10
"""

MERGED_TRANSACTIONS = f"""
SELECT *, CASE sign(year(filed_date) - 2025) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS merged_in
FROM ({STAGED_TRANSACTIONS})
"""

FLOW_CHANGES = f"""
SELECT issuer_cik, transaction_date, CASE
        WHEN was.net_flow IS NULL THEN 'insert'
        WHEN now.net_flow IS NULL THEN 'delete'
        WHEN was.distinct_buyers != now.distinct_buyers
            OR was.distinct_sellers != now.distinct_sellers
            OR abs(ifnull(was.buy_value, 0) - ifnull(now.buy_value, 0)) > 0.005
            OR abs(ifnull(was.sell_value, 0) - ifnull(now.sell_value, 0)) > 0.005 THEN 'update'
    END AS change_kind, was.net_flow AS old_net_flow, now.net_flow AS new_net_flow
FROM ({_with_lake_filter(INSIDER_FLOWS, "year(filed_date) <= 2025")}) was
FULL JOIN ({INSIDER_FLOWS}) now USING (issuer_cik, transaction_date)
WHERE change_kind IS NOT NULL
"""

_FIRST_BUY_DAYS = f"""
SELECT owner_cik, issuer_cik, transaction_date AS day, count(*) AS flagged
FROM ({OWNER_TRANSACTIONS}) WHERE is_first_buy GROUP BY ALL
"""

FIRST_BUY_CHANGES = f"""
SELECT owner_cik, issuer_cik,
    CASE WHEN was.day IS NULL THEN 'new' WHEN now.day IS NULL THEN 'gone'
        WHEN now.day < was.day THEN 'earlier' ELSE 'later' END AS change_kind,
    was.day AS old_first_buy_date, now.day AS new_first_buy_date,
    ifnull(now.flagged, 0) AS flagged_rows
FROM ({_with_lake_filter(_FIRST_BUY_DAYS, "year(filed_date) = 2025")}) was
FULL JOIN ({_FIRST_BUY_DAYS}) now USING (owner_cik, issuer_cik)
WHERE was.day IS DISTINCT FROM now.day
"""
