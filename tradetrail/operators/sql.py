"""Reference DuckDB SQL for the models and checks over the input tables, used to test the jobs."""

GRAIN = "issuer_cik, owner_cik, period_of_report, transaction_seq, transaction_date, transaction_code"
LINE = "accession_number, filed_date, transaction_seq"

STAGED_TRANSACTIONS = f"""
SELECT *, (price_per_share > 10000 AND shares >= 100
    OR price_per_share > 2000000 OR shares * price_per_share > 2e10) IS TRUE AS is_implausible
FROM (
    SELECT DISTINCT ON ({GRAIN}) * FROM form4_lake
    ORDER BY (is_amendment, filed_date, accession_number) DESC
)
"""

CLEAN_ROWS = f"""
SELECT *, shares * price_per_share AS amount,
    if(transaction_code = 'P', amount, NULL) AS paid,
    if(transaction_code = 'S', amount, NULL) AS received
FROM ({STAGED_TRANSACTIONS}) WHERE NOT is_implausible
"""

PRICED_TRADES = f"""
SELECT * FROM ({CLEAN_ROWS}) WHERE transaction_code IN ('P', 'S') AND price_per_share IS NOT NULL
"""

FLAGGED_ROWS = f"""
SELECT *,
    transaction_code = 'P' AND rank() OVER (
        PARTITION BY owner_cik, issuer_cik, transaction_code ORDER BY transaction_date
    ) = 1 AS is_first_buy,
    if(is_officer, ifnull(officer_title, 'Officer'),
        if(is_director, 'Director', if(is_ten_percent_owner, '10% owner', 'Other'))) AS owner_role
FROM ({CLEAN_ROWS})
"""

INSIDER_FLOWS = f"""
SELECT issuer_cik, min(issuer_name) AS issuer_name, min(issuer_symbol) AS issuer_symbol,
    transaction_date, sum(paid) AS buy_value, sum(received) AS sell_value,
    ifnull(buy_value, 0) - ifnull(sell_value, 0) AS net_flow,
    count(DISTINCT if(transaction_code = 'P', owner_cik, NULL)) AS distinct_buyers,
    count(DISTINCT if(transaction_code = 'S', owner_cik, NULL)) AS distinct_sellers
FROM ({PRICED_TRADES}) GROUP BY issuer_cik, transaction_date
"""

OWNER_TRANSACTIONS = f"""
SELECT {LINE}, issuer_cik, issuer_name, issuer_symbol, owner_cik, owner_name, owner_role,
    transaction_date, transaction_code, acquired_disposed, security_title, shares, price_per_share,
    amount AS gross_value, coalesce(paid, -received) AS signed_value, is_first_buy,
    shares_owned_after, is_amendment
FROM ({FLAGGED_ROWS})
"""

MARKET_RETURNS = """
SELECT today.*, today.close_level / nullif(earlier.close_level, 0) - 1 AS daily_return
FROM market_closes today
ASOF LEFT JOIN market_closes earlier ON today.observation_date > earlier.observation_date
"""

COLUMN_VIOLATIONS = f"""
SELECT {LINE}, rule_name, count(*) AS copies
FROM (
    SELECT {LINE}, acquired_disposed NOT IN ('A', 'D') AS bad_side, issuer_cik = 0 AS no_issuer,
        owner_cik = 0 AS no_owner, transaction_code = '' AS no_code,
        transaction_code IN ('P', 'S') AND shares * price_per_share IS NULL AS no_amount,
        transaction_date > filed_date AS future_date
    FROM form4_lake
) UNPIVOT (broken FOR rule_name IN (bad_side, no_issuer, no_owner, no_code, no_amount, future_date))
WHERE broken GROUP BY ALL
"""

REPEATED_GRAINS = f"""
SELECT {GRAIN}, count(*) AS row_count, count(DISTINCT accession_number) AS filings,
    if(filings = 1, 'copies', if(bool_or(is_amendment), 'amended', 'refiled')) AS cause
FROM form4_lake GROUP BY {GRAIN} HAVING row_count > 1
"""

LIMIT_VIOLATIONS = f"""
SELECT {LINE}, issuer_cik, owner_cik, transaction_code, shares, price_per_share,
    shares * price_per_share AS gross_value,
    (price_per_share > 10000 AND shares >= 100) IS TRUE AS high_price_large_lot,
    (price_per_share > 2000000) IS TRUE AS extreme_price,
    (gross_value > 2e10) IS TRUE AS extreme_value
FROM ({STAGED_TRANSACTIONS}) WHERE is_implausible
"""
