"""The research queries stated as plain DuckDB SQL, to test the jobs by."""

from tradetrail.operators.sql import (
    CLEAN_ROWS,
    FLAGGED_ROWS,
    GRAIN,
    INSIDER_FLOWS,
    LINE,
    MARKET_RETURNS,
    PRICED_TRADES,
    STAGED_TRANSACTIONS,
)
from tradetrail.reports.sql import CLUSTER_HISTORY

_CHRONOLOGICAL_ORDER = (
    "(transaction_date, filed_date, accession_number, transaction_seq)"
)

PRICE_OUTLIERS = f"""
SELECT {LINE}, issuer_cik, transaction_date, price_per_share, count(*) OVER peers AS peer_count,
    quantile_disc(price_per_share, 0.5) OVER peers AS median_price,
    price_per_share / median_price AS price_ratio, is_implausible
FROM ({STAGED_TRANSACTIONS}) WHERE transaction_code IN ('P', 'S') AND price_per_share > 0
WINDOW peers AS (PARTITION BY issuer_cik, date_trunc('month', transaction_date))
QUALIFY peer_count >= 5
    AND (price_per_share > 5 * median_price OR median_price > 5 * price_per_share)
"""

HOLDINGS_BREAKS = f"""
SELECT {LINE}, owner_cik, issuer_cik, transaction_date, shares_owned_after,
    lag(shares_owned_after) OVER (
        PARTITION BY owner_cik, issuer_cik, security_title, ownership_form ORDER BY {_CHRONOLOGICAL_ORDER}
    ) + CASE acquired_disposed WHEN 'A' THEN shares WHEN 'D' THEN -shares END AS expected_after
FROM ({CLEAN_ROWS}) QUALIFY abs(shares_owned_after - expected_after) > 0.5
"""

LATEST_HOLDINGS = f"""
WITH clean AS ({CLEAN_ROWS})
SELECT *, shares_held * last_price AS holding_value
FROM (
    SELECT owner_cik, issuer_cik, security_title, ifnull(ownership_form, '') AS ownership_form,
        arg_max(shares_owned_after, {_CHRONOLOGICAL_ORDER}) AS shares_held,
        max(transaction_date) AS as_of_date
    FROM clean WHERE shares_owned_after IS NOT NULL GROUP BY ALL
) LEFT JOIN (
    SELECT issuer_cik, arg_max(price_per_share, {_CHRONOLOGICAL_ORDER}) AS last_price
    FROM clean WHERE transaction_code IN ('P', 'S') AND price_per_share > 0 GROUP BY ALL
) USING (issuer_cik)
"""

ISSUER_NAME_HISTORY = """
WITH days AS (
    SELECT issuer_cik, filed_date,
        upper(arg_max(issuer_name, (accession_number, transaction_seq))) AS issuer_name
    FROM form4_lake WHERE issuer_cik != 0 AND issuer_name != '' GROUP BY ALL
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY issuer_cik ORDER BY filed_date)
        - row_number() OVER (PARTITION BY issuer_cik, issuer_name ORDER BY filed_date) AS run
    FROM days
)
SELECT issuer_cik, min(filed_date) AS valid_from,
    lead(min(filed_date)) OVER (PARTITION BY issuer_cik ORDER BY min(filed_date)) AS valid_until,
    issuer_name, count(*) AS filing_days
FROM runs GROUP BY issuer_cik, issuer_name, run
"""

LATE_FILINGS = """
WITH filings AS (
    SELECT accession_number, min(issuer_cik) AS issuer_cik, min(owner_cik) AS owner_cik,
        min(transaction_date) AS transaction_date, min(filed_date) AS filed_date
    FROM form4_lake WHERE NOT is_amendment GROUP BY ALL
)
SELECT * EXCLUDE (day), count(*)::INT AS business_days
FROM (
    SELECT *,
        transaction_date + unnest(generate_series(1, filed_date - transaction_date))::INT AS day
    FROM filings
)
WHERE isodow(day) <= 5 AND day NOT IN (
    SELECT filed_date FROM lake_partitions EXCEPT SELECT filed_date FROM form4_lake)
GROUP BY ALL HAVING business_days > 2
"""

FLOWS_AS_KNOWN = f"""
WITH trades AS (SELECT * FROM form4_lake WHERE transaction_code IN ('P', 'S')), standing AS (
    SELECT DISTINCT ON (known_from, {GRAIN}) *, shares * price_per_share AS amount,
        price_per_share IS NOT NULL AND (price_per_share > 10000 AND shares >= 100
            OR price_per_share > 2000000 OR amount > 2e10) IS NOT TRUE AS counts
    FROM (SELECT DISTINCT issuer_cik, transaction_date, filed_date AS known_from FROM trades)
    JOIN trades USING (issuer_cik, transaction_date) WHERE filed_date <= known_from
    ORDER BY (is_amendment, filed_date, accession_number) DESC
)
SELECT issuer_cik, transaction_date, known_from,
    lead(known_from)
        OVER (PARTITION BY issuer_cik, transaction_date ORDER BY known_from) AS known_until,
    ifnull(sum(if(transaction_code = 'P', amount, -amount)) FILTER (counts), 0) AS net_flow,
    count(*) FILTER (counts) AS trade_count
FROM standing GROUP BY issuer_cik, transaction_date, known_from
"""

AMENDMENT_CHANGES = f"""
WITH newest AS (
    SELECT DISTINCT ON (is_amendment, {GRAIN}) * FROM form4_lake
    ORDER BY filed_date DESC, accession_number DESC
)
SELECT {GRAIN}, o.accession_number AS original_accession,
    a.accession_number AS amendment_accession, (a.filed_date - o.filed_date)::INT AS delay_days,
    o.shares AS old_shares, a.shares AS new_shares,
    o.price_per_share AS old_price, a.price_per_share AS new_price,
    old_shares IS DISTINCT FROM new_shares
        OR old_price IS DISTINCT FROM new_price AS amounts_changed
FROM newest o JOIN newest a USING ({GRAIN}) WHERE a.is_amendment AND NOT o.is_amendment
"""

UNMATCHED_AMENDMENTS = f"""
SELECT issuer_cik, owner_cik, period_of_report,
    count(*) FILTER (original AND amended) AS matched_lines,
    count(*) FILTER (amended IS NULL) AS original_only_lines,
    count(*) FILTER (original IS NULL) AS amendment_only_lines,
    CASE WHEN count(original) = 0 THEN 'no_original'
        WHEN least(original_only_lines, amendment_only_lines) > 0 THEN 'possible_double_count'
        WHEN original_only_lines > 0 THEN 'leftover_originals' ELSE 'added_lines' END AS finding
FROM (SELECT DISTINCT {GRAIN}, true AS original FROM form4_lake WHERE NOT is_amendment)
FULL JOIN (SELECT DISTINCT {GRAIN}, true AS amended FROM form4_lake WHERE is_amendment)
    USING ({GRAIN})
GROUP BY 1, 2, 3 HAVING count(amended) > 0 AND matched_lines < count(*)
"""

WEEKLY_FLOWS_VS_MARKET = f"""
WITH closes AS (
    SELECT date_trunc('week', observation_date)::DATE AS monday,
        arg_max(close_level, observation_date) AS level
    FROM market_closes GROUP BY ALL
), weeks AS (
    SELECT date_trunc('week', transaction_date)::DATE AS week_start,
        sum(paid) AS buys, sum(received) AS sells,
        count(DISTINCT if(transaction_code = 'P', owner_cik, NULL)) AS buyers,
        count(DISTINCT if(transaction_code = 'S', owner_cik, NULL)) AS sellers
    FROM ({PRICED_TRADES}) GROUP BY ALL
)
SELECT weeks.*, own.level / nullif(earlier.level, 0) - 1 AS market_return,
    later.level / nullif(own.level, 0) - 1 AS next_market_return
FROM weeks LEFT JOIN closes own ON own.monday = week_start
LEFT JOIN closes earlier ON earlier.monday = week_start - 7
LEFT JOIN closes later ON later.monday = week_start + 7
"""

TRADE_MARKET_CONTEXT = f"""
SELECT {LINE}, issuer_cik, owner_cik, transaction_code, transaction_date, context.*
FROM ({CLEAN_ROWS}) ASOF LEFT JOIN (
    SELECT observation_date AS market_date, close_level,
        close_level / nullif(lag(close_level, 20) OVER dates, 0) - 1 AS return_before,
        lead(close_level, 20) OVER dates / nullif(close_level, 0) - 1 AS return_after
    FROM market_closes WINDOW dates AS (ORDER BY observation_date)
) context ON transaction_date >= market_date
WHERE transaction_code IN ('P', 'S')
"""

FLOW_MARKET_CORRELATION = f"""
SELECT issuer_cik, count(*) AS trading_days,
    if(count(DISTINCT net_flow) > 1 AND count(DISTINCT daily_return) > 1,
        corr(net_flow, daily_return), NULL) AS correlation,
    count(*) FILTER (net_flow * daily_return < 0) AS contrarian_days
FROM ({INSIDER_FLOWS}) JOIN ({MARKET_RETURNS}) ON observation_date = transaction_date
WHERE daily_return IS NOT NULL GROUP BY ALL HAVING trading_days >= 10
"""

SIMILAR_OWNER_NAMES = r"""
WITH owners AS (
    SELECT issuer_cik, owner_cik, regexp_replace(
        lower(arg_max(owner_name, (filed_date, accession_number, transaction_seq))),
        '[^\pL\p{Nd}]', '', 'g') AS letters
    FROM form4_lake WHERE issuer_cik != 0 AND owner_cik != 0 AND owner_name != '' GROUP BY ALL
), names AS (
    SELECT *, list_distinct([letters[i:i + 2] FOR i IN range(1, length(letters) - 1)]) AS grams
    FROM owners WHERE length(letters) >= 3
)
SELECT issuer_cik, a.owner_cik AS owner_cik_a, b.owner_cik AS owner_cik_b,
    len(list_intersect(a.grams, b.grams)) / list_unique(a.grams || b.grams) AS similarity
FROM names a JOIN names b USING (issuer_cik) WHERE a.owner_cik < b.owner_cik AND similarity >= 0.7
"""

SHORT_SWING_SALES = f"""
WITH trades AS (
    FROM ({CLEAN_ROWS})
    WHERE shares > 0 AND price_per_share > 0 AND issuer_cik != 0 AND owner_cik != 0
)
SELECT sale.accession_number, sale.filed_date, sale.transaction_seq, owner_cik, issuer_cik,
    sale.transaction_date, sale.shares, sale.price_per_share, count(*) OVER matches AS match_count,
    buy.accession_number AS buy_accession, buy.transaction_date AS buy_date,
    buy.price_per_share AS buy_price,
    (sale.price_per_share - buy_price) * least(sale.shares, buy.shares) AS swing_profit
FROM trades sale JOIN trades buy USING (owner_cik, issuer_cik)
WHERE sale.transaction_code = 'S' AND buy.transaction_code = 'P'
    AND buy.price_per_share < sale.price_per_share
    AND abs(sale.transaction_date - buy.transaction_date) <= 182
WINDOW matches AS (PARTITION BY sale.accession_number, sale.filed_date, sale.transaction_seq)
QUALIFY row_number() OVER (
    matches ORDER BY buy.price_per_share, buy.transaction_date, buy.filed_date,
        buy.accession_number, buy.transaction_seq
) = 1
"""

RETURNS_AFTER_SIGNALS = f"""
WITH buys AS (FROM ({FLAGGED_ROWS}) WHERE transaction_code = 'P'),
signals(signal_name, issuer_cik, signal_date) AS (
    SELECT 'buy', issuer_cik, filed_date FROM buys
    UNION SELECT 'first_buy', issuer_cik, filed_date FROM buys WHERE is_first_buy
    UNION SELECT 'cluster_buy', issuer_cik, max(filed_date)
    FROM ({CLUSTER_HISTORY}) JOIN buys USING (issuer_cik)
    WHERE window_end - transaction_date BETWEEN 0 AND 13 GROUP BY issuer_cik, window_end
),
quotes AS (
    FROM (
        SELECT issuer_cik AS issuer, transaction_date AS day,
            quantile_disc(price_per_share, 0.5) AS price
        FROM ({PRICED_TRADES}) WHERE price_per_share > 0 GROUP BY ALL
    ) ASOF LEFT JOIN market_closes ON day >= observation_date
)
SELECT signal_name, issuer_cik, signal_date, horizon_days, first.day AS entry_date,
    last.day AS exit_date, last.price / first.price - 1 AS issuer_return,
    last.close_level / nullif(first.close_level, 0) - 1 AS market_return,
    issuer_return > market_return AS beat_market
FROM (SELECT *, unnest([30, 90]) AS horizon_days FROM signals)
LEFT JOIN quotes first ON first.issuer = issuer_cik AND first.day - signal_date BETWEEN 1 AND 30
LEFT JOIN quotes last
    ON last.issuer = issuer_cik AND last.day - first.day - horizon_days BETWEEN 0 AND 30
QUALIFY row_number() OVER (
    PARTITION BY signal_name, issuer_cik, signal_date, horizon_days ORDER BY first.day, last.day
) = 1
"""
