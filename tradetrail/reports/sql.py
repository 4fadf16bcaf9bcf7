"""The dashboard's datasets stated as plain DuckDB SQL, to test the jobs by."""

from tradetrail.operators.sql import CLEAN_ROWS, FLAGGED_ROWS, LINE, PRICED_TRADES

_LAST_TRADE = f"(SELECT max(transaction_date) FROM ({PRICED_TRADES}))"
_PURCHASES = f"SELECT * FROM ({FLAGGED_ROWS}) WHERE transaction_code = 'P'"
_LABELS = "min(issuer_name) AS issuer_name, min(issuer_symbol) AS issuer_symbol"
_ISSUER_LINK = "format('/issuers/{}', issuer_cik) AS issuer_link"
_OWNER_LINK = "format('/owners/{}', owner_cik) AS owner_link"
_FILING_LINK = """format('/archive/data/{}/{}/{}-index.htm',
    issuer_cik, replace(accession_number, '-', ''), accession_number) AS filing_link"""
_FILER_SEARCH = "'https://filings.example/browse?action=getcompany&CIK={}&type=4'"

LAKE_STATUS = f"""
SELECT max(transaction_date) AS through_date, count(*) AS rows_total,
    count(DISTINCT issuer_cik) AS issuers_total, {_LAST_TRADE} AS flows_through_date,
    max(transaction_date) FILTER (transaction_code = 'P') AS buys_through_date
FROM ({CLEAN_ROWS})
"""

NET_FLOW_KPIS = f"""
SELECT sum(paid) AS buys, sum(received) AS sells,
    sum(ifnull(paid, 0)) - sum(ifnull(received, 0)) AS net, count(DISTINCT issuer_cik) AS issuers
FROM ({PRICED_TRADES}) WHERE {_LAST_TRADE} - transaction_date < 30
"""

DAILY_FLOWS_VS_MARKET = f"""
SELECT transaction_date, side, sum(if(side = 'Buys', paid, received)) AS flow_value, close_level
FROM (SELECT *, unnest(['Buys', 'Sells']) AS side FROM ({PRICED_TRADES}))
LEFT JOIN market_closes ON observation_date = transaction_date
WHERE {_LAST_TRADE} - transaction_date < 30 GROUP BY ALL
"""

NOTABLE_TRADES = f"""
SELECT (row_number() OVER (ORDER BY trade_value DESC NULLS LAST, accession_number,
    transaction_code, transaction_date, issuer_cik, owner_cik, owner_name))::INT AS trade_rank,
    *, {_ISSUER_LINK}, {_OWNER_LINK}, {_FILING_LINK}
FROM (
    SELECT accession_number, transaction_code, transaction_date, issuer_cik,
        min(issuer_symbol) AS issuer_symbol, owner_cik, owner_name, sum(amount) AS trade_value,
        if(bool_or(is_first_buy), 'FIRST BUY', '') AS flag
    FROM ({FLAGGED_ROWS})
    WHERE transaction_code IN ('P', 'S') AND {_LAST_TRADE} - transaction_date < 7 GROUP BY ALL
) QUALIFY trade_rank <= 10
"""

FLOW_LEADERS = f"""
SELECT window_days, issuer_cik, {_LABELS}, sum(paid) AS buys, sum(received) AS sells,
    ifnull(buys, 0) - ifnull(sells, 0) AS net, {_ISSUER_LINK}
FROM (SELECT *, unnest([30, 90]) AS window_days FROM ({PRICED_TRADES}))
WHERE {_LAST_TRADE} - transaction_date < window_days GROUP BY window_days, issuer_cik
"""

TOP_NET_FLOWS = f"""
SELECT window_days, board, (row_number() OVER (PARTITION BY window_days, board
        ORDER BY if(board = 'buying', net, 0) DESC, net, issuer_cik))::INT AS board_rank,
    issuer_cik, issuer_name, issuer_symbol, buys, sells, net
FROM (SELECT *, unnest(['buying', 'selling']) AS board FROM ({FLOW_LEADERS}))
QUALIFY board_rank <= 10
"""

FILING_VOLUME = f"""
SELECT filed_date, count(*) AS filings
FROM (SELECT DISTINCT filed_date, accession_number FROM ({CLEAN_ROWS})) GROUP BY ALL
"""

CLUSTER_BUYS = f"""
WITH purchases AS ({_PURCHASES}), clusters AS (
    SELECT window_days, issuer_cik, {_LABELS}, count(DISTINCT owner_cik) AS buyers,
        count_if(is_first_buy)::BIGINT AS first_buys, sum(amount) AS total_bought,
        max(transaction_date) AS latest_buy, list_sort(list(DISTINCT owner_name)) AS names
    FROM (SELECT *, unnest([7, 14, 30]) AS window_days FROM purchases)
    WHERE (SELECT max(transaction_date) FROM purchases) - transaction_date < window_days
    GROUP BY ALL HAVING buyers > 1 AND total_bought >= 100000
)
SELECT window_days, issuer_cik, (row_number() OVER (PARTITION BY window_days
        ORDER BY total_bought DESC, buyers DESC, issuer_cik))::INT AS cluster_rank,
    * EXCLUDE (window_days, issuer_cik, names),
    list_aggregate(names[:4] || if(buyers > 4, ['…'], []), 'string_agg', ', ') AS who,
    {_ISSUER_LINK}
FROM clusters
"""

CLUSTER_HISTORY = f"""
WITH purchases AS ({_PURCHASES})
SELECT issuer_cik, window_end, count(DISTINCT owner_cik) AS buyers, count(*) AS purchases,
    count_if(is_first_buy)::BIGINT AS first_buys, sum(amount) AS total_bought
FROM (SELECT DISTINCT issuer_cik, transaction_date AS window_end FROM purchases)
JOIN purchases USING (issuer_cik) WHERE window_end - transaction_date BETWEEN 0 AND 13
GROUP BY ALL HAVING buyers > 1 AND total_bought >= 100000
"""

ISSUER_INFO = f"""
SELECT *, format({_FILER_SEARCH}, issuer_cik) AS filings_link,
    'https://quotes.example/quote/' || issuer_symbol AS quote_link
FROM (SELECT issuer_cik, {_LABELS} FROM ({CLEAN_ROWS}) GROUP BY ALL)
"""

OWNER_INFO = f"""
SELECT owner_cik, min(owner_name) AS owner_name,
    string_agg(DISTINCT owner_role, ' · ' ORDER BY owner_role) AS owner_roles,
    count(DISTINCT owner_role) AS role_count, format({_FILER_SEARCH}, owner_cik) AS filings_link
FROM ({FLAGGED_ROWS}) GROUP BY owner_cik
"""

ISSUER_RUNNING_FLOW = f"""
SELECT DISTINCT ON (issuer_cik, transaction_date) issuer_cik, transaction_date,
    sum(coalesce(paid, -received)) OVER (PARTITION BY issuer_cik, transaction_date) AS net,
    sum(coalesce(paid, -received))
        OVER (PARTITION BY issuer_cik ORDER BY transaction_date) AS cumulative_net
FROM ({CLEAN_ROWS}) WHERE transaction_code IN ('P', 'S')
"""

_PAIRS = f"""
SELECT issuer_cik, owner_cik, {_LABELS}, min(owner_name) AS owner_name,
    min(owner_role) AS owner_role, sum(paid) AS bought, sum(received) AS sold,
    coalesce(bought - sold, bought, -sold) AS net, max(transaction_date) AS last_activity,
    coalesce(bought + sold, bought, sold, 0) AS turnover
FROM ({FLAGGED_ROWS}) GROUP BY issuer_cik, owner_cik
"""

ISSUER_OWNERS = f"""
SELECT issuer_cik, owner_cik, owner_name, owner_role, bought, sold, last_activity, {_OWNER_LINK},
    rank() OVER (PARTITION BY issuer_cik ORDER BY turnover DESC) AS sort_rank
FROM ({_PAIRS})
"""

OWNER_BY_ISSUER = f"""
SELECT owner_cik, issuer_cik, issuer_name, issuer_symbol, bought, sold, net, last_activity,
    {_ISSUER_LINK}, rank() OVER (PARTITION BY owner_cik ORDER BY turnover DESC) AS sort_rank
FROM ({_PAIRS})
"""

_HISTORY = f"""transaction_code, acquired_disposed, shares, price_per_share, amount AS gross_value,
    if(is_first_buy, 'FIRST BUY', '') AS flag, {_FILING_LINK}"""

ISSUER_HISTORY = f"""
SELECT issuer_cik,
    rank() OVER (PARTITION BY issuer_cik ORDER BY transaction_date DESC, owner_name) AS sort_rank,
    {LINE}, transaction_date, owner_name, {_HISTORY}
FROM ({FLAGGED_ROWS})
"""

OWNER_HISTORY = f"""
SELECT owner_cik, rank() OVER (PARTITION BY owner_cik ORDER BY transaction_date DESC) AS sort_rank,
    {LINE}, transaction_date, issuer_symbol, {_HISTORY}
FROM ({FLAGGED_ROWS})
"""
