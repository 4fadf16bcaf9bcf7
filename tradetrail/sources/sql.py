"""DuckDB SQL reference implementations of the index and listing readers, used to test the jobs."""

# Unicode whitespace and non-whitespace patterns in DuckDB's regex syntax.
_SPACE = r"[\t-\r\x{85}\pZ]"
_WORD = r"[^\t-\r\x{85}\pZ]+"
_ENTRY_PATTERN = (
    rf"(?s)^({_WORD}(?: {_WORD})*){_SPACE}{{2,}}({_WORD}(?:{_SPACE}+{_WORD})*){_SPACE}+"
    rf"([0-9]{{1,18}}){_SPACE}+([0-9]{{8}}){_SPACE}+(archive/{_WORD}){_SPACE}*$"
)

INDEX_ENTRIES = f"""
SELECT line_id, fetch_id, part.form AS form_type, part.name AS company_name,
    part.cik::BIGINT AS cik,
    if(part.day LIKE '0000%', NULL, try_strptime(part.day, '%Y%m%d')::DATE) AS date_filed,
    part.path AS file_name
FROM (
    SELECT *, regexp_extract(line_text, '{_ENTRY_PATTERN}', ['form', 'name', 'cik', 'day', 'path']) AS part
    FROM index_lines WHERE regexp_matches(line_text, '{_ENTRY_PATTERN}')
)
"""

INDEX_VERDICTS = f"""
WITH texts AS (
    SELECT fetch_id, string_agg(line_text, chr(10) ORDER BY line_id) AS content
    FROM index_lines GROUP BY ALL
), entries AS (
    SELECT fetch_id, count(*) AS found, count(date_filed) AS dated
    FROM ({INDEX_ENTRIES}) GROUP BY ALL
), judged AS (
    SELECT *, CASE
        WHEN http_status IN (403, 404) THEN 'absent'
        WHEN http_status != 200 THEN 'http_error'
        WHEN left(content, 500) ILIKE '%<html%' THEN 'html'
        WHEN dated < found THEN 'bad_date'
        WHEN found IS NULL AND regexp_matches(content, '{_WORD}') THEN 'no_rows'
        ELSE 'ok' END AS verdict, verdict IN ('ok', 'absent') AS usable
    FROM index_fetches LEFT JOIN texts USING (fetch_id) LEFT JOIN entries USING (fetch_id)
)
SELECT fetch_id, index_date, verdict, ifnull(found, 0) AS entry_count,
    usable AND row_number() OVER (
        PARTITION BY index_date, usable ORDER BY fetched_at DESC, fetch_id DESC) = 1 AS is_current
FROM judged
"""

REJECTED_INDEXES = f"""
SELECT fetch_id, index_date, http_status, verdict AS reason,
    ifnull(left(string_agg(line_text, chr(10) ORDER BY line_id), 500), '') AS opening_text
FROM ({INDEX_VERDICTS}) JOIN index_fetches USING (fetch_id, index_date)
LEFT JOIN index_lines USING (fetch_id) WHERE verdict NOT IN ('ok', 'absent') GROUP BY ALL
"""

READABLE_OWNERSHIP_ENTRIES = f"""
SELECT line_id, index_date, form_type, company_name, cik,
    regexp_replace(string_split(file_name, '/')[-1], '[.]txt$', '') AS accession_number,
    '/archive/data/' || string_split(file_name, '/')[3] || '/'
        || replace(accession_number, '-', '') AS filing_dir,
    fetch_id, is_current
FROM ({INDEX_ENTRIES}) JOIN ({INDEX_VERDICTS}) USING (fetch_id)
WHERE verdict = 'ok' AND form_type IN ('4', '4/A')
"""

OWNERSHIP_ENTRIES = f"""
SELECT * EXCLUDE (fetch_id, is_current) FROM ({READABLE_OWNERSHIP_ENTRIES}) WHERE is_current
"""

SELECTED_DOCUMENTS = """
WITH newest AS (
    SELECT DISTINCT ON (filing_dir) *, if(json_valid(body), body, 'null') AS listing
    FROM filing_listings ORDER BY fetched_at DESC, listing_id DESC
), offered AS (
    SELECT *, [name FOR name IN json_extract_string(listing, '$.directory.item[*].name')
        IF name ILIKE '%.xml'] AS candidates
    FROM newest
)
SELECT filing_dir, listing_id, CASE
        WHEN http_status = 404 THEN 'missing_dir'
        WHEN http_status != 200 OR json_type(listing) != 'OBJECT' THEN 'fetch_error'
        WHEN candidates[1] IS NULL THEN 'no_document'
        ELSE 'found' END AS outcome,
    if(outcome = 'found', coalesce(
        [name FOR name IN candidates IF NOT starts_with(lower(name), 'primary_doc')][1],
        candidates[1]), NULL) AS file_name
FROM offered
"""
