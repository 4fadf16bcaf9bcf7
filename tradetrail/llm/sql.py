"""What the queries return, where plain DuckDB SQL can state it. The tests compare the two."""

_WORDS_CTE = r"""
split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
"""

EXACT_DUPLICATES = r"""
SELECT doc_id,
       min(doc_id) OVER equal AS keep_id,
       count(*) OVER equal AS group_size,
       doc_id = min(doc_id) OVER equal AS kept,
       sha256(content) AS text_sha256
FROM (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content
    FROM documents
)
WINDOW equal AS (PARTITION BY content)
"""

REPEATED_PASSAGES = f"""
WITH {_WORDS_CTE},
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS passage
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
    QUALIFY count(*) OVER ahead = 13
),
repeats AS (
    SELECT doc_id, place, true AS repeated FROM windows
    QUALIFY min(doc_id) OVER (PARTITION BY passage) < doc_id
),
judged AS (
    SELECT *,
           count(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) > 0 AS goes
    FROM words LEFT JOIN repeats USING (doc_id, place)
)
SELECT doc_id,
       count(word) AS n_words,
       count(*) FILTER (goes) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""

BACKOFF_SCORES = f"""
WITH {_WORDS_CTE},
ngrams AS (
    SELECT *, lag(word) OVER text AS second, lag(word, 2) OVER text AS third
    FROM words WINDOW text AS (PARTITION BY doc_id ORDER BY place)
),
elsewhere AS (
    SELECT doc_id, place,
           greatest(count(*) OVER () - count(*) OVER (PARTITION BY doc_id), 1) AS c0,
           count(*) OVER (PARTITION BY word) - count(*) OVER (PARTITION BY word, doc_id) AS c1,
           count(second) OVER (PARTITION BY word, second)
               - count(second) OVER (PARTITION BY word, second, doc_id) AS c2,
           count(third) OVER (PARTITION BY word, second, third)
               - count(third) OVER (PARTITION BY word, second, third, doc_id) AS c3
    FROM ngrams
),
scored AS (
    SELECT doc_id,
           sign(c1) + sign(c2) + sign(c3) AS matched,
           power(0.4, least(place, 3) - matched) * CASE
               WHEN c3 > 0 THEN c3 / lag(c2) OVER text
               WHEN c2 > 0 THEN c2 / lag(c1) OVER text
               ELSE greatest(c1, 1) / c0
           END AS score
    FROM elsewhere WINDOW text AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id,
       count(score) AS n_words,
       coalesce(sum(log10(score)), 0) AS log10_score,
       power(10, -avg(log10(score))) AS perplexity,
       [count(*) FILTER (matched = 0), count(*) FILTER (matched = 1),
        count(*) FILTER (matched = 2), count(*) FILTER (matched = 3)] AS matches
FROM documents LEFT JOIN scored USING (doc_id)
GROUP BY doc_id
"""
