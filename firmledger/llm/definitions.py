"""Reference implementations in DuckDB SQL for the queries that have a single exact result.

They enumerate every window and pair by brute force, providing an independent check on small tables
with unique ids.
"""

_WORDS_SQL = r"regexp_extract_all(coalesce({text}, ''), '[^\x20\x09-\x0D]+')"
_LOWERCASE_TEXT_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

NEAR_DUPLICATES_SQL = f"""
WITH RECURSIVE
words AS (SELECT doc_id, {_WORDS_SQL.format(text=_LOWERCASE_TEXT_SQL)} AS words FROM documents),
places AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place
    FROM words
),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER five AS shingle
    FROM places
    WINDOW five AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place = 0 OR place + 5 <= n_words
),
sizes AS (
    SELECT doc_id, count(shingle) AS size
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
),
links AS (
    SELECT one, other
    FROM (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
    )
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 85 * (a.size + b.size - shared)
),
reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, size AS n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM reach JOIN sizes USING (doc_id) GROUP BY doc_id, size
"""

REPEATED_PASSAGES_SQL = f"""
WITH
words AS (SELECT doc_id, {_WORDS_SQL.format(text="text")} AS words FROM documents),
places AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place
    FROM words
),
passages AS (
    SELECT *, string_agg(word, ' ') OVER onward AS passage
    FROM places
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
),
repeats AS (
    SELECT doc_id, place, word, place + 20 <= n_words AND row_number() OVER same > 1 AS is_repeat
    FROM passages
    WINDOW same AS (PARTITION BY passage ORDER BY doc_id, place)
),
judged AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS goes
    FROM repeats
)
SELECT
    doc_id,
    count(word) AS n_words,
    count(word) FILTER (goes) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""
