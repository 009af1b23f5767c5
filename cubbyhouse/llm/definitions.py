"""Reference DuckDB SQL for the parts of the corpus queries that SQL can express. Tests compare results against it."""

LICENSE_PHRASES_SQL = r"""
WITH texts AS (
    SELECT row_number() OVER () AS row, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), words AS (
    SELECT row, unnest(words) AS word, unnest(range(len(words))) AS start FROM texts
), places AS (
    SELECT row, start, string_agg(word || ' ', '') OVER (
        PARTITION BY row ORDER BY start ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS ahead
    FROM words
), found AS (
    SELECT row, start, CASE
        WHEN ahead LIKE 'gnu general public license %' THEN 'gpl'
        WHEN ahead LIKE 'apache license %' THEN 'apache'
        WHEN ahead LIKE 'cc by %' THEN 'cc-by'
        WHEN ahead LIKE 'mit license %' THEN 'mit' END AS label
    FROM places WHERE label IS NOT NULL
)
SELECT doc_id, any_value(len(words)) AS n_words, count(start) AS n_base, min(start) AS first_word,
    max(start) AS last_word, coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN found USING (row)
GROUP BY row, doc_id
"""

TEXT_COUNTS_SQL = r"""
WITH texts AS (
    SELECT row_number() OVER () AS row, doc_id, coalesce(text, '') AS whole,
        regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), words AS (
    SELECT row, unnest(words) AS word, unnest(range(len(words))) AS start FROM texts
), windows AS (
    SELECT row, start, word || ' ' || lead(word) OVER onward || ' ' || lead(word, 2) OVER onward AS three
    FROM words WINDOW onward AS (PARTITION BY row ORDER BY start)
), repeated AS (
    SELECT row, start FROM windows WHERE three IS NOT NULL QUALIFY count(*) OVER (PARTITION BY row, three) > 1
), covered AS (
    SELECT row, count(DISTINCT start + step) AS n_covered FROM repeated, range(3) AS steps(step) GROUP BY row
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n_covered, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (row)
"""

SECRET_COUNTS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS whole,
        translate(whole, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered,
        regexp_extract_all(
            lowered, '(password|passwd|secret|token|api_?key)["'']?\x20*[:=]\x20*["'']?([a-z0-9+/_.=-]+)', 2
        ) AS assigned
    FROM documents
)
SELECT doc_id,
    len([found FOR found IN assigned IF length(found) >= 6]) AS n_assign,
    len([found FOR found IN regexp_extract_all(whole, 'AKIA[A-Z0-9]+') IF length(found) >= 20]) AS n_access,
    len([found FOR found IN regexp_extract_all(whole, '[0-9a-f]+') IF length(found) >= 24]) AS n_hex
FROM texts
"""
