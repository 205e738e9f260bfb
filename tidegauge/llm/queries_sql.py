"""DuckDB reference SQL for the named queries that can be expressed in SQL. Tests use it to compute expected results."""

_LOWER = "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORDS = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_TRIMMED_LINE = r"regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g')"

SHARED_LINE_REPORT = f"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
lines AS (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM split),
keyed AS (SELECT *, {_LOWER.format(_TRIMMED_LINE)} AS key FROM lines),
shared AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 40 GROUP BY key HAVING count(DISTINCT doc_id) >= 5
),
marked AS (SELECT keyed.*, coalesce(doc_id != keeper, false) AS dropped FROM keyed LEFT JOIN shared USING (key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT dropped), '')) AS kept_sha256
FROM marked GROUP BY doc_id
"""

QUALITY_MEASURES = rf"""
WITH worded AS (SELECT doc_id, coalesce(text, '') AS text, {_WORDS.format("text")} AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded),
windows AS (
    SELECT doc_id, place, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 7 FOLLOWING)
        AS eight
    FROM words
),
repeated AS (
    SELECT doc_id, place FROM windows WHERE len(eight) = 8 QUALIFY count(*) OVER (PARTITION BY doc_id, eight) > 1
),
covered AS (
    SELECT doc_id, count(DISTINCT covers) AS n
    FROM (SELECT doc_id, unnest(range(place, place + 8)) AS covers FROM repeated) GROUP BY doc_id
),
lined AS (
    SELECT *, [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM worded
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM lined LEFT JOIN covered USING (doc_id)
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE worded AS (SELECT doc_id, {_WORDS.format(_LOWER.format("text"))} AS words FROM documents),
words AS (SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded),
shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER text, lead(word, 2) OVER text) AS shingle
    FROM words WINDOW text AS (PARTITION BY doc_id ORDER BY place) QUALIFY place <= greatest(n - 2, 1)
),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
common AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS shared FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
),
links AS (
    SELECT a, b FROM common JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared >= 90 * (x.n_shingles + y.n_shingles - shared)
),
reach(doc_id, other) AS (SELECT doc_id, doc_id FROM sizes UNION SELECT doc_id, b FROM reach JOIN links ON a = other)
SELECT doc_id, n_shingles, min(other) AS component_id FROM sizes JOIN reach USING (doc_id) GROUP BY ALL
"""

ARCHIVED_PAGES = """
WITH measured AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest FROM pages
),
referring AS (
    SELECT *, CASE WHEN payload_bytes >= 100 THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id) END
        AS refers_to
    FROM measured
)
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM referring
"""
