"""DuckDB SQL reference implementations of three jobs, used as test oracles. Not built to scale."""

REPETITION_QUALITY_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^ \t-\r]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^ \t-\r]')] AS lines
    FROM documents
), places AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT *, count(*) OVER eight AS size, string_agg(word, ' ') OVER eight AS wording
    FROM places
    WINDOW eight AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
), marked AS (
    SELECT doc_id, place, word,
        size = 8 AND count(*) OVER (PARTITION BY doc_id, wording) > 1 AS twice
    FROM windows
), covered AS (
    SELECT * FROM marked
    QUALIFY bool_or(twice) OVER (PARTITION BY doc_id ORDER BY place ROWS 7 PRECEDING)
), long_windows AS (
    SELECT doc_id, string_agg(word, ' ') OVER long AS wording
    FROM covered
    WINDOW long AS (PARTITION BY doc_id ORDER BY place RANGE BETWEEN CURRENT ROW AND 100 FOLLOWING)
    QUALIFY count(*) OVER long = 101
), measures AS (
    SELECT doc_id, len(words) AS n_words,
        length(regexp_replace(body, '[ \t-\r]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(repeats.n_words, 0) AS n_repeat_words, coalesce(n_chars, 0)::BIGINT AS repeat_chars
    FROM texts LEFT JOIN (
        SELECT doc_id, count(*) AS n_words, sum(length(word)) AS n_chars
        FROM covered GROUP BY doc_id
    ) AS repeats USING (doc_id)
)
SELECT * EXCLUDE (repeat_chars),
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
    NOT base_failed AND 4 * repeat_chars <= word_chars AND doc_id NOT IN (
        SELECT doc_id FROM long_windows GROUP BY doc_id, wording HAVING count(*) > 1
    ) AS kept,
    repeat_chars
FROM measures
"""

NEAR_DUPLICATE_COMPONENTS_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^ \t-\r]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER five AS shingle
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW five AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place = 1 OR count(*) OVER five = 5
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT one.doc_id, other.doc_id AS other_id
    FROM sized AS one JOIN sized AS other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 80 * (one.size + other.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other_id FROM documents
    UNION
    SELECT reached.doc_id, links.other_id FROM reached JOIN links ON reached.other_id = links.doc_id
)
SELECT doc_id, (SELECT count(*) FROM shingles WHERE doc_id = reached.doc_id) AS n_shingles,
    min(other_id) AS component_id
FROM reached GROUP BY doc_id
"""

BALANCED_SHARDS_SQL = """
WITH sized AS (
    SELECT doc_id, coalesce(strlen(text), 0) + 1 AS size FROM documents
), placed AS (
    SELECT *, 16 * (2 * sum(size) OVER (ORDER BY doc_id) - size) // (2 * sum(size) OVER ()) AS shard
    FROM sized
)
SELECT doc_id, size, shard, row_number() OVER (PARTITION BY shard ORDER BY doc_id) - 1 AS slot
FROM placed
"""
