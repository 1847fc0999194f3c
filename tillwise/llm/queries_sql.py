"""DuckDB reference queries used to test the exactly defined output columns of ``queries``."""

_TEXTS_SQL = (
    "SELECT doc_id, coalesce(text, '') AS text FROM documents WHERE doc_id IS NOT NULL"
)
_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"
_WORDS_SQL = f"SELECT doc_id, text, regexp_extract_all(text, {_WORD_PATTERN}) AS words FROM ({_TEXTS_SQL})"
_WORD_POSITIONS_SQL = "SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM d"


def _build_windows_sql(width: int) -> str:
    return f"""
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS passage FROM placed
    WINDOW ahead AS (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND {width - 1} FOLLOWING
    )
    QUALIFY count(*) OVER ahead = {width}"""


SUBSTRING_DEDUP = f"""
WITH d AS ({_WORDS_SQL}), placed AS ({_WORD_POSITIONS_SQL}), windows AS ({_build_windows_sql(50)}),
repeats AS (SELECT * FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)),
removed AS (SELECT DISTINCT doc_id, unnest(range(place, place + 50)) AS place FROM repeats),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS remainder
    FROM placed ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(remainder, '')) AS kept_sha256
FROM d LEFT JOIN kept USING (doc_id)
"""

EXACT_DUPLICATES = f"""
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(text) AS text_sha256
FROM ({_TEXTS_SQL}) WINDOW copies AS (PARTITION BY text)
"""

BASE_QUALITY_RULES = f"""
WITH d AS ({_WORDS_SQL}), placed AS ({_WORD_POSITIONS_SQL}), windows AS ({_build_windows_sql(8)}),
repeats AS (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1),
covered AS (SELECT DISTINCT doc_id, unnest(range(place, place + 8)) AS place FROM repeats),
counted AS (SELECT doc_id, count(*) AS repeated FROM covered GROUP BY doc_id),
lined AS (
    SELECT *, [line FOR line IN split(text, chr(10)) IF regexp_matches(line, {_WORD_PATTERN})] AS lines
    FROM d
)
SELECT doc_id, len(words) AS n_words,
       coalesce(length(array_to_string(words, '')), 0) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(repeated, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM lined LEFT JOIN counted USING (doc_id)
"""
