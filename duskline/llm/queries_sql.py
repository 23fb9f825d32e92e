"""DuckDB equivalents of the corpus queries that can be expressed in SQL."""

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_ALPHANUMERIC_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_TEXT_SQL = "coalesce(text, '')"
_LOWER_TEXT_SQL = f"translate({_TEXT_SQL}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


def _words_sql(text_expr: str, pattern: str) -> str:
    """Build a subquery that explodes each document into words with their 1-based positions."""
    return f"""(
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
        FROM (SELECT doc_id, regexp_extract_all({text_expr}, '{pattern}') AS words FROM documents))"""


REPEATED_PASSAGE_REMOVAL = f"""
    WITH windows AS (
        SELECT *, string_agg(word, ' ') OVER ahead AS passage, count(*) OVER ahead = 13 AS is_whole
        FROM {_words_sql(_TEXT_SQL, _WORD_PATTERN)}
        WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)),
    repeats AS (
        SELECT doc_id, place, word, is_whole AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS repeated
        FROM windows),
    marked AS (
        SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS gone FROM repeats)
    SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
        sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
    FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id"""

BENCHMARK_CONTAMINATION = f"""
    WITH words AS {_words_sql(_LOWER_TEXT_SQL, _ALPHANUMERIC_WORD_PATTERN)},
    windows AS (
        SELECT item_id, words[first:first + 9] AS passage
        FROM (
            SELECT *, unnest(generate_series(1, greatest(len(words) - 9, 1))) AS first
            FROM (SELECT item_id, regexp_extract_all({_LOWER_TEXT_SQL}, '{_ALPHANUMERIC_WORD_PATTERN}') AS words FROM benchmark))),
    ahead AS (
        SELECT *, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS next
        FROM words),
    hits AS (
        SELECT doc_id, item_id, unnest(range(place, place + len(passage))) AS hit
        FROM ahead JOIN (SELECT DISTINCT passage[1] AS word, len(passage) AS size FROM windows) USING (word)
        JOIN windows ON passage = next[:size])
    SELECT doc_id, coalesce(any_value(n_words), 0) AS n_words, count(DISTINCT hit) AS n_hit,
        count(DISTINCT item_id) AS n_items,
        sha256(coalesce(string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR), '')) AS items_sha256,
        n_hit > 0 AS contaminated
    FROM documents LEFT JOIN (SELECT doc_id, count(*) AS n_words FROM words GROUP BY ALL) USING (doc_id)
    LEFT JOIN hits USING (doc_id) GROUP BY doc_id"""
