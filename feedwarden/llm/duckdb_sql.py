"""Brute-force reference implementations of the corpus queries in DuckDB SQL."""

from feedwarden.llm.decontamination import PUNCTUATION

_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"
_ASCII_LOWER_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_PUNCTUATION_LITERAL = "'" + PUNCTUATION.replace("'", "''") + "'"
_NORMALIZED_WORDS_SQL = f"""list_filter(
    list_transform(regexp_extract_all(lower(text), {_WORD_PATTERN}), lambda word: trim(word, {_PUNCTUATION_LITERAL})),
    lambda word: word <> '')"""


def _build_shingles_sql(table: str, key: str) -> str:
    """Build SQL that explodes `words` into a `phrase` per word: that word and up to four after it."""
    return f"""
        SELECT {key}, number, list(word) OVER (
            PARTITION BY {key} ORDER BY number ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS phrase
        FROM (SELECT {key}, unnest(words) AS word, generate_subscripts(words, 1) AS number
            FROM {table})"""


NEAR_DUPLICATE_GROUPS = f"""
    WITH RECURSIVE texts AS (
        SELECT doc_id, regexp_extract_all({_ASCII_LOWER_SQL}, {_WORD_PATTERN}) AS words FROM documents
    ), shingles AS MATERIALIZED (
        SELECT DISTINCT doc_id, array_to_string(phrase, ' ') AS shingle
        FROM ({_build_shingles_sql("texts", "doc_id")}) WHERE len(phrase) = 5 OR number = 1
    ), sizes AS (
        SELECT doc_id, count(shingle) AS n_shingles
        FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
    ), overlaps_by_pair AS (
        SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS shared
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
    ), links AS MATERIALIZED (
        SELECT a, b FROM overlaps_by_pair JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
        WHERE 100 * shared >= 80 * (x.n_shingles + y.n_shingles - shared)
    ), reached(doc_id, other) AS (
        SELECT doc_id, doc_id FROM documents
        UNION SELECT doc_id, b FROM reached JOIN links ON a = other
    )
    SELECT doc_id, n_shingles, min(other) AS component_id
    FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""

BENCHMARK_CONTAMINATION = f"""
    WITH items AS (
        SELECT DISTINCT item_id, text, {_NORMALIZED_WORDS_SQL} AS words FROM benchmark
    ), texts AS (
        SELECT doc_id, {_NORMALIZED_WORDS_SQL} AS words FROM documents
    ), wanted AS MATERIALIZED (
        SELECT *, count(*) OVER (PARTITION BY item_id, text) AS item_shingles
        FROM (SELECT DISTINCT item_id, text, phrase AS shingle
            FROM ({_build_shingles_sql("items", "item_id, text")}) WHERE len(phrase) = 5 OR number = 1)
    ), present AS (
        SELECT doc_id, phrase[:width] AS shingle
        FROM ({_build_shingles_sql("texts", "doc_id")}), (SELECT DISTINCT len(shingle) AS width FROM wanted)
    )
    SELECT doc_id, item_id, item_shingles, count(DISTINCT shingle) AS shared_shingles,
        shared_shingles / item_shingles AS containment
    FROM wanted JOIN present USING (shingle)
    GROUP BY doc_id, item_id, text, item_shingles HAVING 5 * shared_shingles >= 4 * item_shingles
"""

BOILERPLATE_LINE_REMOVAL = rf"""
    WITH lines AS (
        SELECT doc_id, unnest(parts) AS text, generate_subscripts(parts, 1) AS number
        FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
    ), keyed AS (
        SELECT *, regexp_replace(
            {_ASCII_LOWER_SQL}, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS key
        FROM lines
    ), frequent AS (
        SELECT key, true AS dropped FROM keyed
        WHERE key <> '' GROUP BY key HAVING count(DISTINCT doc_id) >= 10
    )
    SELECT doc_id, count(*) AS n_lines, count(dropped) AS n_dropped, sha256(coalesce(
        string_agg(text, chr(10) ORDER BY number) FILTER (dropped IS NULL), '')) AS kept_sha256
    FROM keyed LEFT JOIN frequent USING (key) GROUP BY doc_id
"""

# Main-text extraction for simple pages only: a single `article` element containing plain blocks.
ARTICLE_ELEMENT_TEXT = r"""
    SELECT page_id, url, replace(replace(trim(regexp_replace(regexp_replace(regexp_replace(
        regexp_extract(html, '(?s)<article>(.*)</article>', 1), '\s+', ' ', 'g'),
        '<b>', '', 'g'), '( ?<[^>]*> ?)+', chr(10), 'g'), chr(10)),
        '&quot;', '"'), '&amp;', '&') AS text, length(text) AS n_chars
    FROM pages
"""
