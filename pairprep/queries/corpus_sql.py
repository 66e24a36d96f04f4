"""DuckDB SQL equivalents of the corpus queries."""

from collections.abc import Callable

from pairprep.functions.missing import CONTENT_NOT_FOUND, FETCH_FAILED
from pairprep.queries import text_sql as text


def _select_list(transform: Callable[[str], str], *columns: str) -> str:
    return ", ".join(f"{transform(column)} AS {column}" for column in columns)


def _article_texts_query(transform: Callable[[str], str]) -> str:
    projection = _select_list(transform, "title", "snippet", "content")
    return f"SELECT article_id, {projection} FROM scraped_articles"


def _prepare_text(column: str) -> str:
    return text.lowercase(text.clean_text(column))


PAIRS_WITH_EMPTY_LINKS = """
SELECT pair_id, input, output, '' AS link, topic, '' AS snippet FROM legacy_pairs
"""

ARTICLES_WITH_BLANKED_SENTINEL = f"""
SELECT article_id, title, link, snippet,
       CASE WHEN content = '{CONTENT_NOT_FOUND}' THEN '' ELSE content END AS content
FROM scraped_articles
"""

ALIGNED_ARTICLES = """
SELECT 'new' AS origin, article_id AS row_id, title AS input, content AS output, link, snippet
FROM scraped_articles
"""

STACKED_CORPORA = f"""
SELECT 'old' AS origin, pair_id AS row_id, input, output, '' AS link, '' AS snippet, topic
FROM legacy_pairs
UNION ALL
SELECT *, NULL FROM ({ALIGNED_ARTICLES})
"""

PAIRS_WITH_NULLS = f"""
SELECT pair_id, {_select_list(text.na_to_null, "input", "output", "link", "topic")} FROM legacy_pairs
"""

COMBINED_CORPUS = f"""
SELECT origin, row_id, {_select_list(text.na_to_null, "input", "output", "link", "snippet", "topic")}
FROM (
    SELECT * REPLACE (if(origin = 'new', nullif(output, '{CONTENT_NOT_FOUND}'), output) AS output)
    FROM ({STACKED_CORPORA})
)
"""

COMPLETE_ROWS = (
    f"SELECT * FROM ({COMBINED_CORPUS}) WHERE input IS NOT NULL AND output IS NOT NULL"
)

PREPARED_CORPUS = f"""
SELECT * REPLACE ({_select_list(_prepare_text, "input", "output")}) FROM ({COMPLETE_ROWS})
"""

NULL_PROFILE = f"""
SELECT unnest(['input', 'output', 'link', 'snippet', 'topic']) AS column_name,
       count(*) - unnest([count(input), count(output), count(link), count(snippet), count(topic)])
           AS missing,
       count(*) AS row_count
FROM ({COMBINED_CORPUS})
"""

UNESCAPED_ARTICLES = _article_texts_query(text.html_unescape)
ARTICLES_WITHOUT_TAGS = _article_texts_query(text.strip_tags)
ARTICLES_WITH_SINGLE_SPACES = _article_texts_query(text.collapse_whitespace)
TRIMMED_ARTICLES = _article_texts_query(text.strip_edges)
LOWER_CASE_ARTICLES = _article_texts_query(text.lowercase)

CLEANED_PAIRS = f"SELECT pair_id, {_select_list(text.clean_text, 'input', 'output')} FROM legacy_pairs"

ROW_AUDIT = f"""
WITH judged AS (
    SELECT origin, row_id, CASE
        WHEN combined.input IS NULL THEN 'missing_input'
        WHEN origin = 'new' AND stored.output = '{CONTENT_NOT_FOUND}' THEN 'not_found'
        WHEN combined.output IS NULL THEN 'missing_output'
        WHEN origin = 'new' AND stored.output = '{FETCH_FAILED}' THEN 'fetch_failed'
        WHEN {text.na_to_null("prepared.input")} IS NULL THEN 'emptied'
        WHEN {text.na_to_null("prepared.output")} IS NULL THEN 'emptied'
    END AS reason, prepared.input IS NULL AS dropped
    FROM ({COMBINED_CORPUS}) AS combined
    JOIN ({STACKED_CORPORA}) AS stored USING (origin, row_id)
    LEFT JOIN ({PREPARED_CORPUS}) AS prepared USING (origin, row_id)
)
SELECT * FROM judged WHERE reason IS NOT NULL
"""

FUNNEL = f"""
SELECT origin,
       count(row_id) AS rows_in,
       count(row_id) FILTER (combined.input IS NULL) AS missing_input,
       count(combined.input) FILTER (combined.output IS NULL) AS missing_output,
       count(prepared.input) AS rows_out,
       coalesce(sum(length(combined.input) + length(combined.output)), 0)::BIGINT AS chars_before,
       coalesce(sum(length(prepared.input) + length(prepared.output)), 0)::BIGINT AS chars_after
FROM (SELECT unnest(['old', 'new']) AS origin)
LEFT JOIN ({COMBINED_CORPUS}) AS combined USING (origin)
LEFT JOIN ({PREPARED_CORPUS}) AS prepared USING (origin, row_id)
GROUP BY origin
"""

CLEANING_IMPACT = f"""
WITH texts AS (
    SELECT origin, unnest(['input', 'output']) AS side, unnest([input, output]) AS raw
    FROM ({COMPLETE_ROWS})
), decoded AS (
    SELECT *, {text.html_unescape("raw")} AS unescaped FROM texts
), stages AS (
    SELECT *,
           {text.strip_tags("unescaped")} AS untagged,
           {text.collapse_whitespace("untagged")} AS collapsed,
           {text.strip_edges("collapsed")} AS trimmed,
           {text.lowercase("trimmed")} AS lowered
    FROM decoded
), steps AS (
    SELECT origin, side,
           unnest(['unescape', 'strip_tags', 'collapse_whitespace', 'strip_edges', 'lowercase'])
               AS step,
           unnest([raw, unescaped, untagged, collapsed, trimmed]) AS entering,
           unnest([unescaped, untagged, collapsed, trimmed, lowered]) AS leaving
    FROM stages
)
SELECT origin, side, step, count(*) AS texts, count(*) FILTER (entering != leaving) AS changed,
       sum(length(entering))::BIGINT AS chars_before, sum(length(leaving))::BIGINT AS chars_after
FROM steps
GROUP BY origin, side, step
"""

ARTICLES_THROUGH_CSV = f"""
SELECT article_id, {_select_list("nullif({}, '')".format, "title", "link", "snippet", "content")}
FROM scraped_articles
"""
