"""Simple DuckDB reference queries for the parts of the corpus reports expressible in SQL."""

_LOWERCASE_SQL = "translate(coalesce({}, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_NON_WHITESPACE_PATTERN = r"'[^\x20\x09-\x0D]+'"
_WHITESPACE_TOKENS_SQL = (
    f"regexp_extract_all({_LOWERCASE_SQL.format('text')}, {_NON_WHITESPACE_PATTERN})"
)
_ALPHANUMERIC_TOKENS_SQL = rf"regexp_extract_all({_LOWERCASE_SQL.format('text')}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"


def _ngrams_sql(table: str, key: str, words_sql: str, ngram_size: int) -> str:
    """Build a query with one row per word: its 0-based position (``place``) and n-gram (``run``).

    Each n-gram starts at that word and has ``ngram_size`` words, or fewer at the end of the text.
    """
    return f"""
    SELECT {key}, n_words, place, list(word) OVER (
        PARTITION BY {key} ORDER BY place
        ROWS BETWEEN CURRENT ROW AND {ngram_size - 1} FOLLOWING) AS run
    FROM (
        SELECT {key}, len(words) AS n_words, unnest(words) AS word,
               generate_subscripts(words, 1) - 1 AS place
        FROM (SELECT DISTINCT {key}, {words_sql} AS words FROM {table}))
    """


JACCARD_COMPONENTS = f"""
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id, run FROM ({_ngrams_sql("documents", "doc_id", _WHITESPACE_TOKENS_SQL, 4)})
    WHERE len(run) = 4 OR place = 0
), sizes AS (
    SELECT doc_id, count(run) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL
), links AS (
    SELECT one, other
    FROM (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
        FROM shingles a JOIN shingles b USING (run) GROUP BY ALL)
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 85 * (a.size + b.size - shared)
), reached(doc_id, node) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, other FROM reached JOIN links ON one = node
)
SELECT doc_id, size AS n_shingles, min(node) AS component_id
FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""

LICENSE_PHRASES = f"""
WITH phrases(phrase, label) AS (
    VALUES (['mit', 'license'], 'mit'), (['apache', 'license'], 'apache'),
           (['general', 'public', 'license'], 'gpl')
), places AS (
    SELECT doc_id, place, label FROM ({_ngrams_sql("documents", "doc_id", _ALPHANUMERIC_TOKENS_SQL, 3)})
    JOIN phrases ON run[1] = phrase[1] AND run[:len(phrase)] = phrase
)
SELECT doc_id, len({_ALPHANUMERIC_TOKENS_SQL}) AS n_words, count(place) AS n_base,
       min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM documents LEFT JOIN places USING (doc_id) GROUP BY ALL
"""

BENCHMARK_HITS = f"""
WITH windows AS (
    SELECT item_id::VARCHAR AS item_id, run AS quoted
    FROM ({_ngrams_sql("benchmark", "item_id, text", _ALPHANUMERIC_TOKENS_SQL, 13)}) WHERE len(run) = 13 OR place = 0
), hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + len(quoted))) AS hit
    FROM ({_ngrams_sql("documents", "doc_id", _ALPHANUMERIC_TOKENS_SQL, 13)})
    CROSS JOIN (SELECT DISTINCT len(quoted) AS size FROM windows)
    JOIN windows ON run[:size] = quoted
)
SELECT *, n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (
    SELECT doc_id, len({_ALPHANUMERIC_TOKENS_SQL}) AS n_words, count(DISTINCT hit) AS n_hit,
           count(DISTINCT item_id) AS n_items,
           sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256
    FROM documents LEFT JOIN hits USING (doc_id) GROUP BY doc_id, text)
"""

REPETITION_COUNTS = f"""
WITH runs AS (
    SELECT * FROM ({_ngrams_sql("documents", "doc_id", f"regexp_extract_all(text, {_NON_WHITESPACE_PATTERN})", 3)})
    QUALIFY len(run) = 3 AND count(*) OVER (PARTITION BY doc_id, run) > 1
), repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS repeated FROM runs, range(3) steps(step)
    GROUP BY doc_id
), texts AS (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, {_NON_WHITESPACE_PATTERN}) AS words,
           [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, {_NON_WHITESPACE_PATTERN})]
               AS lines
    FROM documents
)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
       len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(repeated, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN repeats USING (doc_id)
"""

BEST_DOCUMENTS = f"""
WITH postings AS (
    SELECT doc_id, n, term, count(*) AS tf
    FROM (
        SELECT doc_id, len(terms) AS n, unnest(terms) AS term
        FROM (SELECT doc_id, {_ALPHANUMERIC_TOKENS_SQL} AS terms FROM documents))
    GROUP BY ALL
), totals AS (
    SELECT count(DISTINCT doc_id) AS texts, sum(tf)::BIGINT AS terms FROM postings
), weights AS (
    SELECT term, floor(1000 * ln((2 * texts + 2) / (2 * count(*) + 1)))::BIGINT AS weight
    FROM postings, totals GROUP BY term, texts
), scores AS (
    SELECT item_id, doc_id, sum(
        weight * (1000000000 * tf // (1000 * tf + 12 * (75 + 25 * n * texts // terms)))
    )::BIGINT AS score
    FROM (SELECT item_id, unnest({_ALPHANUMERIC_TOKENS_SQL}) AS term FROM (SELECT DISTINCT * FROM benchmark))
    JOIN postings USING (term) JOIN weights USING (term), totals
    GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank,
       doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 20
"""

WORDS_OUTSIDE_REPEATS = f"""
WITH runs AS (
    {_ngrams_sql("documents", "doc_id", f"regexp_extract_all(text, {_NON_WHITESPACE_PATTERN})", 35)}
), removed AS (
    SELECT DISTINCT doc_id, place + step AS place, true AS is_removed
    FROM (SELECT * FROM runs QUALIFY len(run) = 35 AND count(*) OVER (PARTITION BY run) > 1),
         range(35) steps(step)
)
SELECT doc_id, count(place) AS n_words, count(is_removed) AS n_removed,
       sha256(coalesce(string_agg(run[1], ' ' ORDER BY place) FILTER (is_removed IS NULL), ''))
           AS kept_sha256
FROM documents LEFT JOIN runs USING (doc_id) LEFT JOIN removed USING (doc_id, place) GROUP BY ALL
"""
