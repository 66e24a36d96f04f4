"""DuckDB reference SQL for the collection queries."""

KEYWORD_ENTRIES = """
WITH lists AS MATERIALIZED (
    SELECT file_id, CASE WHEN json_valid(body) THEN body END AS body FROM keyword_files
), readable AS (
    SELECT file_id, json_extract_string(body, '$[*]') AS keywords
    FROM lists
    WHERE json_type(body) = 'ARRAY' AND list_has_all(['VARCHAR', 'NULL'], json_type(body, '$[*]'))
), entries AS (
    SELECT file_id,
           (generate_subscripts(keywords, 1) - 1)::INT AS keyword_pos,
           unnest(keywords) AS keyword
    FROM readable
)
SELECT * FROM entries WHERE keyword IS NOT NULL
"""

SEARCH_URLS = f"""
SELECT keyword, count(*) AS entries,
       'https://search.example/v1?q=' || url_encode(keyword) || '&cx=engine1&num=10' AS url
FROM ({KEYWORD_ENTRIES})
GROUP BY keyword
"""

_LATEST_REPLIES = """
SELECT * FROM search_replies
QUALIFY row_number() OVER (PARTITION BY keyword ORDER BY fetched_at DESC, reply_id DESC) = 1
"""

SEARCH_LOOKUP = f"""
SELECT keyword, reply_id, http_status, body,
       CASE WHEN reply_id IS NULL THEN 'no_reply'
            WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
            WHEN body IS NULL OR NOT json_valid(body) THEN 'bad_body'
            WHEN json_type(body) != 'OBJECT' THEN 'bad_body'
       END AS error
FROM (SELECT DISTINCT keyword FROM ({KEYWORD_ENTRIES}))
LEFT JOIN ({_LATEST_REPLIES}) USING (keyword)
"""

SEARCH_HITS = """
WITH replies AS (
    SELECT reply_id, keyword,
           CASE WHEN json_valid(body) THEN json_extract(body, '$.items[*]') END AS items
    FROM (SELECT DISTINCT reply_id, keyword, body FROM search_replies)
), hits AS (
    SELECT reply_id, keyword,
           (generate_subscripts(items, 1) - 1)::INT AS hit_pos, unnest(items) AS item
    FROM replies
)
SELECT reply_id, hit_pos, keyword,
       item ->> '$.title' AS title, item ->> '$.link' AS link, item ->> '$.snippet' AS snippet
FROM hits
"""

TOP_HITS = f"""
SELECT file_id, keyword_pos, hit_pos, keyword, title, link, snippet
FROM ({KEYWORD_ENTRIES})
JOIN (SELECT keyword, reply_id FROM ({_LATEST_REPLIES})) USING (keyword)
JOIN (SELECT * EXCLUDE (keyword) FROM ({SEARCH_HITS})) USING (reply_id)
WHERE hit_pos < 10
"""

FETCHED_PAGES = f"""
WITH links AS (
    SELECT link AS url, count(*) AS hits FROM ({TOP_HITS}) WHERE link IS NOT NULL GROUP BY link
), attempts AS (
    SELECT * FROM page_fetches
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) = 1
)
SELECT url, hits, fetch_id,
       CASE WHEN attempts.error IS NULL THEN attempts.html END AS html,
       CASE WHEN fetch_id IS NULL THEN 'not_fetched'
            WHEN attempts.error IS NOT NULL THEN attempts.error
            WHEN attempts.html IS NULL THEN 'no_body'
       END AS error
FROM links LEFT JOIN attempts USING (url)
"""
