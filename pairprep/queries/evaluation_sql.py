"""DuckDB SQL equivalents of the evaluation queries."""

from pairprep.queries.text_sql import lowercase


def _tokens(text: str) -> str:
    return f"regexp_extract_all({lowercase(text)}, '[a-z0-9]+')"


EVALUATION_COLUMNS = """
SELECT example_id, input, output, input AS inputs, output AS targets FROM eval_pairs
"""

TARGET_TOKENS = f"SELECT example_id, {_tokens('output')} AS tokens FROM eval_pairs"

CURRENT_PREDICTIONS = """
SELECT * FROM model_predictions
WHERE prediction IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY model, example_id ORDER BY predicted_at DESC, prediction_id DESC
) = 1
"""

PAIRED_PREDICTIONS = f"""
SELECT model, example_id, prediction_id, prediction, output AS target
FROM ({CURRENT_PREDICTIONS}) JOIN eval_pairs USING (example_id)
WHERE output IS NOT NULL
"""

PREDICTION_COVERAGE = """
SELECT model,
       count(*) AS attempts,
       count(*) FILTER (prediction IS NULL) AS failed_attempts,
       count(DISTINCT attempts.example_id) FILTER (tries > 1) AS retried,
       count(DISTINCT attempts.example_id) FILTER (known.example_id IS NULL) AS unknown_examples,
       count(DISTINCT known.example_id) FILTER (prediction IS NOT NULL AND output IS NOT NULL)
           AS answered,
       (SELECT count(output) FROM eval_pairs) - answered AS unanswered
FROM (
    SELECT *, count(*) OVER (PARTITION BY model, example_id) AS tries
    FROM (SELECT DISTINCT * FROM model_predictions)
) AS attempts
LEFT JOIN eval_pairs AS known ON known.example_id = attempts.example_id
GROUP BY model
"""

NGRAM_SCORES = f"""
WITH pairs AS (
    SELECT model, example_id, unnest([1, 2]) AS n,
           {_tokens("prediction")} AS ours, {_tokens("target")} AS theirs
    FROM ({PAIRED_PREDICTIONS})
), sides AS (
    SELECT model, example_id, n, unnest([true, false]) AS is_ours, unnest([ours, theirs]) AS tokens
    FROM pairs
), ngrams AS (
    SELECT model, example_id, n, is_ours,
           unnest(list_transform(range(1, len(tokens) - n + 2), lambda i: tokens[i : i + n - 1]))
               AS ngram
    FROM sides
), shared AS (
    SELECT model, example_id, n,
           least(count(*) FILTER (is_ours), count(*) FILTER (NOT is_ours)) AS times
    FROM ngrams
    GROUP BY model, example_id, n, ngram
)
SELECT model, example_id, n, coalesce(total, 0)::BIGINT AS hits,
       if(hits = 0, 0, hits / (len(ours) - n + 1)) AS "precision",
       if(hits = 0, 0, hits / (len(theirs) - n + 1)) AS recall,
       if(hits = 0, 0, 2 * hits / (len(ours) + len(theirs) - 2 * n + 2)) AS fmeasure
FROM pairs
LEFT JOIN (SELECT model, example_id, n, sum(times) AS total FROM shared GROUP BY ALL)
    USING (model, example_id, n)
"""
