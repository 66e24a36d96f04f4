"""DuckDB SQL equivalents of the inference queries, using the stub models."""

from pairprep.queries.evaluation_sql import CURRENT_PREDICTIONS
from pairprep.queries.text_sql import first_words

REQUESTS_WITH_PROMPT = """
SELECT request_id, received_at, input_text AS prompt FROM prompt_requests WHERE input_text != ''
"""

FREQUENT_PROMPTS = f"""
SELECT prompt, count(*) AS deliveries, (sum(count(*)) OVER ())::BIGINT AS total
FROM ({REQUESTS_WITH_PROMPT})
GROUP BY prompt
QUALIFY deliveries * 200 >= total
"""

GENERATED_ANSWERS = f"""
SELECT unnest(['original', 'fine_tuned']) AS model, example_id,
       unnest([{first_words("input", 8)}, {first_words("input", 32)}]) AS prediction
FROM eval_pairs
"""

COMPLETED_PREDICTIONS = f"""
SELECT model, example_id, coalesce(logged.prediction, fresh.prediction) AS prediction,
       if(logged.prediction IS NULL, 'generated', 'stored') AS source
FROM ({GENERATED_ANSWERS}) AS fresh
LEFT JOIN ({CURRENT_PREDICTIONS}) AS logged USING (model, example_id)
WHERE fresh.prediction IS NOT NULL
"""

COMPARED_ANSWERS = f"""
SELECT DISTINCT request_id, prompt,
       {first_words("prompt", 32)} AS fine_tuned, {first_words("prompt", 8)} AS original
FROM ({REQUESTS_WITH_PROMPT})
"""
