"""DuckDB SQL equivalents of the training queries."""

FEATURE_CHECKS = """
SELECT feature_id,
       CASE
           WHEN input_ids IS NULL OR attention_mask IS NULL OR labels IS NULL THEN 'null_array'
           WHEN [len(input_ids), len(attention_mask), len(labels)] != [512, 512, 512]
               THEN 'bad_length'
           WHEN len(list_filter(input_ids, lambda id: id BETWEEN 0 AND 50259)) < 512
             OR len(list_filter(attention_mask, lambda flag: flag IN (0, 1))) < 512
             OR len(list_filter(labels, lambda id: id BETWEEN 0 AND 50259 OR id = -100)) < 512
               THEN 'bad_value'
           ELSE 'ok'
       END AS status,
       if(status = 'ok', list_sum(attention_mask), NULL)::INT AS input_length,
       if(status = 'ok', len(list_filter(labels, lambda id: id NOT IN (50258, -100))), NULL)::INT
           AS label_length
FROM token_features
"""

_USABLE_FEATURES = f"""
SELECT * FROM token_features
WHERE feature_id IN (SELECT feature_id FROM ({FEATURE_CHECKS}) WHERE status = 'ok')
"""

TYPE_PROFILE = """
SELECT column_name, if(is_null, 'null', declared) AS value_type, count(*) AS row_count
FROM (
    SELECT unnest(['feature_id', 'input_ids', 'attention_mask', 'labels']) AS column_name,
           unnest(['bigint', 'array<int>', 'array<int>', 'array<int>']) AS declared,
           unnest([feature_id IS NULL, input_ids IS NULL, attention_mask IS NULL, labels IS NULL])
               AS is_null
    FROM token_features
)
GROUP BY ALL
"""

VALIDATION_BATCHES = f"""
SELECT batch_id, count(*)::INT AS examples,
       list(feature_id ORDER BY feature_id) AS feature_ids,
       list(input_ids ORDER BY feature_id) AS input_ids,
       list(attention_mask ORDER BY feature_id) AS attention_mask,
       list(labels ORDER BY feature_id) AS labels
FROM (SELECT *, (row_number() OVER (ORDER BY feature_id) - 1) // 8 AS batch_id FROM ({_USABLE_FEATURES}))
GROUP BY batch_id
"""

CHECKPOINT_LOSSES = f"""
WITH usable AS ({_USABLE_FEATURES}), label_counts AS (
    SELECT token, count(*) AS n FROM (SELECT unnest(labels) AS token FROM usable) GROUP BY token
), logits AS (
    SELECT checkpoint_id, run_name, epoch, generate_subscripts(token_logits, 1) - 1 AS token,
           unnest(token_logits)::DOUBLE AS logit
    FROM model_checkpoints
    WHERE len(token_logits) = 50260
      AND len(list_filter(token_logits, lambda logit: isfinite(logit))) = 50260
), shifted AS (
    SELECT * REPLACE (logit - max(logit) OVER (PARTITION BY checkpoint_id) AS logit) FROM logits
), losses AS (
    SELECT *, ln(sum(exp(logit)) OVER (PARTITION BY checkpoint_id)) - logit AS cost FROM shifted
)
SELECT checkpoint_id, run_name, epoch, (SELECT count(*) FROM usable) AS examples,
       sum(cost * n) / sum(n) AS loss,
       sum(cost * n) FILTER (token != 50258) / sum(n) FILTER (token != 50258) AS text_loss
FROM losses LEFT JOIN label_counts USING (token)
GROUP BY checkpoint_id, run_name, epoch
"""

BEST_CHECKPOINTS = f"""
SELECT run_name, arg_min(checkpoint_id, epoch) AS checkpoint_id, min(epoch) AS epoch,
       arg_min(loss, epoch) AS loss, any_value(compared) AS checkpoints
FROM (
    SELECT *, min(loss) OVER run AS lowest, count(*) OVER run AS compared
    FROM ({CHECKPOINT_LOSSES})
    WHERE loss IS NOT NULL
    WINDOW run AS (PARTITION BY run_name)
)
WHERE loss - lowest <= 1e-9 * abs(lowest)
GROUP BY run_name
"""
