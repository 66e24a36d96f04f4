"""Model request analytics: prompt filtering, traffic volume and frequent prompts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairprep.functions.times import utc_hour_start
from pairprep.functions.tokens import count_tokens
from pairprep.functions.vocabulary import Vocabulary


def filter_valid_prompts(requests: DataFrame) -> DataFrame:
    """Drop requests with null or empty text and rename it ``prompt``. Whitespace-only is valid."""
    return requests.where("input_text != ''").withColumnRenamed("input_text", "prompt")


def hourly_traffic(requests: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Count requests and prompt tokens per UTC hour. ``requests`` must be deduplicated."""
    token_counts = requests.select(
        utc_hour_start(F.col("received_at")).alias("hour_start"),
        F.zeroifnull(count_tokens(F.col("input_text"), vocabulary)).alias("tokens"),
    )
    return token_counts.groupBy("hour_start").agg(
        F.count("*").alias("requests"),
        F.expr("count_if(tokens = 0) AS skipped"),
        F.expr("count_if(tokens > 0) AS answered"),
        F.sum("tokens").alias("prompt_tokens"),
    )


def frequent_prompts(requests: DataFrame, inverse_support: int = 200) -> DataFrame:
    """Return exact counts for prompts that make up at least ``1 / inverse_support`` of the total.

    A frequent-items sketch first selects at most ``2 * inverse_support`` candidates, with no false
    negatives. Only those are counted, so the long tail of prompts is never shuffled.
    """
    prompts = filter_valid_prompts(requests).select(
        "prompt", F.xxhash64("prompt").alias("hash")
    )
    sketch = prompts.stat.freqItems(["hash"], 1 / (2 * inverse_support))
    candidates = sketch.select(F.explode("hash_freqItems").alias("hash"))
    return (
        prompts.join(F.broadcast(candidates), "hash", "left_semi")
        .groupBy("prompt")
        .agg(F.count("*").alias("deliveries"))
        .withColumn("total", prompts.agg(F.count("*")).scalar())
        .where(f"deliveries * {inverse_support} >= total")
    )
