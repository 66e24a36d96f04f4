"""Join logged predictions to their evaluation examples."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairprep.operators.logs import latest_per_key
from pairprep.session import task_count

ATTEMPT_ORDER = ("predicted_at", "prediction_id")


def eval_columns(examples: DataFrame) -> DataFrame:
    """Add ``inputs`` and ``targets``, the column names that model evaluation code expects."""
    return examples.withColumns({"inputs": F.col("input"), "targets": F.col("output")})


def current_predictions(predictions: DataFrame) -> DataFrame:
    """Return the latest prediction per model and example, ignoring failed calls."""
    successful = predictions.where("prediction IS NOT NULL")
    return latest_per_key(successful, ["model", "example_id"], ATTEMPT_ORDER)


def with_targets(
    predictions: DataFrame, examples: DataFrame, carry: Sequence[str] = ()
) -> DataFrame:
    """Join predictions to their example's ``target``, dropping those without one."""
    targets = examples.where("output IS NOT NULL").select(
        "example_id", F.col("output").alias("target"), *carry
    )
    # The join reuses this shuffle. The partition count is fixed because downstream scoring costs
    # far more per byte than AQE assumes when it coalesces partitions.
    repartitioned = predictions.repartition(
        task_count(predictions.sparkSession), "example_id"
    )
    return repartitioned.join(targets, "example_id")


def pair_predictions(
    predictions: DataFrame, examples: DataFrame, carry: Sequence[str] = ()
) -> DataFrame:
    """Join each current prediction to its example's ``target`` and ``carry`` columns."""
    return with_targets(current_predictions(predictions), examples, carry).select(
        "model",
        "example_id",
        "predicted_at",
        "prediction_id",
        "prediction",
        "target",
        *carry
    )


def join_model_predictions(
    predictions: DataFrame, examples: DataFrame, baseline: str, tuned: str
) -> DataFrame:
    """Return ``(example_id, baseline, tuned, target)`` for examples predicted by both models."""
    model = F.col("model")
    sort_key = F.struct(*ATTEMPT_ORDER)
    pivoted = (
        predictions.where(model.isin(baseline, tuned) & F.isnotnull("prediction"))
        .groupBy("example_id")
        .agg(
            F.max_by("prediction", F.when(model == baseline, sort_key)).alias(
                "baseline"
            ),
            F.max_by("prediction", F.when(model == tuned, sort_key)).alias("tuned"),
        )
    )
    return with_targets(pivoted.dropna(), examples)


def prediction_coverage(predictions: DataFrame, examples: DataFrame) -> DataFrame:
    """Count each model's attempts and its answered and unanswered examples."""
    attempts = predictions.selectExpr(
        "model", "example_id", "prediction_id", "prediction IS NULL AS failed"
    ).distinct()
    example_stats = attempts.groupBy("model", "example_id").agg(
        F.count("*").alias("tries"), F.count_if("failed").alias("failures")
    )
    known_examples = examples.selectExpr(
        "example_id", "output IS NOT NULL AS has_target"
    )
    model_stats = (
        example_stats.join(known_examples, "example_id", "left")
        .groupBy("model")
        .agg(
            F.sum("tries").alias("attempts"),
            F.sum("failures").alias("failed_attempts"),
            F.expr("count_if(tries > 1) AS retried"),
            F.expr("count_if(has_target IS NULL) AS unknown_examples"),
            F.expr("count_if(has_target AND tries > failures) AS answered"),
        )
    )
    target_count = examples.agg(F.count("output")).scalar()
    return model_stats.withColumn("unanswered", target_count - F.col("answered"))
