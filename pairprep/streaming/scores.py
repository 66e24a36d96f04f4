"""Incremental model scoring over a stream of predictions.

The state store holds each model's latest prediction for each example. Under the output directory,
``totals`` holds each model's sums and counts after each micro-batch, and ``means`` is the result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pairprep import storage
from pairprep.functions.rouge import METRICS
from pairprep.operators.predictions import with_targets
from pairprep.operators.scoring import fmeasures
from pairprep.sources import layouts
from pairprep.sources.keyed_table import KeyedTable
from pairprep.sources.lookup_table import LookupTable
from pairprep.streaming.feed import Feed
from pairprep.streaming.state import to_changelog


def score_table(spark: SparkSession, path: str) -> KeyedTable:
    schema = "model string, metric string, examples bigint, fmeasure double"
    return KeyedTable(
        spark, storage.join_path(path, "means"), schema, ("model", "metric")
    )


def target_table(examples: DataFrame, path: str | None = None) -> LookupTable:
    """Write evaluation targets to a lookup table so a micro-batch reads only the files it needs."""
    return LookupTable.write(
        examples.select("example_id", "output"), "example_id", path
    )


def _score_deltas(scores: DataFrame) -> DataFrame:
    """Return signed deltas for the totals. Decimals avoid rounding error when retracting scores."""
    delta_exprs = (
        f"CAST(sign * {name} AS decimal(28, 15)) AS {name}" for name in METRICS
    )
    return scores.selectExpr("model", "bigint(sign) AS examples", *delta_exprs)


def _update_totals(deltas: DataFrame, totals_dir: str, batch_id: int) -> DataFrame:
    """Add deltas to the previous micro-batch's totals, so that replaying a batch is idempotent."""
    spark = deltas.sparkSession
    batch_path = storage.join_path(totals_dir, f"batch={batch_id}")

    def sum_by_model(df: DataFrame) -> DataFrame:
        return df.groupBy("model").agg(
            *(F.sum(name).alias(name) for name in ("examples", *METRICS))
        )

    reader = spark.read.schema(sum_by_model(deltas).schema)
    if batch_id > 0:
        deltas = deltas.unionByName(
            reader.parquet(storage.join_path(totals_dir, f"batch={batch_id - 1}"))
        )
    sum_by_model(deltas).write.parquet(batch_path, "overwrite")
    return reader.parquet(batch_path)


def track_scores(
    feed: Feed, examples: DataFrame | LookupTable, path: str
) -> StreamingQuery:
    """Maintain each model's mean F-measures in ``score_table``.

    The latest prediction determines an example's score, regardless of arrival order. A micro-batch
    scores only the new latest predictions and those they supersede, and adds the difference to the
    running totals without reading any other history. The ``examples``, or their ``target_table``,
    must not change for the lifetime of the feed's checkpoint.
    """
    targets = examples if isinstance(examples, LookupTable) else target_table(examples)

    @storage.releases_scratch
    def update_scores(batch_df: DataFrame, batch_id: int) -> None:
        changes = storage.materialize(batch_df, "changes")
        means_table = score_table(feed.spark, path)
        scores = fmeasures(
            with_targets(changes, targets.narrowed_to(changes)), "model", "sign"
        )
        totals = _update_totals(
            _score_deltas(scores), storage.join_path(path, "totals"), batch_id
        )
        metric_sums = totals.unpivot(
            ["model", "examples"], list(METRICS), "metric", "sum"
        )
        means_table.replace(
            metric_sums.selectExpr("*", "double(sum) / examples AS fmeasure")
        )
        feed.tidy(means_table)

    key_columns = ["model", "example_id"]
    order_by = [F.unix_micros("predicted_at"), F.col("prediction_id")]
    changelog = to_changelog(
        feed.read(layouts.PREDICTIONS), key_columns, order_by, "prediction"
    )
    return feed.for_each_batch(changelog, update_scores)
