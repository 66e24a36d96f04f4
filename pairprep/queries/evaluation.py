"""Queries that score the logged predictions against the evaluation pairs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairprep.functions import rouge
from pairprep.models.interface import FINE_TUNED, ORIGINAL
from pairprep.operators import predictions, scoring
from pairprep.sources.tables import read_table


def _read_predictions_and_examples(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    predictions_df = read_table(spark, data_dir, "model_predictions")
    return predictions_df, read_table(spark, data_dir, "eval_pairs")


def _read_joined_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return predictions.join_model_predictions(
        *_read_predictions_and_examples(spark, data_dir), ORIGINAL, FINE_TUNED
    )


def eval_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the evaluation pairs with their text columns copied to ``inputs`` and ``targets``."""
    examples_df = read_table(spark, data_dir, "eval_pairs")
    return predictions.eval_columns(examples_df.select("example_id", "input", "output"))


def rouge_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each target for ROUGE scoring."""
    tokens = rouge.rouge_tokens(F.col("output")).alias("tokens")
    return read_table(spark, data_dir, "eval_pairs").select("example_id", tokens)


def pair_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the latest non-null prediction per model and example to its target."""
    return predictions.pair_predictions(
        *_read_predictions_and_examples(spark, data_dir)
    ).drop("predicted_at")


def prediction_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's prediction coverage of the evaluation set."""
    return predictions.prediction_coverage(
        *_read_predictions_and_examples(spark, data_dir)
    )


def rouge_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROUGE-1 and ROUGE-2 (unigram and bigram overlap) for each prediction."""
    return scoring.ngram_scores(pair_predictions(spark, data_dir))


def rouge_l(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROUGE-L (longest common subsequence) for each prediction."""
    return scoring.metric_scores(pair_predictions(spark, data_dir), "rougeL")


def rouge_lsum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROUGE-Lsum, which matches line by line so that reordered lines still count."""
    return scoring.metric_scores(pair_predictions(spark, data_dir), "rougeLsum")


def bootstrap_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's mean precision, recall and F-measure with 95% confidence intervals."""
    return scoring.score_intervals(pair_predictions(spark, data_dir))


def model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the F1 scores of the original and fine-tuned models side by side."""
    report_df = scoring.f1_report(
        pair_predictions(spark, data_dir), [ORIGINAL, FINE_TUNED]
    )
    return report_df.drop(f"{ORIGINAL}_mean", f"{FINE_TUNED}_mean")


def topic_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's F1 by topic."""
    pairs_df = predictions.pair_predictions(
        *_read_predictions_and_examples(spark, data_dir), carry=["topic"]
    )
    return scoring.topic_scores(pairs_df)


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the shared examples on which each model outperforms the original."""
    return scoring.head_to_head(pair_predictions(spark, data_dir), ORIGINAL)


def worst_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 examples where the fine-tuned model regresses most from the original."""
    return scoring.worst_regressions(
        _read_joined_predictions(spark, data_dir)
    ).withColumnsRenamed(
        {
            "baseline": ORIGINAL,
            "baseline_f": f"{ORIGINAL}_f",
            "tuned": FINE_TUNED,
            "tuned_f": f"{FINE_TUNED}_f",
        }
    )


def score_gain_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assess whether the fine-tuned model's gain over the original is statistically significant."""
    return scoring.gain_intervals(_read_joined_predictions(spark, data_dir))
