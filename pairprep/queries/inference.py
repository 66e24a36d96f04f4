"""Queries that run inference on prompts, using the stub models unless stated otherwise."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from pairprep import storage
from pairprep.models.interface import FINE_TUNED, ORIGINAL
from pairprep.models.loading import load_model
from pairprep.models.stand_ins import STAND_IN_WORDS, stand_in_models
from pairprep.operators import generation, prompts
from pairprep.plans import inference, maintenance
from pairprep.queries.training import stored_network
from pairprep.sources.tables import read_table, table_path


def prompt_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests that have a non-empty prompt."""
    return prompts.filter_valid_prompts(read_table(spark, data_dir, "prompt_requests"))


def frequent_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the prompts that make up at least 0.5% of the total, whose answers are worth caching."""
    return prompts.frequent_prompts(read_table(spark, data_dir, "prompt_requests"))


def generate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a prediction for every evaluation input, one model at a time."""
    input_path = table_path(data_dir, "eval_pairs")
    prediction_dfs = []
    for name, word_count in STAND_IN_WORDS.items():
        model = load_model(spark, f"first-words:{word_count}")
        output_path = storage.scratch_path(spark, name)
        prediction_dfs.append(
            inference.generate(spark, name, model, input_path, output_path)
        )
    return reduce(DataFrame.unionByName, prediction_dfs).drop("input")


def resume_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one prediction per model and example, generating those missing from the log."""
    return maintenance.resume_generation(
        read_table(spark, data_dir, "eval_pairs"),
        read_table(spark, data_dir, "model_predictions"),
        stand_in_models(),
        storage.scratch_path(spark, "predictions"),
    )


def compare_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate both models' answers to every submitted prompt."""
    requests_df = read_table(spark, data_dir, "prompt_requests")
    answers_df = generation.compare_answers(requests_df, stand_in_models())
    return answers_df.select("request_id", "prompt", FINE_TUNED, ORIGINAL)


def beam_search_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer every submitted prompt with both saved neural models, using a beam width of seven."""
    model_dirs = {
        name: stored_network(spark, data_dir, name) for name in (FINE_TUNED, ORIGINAL)
    }
    models = {
        name: load_model(spark, model_dir) for name, model_dir in model_dirs.items()
    }
    return generation.compare_answers(
        read_table(spark, data_dir, "prompt_requests"), models
    )
