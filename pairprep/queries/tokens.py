"""Queries that tokenize text and report on token lengths."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairprep import storage
from pairprep.functions import tokens
from pairprep.functions.vocabulary import SpecialTokens, Vocabulary
from pairprep.models.interface import EVALUATION_SETTINGS
from pairprep.operators import corpus, features, token_reports
from pairprep.plans import preparation
from pairprep.queries.corpus import combined_corpus, write_prepared_corpus
from pairprep.sources.files import write_rows
from pairprep.sources.tables import read_table


def _read_cleaned_corpus(
    spark: SparkSession, data_dir: str, lower: bool = True
) -> DataFrame:
    return corpus.clean(combined_corpus(spark, data_dir), lower)


def _read_complete_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    examples_df = read_table(spark, data_dir, "eval_pairs", spread=True)
    return corpus.drop_missing(examples_df).select("example_id", *corpus.PAIR_COLUMNS)


def encode_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the untruncated token IDs and token count of each document."""
    token_ids = tokens.encode_tokens(F.col("text"), Vocabulary.installed(spark))
    return (
        read_table(spark, data_dir, "documents", spread=True)
        .select("doc_id", token_ids.alias("token_ids"))
        .withColumn("n_tokens", F.array_size("token_ids"))
    )


def frame_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each evaluation input with special tokens, truncating to the length limit."""
    vocabulary = Vocabulary.installed(spark)
    token_ids = tokens.encode_tokens(F.col("input"), vocabulary)
    input_ids = tokens.add_special_tokens(token_ids, vocabulary.markers)
    return _read_complete_examples(spark, data_dir).select(
        "example_id", input_ids.alias("token_ids")
    )


def pad_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pad each evaluation input's token IDs, including special tokens, to the fixed length."""
    padded_ids = tokens.pad_tokens(F.col("token_ids"), SpecialTokens().pad)
    return frame_tokens(spark, data_dir).select(
        "example_id", padded_ids.alias("input_ids")
    )


def attention_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the attention mask marking the non-padding positions of each evaluation input."""
    mask = tokens.attention_mask(F.col("token_ids"))
    return frame_tokens(spark, data_dir).select(
        "example_id", mask.alias("attention_mask")
    )


def seq2seq_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features for the uncleaned evaluation pairs, excluding label padding from the loss."""
    return features.seq2seq_features(
        _read_complete_examples(spark, data_dir),
        Vocabulary.installed(spark),
        label_pad_id=tokens.IGNORED_LABEL,
    )


def features_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the seq2seq features as Parquet and read them back."""
    return write_rows(
        seq2seq_features(spark, data_dir), storage.scratch_path(spark, "features")
    )


def decode_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the stored features to text, skipping special tokens and padding."""
    vocabulary = Vocabulary.installed(spark)
    return read_table(spark, data_dir, "token_features").select(
        "feature_id",
        tokens.decode_tokens(F.col("input_ids"), vocabulary).alias("input"),
        tokens.decode_tokens(F.col("labels"), vocabulary).alias("output"),
    )


def write_corpus_features(
    spark: SparkSession, data_dir: str, output_path: str
) -> DataFrame:
    """Run the preparation and tokenization jobs on the stored pairs and articles."""
    cleaned_path = storage.scratch_path(spark, "corpus")
    write_prepared_corpus(spark, data_dir, cleaned_path)
    return preparation.tokenize_corpus(
        spark, cleaned_path, output_path, Vocabulary.installed(spark)
    )


def tokenize_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize the cleaned corpus into fixed-length features and write them to a scratch path."""
    return write_corpus_features(
        spark, data_dir, storage.scratch_path(spark, "features")
    )


def truncation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of the corpus is truncated and how much padding the features contain."""
    return token_reports.truncation_report(
        _read_cleaned_corpus(spark, data_dir), Vocabulary.installed(spark)
    )


def truncated_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text retained for training from each truncated target."""
    return token_reports.truncated_targets(
        _read_cleaned_corpus(spark, data_dir), Vocabulary.installed(spark)
    )


def token_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute token length percentiles for the cleaned corpus."""
    return token_reports.length_quantiles(
        _read_cleaned_corpus(spark, data_dir), Vocabulary.installed(spark)
    )


def casing_token_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how lowercasing affects the corpus's token counts and vocabulary usage."""
    cased_df = _read_cleaned_corpus(spark, data_dir, lower=False)
    return token_reports.casing_report(cased_df, Vocabulary.installed(spark))


def eval_length_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the evaluation texts that exceed the models' input and output length limits."""
    limits = {
        "input": EVALUATION_SETTINGS["max_input_length"],
        "output": EVALUATION_SETTINGS["max_length"],
    }
    examples_df = _read_complete_examples(spark, data_dir)
    return token_reports.limit_report(examples_df, Vocabulary.installed(spark), limits)
