"""Build fixed-length token features and validate stored ones."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairprep.functions import tokens
from pairprep.functions.tokens import IGNORED_LABEL, MAX_LENGTH
from pairprep.functions.vocabulary import SpecialTokens, Vocabulary
from pairprep.operators.corpus import PAIR_COLUMNS, transform_pair_columns
from pairprep.sources.layouts import FEATURE_ARRAYS


def seq2seq_features(
    pairs: DataFrame,
    vocabulary: Vocabulary,
    max_length: int = MAX_LENGTH,
    label_pad_id: int | None = None,
) -> DataFrame:
    """Replace ``input`` and ``output`` with ``input_ids``, ``attention_mask`` and ``labels``.

    Labels are padded like inputs, so their padding contributes to the loss unless
    ``label_pad_id`` is ``IGNORED_LABEL``.
    """
    specials = vocabulary.markers

    def tokenize(text: Column) -> Column:
        return tokens.add_special_tokens(
            tokens.encode_tokens(text, vocabulary), specials, max_length
        )

    label_pad = specials.pad if label_pad_id is None else label_pad_id
    feature_cols = {
        "input_ids": tokens.pad_tokens(F.col("input"), specials.pad, max_length),
        "attention_mask": tokens.attention_mask(F.col("input"), max_length),
        "labels": tokens.pad_tokens(F.col("output"), label_pad, max_length),
    }
    return (
        transform_pair_columns(pairs, tokenize)
        .withColumns(feature_cols)
        .drop(*PAIR_COLUMNS)
    )


def feature_status(
    specials: SpecialTokens = SpecialTokens(), max_length: int = MAX_LENGTH
) -> Column:
    """Return a row's first validation error (null_array, bad_length or bad_value), or ok."""

    def any_array_matches(predicate: str) -> Column:
        return F.expr(" OR ".join(predicate.format(name) for name in FEATURE_ARRAYS))

    def all_in_range(column: str, limit: int) -> str:
        # array_contains returns null, rather than false, for an array that contains a null.
        no_nulls = f"NOT array_contains({column}, -1)"
        return (
            f"array_min({column}) >= 0 AND array_max({column}) < {limit} AND {no_nulls}"
        )

    has_valid_values = F.expr(
        f"""{all_in_range("input_ids", specials.size)} AND {all_in_range("attention_mask", 2)}
        AND forall(labels, id -> id >= 0 AND id < {specials.size} OR id = {IGNORED_LABEL})"""
    )
    return (
        F.when(any_array_matches("{} IS NULL"), "null_array")
        .when(any_array_matches(f"size({{}}) != {max_length}"), "bad_length")
        .when(has_valid_values, "ok")
        .otherwise("bad_value")
    )


def check_features(
    features: DataFrame,
    specials: SpecialTokens = SpecialTokens(),
    max_length: int = MAX_LENGTH,
) -> DataFrame:
    """Replace the arrays with a validation ``status`` and, for valid rows, unpadded lengths."""
    unpadded_labels = (
        f"array_remove(array_remove(labels, {specials.pad}), {IGNORED_LABEL})"
    )
    lengths = {
        "input_length": F.expr(
            "if(status = 'ok', size(array_remove(attention_mask, 0)), NULL)"
        ),
        "label_length": F.expr(f"if(status = 'ok', size({unpadded_labels}), NULL)"),
    }
    validated = features.withColumn("status", feature_status(specials, max_length))
    return validated.withColumns(lengths).drop(*FEATURE_ARRAYS)


def usable_features(
    features: DataFrame,
    specials: SpecialTokens = SpecialTokens(),
    max_length: int = MAX_LENGTH,
) -> DataFrame:
    """Keep only the rows that are valid for training."""
    return features.where(feature_status(specials, max_length) == "ok")


def feature_matrices(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
    """Return a 2D NumPy view of each array column in an Arrow batch of valid features."""
    return {
        name: batch[name].flatten().to_numpy().reshape(len(batch), -1)
        for name in FEATURE_ARRAYS
    }
