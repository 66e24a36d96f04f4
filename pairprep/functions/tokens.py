"""Encode text as fixed-length token arrays and decode token ids back to text."""

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from pairprep.functions.vocabulary import SpecialTokens, Vocabulary
from pairprep.workers import sliced_udf

MAX_LENGTH = 512
SPECIAL_TOKENS_PER_TEXT = 2

# The label value that trainers exclude from the loss.
IGNORED_LABEL = -100


def encode_tokens(text: Column, vocabulary: Vocabulary) -> Column:
    """Encode text without truncation or special tokens; null input returns null."""

    def encode(texts: pa.Array) -> pa.Array:
        return vocabulary.codec().encode(texts)

    return sliced_udf(encode, "array<int>")(text)


def count_tokens(text: Column, vocabulary: Vocabulary) -> Column:
    """Count the tokens in the full text without sending the ids back to the JVM."""

    def count(texts: pa.Array) -> pa.Array:
        return vocabulary.codec().encode(texts).value_lengths()

    return sliced_udf(count, "int")(text)


def decode_tokens(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode token ids to text, skipping special tokens, padding and other non-text ids."""

    def decode(id_lists: pa.Array) -> pa.Array:
        return vocabulary.codec().decode(id_lists)

    return sliced_udf(decode, "string")(F.array_remove(ids, vocabulary.markers.pad))


def text_capacity(max_length: int) -> int:
    """Return how many text tokens fit in ``max_length`` after reserving the two special tokens."""
    if max_length < SPECIAL_TOKENS_PER_TEXT:
        raise ValueError(f"A length of {max_length} leaves no room for the markers")
    return max_length - SPECIAL_TOKENS_PER_TEXT


def add_special_tokens(
    ids: Column, special_tokens: SpecialTokens, max_length: int = MAX_LENGTH
) -> Column:
    """Add the start and end tokens, truncating ``ids`` so the result fits in ``max_length``."""
    truncated = F.slice(ids, 1, text_capacity(max_length))
    return F.concat(
        F.array(F.lit(special_tokens.start)),
        truncated,
        F.array(F.lit(special_tokens.end)),
    )


def _padding_array(value: int, ids: Column, max_length: int) -> Column:
    return F.array_repeat(F.lit(value), max_length - F.array_size(ids))


def pad_tokens(ids: Column, pad_id: int, max_length: int = MAX_LENGTH) -> Column:
    """Right-pad the sequence to exactly ``max_length``."""
    return F.concat(ids, _padding_array(pad_id, ids, max_length))


def attention_mask(ids: Column, max_length: int = MAX_LENGTH) -> Column:
    """Return 1 for each text or special token in the unpadded ``ids``, then 0 for padding."""
    return F.concat(
        F.array_repeat(F.lit(1), F.array_size(ids)), _padding_array(0, ids, max_length)
    )
