"""A unigram language model with add-one smoothing, based on exact corpus-wide word counts.

Frequent words are broadcast and looked up during the scan. Only rare words go through a
join, which avoids skew from hot keys.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairprep.llm import arrays
from pairprep.llm.key_counts import count_keys
from pairprep.workers import sliced_udf

MAX_FREQUENT_WORDS = 1 << 22
_SLICE_BYTES = 4 << 20


@dataclass(frozen=True)
class UnigramModel:
    """Materialized ``(word, count)`` rows keyed by 64-bit hash, and totals including end tokens."""

    counts: DataFrame
    texts: int
    tokens: int
    distinct_tokens: int


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = arrays.split_words(texts, arrays.WHITESPACE_BYTES)
    return arrays.hash_strings(words.values).view(np.int64), words.offsets


def word_keys(texts: pa.Array) -> np.ndarray:
    return _word_hashes(texts)[0]


def from_counts(counts: DataFrame, texts: int) -> UnigramModel:
    """Build the model from materialized ``word_keys`` counts; ``texts`` is the document count."""
    total, distinct = counts.selectExpr("nvl(sum(count), 0)", "count(*)").first()
    return UnigramModel(
        counts.toDF("word", "count"), texts, total + texts, distinct + (texts > 0)
    )


def fit_unigram_model(
    documents: DataFrame, *, text_column: str = "text"
) -> UnigramModel:
    """Count ASCII-lowercased words and one end token per row. Null text adds only the end token."""
    (counts,) = count_keys(documents, word_keys, text_column=text_column)
    return from_counts(counts, documents.count())


def _look_up_word_counts(texts: pa.Array, shared: Broadcast) -> pa.Array:
    frequent = shared.value
    hashes, offsets = _word_hashes(texts)
    lookup_indices = pc.index_in(hashes, frequent["word"]).fill_null(-1).to_numpy()
    log_counts = np.append(np.log10(frequent["count"].to_numpy() + 1.0), 0)[
        lookup_indices
    ]
    rare_indices = np.flatnonzero(lookup_indices < 0)
    return arrays.to_struct_array(
        words=np.diff(offsets),
        log_counts=np.bincount(
            arrays.row_indices(offsets), log_counts, len(texts)
        ).astype(np.float64),
        rare=arrays.to_list_array(
            hashes[rare_indices], np.searchsorted(rare_indices, offsets)
        ),
    )


def word_profile(
    text: Column | str,
    model: UnigramModel,
    max_frequent_words: int = MAX_FREQUENT_WORDS,
) -> Column:
    """Sum a text's frequent-word log counts and list its rare words, for ``with_unigram_score``.

    A word is frequent if its share of all tokens exceeds ``1 / max_frequent_words``, which bounds
    the broadcast size for any corpus. The threshold does not affect the scores.
    """
    frequent = model.counts.where(
        F.col("count") > model.tokens // max_frequent_words
    ).toArrow()
    look_up = partial(
        _look_up_word_counts,
        shared=model.counts.sparkSession.sparkContext.broadcast(frequent),
    )
    schema = "words bigint, log_counts double, rare array<bigint>"
    return sliced_udf(look_up, schema, _SLICE_BYTES)(text)


def with_unigram_score(profiles: DataFrame, model: UnigramModel) -> DataFrame:
    """Replace the ``profile`` column with unigram scores. ``doc_id`` must be unique.

    Adds ``n_tokens``, ``n_known`` (seen in training) and ``base_score``, the log10 probability.
    An empty model scores every text as 0. ``profiles`` is read twice.
    """
    rare_words = profiles.select("doc_id", F.explode("profile.rare").alias("word"))
    known = rare_words.join(model.counts, "word").groupBy("doc_id")
    # Decimal sums are exact, so the score does not depend on row order.
    log_count = F.log10(F.col("count") + 1).cast("decimal(18, 15)")
    known = known.agg(
        F.count("*").alias("rare_known"), F.sum(log_count).alias("rare_log_counts")
    )
    n_tokens = F.col("profile.words") + 1
    n_unknown = F.expr("size(profile.rare) - nvl(rare_known, 0)") + int(
        model.texts == 0
    )
    log_counts = F.expr("profile.log_counts + nvl(double(rare_log_counts), 0)")
    log_total = math.log10(model.tokens + model.distinct_tokens + 1)
    scores = {
        "n_tokens": n_tokens,
        "n_known": n_tokens - n_unknown,
        "base_score": log_counts + math.log10(model.texts + 1) - n_tokens * log_total,
    }
    scored = profiles.join(known, "doc_id", "left").withColumns(scores)
    return scored.drop("profile", "rare_known", "rare_log_counts")
