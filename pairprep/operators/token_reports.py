"""Reports on token lengths, for choosing and checking sequence limits."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairprep.functions import tokens
from pairprep.functions.barriers import evaluate_once
from pairprep.functions.text import lowercase
from pairprep.functions.tokens import SPECIAL_TOKENS_PER_TEXT, MAX_LENGTH, text_capacity
from pairprep.functions.vocabulary import Vocabulary
from pairprep.operators.corpus import unpivot_pairs
from pairprep.session import create_small_dataframe

PERCENTILES = (50, 75, 90, 95, 99)


def _lengths(pairs: DataFrame, vocabulary: Vocabulary, *id_cols: str) -> DataFrame:
    length = tokens.count_tokens(F.col("text"), vocabulary).alias("length")
    return unpivot_pairs(pairs, *id_cols).select(*id_cols, "side", length)


def truncation_report(
    corpus: DataFrame, vocabulary: Vocabulary, max_length: int = MAX_LENGTH
) -> DataFrame:
    """Count truncated tokens and padding tokens at ``max_length``, by origin and side."""
    capacity = text_capacity(max_length)
    return (
        _lengths(corpus, vocabulary, "origin")
        .groupBy("origin", "side")
        .agg(
            F.count("*").alias("texts"),
            F.sum("length").alias("tokens"),
            F.max("length").alias("longest"),
            F.expr(f"count_if(length > {capacity}) AS truncated"),
            F.expr(f"sum(greatest(length - {capacity}, 0)) AS tokens_lost"),
            F.expr(f"sum(greatest({capacity} - length, 0)) AS pad_slots"),
        )
    )


def truncated_targets(
    corpus: DataFrame, vocabulary: Vocabulary, max_length: int = MAX_LENGTH
) -> DataFrame:
    """Return the full token count and the retained text of each truncated target."""
    capacity = text_capacity(max_length)
    # Each token covers at least one byte, so shorter targets always fit and can skip encoding.
    long_output = F.expr(f"if(octet_length(output) > {capacity}, output, NULL)")
    token_ids = evaluate_once(tokens.encode_tokens(long_output, vocabulary))
    kept_text = tokens.decode_tokens(F.slice("ids", 1, capacity), vocabulary)
    return (
        corpus.select("origin", "row_id", token_ids.alias("ids"))
        .where(f"array_size(ids) > {capacity}")
        .select(
            "origin",
            "row_id",
            F.size("ids").alias("n_tokens"),
            kept_text.alias("kept_text"),
        )
    )


def length_quantiles(
    corpus: DataFrame, vocabulary: Vocabulary, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate token length percentiles by origin and side, with at most 0.01% rank error."""
    estimates = F.percentile_approx(
        "length", [pct / 100 for pct in percentiles], 10_000
    )
    by_percentile = F.map_from_arrays(F.lit(list(percentiles)), estimates)
    return (
        _lengths(corpus, vocabulary, "origin")
        .groupBy("origin", "side")
        .agg(F.count("*").alias("texts"), by_percentile.alias("by_percentile"))
        .select("*", F.explode("by_percentile").alias("percentile", "n_tokens"))
        .select("origin", "side", "percentile", "texts", "n_tokens")
    )


def casing_report(
    cased_corpus: DataFrame, vocabulary: Vocabulary, max_length: int = MAX_LENGTH
) -> DataFrame:
    """Compare token counts and vocabulary use of cleaned text with and without lowercasing."""
    text = F.col("text")
    variants = unpivot_pairs(cased_corpus).withColumns(
        {"cased": text, "lower": lowercase(text)}
    )
    encoded = variants.unpivot([], ["cased", "lower"], "variant", "text").select(
        "variant", tokens.encode_tokens(text, vocabulary).alias("ids")
    )
    # Explode to one row per token. Per-text metrics use only the first row, so one pass suffices.
    occurrences = encoded.select(
        "variant",
        F.size("ids").alias("length"),
        F.posexplode_outer("ids").alias("position", "id"),
    )
    counts = occurrences.groupBy("variant", "id").agg(
        F.expr("count_if(nvl(position, 0) = 0) AS texts"),
        F.count("position").alias("tokens"),
        F.expr(
            f"count_if(position = 0 AND length > {text_capacity(max_length)}) AS truncated"
        ),
    )
    all_variants = create_small_dataframe(
        counts.sparkSession, [("cased",), ("lower",)], "variant string"
    )
    return (
        counts.unionByName(all_variants, allowMissingColumns=True)
        .groupBy("variant")
        .agg(
            F.zeroifnull(F.sum("texts")).alias("texts"),
            F.zeroifnull(F.sum("tokens")).alias("tokens"),
            F.count("id").alias("distinct_ids"),
            F.zeroifnull(F.sum("truncated")).alias("truncated"),
        )
    )


def limit_report(
    pairs: DataFrame, vocabulary: Vocabulary, limits: Mapping[str, int]
) -> DataFrame:
    """Count the texts that exceed their column's token limit, including special tokens."""
    lengths = pairs.select(
        *(
            (
                tokens.count_tokens(F.col(side), vocabulary) + SPECIAL_TOKENS_PER_TEXT
            ).alias(side)
            for side in limits
        )
    )
    side_metrics = [
        F.struct(
            F.lit(side).alias("side"),
            F.lit(limit).alias("token_limit"),
            F.count(side).alias("texts"),
            F.expr(f"count_if({side} > {limit}) AS over_limit"),
            F.expr(f"zeroifnull(sum(greatest({side} - {limit}, 0))) AS tokens_over"),
            F.avg(side).alias("mean_length"),
        )
        for side, limit in limits.items()
    ]
    return lengths.agg(F.array(*side_metrics).alias("sides")).select(F.inline("sides"))
