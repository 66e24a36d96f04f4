"""Group rare spelling variants under a more frequent word at edit distance 1.

Two words at edit distance 1 share the first or second half of the shorter word. A cell is a
candidate bucket of words that match outside a given character span, so every pair shares a cell
for one of the halves. Cells are hash-partitioned into vocabulary shards, and each shard is searched
with its own FM-index (``fm_index``). Oversized cells are split by bisecting their span, which
preserves all pairs.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairprep.llm.columns import ascii_lower
from pairprep.llm.fm_index import WordIndex
from pairprep.operators.joins import salted_join, prefilter_by_keys, anti_join_keys
from pairprep.session import task_count
from pairprep.storage import materialize, releases_scratch
from pairprep.workers import ship_package

LETTERS = r"A-Za-zÀ-ÿ"
MIN_LENGTH = 7
MIN_COUNT = 2
RATIO = 10
SHARD_CHARACTERS = 1 << 19


def extract_words(text: Column, min_length: int = 1, letters: str = LETTERS) -> Column:
    """Extract sequences of ``letters`` of at least ``min_length`` characters, lowercasing A to Z."""
    return F.regexp_extract_all(
        ascii_lower(text), F.lit(f"[{letters}]{{{min_length},}}+"), 0
    )


def _bisect_cells(cells: DataFrame) -> DataFrame:
    """Reassign each word to the cells for both halves of its span.

    ``length`` and the span offsets refer to the shorter words in the cell.
    """
    midpoint = "int((first + end) div 2)"
    halves = cells.selectExpr(
        "word",
        "length",
        f"stack(2, first, {midpoint}, {midpoint}, end) AS (first, end)",
    )
    cell_hash = (
        "xxhash64(length, first, end, left(word, first), right(word, length - end))"
    )
    return halves.where("first < end").withColumn("cell", F.expr(cell_hash))


def assign_cells(words: DataFrame, max_characters: int) -> DataFrame:
    """Assign each ``word`` to cells with words of equal length and words one character shorter.

    Only cells with a single word or a one-character span may exceed ``max_characters``.
    """
    word_lengths = words.selectExpr(
        "word", "explode(array(len(word), len(word) - 1)) AS length"
    )
    pending = _bisect_cells(word_lengths.selectExpr("*", "0 AS first", "length AS end"))
    assigned = pending.limit(0)
    while True:
        cell_sizes = (
            pending.where("end - first > 1")
            .groupBy("cell")
            .agg(F.expr(f"count(*) > 1 AND sum(length) > {max_characters} AS is_large"))
        )
        large_cells = materialize(
            cell_sizes.where("is_large").select("cell"), "large-cells"
        )
        if large_cells.isEmpty():
            return assigned.unionByName(pending)
        assigned = assigned.unionByName(anti_join_keys(pending, large_cells, ["cell"]))
        to_split = salted_join(
            prefilter_by_keys(pending, large_cells, ["cell"]),
            large_cells,
            "cell",
            ["word"],
            "inner",
        )
        pending = _bisect_cells(materialize(to_split, "crowded-words"))


def _search_shard(cells: pa.Table) -> pa.Table:
    _, cell_idx, cell_sizes = np.unique(
        cells["cell"].to_numpy(), return_inverse=True, return_counts=True
    )
    query_counts = np.bincount(cell_idx, cells["asks"].to_numpy())
    cells = cells.filter(((cell_sizes > 1) & (query_counts > 0))[cell_idx])
    words = cells["word"].combine_chunks().dictionary_encode()
    pairs = np.zeros((2, 0), np.int64)
    if len(cells):
        is_query = cells["asks"].to_numpy()
        search_args = (
            column.to_numpy()[is_query]
            for column in (words.indices, cells["first"], cells["end"])
        )
        pairs = WordIndex(words.dictionary.to_pylist()).near(*search_args)
    return pa.table(
        [words.dictionary.take(word_idx) for word_idx in pairs], ["word", "other"]
    )


@releases_scratch
def near_pairs(words: DataFrame, shard_characters: int = SHARD_CHARACTERS) -> DataFrame:
    """Return one ``(word, other)`` row for each pair of words at edit distance 1.

    Values in the ``word`` column must be unique. Null and empty words never match.
    """
    spark = words.sparkSession
    ship_package(spark)
    n_partitions, (estimated_chars,) = (
        task_count(spark),
        words.selectExpr("nvl(4 * sum(len(word)), 0)").first(),
    )
    n_shards = n_partitions * max(
        math.ceil(estimated_chars / shard_characters / n_partitions), 1
    )
    return (
        assign_cells(words, shard_characters)
        .selectExpr(
            "* EXCEPT (length)",
            "length = len(word) AS asks",
            f"int(pmod(cell, {n_shards})) AS shard",
        )
        .repartitionById(n_partitions, "shard")
        .groupBy("shard")
        .applyInArrow(_search_shard, "word string, other string")
    )


@releases_scratch
def _with_forms(
    vocabulary: DataFrame, ratio: float, shard_characters: int
) -> DataFrame:
    """Add each word's preferred spelling (``form``), its frequency and the word's neighbour count.

    Alphabet size and word length bound the number of neighbours, so these joins have no hot keys.
    """
    pairs = near_pairs(vocabulary, shard_characters)
    neighbour_stats = (
        pairs.selectExpr("stack(2, word, other, other, word) AS (word, form)")
        .join(vocabulary.toDF("form", "form_n").hint("merge"), "form")
        .groupBy("word")
        .agg(
            F.count("*").alias("n_near"),
            F.expr("min((-form_n AS rarity, form)) AS best"),
        )
    )
    best_match = F.when(-F.col("best.rarity") >= ratio * F.col("n"), F.col("best"))
    forms = vocabulary.join(neighbour_stats, "word", "left").select(
        "word",
        best_match["form"].alias("form"),
        "n",
        F.zeroifnull("n_near").alias("n_near"),
        (-best_match["rarity"]).alias("form_n"),
    )
    return materialize(forms, "forms")


@releases_scratch
def _resolve_roots(forms: DataFrame) -> DataFrame:
    """Return ``(form, root)`` for forms that are themselves variants, using pointer doubling."""
    edges = forms.where("form IS NOT NULL")
    inner_edges = edges.selectExpr("word AS form", "form AS root").join(
        edges, "form", "left_semi"
    )
    ancestors = materialize(inner_edges, "roots")
    while True:
        joined = salted_join(
            ancestors, ancestors.toDF("root", "next"), "root", ["form"]
        )
        next_hops = materialize(joined, "roots")
        if next_hops.where("next IS NOT NULL").isEmpty():
            return ancestors
        ancestors = next_hops.selectExpr("form", "nvl(next, root) AS root")


@releases_scratch
def group_variants(
    occurrences: DataFrame,
    min_length: int = MIN_LENGTH,
    min_count: int = MIN_COUNT,
    ratio: float = RATIO,
    *,
    word_column: str = "word",
    shard_characters: int = SHARD_CHARACTERS,
) -> DataFrame:
    """Return ``(word, form, root, n, n_near, form_n)`` for words of sufficient length and count.

    Each input row is one occurrence, so duplicate rows count towards ``n``. Two words are
    neighbours if they differ by one inserted, deleted or substituted code point, and ``n_near`` is
    a word's neighbour count. Its most frequent neighbour, with ties broken by code point order,
    becomes its ``form`` if it occurs at least ``ratio`` times as often; otherwise ``form`` and
    ``form_n`` are null. ``root`` is the end of the chain of forms, or the word itself if it has no
    form.

    Null and empty words are ignored, as are other columns. Words are never truncated. Empty input
    produces empty output.
    """
    if ratio <= 1:
        raise ValueError("A form must be more frequent than its variants")
    words = occurrences.select(F.col(word_column).alias("word"))
    counts = words.where(F.length("word") >= max(min_length, 1)).groupBy("word").count()
    vocabulary = materialize(
        counts.toDF("word", "n").where(F.col("n") >= min_count), "vocabulary"
    )
    forms = _with_forms(vocabulary, ratio, shard_characters)
    # Most words have no form, so fall back to the word to avoid skew from null join keys.
    next_hops = forms.withColumn("next", F.nvl("form", "word"))
    return next_hops.join(
        _resolve_roots(forms).toDF("next", "root"), "next", "left"
    ).select(
        "word", "form", F.nvl("root", "next").alias("root"), "n", "n_near", "form_n"
    )


def spelling_variants(
    documents: DataFrame,
    min_length: int = MIN_LENGTH,
    min_count: int = MIN_COUNT,
    ratio: float = RATIO,
    *,
    text_column: str = "text",
    letters: str = LETTERS,
) -> DataFrame:
    """Run ``extract_words`` on each full text, then ``group_variants``. Duplicate rows count too."""
    words = F.explode(extract_words(F.col(text_column), min_length, letters)).alias(
        "word"
    )
    return group_variants(documents.select(words), min_length, min_count, ratio)
