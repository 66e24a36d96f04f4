"""Exact Jaccard similarity self-join over word shingle sets, using prefix trees.

1. Deduplicate documents with identical sets, keeping one representative (``leader``).
2. Prune representatives with too many shingles that occur in no other set.
3. Sort the remaining shingles globally by ascending document frequency. Shingles that occur in the
   same documents merge into one weighted token, reducing a typical near-duplicate to a few tokens.
4. Apply the prefix filter: similar sets share a prefix token, so each set is assigned to the groups
   of its prefix tokens. A trie finds the similar sets within each group; see ``prefix_tree``.
5. Compute connected components from the resulting edges.

No step introduces false negatives. A group that is too large for one task is split by its sets'
next tokens, mirroring the trie. Groups that remain too large are partitioned into tiles that cover
all pairs except those already known to be connected.
"""

from fractions import Fraction
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pairprep.llm import arrays, prefix_tree
from pairprep.llm.columns import select_versioned_texts, temp_column_name
from pairprep.llm.components import connected_components
from pairprep.operators.joins import salted_join, prefilter_by_keys, anti_join_keys
from pairprep.operators.logs import latest_per_key
from pairprep.storage import materialize, releases_scratch
from pairprep.workers import sliced_udf

SHINGLE_WORDS = 5
THRESHOLD = 0.8
BLOCK_SETS = 256
# Number of tokens that count as one set toward a block's capacity.
_TOKENS_PER_SET = 2_048
# Paired blocks are sized by token count instead; this is the minimum counted per set.
_LEAST_BULK = 512
_MAX_SPLITS = 12
_TOKEN_COLUMNS = ("holders", "token", "weight")
# Ratio of sampled shingles to the most unshared shingles a set can have and still match.
_SCREEN_MARGIN = 1.4


def _shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, with offsets."""
    words = arrays.split_words(texts, arrays.WHITESPACE_BYTES)
    word_hashes = arrays.hash_strings(words.values)
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    starts = arrays.ranges(words.offsets[:-1], counts)
    ends = np.repeat(words.offsets[1:], counts)
    hashes = np.zeros(len(starts), np.uint64)
    for step in range(width):
        idx = starts + step
        hashes = hashes * arrays.GOLDEN_RATIO_64 + word_hashes.take(
            idx, mode="clip"
        ) * (idx < ends)
    hashes = arrays.mix64(hashes)
    offsets = arrays.counts_to_offsets(counts)
    arrays.sort_rows(hashes, offsets)
    distinct_mask = arrays.run_starts(hashes, offsets)
    return hashes[distinct_mask], arrays.counts_to_offsets(distinct_mask)[offsets]


def _shingle_lists(texts: pa.Array, width: int) -> pa.Array:
    hashes, offsets = _shingle_sets(texts, width)
    return arrays.to_list_array(hashes.view(np.int64), offsets)


def _summarise(texts: pa.Array, width: int, screened_share: float) -> pa.Array:
    hashes, offsets = _shingle_sets(texts, width)
    fingerprints = [
        xxhash.xxh3_128_digest(hashes[start:end]) if end > start else None
        for start, end in pairwise(offsets.tolist())
    ]
    sample_mask = (hashes >> 32) < int(screened_share * 2**32)
    return arrays.to_struct_array(
        size=np.diff(offsets),
        fingerprint=pa.array(fingerprints, pa.binary()),
        screened=arrays.to_list_array(
            hashes[sample_mask].view(np.int64),
            arrays.counts_to_offsets(sample_mask)[offsets],
        ),
    )


def _build_set_summaries(
    texts: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Materialize each row's set size, set fingerprint and a hash-range sample of its shingles."""
    summary_udf = sliced_udf(
        partial(
            _summarise, width=width, screened_share=_SCREEN_MARGIN * (1 - threshold)
        ),
        "size bigint, fingerprint binary, screened array<bigint>",
    )
    summaries = texts.select("doc_id", "version", summary_udf("text").alias("set"))
    return materialize(summaries.select("doc_id", "version", "set.*"), "set-summaries")


def _with_representatives(summaries: DataFrame) -> DataFrame:
    """Materialize one row per id with its ``leader``, the smallest id with an identical set.

    ``leader`` is null for empty sets.
    """
    latest_set = F.max_by(F.struct("size", "fingerprint"), "version").alias("set")
    documents = summaries.groupBy("doc_id").agg(latest_set, F.count("*").alias("rows"))
    documents = documents.select("doc_id", "rows", "set.*")
    representatives = documents.groupBy("fingerprint").agg(
        F.min("doc_id").alias("leader")
    )
    counts = summaries.groupBy("fingerprint").count()
    members = salted_join(
        documents, representatives, "fingerprint", ["doc_id"], key_counts=counts
    )
    return materialize(members.drop("fingerprint"), "set-members")


def _meets_threshold(count: Column, threshold: Fraction, total: Column) -> Column:
    return count * threshold.denominator >= total * threshold.numerator


def _select_candidates(
    summaries: DataFrame, members: DataFrame, threshold: Fraction
) -> DataFrame:
    """Materialize the representatives that could match another set.

    A set can match only if at least a ``threshold`` fraction of its shingles occur in other sets.
    The number of unshared shingles in the sampled hash range is a lower bound on the total, and is
    usually enough to prune the set.
    """
    distinct_sets = summaries.groupBy("fingerprint").agg(
        F.min("doc_id").alias("doc_id"), F.any_value("screened").alias("screened")
    )
    unshared_counts = (
        distinct_sets.select("doc_id", F.explode("screened").alias("shingle"))
        .groupBy("shingle")
        .agg(F.count("*").alias("holders"), F.min("doc_id").alias("doc_id"))
        .where("holders = 1")
        .groupBy("doc_id")
        .agg(F.count("*").alias("private"))
    )
    representatives = members.where("doc_id = leader").join(
        unshared_counts, "doc_id", "left"
    )
    max_overlap = F.expr("size - if(rows = 1, nvl(private, 0), 0)")
    candidates = representatives.where(
        _meets_threshold(max_overlap, threshold, F.col("size"))
    )
    return materialize(candidates.select("doc_id", "size"), "set-candidates")


@releases_scratch
def _prefilter_candidates(
    texts: DataFrame, width: int, threshold: Fraction
) -> tuple[DataFrame, DataFrame]:
    summaries = _build_set_summaries(texts, width, threshold)
    members = _with_representatives(summaries)
    return members, _select_candidates(summaries, members, threshold)


def _weighted_tokens(texts: DataFrame, candidates: DataFrame, width: int) -> DataFrame:
    """Return one row per candidate and token; a token merges shingles with the same posting list.

    A token's ``anchor`` is the smallest id in its posting list. The tokens of a near-duplicate
    cluster have few distinct anchors, so grouping by anchor limits the fan-out of each set.
    """
    shingle_udf = sliced_udf(partial(_shingle_lists, width=width), "array<bigint>")
    latest = latest_per_key(
        prefilter_by_keys(texts, candidates, ["doc_id"]), ["doc_id"], ["version"]
    )
    sets = latest.join(candidates, "doc_id").select(
        "doc_id", shingle_udf("text").alias("shingles")
    )
    postings = materialize(sets, "sets").select(
        "doc_id", F.explode("shingles").alias("shingle")
    )
    shingle_stats = postings.groupBy("shingle").agg(
        F.count("*").alias("holders"),
        F.bit_xor(F.xxhash64("doc_id")).alias("token"),
        F.min("doc_id").alias("anchor"),
    )
    shingle_stats = materialize(shingle_stats.where("holders > 1"), "shared-shingles")
    doc_freqs = shingle_stats.select("shingle", "holders")
    return (
        salted_join(
            postings,
            shingle_stats,
            "shingle",
            ["doc_id"],
            "inner",
            key_counts=doc_freqs,
        )
        .groupBy("doc_id", "holders", "token", "anchor")
        .agg(F.count("*").alias("weight"))
        .join(candidates, "doc_id")
    )


def _ordered_sets(tokens: DataFrame, threshold: Fraction) -> DataFrame:
    """Materialize each set's tokens in global order, along with the ``groups`` of its prefix.

    The overlap of two sets is bounded by either set's suffix from their first common token. That
    suffix must cover a ``threshold`` fraction of the set, and it bounds the size of any matching
    set (Xiao et al. 2008).
    """
    suffix_window = Window.partitionBy("doc_id").orderBy(
        F.desc("holders"), F.desc("token")
    )
    suffix_weight, (num, denom) = F.col("rest"), threshold.as_integer_ratio()
    starts_group = suffix_weight == F.max(suffix_weight).over(
        Window.partitionBy("doc_id", "anchor")
    )
    starts_group &= _meets_threshold(suffix_weight, threshold, F.col("size"))
    group = F.expr(
        f"struct(anchor, rest * {denom + num} div {num} - size AS max_partner)"
    )
    sets = (
        tokens.withColumn("rest", F.sum("weight").over(suffix_window))
        .withColumn("group", F.when(starts_group, group))
        .groupBy("doc_id", "size")
        .agg(
            F.sort_array(F.collect_list(F.struct(*_TOKEN_COLUMNS, "anchor"))).alias(
                "tokens"
            ),
            F.collect_list("group").alias("groups"),
        )
        .where("size(groups) > 0")
        .withColumn("bulk", F.greatest(F.size("tokens"), F.lit(_LEAST_BULK)))
        .withColumn("load", F.ceil(F.col("bulk") / _TOKENS_PER_SET))
    )
    return materialize(sets, "ordered-sets")


def _group_members(sets: DataFrame, block_sets: int) -> DataFrame:
    """Materialize the members of each anchor group and the number of ``blocks`` the group needs.

    Every member probes the group's trie, but only those that can be the smaller set of a pair are
    ``stored`` in it.
    """
    members = sets.select("doc_id", "size", "load", "bulk", F.inline("groups"))
    members = members.withColumn("stored", F.expr("size <= max_partner"))
    groups = members.groupBy("anchor").agg(
        F.ceil(F.sum("load") / block_sets).alias("blocks"),
        ((F.count("*") > 1) & F.bool_or("stored")).alias("has_pairs"),
    )
    groups = groups.where("has_pairs").drop("has_pairs")
    return materialize(
        salted_join(members, groups, "anchor", ["doc_id"], "inner"), "group-members"
    )


def _tiles_within_blocks(members: DataFrame) -> DataFrame:
    """Assign each small group to one tile, and hash members of large groups to up to two tiles.

    The tiles of a large group overlap, which connects a near-duplicate cluster in linear time.
    """
    block_ids = [
        F.pmod(F.xxhash64("anchor", "doc_id", F.lit(seed)), "blocks")
        for seed in range(2)
    ]
    return members.withColumn(
        "block", F.explode(F.array_distinct(F.array(*block_ids)))
    ).selectExpr(
        "xxhash64(anchor, block) AS tile",
        "doc_id",
        "doc_id AS label",
        "stored",
        "true AS probing",
    )


def _pending_join_sides(members: DataFrame, components: DataFrame) -> DataFrame:
    """Materialize the build and probe sides of the remaining joins, as two grids per group.

    Sets outside their group's largest component probe all stored sets. Sets in the largest
    component probe only the stored sets outside it.
    """
    labelled = members.join(components.toDF("doc_id", "label"), "doc_id", "left")
    labelled = materialize(
        labelled.withColumn("label", F.nvl("label", "doc_id")), "labelled"
    )
    largest = labelled.groupBy("anchor", "label").count().groupBy("anchor")
    largest = largest.agg(F.max_by("label", F.struct("count", "label")).alias("main"))
    roles = """stack(3,
        true, true, stored,
        false, true, stored AND label != main,
        label != main, false, true) AS (strays_probe, in_trie, wanted)"""
    sides = (
        salted_join(labelled, largest, "anchor", ["doc_id"])
        .selectExpr("*", roles)
        .where("wanted")
    )
    grid = F.xxhash64("anchor", "strays_probe").alias("grid")
    output_columns = [
        "anchor",
        "in_trie",
        "doc_id",
        "label",
        "bulk",
        "size",
        "max_partner",
    ]
    return materialize(sides.select(grid, *output_columns), "open-sides")


def _apply_size_filter(sides: DataFrame) -> DataFrame:
    """Keep the sets that satisfy the size bounds of the opposite side of their grid.

    This prunes most pages that share a template but have too much unique text to match.
    """
    opposite_bounds = sides.groupBy(F.expr("xxhash64(grid, NOT in_trie) AS side")).agg(
        F.min("size").alias("smallest"), F.max("max_partner").alias("largest_wanted")
    )
    keyed_sides = sides.withColumn("side", F.xxhash64("grid", "in_trie"))
    joined = salted_join(keyed_sides, opposite_bounds, "side", ["doc_id"], "inner")
    filtered = joined.where("smallest <= max_partner AND size <= largest_wanted")
    return materialize(filtered.select(sides.columns), "sides")


def _plan_grids(sides: DataFrame, block_sets: int, *extra_keys: str) -> DataFrame:
    """Return per-side block counts and total tile ``cost`` for grids with rows on both sides."""
    token_counts = [
        F.sum(F.when(F.col("in_trie") == side, F.col("bulk"))) for side in (True, False)
    ]
    trie_blocks, probe_blocks = (
        F.ceil(n / (block_sets * _TOKENS_PER_SET)) for n in token_counts
    )
    metrics = {
        "tries": trie_blocks,
        "probes": probe_blocks,
        "cost": token_counts[0] * probe_blocks + token_counts[1] * trie_blocks,
        "members": F.count("*"),
    }
    agg_exprs = (value.alias(name) for name, value in metrics.items())
    return sides.groupBy("grid", *extra_keys).agg(*agg_exprs).dropna()


def _split_by_next_token(
    sides: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Assign each set to one child grid per token that could be its next common token.

    A grid represents the pairs whose first common tokens equal its trie path. ``passed`` is the
    number of a set's tokens consumed so far, and ``overlap`` is the path's weight. A null token
    terminates the path for pairs with no further common tokens. A token is pruned if the suffix
    starting at it is too small for the overlap to reach the threshold.
    """
    num, denom = threshold.as_integer_ratio()
    suffix_window = Window.partitionBy("doc_id").orderBy(F.desc("place"))
    tokens = (
        prefilter_by_keys(sets, sides.select("doc_id").distinct(), ["doc_id"])
        .selectExpr("doc_id", "posexplode(array_append(tokens, NULL)) AS (place, next)")
        .withColumn("rest", F.zeroifnull(F.sum("next.weight").over(suffix_window)))
    )
    return (
        sides.join(tokens, "doc_id")
        .where("place >= passed AND (passed > 0 OR next.anchor = anchor)")
        .withColumn(
            "max_partner", F.expr(f"(overlap + rest) * {denom + num} div {num} - size")
        )
        .where(_meets_threshold(F.expr("overlap + rest"), threshold, F.col("size")))
        .where("NOT in_trie OR size <= max_partner")
        .withColumns(
            {
                "parent": F.col("grid"),
                "grid": F.xxhash64("grid", "overlap", "next.token"),
                "passed": F.expr("if(next IS NULL, NULL, place + 1)"),
                "overlap": F.expr("overlap + next.weight"),
            }
        )
        .select("parent", *sides.columns)
    )


def _split_large_grids(
    sides: DataFrame, sets: DataFrame, threshold: Fraction, block_sets: int
) -> DataFrame:
    """Repeatedly split multi-block grids into child grids while that reduces the tile cost.

    A very large grid is split even at a higher cost if its children are much smaller, since each
    level replicates a set less than the previous one. Only narrow rows are shuffled; token lists
    are not copied.
    """

    def filter_by_grids(
        df: DataFrame, grids: DataFrame, join_key: str = "grid"
    ) -> DataFrame:
        keys = grids.select("grid").toDF(join_key)
        counts = grids.select("grid", "members")
        return salted_join(df, keys, join_key, ["doc_id"], "inner", key_counts=counts)

    pending = sides.selectExpr("*", "0 AS passed", "0L AS overlap")
    finalized, grids = [], _plan_grids(pending, block_sets)
    for _ in range(_MAX_SPLITS):
        large = materialize(grids.where("least(tries, probes) > 1"), "large-grids")
        if large.isEmpty():
            break
        child_sides = materialize(
            _split_by_next_token(filter_by_grids(pending, large), sets, threshold),
            "split-sides",
        )
        flagged = child_sides.withColumn("goes_on", F.isnotnull("passed"))
        child_grids = materialize(
            _plan_grids(flagged, block_sets, "parent", "goes_on"), "split-grids"
        )
        split_stats = child_grids.groupBy(F.col("parent").alias("grid")).agg(
            F.sum("cost").alias("split_cost"), F.max("members").alias("largest")
        )
        max_cost_ratio = (
            "if(2 * largest <= members, greatest(log2(least(tries, probes)) / 2, 1), 1)"
        )
        to_split = large.join(split_stats, "grid", "left").where(
            f"nvl(split_cost, 0) <= cost * {max_cost_ratio}"
        )
        to_split = materialize(to_split.select("grid", "members"), "chosen-grids")
        finalized.append(anti_join_keys(pending, to_split, ["grid"]))
        pending = filter_by_grids(child_sides, to_split, "parent").drop("parent")
        grids = child_grids.where("goes_on").join(
            to_split.selectExpr("grid AS parent"), "parent"
        )
    return reduce(DataFrame.unionByName, finalized, pending)


def _tiles_across_blocks(sides: DataFrame, block_sets: int) -> DataFrame:
    """Hash-partition both sides of each grid into blocks, with one tile per build/probe pair."""
    return (
        salted_join(sides, _plan_grids(sides, block_sets), "grid", ["doc_id"], "inner")
        .withColumn("own", F.expr("pmod(xxhash64(doc_id), if(in_trie, tries, probes))"))
        .withColumn(
            "other", F.expr("explode(sequence(0L, if(in_trie, probes, tries) - 1))")
        )
        .selectExpr(
            "if(in_trie, xxhash64(grid, own, other), xxhash64(grid, other, own)) AS tile",
            "doc_id",
            "label",
            "in_trie AS stored",
            "NOT in_trie AS probing",
        )
    )


def _links(tiles: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    def find_edges(tile: pa.Table) -> pa.Table:
        return prefix_tree.link_tile(tile, threshold)

    id_type = sets.schema["doc_id"].dataType.simpleString()
    tile_sets = tiles.join(sets.select("doc_id", "size", "tokens"), "doc_id")
    edges = tile_sets.groupBy("tile").applyInArrow(
        find_edges, f"label {id_type}, root {id_type}"
    )
    return edges.where("label != root")


def _compute_components(
    sets: DataFrame, threshold: Fraction, block_sets: int
) -> DataFrame:
    members = _group_members(sets, block_sets)
    components = connected_components(
        _links(_tiles_within_blocks(members), sets, threshold)
    )
    large_group_members = members.where("blocks > 1")
    if large_group_members.isEmpty():
        return components
    sides = _apply_size_filter(_pending_join_sides(large_group_members, components))
    if sides.isEmpty():
        return components
    tiles = _tiles_across_blocks(
        _split_large_grids(sides, sets, threshold, block_sets), block_sets
    )
    return connected_components(components.union(_links(tiles, sets, threshold)))


@releases_scratch
def _assign_components(
    texts: DataFrame, width: int, threshold: float, block_sets: int
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id)`` and the number of ``rows`` with that id."""
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError(
            "Expected a threshold in (0, 1] and at least one word per shingle"
        )
    ratio = Fraction(threshold).limit_denominator(1_000_000)
    members, candidates = _prefilter_candidates(texts, width, ratio)
    tokens = _weighted_tokens(texts, candidates, width)
    components = _compute_components(_ordered_sets(tokens, ratio), ratio, block_sets)
    return salted_join(
        members, components.toDF("leader", "root"), "leader", ["doc_id"]
    ).selectExpr(
        "doc_id",
        "size AS n_shingles",
        "coalesce(root, leader, doc_id) AS component_id",
        "rows",
    )


def similarity_components(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_sets: int = BLOCK_SETS,
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id)``, one row per id.

    Each document is represented by its distinct shingles of ``shingle_words`` words, after ASCII
    lowercasing; a shorter text is a single shingle. Documents are connected if their Jaccard
    similarity is at least ``threshold``, and ``component_id`` is the smallest id in the connected
    component. Shingles are compared by 64-bit hashes. ``block_sets`` bounds the work per task and
    does not affect the result.

    A null or blank text has no shingles and matches nothing. Rows with a null id are ignored.
    Rows with the same id are treated as one document (see ``select_versioned_texts``). Other
    columns are ignored, and empty input produces empty output.
    """
    texts = select_versioned_texts(documents, id_column, text_column)
    return _assign_components(texts, shingle_words, threshold, block_sets).drop("rows")


@releases_scratch
def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the document with the smallest id in each component, preserving all columns.

    Rows with the same id are deduplicated. Rows with a null id and documents with no words are
    always kept.
    """
    texts = select_versioned_texts(documents, id_column, text_column)
    components = _assign_components(texts, shingle_words, threshold, BLOCK_SETS)
    duplicates = materialize(
        components.where("doc_id != component_id OR rows > 1"), "duplicates"
    )
    unique_docs = anti_join_keys(
        documents, duplicates.select(F.col("doc_id").alias(id_column)), [id_column]
    )
    key_column = temp_column_name()
    row_column = temp_column_name()
    join_condition = F.col(id_column) == F.col(key_column)
    repeated_ids = duplicates.where("doc_id = component_id").select(
        F.col("doc_id").alias(key_column)
    )
    if repeated_ids.isEmpty():
        return unique_docs
    selected_row = F.max_by(F.struct("*"), F.xxhash64(text_column)).alias(row_column)
    deduplicated = (
        documents.join(repeated_ids, join_condition, "left_semi")
        .groupBy(id_column)
        .agg(selected_row)
    )
    return unique_docs.union(deduplicated.select(f"{row_column}.*"))
