"""Detect and remove training documents that overlap a benchmark, using suffix arrays.

Each task splits its documents into shards, builds a word-level suffix array per shard, and searches
it for every suffix of every benchmark item. Suffixes are deduplicated by their leading window, so
instructions shared by thousands of items add no extra search cost. Hits are then extended to the
longest exact matches.

The benchmark is broadcast in blocks of bounded size, one at a time, with one pass over the corpus
per block. The corpus is shuffled only if there are multiple blocks.
"""

import math
from collections.abc import Iterator
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairprep.functions.barriers import evaluate_once
from pairprep.llm import arrays, suffix_array
from pairprep.llm.columns import temp_column_name, with_struct_fields
from pairprep.llm.suffix_array import GAP, Matches
from pairprep.operators.joins import salted_join
from pairprep.storage import materialize, releases_scratch
from pairprep.workers import batch_udf, release_unused_memory, sliced_udf

WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5
SHARD_BYTES = 4 << 20
BLOCK_BYTES = 16 << 20

_IDS_PER_BATCH = 1 << 19
_HITS_SCHEMA = (
    "n_hit bigint, "
    "matches array<struct<start: bigint, length: bigint, item_id: string, item_start: bigint>>"
)


class BenchmarkBlock(NamedTuple):
    """A block of benchmark items, sorted by id and encoded as one array of word ids.

    ``starts`` and ``lengths`` locate each distinct window. ``holders`` is an inverted index from
    each window to the item ids containing it, each stored as the index of its first item.
    """

    item_ids: pa.Array
    vocabulary: pa.Array
    words: np.ndarray
    offsets: np.ndarray
    window: int
    starts: np.ndarray
    lengths: np.ndarray
    holders: np.ndarray
    holder_offsets: np.ndarray


def _word_ids(
    words: arrays.Words, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Encode words as 1-based ids, with ``GAP`` after each text and for out-of-vocabulary words."""
    ids = pc.index_in(words.values, vocabulary).fill_null(-1).to_numpy() + 1
    offsets = words.offsets + np.arange(len(words.offsets))
    return np.insert(ids, words.offsets[1:], GAP), offsets


def _distinct_by_row(
    row_idx: np.ndarray, values: np.ndarray, n_rows: int
) -> tuple[np.ndarray, ...]:
    """Return each row's distinct values in ascending order, with offsets."""
    keys = np.sort(row_idx << 32 | values)
    keys = keys[arrays.run_starts(keys)]
    return keys.astype(np.int32), np.searchsorted(keys, np.arange(n_rows + 1) << 32)


def _row_at(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return np.searchsorted(offsets, positions, "right") - 1


def prepare_block(items: pa.Table, window: int) -> BenchmarkBlock:
    items = items.sort_by([("item_id", "ascending"), ("text", "ascending")])
    item_ids = items["item_id"].combine_chunks()
    words = arrays.split_words(items["text"].combine_chunks(), arrays.NON_ALPHANUMERIC)
    vocabulary = words.values.unique().sort()
    ids, offsets = _word_ids(words, vocabulary)
    window_counts = np.maximum(words.counts - window + 1, words.counts > 0)
    window_lengths = np.zeros_like(ids)
    window_lengths[arrays.ranges(offsets[:-1], window_counts)] = words.counts.clip(
        max=window
    ).repeat(window_counts)

    starts = suffix_array.build_suffix_array(ids)
    starts = starts[window_lengths[starts] > 0]
    lengths = window_lengths[starts]
    is_new = arrays.run_starts(lengths)
    for depth in range(window):
        is_new |= arrays.run_starts(ids[starts + np.minimum(lengths, depth)])
    item_idx = _row_at(offsets, starts)
    has_id = item_ids.is_valid().to_numpy(zero_copy_only=False)[item_idx]
    first_item_idx = pc.index_in(item_ids, item_ids).to_numpy()[item_idx[has_id]]
    postings = _distinct_by_row(
        (np.cumsum(is_new) - 1)[has_id], first_item_idx, is_new.sum()
    )
    distinct_windows = starts[is_new], lengths[is_new]
    return BenchmarkBlock(
        item_ids, vocabulary, ids, offsets, window, *distinct_windows, *postings
    )


def _select_maximal_spans(
    start: np.ndarray, length: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices of spans not contained in another, by start, and how many words each adds."""
    order = np.lexsort((-length, start))
    start, end = start[order], (start + length)[order]
    new_words = end - np.maximum(start, np.append(0, np.maximum.accumulate(end))[:-1])
    return order[new_words > 0], new_words[new_words > 0]


def _extend_matches(
    block: BenchmarkBlock,
    ids: np.ndarray,
    positions: np.ndarray,
    window_idx: np.ndarray,
) -> Matches:
    """Extend each full-window hit to its longest match; shorter items are already fully matched."""
    matches = Matches(
        positions, block.starts[window_idx], block.lengths[window_idx].astype(np.int64)
    )
    full_hits = np.flatnonzero(matches.length == block.window)
    if not len(full_hits):
        return matches
    is_covered = np.zeros(len(ids), bool)
    for depth in range(block.window):
        is_covered[positions[full_hits] + depth] = True
    is_matched_word = (
        np.bincount(ids[is_covered], minlength=len(block.vocabulary) + 1) > 0
    )
    corpus_positions = _long_runs(is_covered, block.window)
    benchmark_positions = _long_runs(is_matched_word[block.words], block.window)
    longest = suffix_array.longest_matches(
        ids[corpus_positions], block.words[benchmark_positions]
    )
    match_idx = np.zeros(len(ids), np.int64)
    match_idx[corpus_positions[longest.position]] = np.arange(len(longest.position))
    matches.query_position[full_hits] = benchmark_positions[
        longest.query_position[match_idx[positions[full_hits]]]
    ]
    matches.length[full_hits] = longest.length[match_idx[positions[full_hits]]]
    return matches


def _long_runs(mask: np.ndarray, min_length: int) -> np.ndarray:
    """Return indices in True runs of at least ``min_length``, with -1 (the last gap) after each run."""
    starts, ends = (
        np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2).T
    )
    starts, sizes = (
        starts[ends - starts >= min_length],
        (ends - starts)[ends - starts >= min_length],
    )
    return np.insert(arrays.ranges(starts, sizes), np.cumsum(sizes), -1)


def _iter_matched_items(
    block: BenchmarkBlock, windows: np.ndarray, offsets: np.ndarray
) -> Iterator[pa.Array]:
    """Yield the ids of items containing each text's ``windows``, batching texts to limit memory."""
    posting_starts = block.holder_offsets[windows]
    counts = block.holder_offsets[windows + 1] - posting_starts
    text_idx = arrays.row_indices(offsets)
    batch_ids = arrays.counts_to_offsets(counts)[offsets[:-1]] // _IDS_PER_BATCH
    for start, end in pairwise(
        [0, *np.flatnonzero(np.diff(batch_ids)) + 1, len(batch_ids)]
    ):
        batch = slice(offsets[start], offsets[end])
        postings = block.holders[arrays.ranges(posting_starts[batch], counts[batch])]
        row_idx = text_idx[batch].repeat(counts[batch]) - start
        item_idx, item_offsets = _distinct_by_row(row_idx, postings, end - start)
        yield arrays.to_list_array(block.item_ids.take(item_idx), item_offsets)


def search_shard(
    texts: pa.Array, block: BenchmarkBlock, list_items: bool
) -> Iterator[pa.Array]:
    """Yield batches of ``(n_words, n_hit, matches, item_ids)`` structs, one struct per text."""
    words = arrays.split_words(texts, arrays.NON_ALPHANUMERIC)
    ids, offsets = _word_ids(words, block.vocabulary)
    positions, window_idx = suffix_array.find_occurrences(
        ids, block.words, block.starts, block.lengths
    )
    candidates = _extend_matches(block, ids, positions, window_idx)
    maximal_idx, new_words = _select_maximal_spans(
        candidates.position, candidates.length
    )
    start, item_start, length = (field[maximal_idx] for field in candidates)
    match_offsets = np.searchsorted(start, offsets)
    item_idx = _row_at(block.offsets, item_start)
    matches = arrays.to_struct_array(
        start=start - offsets[arrays.row_indices(match_offsets)],
        length=length,
        item_id=block.item_ids.take(item_idx),
        item_start=item_start - block.offsets[item_idx],
    )
    fields = {
        "n_words": words.counts,
        "n_hit": arrays.row_sums(new_words, match_offsets),
        "matches": arrays.to_list_array(matches, match_offsets),
    }
    hits_to_list = slice(None if list_items else 0)
    windows = _distinct_by_row(
        _row_at(offsets, positions[hits_to_list]), window_idx[hits_to_list], len(texts)
    )
    for item_ids in _iter_matched_items(block, *windows):
        batch_fields = {
            name: column[: len(item_ids)] for name, column in fields.items()
        }
        fields = {name: column[len(item_ids) :] for name, column in fields.items()}
        yield arrays.to_struct_array(**batch_fields, item_ids=item_ids)


def _search(shared: Broadcast, text_column: str, list_items: bool) -> Column:
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for shard in arrays.iter_slices(texts, SHARD_BYTES):
                yield from search_shard(shard, shared.value, list_items)
            release_unused_memory()

    schema = f"n_words bigint, {_HITS_SCHEMA}, item_ids array<string>"
    return evaluate_once(batch_udf(search, schema)(text_column))


def _partition_benchmark(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Deduplicate the benchmark items and hash-partition them into one or more blocks."""
    items = benchmark.select(F.col("item_id").cast("string"), "text").distinct()
    items = materialize(items, "benchmark")
    total_bytes = items.select(
        F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))
    ).first()[0]
    n_blocks = math.ceil((total_bytes or 1) / block_bytes)
    block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
    return [items.where(block_id == index) for index in range(n_blocks)]


def _broadcast_block(block: DataFrame, window: int) -> Broadcast:
    return block.sparkSession.sparkContext.broadcast(
        prepare_block(block.toArrow(), window)
    )


def _merge_matches(match_lists: pa.Array) -> pa.Array:
    matches = match_lists.flatten()
    text_idx = arrays.row_indices(arrays.counts_to_offsets(match_lists.value_lengths()))
    start, length = (matches.field(name).to_numpy() for name in ("start", "length"))
    maximal_idx, new_words = _select_maximal_spans(text_idx << 32 | start, length)
    match_offsets = np.searchsorted(
        text_idx[maximal_idx], np.arange(len(match_lists) + 1)
    )
    return arrays.to_struct_array(
        n_hit=arrays.row_sums(new_words, match_offsets),
        matches=arrays.to_list_array(matches.take(maximal_idx), match_offsets),
    )


def _count_words(texts: pa.Array) -> pa.Array:
    return pa.array(arrays.split_words(texts, arrays.NON_ALPHANUMERIC).counts)


@releases_scratch
def _search_blocks_sequentially(
    documents: DataFrame,
    blocks: list[DataFrame],
    window: int,
    text_column: str,
    list_items: bool,
) -> DataFrame:
    """Return ``(row, found)``, searching one block at a time and destroying each broadcast after use.

    Matches are joined back to their rows on a text digest, with salting for frequent texts.
    """
    digest = F.sha2(text_column, 256).alias("digest")
    block_results = []
    for block in blocks:
        broadcast = _broadcast_block(block, window)
        results = documents.select(
            digest, _search(broadcast, text_column, list_items).alias("found")
        )
        block_results.append(materialize(results.where("found.n_hit > 0"), "matches"))
        broadcast.destroy()
    merged = (
        reduce(DataFrame.union, block_results)
        .groupBy("digest")
        .agg(
            *(
                F.sort_array(
                    F.array_distinct(F.flatten(F.collect_set(f"found.{name}")))
                ).alias(name)
                for name in ("matches", "item_ids")
            )
        )
    )
    hits = sliced_udf(_merge_matches, _HITS_SCHEMA)("matches").alias("hits")
    merged = materialize(merged.select("digest", hits, "item_ids"), "matches")
    keyed_documents = documents.select(digest, F.struct("*").alias("row"))
    search_result = F.struct(
        sliced_udf(_count_words, "bigint")(F.col("row")[text_column]).alias("n_words"),
        F.zeroifnull("hits.n_hit").alias("n_hit"),
        F.coalesce("hits.matches", F.array()).alias("matches"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )
    return salted_join(keyed_documents, merged, "digest", ["to_json(row)"]).select(
        "row", search_result.alias("found")
    )


def _with_search_results(
    documents: DataFrame,
    blocks: list[DataFrame],
    window: int,
    text_column: str,
    list_items: bool,
) -> tuple[DataFrame, str]:
    """Add ``search_shard`` results as a temporary column; return the DataFrame and column name."""
    result_column = temp_column_name()
    if len(blocks) == 1:
        return (
            documents.withColumn(
                result_column,
                _search(_broadcast_block(*blocks, window), text_column, list_items),
            ),
            result_column,
        )
    results = _search_blocks_sequentially(
        documents, blocks, window, text_column, list_items
    )
    return results.select("row.*", F.col("found").alias(result_column)), result_column


def _is_contaminated(result: Column, min_hit_percent: float) -> Column:
    return (result["n_hit"] > 0) & (
        100 * result["n_hit"] >= min_hit_percent * result["n_words"]
    )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    min_hit_percent: float = MIN_HIT_PERCENT,
    *,
    text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``matches``, ``item_ids`` and ``contaminated``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Text is tokenized on ASCII punctuation
    and whitespace, with A-Z lowercased. A document matches an item if it contains ``window``
    consecutive words from it, or the entire item if shorter. ``item_ids`` lists all matched items,
    sorted as strings. ``matches`` lists the maximal matches (those not contained in another), each
    with its ``start`` in the document, its ``length``, and the ``item_id`` and ``item_start`` of an
    arbitrary item containing it. ``n_hit`` counts the words covered by any match. A document is
    contaminated if ``n_hit`` is positive and at least ``min_hit_percent`` percent of ``n_words``.

    Every row is checked, including duplicates, and columns with the same names are replaced. Null
    texts and items have no words, duplicate items count once, and items with a null id match but
    are omitted from ``item_ids``. An empty benchmark matches nothing. Time and memory scale roughly
    linearly with text and item length.
    """
    results, result_column = _with_search_results(
        documents,
        _partition_benchmark(benchmark, block_bytes),
        window,
        text_column,
        True,
    )
    is_contaminated = _is_contaminated(F.col(result_column), min_hit_percent)
    return with_struct_fields(
        results, F.col(result_column).withField("contaminated", is_contaminated)
    ).drop(result_column)


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    min_hit_percent: float = MIN_HIT_PERCENT,
    *,
    text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop the rows that ``find_contamination`` would flag and return the rest unchanged."""
    results, result_column = _with_search_results(
        documents,
        _partition_benchmark(benchmark, block_bytes),
        window,
        text_column,
        False,
    )
    return results.where(~_is_contaminated(F.col(result_column), min_hit_percent)).drop(
        result_column
    )
