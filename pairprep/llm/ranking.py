"""Batch lexical search that retrieves the top-k documents for each query by BM25 score.

The inverted index is a table of posting lists, with one row per document shard and term. A search
joins it to the queries on term and finds each shard's top documents without scoring the rest
(``range_search``). Each task carries per-query score thresholds from one shard to the next, so
later shards are pruned more aggressively. Scores are integers, so results do not depend on
partitioning.

A term is a sequence of ASCII letters, ASCII digits and non-ASCII characters; only A to Z are
lowercased. The empty term is a per-shard sentinel whose posting list stores every document length.
"""

import itertools
import math
import uuid
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pairprep.llm import arrays
from pairprep.llm.columns import ascii_lower, select_versioned_texts
from pairprep.llm.range_search import PostingLists
from pairprep.operators.joins import salted_join, prefilter_by_keys
from pairprep.operators.logs import latest_per_key
from pairprep.session import task_count
from pairprep.storage import materialize, releases_scratch
from pairprep.workers import SLICE_BYTES, ship_package

DEFAULT_TOP_K = 20
SHARD_POSTINGS = 1 << 20
BLOCK_TERMS = 1 << 18
MAX_FILTER_BYTES = 1 << 20

_TERM_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_POSTINGS_PER_SEARCH = 1 << 22
_POSTINGS_PER_SALT = 1 << 22
# A task prunes its buffered hits to the top k whenever they have grown by this factor.
_HITS_GROWTH = 1.25


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters: ``k1`` in tenths and ``b`` in percent (Robertson and Zaragoza 2009).

    A term in ``df`` of ``N`` documents has IDF weight ``floor(1000 * ln((N + 1) / (df + 0.5)))``.
    A score is the sum of weight times impact over the query's terms, including duplicates.
    """

    k1_tenths: int = 12
    b_percent: int = 25

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1 cannot be negative, and b must lie between 0 and 100 percent"
            )

    def length_percents(
        self, doc_lengths: np.ndarray, documents: int, total_terms: int
    ) -> np.ndarray:
        # Use Python integers because this product can overflow 64 bits in a very large corpus.
        relative_lengths = (
            doc_lengths.astype(object) * self.b_percent * documents // total_terms
        )
        return 100 - self.b_percent + relative_lengths.astype(np.int64)

    def impacts(self, counts: np.ndarray, length_percents: np.ndarray) -> np.ndarray:
        """Return the term frequency saturation for each count, in millionths."""
        counts = counts.astype(np.int64)
        return 10**9 * counts // (1000 * counts + self.k1_tenths * length_percents)


class _Postings(NamedTuple):
    """Postings for one batch. ``term`` and ``document`` index into ``terms`` and ``doc_ids``."""

    doc_ids: pa.Array
    terms: pa.Array
    term: np.ndarray
    document: np.ndarray
    count: np.ndarray


def _postings(batch: pa.RecordBatch, only_terms: pa.Array | None) -> _Postings:
    words = arrays.split_words(batch["text"], arrays.NON_ALPHANUMERIC)
    encoded = words.values.dictionary_encode()
    has_terms = words.counts > 0
    doc_lengths = words.counts[has_terms]
    terms = encoded.dictionary
    term_idx = encoded.indices.to_numpy()
    doc_idx = arrays.row_indices(arrays.counts_to_offsets(doc_lengths))
    if only_terms is not None:
        is_selected = pc.is_in(terms, only_terms).to_numpy(zero_copy_only=False)
        keep_mask = is_selected[term_idx]
        terms = terms.filter(is_selected)
        term_idx = (np.cumsum(is_selected) - 1)[term_idx[keep_mask]]
        doc_idx = doc_idx[keep_mask]
    pairs, counts = np.unique(doc_idx << 32 | term_idx, return_counts=True)
    return _Postings(
        batch["doc_id"].filter(has_terms),
        pa.concat_arrays([terms, pa.array([""], terms.type)]),
        np.append(pairs, np.full(len(doc_lengths), len(terms))).astype(np.int32),
        np.append(pairs >> 32, np.arange(len(doc_lengths))).astype(np.int32),
        np.append(counts, doc_lengths).astype(np.int32),
    )


def _build_shard(parts: list[_Postings], shard_name: str) -> pa.RecordBatch:
    """Merge postings into one posting list per term, numbering documents in ID order."""
    doc_ids = pa.concat_arrays([part.doc_ids for part in parts])
    terms = pa.concat_arrays([part.terms for part in parts]).dictionary_encode()
    term_offsets = arrays.counts_to_offsets([len(part.terms) for part in parts])
    doc_offsets = arrays.counts_to_offsets([len(part.doc_ids) for part in parts])
    term_idx = np.concatenate(
        [part.term + offset for part, offset in zip(parts, term_offsets)]
    )
    doc_positions = np.concatenate(
        [part.document + offset for part, offset in zip(parts, doc_offsets)]
    )
    id_order = pc.sort_indices(doc_ids).to_numpy()
    term_idx = terms.indices.to_numpy()[term_idx]
    doc_idx = np.argsort(id_order).astype(np.int32)[doc_positions]
    order = np.argsort(term_idx.astype(np.int64) << 32 | doc_idx)
    counts = np.concatenate([part.count for part in parts])[order]
    offsets = arrays.counts_to_offsets(np.bincount(term_idx))
    is_empty_term = pc.equal(terms.dictionary, "").to_numpy(zero_copy_only=False)
    columns = {
        "shard": pa.repeat(shard_name, len(terms.dictionary)),
        "term": terms.dictionary.cast(pa.string()),
        "holders": np.diff(offsets),
        "occurrences": arrays.row_sums(counts, offsets),
        "documents": arrays.to_list_array(doc_idx[order], offsets),
        "counts": arrays.to_list_array(counts, offsets),
        "doc_ids": arrays.to_list_array(
            doc_ids.take(id_order),
            arrays.counts_to_offsets(is_empty_term * len(id_order)),
        ),
    }
    return pa.record_batch(columns)


def _build_shards(
    batches: Iterator[pa.RecordBatch], only_terms: pa.Array | None, shard_postings: int
) -> Iterator[pa.RecordBatch]:
    """Yield index shards, each named with an eight-digit hex sequence number and a random suffix.

    The sequence starts at the task's partition ID. A search partitions shards by these numbers,
    which balances its tasks better than hash partitioning.
    """
    shard_numbers = itertools.count(
        task.partitionId() if (task := TaskContext.get()) else 0
    )
    parts = []
    n_postings = 0
    shard_names = (f"{number:08x}{uuid.uuid4().hex}" for number in shard_numbers)
    for batch in arrays.slice_text_batches(batches, min(SLICE_BYTES, shard_postings)):
        parts.append(_postings(batch, only_terms))
        n_postings += len(parts[-1].count)
        if n_postings >= shard_postings:
            yield _build_shard(parts, next(shard_names))
            parts, n_postings = [], 0
    if n_postings:
        yield _build_shard(parts, next(shard_names))


def _build_index(
    texts: DataFrame, only_terms: pa.Array | None, shard_postings: int
) -> DataFrame:
    """Build the index without a shuffle. Shard names are random, so materialize it before use."""
    ship_package(texts.sparkSession)
    schema = (
        "shard string, term string, holders bigint, occurrences bigint, documents array<int>, "
        f"counts array<int>, doc_ids array<{dict(texts.dtypes)['doc_id']}>"
    )
    build_shards = partial(
        _build_shards, only_terms=only_terms, shard_postings=shard_postings
    )
    return texts.select("doc_id", "text").mapInArrow(build_shards, schema)


def add_to_index(
    documents: DataFrame,
    path: str,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_postings: int = SHARD_POSTINGS,
) -> None:
    """Append posting lists for all terms in ``documents`` to the Parquet table at ``path``.

    The table stores no corpus-level statistics, so it supports any number of incremental appends.
    """
    texts = select_versioned_texts(documents, id_column, text_column)
    _build_index(texts, None, shard_postings).write.parquet(str(path), mode="append")


def _search_shard(
    posting_lists: pa.Table,
    thresholds: Mapping[Any, int],
    count: int,
    bm25: Bm25,
    totals: tuple[int, int],
) -> pa.Table:
    """Search one shard for a block of queries, processing them in chunks to bound memory use."""
    is_sentinel = pc.equal(posting_lists["term"], "")
    sentinel = posting_lists.filter(is_sentinel)
    doc_ids = sentinel["doc_ids"][0].values
    doc_lengths = sentinel["counts"][0].values.to_numpy()
    posting_lists = posting_lists.filter(pc.invert(is_sentinel)).sort_by(
        [("holders", "descending")]
    )
    documents, counts, term_queries = (
        posting_lists[name].combine_chunks().flatten()
        for name in ("documents", "counts", "askers")
    )
    documents = documents.to_numpy()
    doc_freqs = posting_lists["holders"].to_numpy()
    impacts = bm25.impacts(
        counts.to_numpy(), bm25.length_percents(doc_lengths, *totals)[documents]
    )
    postings = PostingLists(documents, impacts, arrays.counts_to_offsets(doc_freqs))

    queries = term_queries.field("query").dictionary_encode()
    order = np.argsort(queries.indices.to_numpy())
    query_idx = queries.indices.to_numpy()[order]
    term_idx = pc.list_parent_indices(posting_lists["askers"]).to_numpy()[order]
    weights = (
        posting_lists["weight"].to_numpy()[term_idx]
        * term_queries.field("repeats").to_numpy()[order]
    )
    chunk_ids = (
        np.cumsum(np.bincount(query_idx, doc_freqs[term_idx])) // _POSTINGS_PER_SEARCH
    )[query_idx]
    chunks = np.split(
        np.stack([query_idx, term_idx, weights]),
        np.flatnonzero(np.diff(chunk_ids)) + 1,
        axis=1,
    )
    min_scores = np.array(
        [thresholds.get(query_id, 1) for query_id in queries.dictionary.to_pylist()],
        np.int64,
    )
    hits = (postings.search(*chunk, count, min_scores)[0] for chunk in chunks)
    query_idx, doc_idx, scores = map(np.concatenate, zip(*hits))
    return pa.table(
        {
            "query": queries.dictionary.take(query_idx),
            "doc_id": doc_ids.take(doc_idx),
            "score": scores,
        }
    )


def _numbered(values: pa.Array) -> np.ndarray:
    return values.dictionary_encode().indices.to_numpy()


def _top_k_hits(
    hit_tables: list[pa.Table], count: int
) -> tuple[pa.Table, dict[Any, int]]:
    """Return each query's top ``count`` hits, and the cutoff score for queries with that many."""
    sort_keys = [
        ("query", "ascending"),
        ("score", "descending"),
        ("doc_id", "ascending"),
    ]
    hits = pa.concat_tables(hit_tables).sort_by(sort_keys)
    ranks = arrays.positions_in_runs(_numbered(hits["query"].combine_chunks()))
    kth_hits = hits.filter(ranks == count - 1).to_pydict()
    return hits.filter(ranks < count), dict(zip(kth_hits["query"], kth_hits["score"]))


def _split_by_block_and_shard(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split batches at block and shard boundaries."""
    for batch in batches:
        block_starts, shard_starts = (
            arrays.run_starts(_numbered(batch[name])) for name in ("block", "shard")
        )
        for start, end in itertools.pairwise(
            [*np.flatnonzero(block_starts | shard_starts), len(batch)]
        ):
            yield batch[start:end]


def _search_shards(
    batches: Iterator[pa.RecordBatch], count: int, bm25: Bm25, totals: tuple[int, int]
) -> Iterator[pa.RecordBatch]:
    """Search posting lists sorted by block and shard, yielding at most ``count`` hits per query.

    Score thresholds are inclusive because a document with an equal score may win the tie-break.
    """
    for _, block_batches in itertools.groupby(
        _split_by_block_and_shard(batches), lambda batch: batch["block"][0]
    ):
        hit_tables, thresholds, n_retained = [], {}, 0
        for _, shard_batches in itertools.groupby(
            block_batches, lambda batch: batch["shard"][0]
        ):
            posting_lists = pa.Table.from_batches(shard_batches)
            hit_tables.append(
                _search_shard(posting_lists, thresholds, count, bm25, totals)
            )
            if sum(map(len, hit_tables)) >= _HITS_GROWTH * n_retained:
                top_hits, thresholds = _top_k_hits(hit_tables, count)
                hit_tables, n_retained = [top_hits], len(top_hits)
        yield from _top_k_hits(hit_tables, count)[0].to_batches()


def _query_terms(queries: DataFrame, query_id: str, query_text: str) -> DataFrame:
    """Materialize ``(query, term, repeats)``, adding the empty sentinel term to every query."""
    texts = latest_per_key(
        select_versioned_texts(queries, query_id, query_text), ["doc_id"], ["version"]
    )
    terms = F.array_append(
        F.regexp_extract_all(ascii_lower(F.col("text")), F.lit(_TERM_PATTERN), 0), ""
    )
    exploded = texts.select(
        F.col("doc_id").alias("query"), F.explode(terms).alias("term")
    )
    return materialize(
        exploded.groupBy("query", "term").agg(F.count("*").alias("repeats")), "terms"
    )


def _retrieve_top_documents(
    posting_lists: DataFrame,
    query_terms: DataFrame,
    count: int,
    bm25: Bm25,
    block_terms: int,
) -> DataFrame:
    if count < 1:
        raise ValueError("A search must ask for at least one result")
    ship_package(posting_lists.sparkSession)
    block = F.pmod(
        F.xxhash64("query"), F.lit(max(math.ceil(query_terms.count() / block_terms), 1))
    )
    queries_by_term = query_terms.groupBy("term", block.alias("block")).agg(
        F.collect_list(F.struct("query", "repeats")).alias("askers")
    )
    term_stats = posting_lists.groupBy("term").agg(
        F.sum("holders").alias("df"), F.sum("occurrences").alias("cf")
    )
    term_stats = materialize(term_stats, "frequencies")
    totals = tuple(term_stats.where("term = ''").select("df", "cf").first() or (0, 0))
    weight = F.expr(f"floor(1000 * ln({2 * totals[0] + 2}D / (2 * df + 1))) AS weight")
    weighted_terms = (
        term_stats.select("term", weight)
        .where("weight > 0 OR term = ''")
        .join(queries_by_term, "term")
    )
    matched_postings = salted_join(
        posting_lists.drop("occurrences"),
        materialize(weighted_terms, "asked-terms"),
        "term",
        ["shard"],
        "inner",
        key_counts=term_stats.select("term", "df"),
        rows_per_salt=_POSTINGS_PER_SALT,
    )
    id_type = posting_lists.schema["doc_ids"].dataType.elementType.simpleString()
    schema = (
        f"query {dict(query_terms.dtypes)['query']}, doc_id {id_type}, score bigint"
    )
    rank = F.row_number().over(
        Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    )
    n_partitions = task_count(posting_lists.sparkSession)
    partition_id = F.expr(
        f"int(pmod(bigint(conv(left(shard, 8), 16, 10)) + hash(block), {n_partitions}))"
    )
    return (
        matched_postings.repartitionById(n_partitions, partition_id)
        .sortWithinPartitions("block", "shard")
        .mapInArrow(
            partial(_search_shards, count=count, bm25=bm25, totals=totals), schema
        )
        .select(F.col("query").alias("query_id"), rank.alias("rank"), "doc_id", "score")
        .where(F.col("rank") <= count)
    )


@releases_scratch
def search_index(
    index: DataFrame,
    queries: DataFrame,
    count: int = DEFAULT_TOP_K,
    bm25: Bm25 = Bm25(),
    *,
    query_id: str = "query_id",
    query_text: str = "text",
    block_terms: int = BLOCK_TERMS,
) -> DataFrame:
    """Rank documents as in ``rank_documents``, using an index written by ``add_to_index``."""
    query_terms = _query_terms(queries, query_id, query_text)
    return _retrieve_top_documents(
        prefilter_by_keys(index, query_terms, ["term"]),
        query_terms,
        count,
        bm25,
        block_terms,
    )


@releases_scratch
def rank_documents(
    documents: DataFrame,
    queries: DataFrame,
    count: int = DEFAULT_TOP_K,
    bm25: Bm25 = Bm25(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    query_id: str = "query_id",
    query_text: str = "text",
    shard_postings: int = SHARD_POSTINGS,
    block_terms: int = BLOCK_TERMS,
) -> DataFrame:
    """Return ``(query_id, rank, doc_id, score)`` for each query's top ``count`` positive scores.

    Ranks start at 1, and ties are broken by ascending ID. Texts are read once and never truncated.
    Null and empty texts have no terms: such documents are excluded from the statistics, and such
    queries return no rows. Rows with a null ID are ignored. Documents with duplicate IDs are
    counted and ranked separately; queries are deduplicated by ID deterministically. The result is
    empty if either input is empty. Other columns are ignored.

    Queries run against each shard in blocks of about ``block_terms`` terms. If the distinct query
    terms fit in ``MAX_FILTER_BYTES``, only those terms are indexed; this does not affect results.
    """
    query_terms = _query_terms(queries, query_id, query_text)
    distinct_terms = query_terms.select("term").distinct()
    fits_filter = (
        distinct_terms.selectExpr("nvl(sum(octet_length(term)), 0)").first()[0]
        <= MAX_FILTER_BYTES
    )
    only_terms = (
        distinct_terms.toArrow()["term"].combine_chunks() if fits_filter else None
    )
    texts = select_versioned_texts(documents, id_column, text_column)
    posting_lists = _build_index(texts, only_terms, shard_postings)
    posting_lists = materialize(
        (
            posting_lists
            if fits_filter
            else prefilter_by_keys(posting_lists, query_terms, ["term"])
        ),
        "postings",
    )
    return _retrieve_top_documents(posting_lists, query_terms, count, bm25, block_terms)
