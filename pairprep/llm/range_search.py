"""Per-task ranking: best-first search over one shard's posting lists.

Documents are numbered from 0. An upper bound on any document's score in an interval is the sum,
over the query's terms, of each posting list's maximum impact within that interval.
"""

from typing import NamedTuple

import numpy as np

from pairprep.llm import arrays

_LOW_32_MASK = (1 << 32) - 1
# Break impact ties by hashed document ID so that intervals tend to split near the middle.
_HASH_MULTIPLIER = 0x9E3779B1
_HASH_MULTIPLIER_INVERSE = pow(_HASH_MULTIPLIER, -1, 1 << 32)
# Each iteration splits the top 1 / _OPEN_PER_SPLIT of a query's open intervals.
_OPEN_PER_SPLIT = 3


class RangeMaxima:
    """Sparse tables for range maximum queries over concatenated lists, ordered longest first.

    Level ``j`` holds the maximum of each window of ``2**j`` values, for lists at least that long.
    Any range is the union of two such windows (Bender and Farach-Colton 2000).
    """

    def __init__(self, values: np.ndarray, offsets: np.ndarray):
        lengths = np.diff(offsets)
        widths = [
            1 << level for level in range(int(lengths.max(initial=1)).bit_length())
        ]
        sizes = [
            offsets[np.count_nonzero(lengths >= width)] - width + 1 for width in widths
        ]
        self._starts = arrays.counts_to_offsets(sizes)
        self._table = np.empty(self._starts[-1], values.dtype)
        levels = np.split(self._table, self._starts[1:-1])
        levels[0][:] = values
        for prev_level, level, width in zip(levels, levels[1:], widths):
            np.maximum(
                prev_level[: len(level)], prev_level[width:][: len(level)], out=level
            )

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Return the maximum of each range, which must be non-empty and lie within one list."""
        level = np.frexp(end - start)[1] - 1
        offset = self._starts[level]
        return np.maximum(
            self._table[offset + start], self._table[offset + end - (1 << level)]
        )


class Hits(NamedTuple):
    query: np.ndarray
    document: np.ndarray
    score: np.ndarray

    def take(self, indexer: np.ndarray) -> "Hits":
        return Hits(*(values[indexer] for values in self))

    def ranked(self) -> tuple[np.ndarray, np.ndarray]:
        """Return sort indices by (query, score descending, document) and their per-query ranks."""
        order = np.lexsort((self.document, -self.score, self.query))
        return order, arrays.positions_in_runs(self.query[order])


def _concat_hits(*parts: Hits) -> Hits:
    return Hits(*map(np.concatenate, zip(*parts)))


class _TopKCollector:
    """Track each query's top ``count`` documents, ignoring any below its minimum score."""

    def __init__(self, min_scores: np.ndarray, count: int):
        self.hits = Hits(*np.zeros((3, 0), np.int64))
        self._count = count
        self._last_score = min_scores - 1
        self._last_document = np.zeros(len(min_scores), np.int64)

    def would_take(self, hits: Hits) -> np.ndarray:
        wins_ties = hits.document < self._last_document[hits.query]
        return hits.score + wins_ties > self._last_score[hits.query]

    def add(self, hits: Hits) -> None:
        candidates = _concat_hits(self.hits, hits.take(self.would_take(hits)))
        order, ranks = candidates.ranked()
        self.hits = candidates.take(order[ranks < self._count])
        kth = candidates.take(order[ranks == self._count - 1])
        self._last_score[kth.query], self._last_document[kth.query] = (
            kth.score,
            kth.document,
        )


class _Intervals(NamedTuple):
    """Unexplored document intervals, each with an upper-bound hit (``hope``) and a ``pivot``.

    An interval has one row in ``ranges`` for each term that occurs in it: the start and end offsets
    of the postings, and the term's weight.
    """

    hope: Hits
    pivot: np.ndarray
    terms: np.ndarray
    ranges: np.ndarray

    def where(self, mask: np.ndarray) -> "_Intervals":
        ranges = self.ranges.compress(np.repeat(mask, self.terms), axis=0)
        return _Intervals(
            self.hope.take(mask), self.pivot[mask], self.terms[mask], ranges
        )

    @staticmethod
    def joined(*parts: "_Intervals") -> "_Intervals":
        upper_bounds, *other_fields = zip(*parts)
        return _Intervals(
            _concat_hits(*upper_bounds), *map(np.concatenate, other_fields)
        )


class PostingLists:
    """Posting lists, longest first, of ascending ``documents`` with ``impacts`` below ``2**31``."""

    def __init__(self, documents: np.ndarray, impacts: np.ndarray, offsets: np.ndarray):
        documents = documents.astype(np.int64)
        self._offsets, self._impacts = offsets, impacts
        self._keys = arrays.row_indices(offsets) << 32 | documents
        self._maxima = RangeMaxima(
            impacts << 32 | documents * _HASH_MULTIPLIER & _LOW_32_MASK, offsets
        )

    def _bounded(
        self,
        query: np.ndarray,
        first_doc: np.ndarray,
        interval_ids: np.ndarray,
        ranges: np.ndarray,
    ) -> _Intervals:
        """Compute each interval's score upper bound as the sum of its weighted range maxima.

        The pivot is the document with the largest single-term score.
        """
        non_empty = ranges[:, 0] < ranges[:, 1]
        interval_ids = interval_ids[non_empty]
        ranges = ranges.compress(non_empty, axis=0)
        starts = np.flatnonzero(arrays.run_starts(interval_ids))
        term_counts = np.diff(starts, append=len(interval_ids))
        maxima = self._maxima(ranges[:, 0], ranges[:, 1])
        term_scores = (maxima >> 32) * ranges[:, 2]
        is_max = term_scores == np.repeat(
            np.maximum.reduceat(term_scores, starts), term_counts
        )
        pivot = (
            np.maximum.reduceat(maxima * is_max, starts) * _HASH_MULTIPLIER_INVERSE
            & _LOW_32_MASK
        )
        active = interval_ids[starts]
        upper_bounds = Hits(
            query[active], first_doc[active], np.add.reduceat(term_scores, starts)
        )
        return _Intervals(upper_bounds, pivot, term_counts, ranges)

    def _split(self, intervals: _Intervals) -> tuple[Hits, _Intervals, _Intervals]:
        """Score each pivot exactly and compute upper bounds for its left and right subintervals."""
        (query, first_doc, _), pivot, term_counts, ranges = intervals
        offsets = arrays.counts_to_offsets(term_counts)
        interval_ids = arrays.row_indices(offsets)
        pivot_keys = self._keys[ranges[:, 0]] & ~_LOW_32_MASK | pivot[interval_ids]
        positions = np.searchsorted(self._keys, pivot_keys)
        has_term = self._keys.take(positions, mode="clip") == pivot_keys
        term_scores = (
            has_term * self._impacts.take(positions, mode="clip") * ranges[:, 2]
        )
        left_ranges = ranges.copy()
        right_ranges = ranges.copy()
        left_ranges[:, 1], right_ranges[:, 0] = positions, positions + has_term
        return (
            Hits(query, pivot, arrays.row_sums(term_scores, offsets)),
            self._bounded(query, first_doc, interval_ids, left_ranges),
            self._bounded(query, pivot + 1, interval_ids, right_ranges),
        )

    def search(
        self,
        query: np.ndarray,
        term: np.ndarray,
        weight: np.ndarray,
        count: int,
        min_scores: np.ndarray | None = None,
    ) -> tuple[Hits, int]:
        """Return each query's top ``count`` hits scoring above 0, and the number of pivots scored.

        The first three arguments have one entry per (query, term) pair, sorted by query.
        ``min_scores`` optionally gives the minimum accepted score, indexed by query ID. All queries
        are processed as a batch: each iteration splits every query's highest-bound intervals at
        their pivots, then prunes intervals that can no longer improve its top hits.
        """
        queries, query_idx = np.unique(query, return_inverse=True)
        min_scores = (
            np.ones(len(queries), np.int64)
            if min_scores is None
            else min_scores[queries]
        )
        top_k = _TopKCollector(min_scores, count)
        n_scored = 0
        ranges = np.column_stack([self._offsets[term], self._offsets[term + 1], weight])
        frontier = self._bounded(
            np.arange(len(queries)), np.zeros_like(queries), query_idx, ranges
        )
        frontier = frontier.where(top_k.would_take(frontier.hope))
        while len(frontier.pivot):
            order, ranks = frontier.hope.ranked()
            interval_counts = np.bincount(frontier.hope.query)[
                frontier.hope.query[order]
            ]
            should_split = np.empty(len(order), bool)
            should_split[order] = ranks * _OPEN_PER_SPLIT < interval_counts
            hits, *children = self._split(frontier.where(should_split))
            top_k.add(hits)
            n_scored += len(hits.score)
            frontier = _Intervals.joined(
                frontier.where(~should_split & top_k.would_take(frontier.hope)),
                *(child.where(top_k.would_take(child.hope)) for child in children),
            )
        return top_k.hits._replace(query=queries[top_k.hits.query]), n_scored
