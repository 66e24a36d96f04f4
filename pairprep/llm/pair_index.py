"""Per-task BPE encoding: apply merges to all pieces in a batch, in rank order."""

import heapq
from collections import defaultdict
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from pairprep.llm import arrays

_NONE = -1


class Merges(NamedTuple):
    """Merge rules ``(left id, right id, merged id)`` by rank, with a sorted pair-to-rank lookup."""

    by_rank: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray

    @classmethod
    def of(cls, merges: list[tuple[int, int, int]]) -> "Merges":
        by_rank = np.array(merges, np.int64).reshape(-1, 3)
        pairs = np.append((by_rank[:, 0] << 32) + by_rank[:, 1], np.iinfo(np.int64).max)
        order = np.argsort(pairs)
        return cls(by_rank, pairs[order], order)


class _PairIndex:
    """Positions of mergeable pairs, indexed by rank. Callers must filter out stale entries."""

    def __init__(self, merges: Merges):
        self._merges = merges
        self._positions: dict[int, list[np.ndarray]] = defaultdict(list)
        self._active_ranks: list[int] = []

    def __bool__(self) -> bool:
        return bool(self._active_ranks)

    def add(self, positions: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
        pairs = (left.astype(np.int64) << 32) + right
        pair_idx = np.searchsorted(self._merges.pairs, pairs)
        mergeable = self._merges.pairs[pair_idx] == pairs
        entries = np.sort(
            (self._merges.ranks[pair_idx[mergeable]] << 32) + positions[mergeable]
        )
        ranks = entries >> 32
        positions = entries.astype(np.int32)
        starts = np.flatnonzero(arrays.run_starts(ranks))
        for rank, (start, end) in zip(
            ranks[starts].tolist(), pairwise([*starts.tolist(), None])
        ):
            if rank not in self._positions:
                heapq.heappush(self._active_ranks, rank)
            self._positions[rank].append(positions[start:end])

    def pop_lowest(self) -> tuple[int, np.ndarray]:
        rank = heapq.heappop(self._active_ranks)
        return rank, np.concatenate(self._positions.pop(rank))


def _leftmost_of_overlapping(positions: np.ndarray, next_pos: np.ndarray) -> np.ndarray:
    """Select non-overlapping pairs, left to right, in each run of identical symbols."""
    positions = np.sort(positions)
    positions = positions[arrays.run_starts(positions)]
    index = np.arange(len(positions))
    is_run_start = np.append(True, next_pos[positions[:-1]] != positions[1:])
    return positions[(index - np.maximum.accumulate(index * is_run_start)) % 2 == 0]


def merge_pieces(
    symbols: np.ndarray, offsets: np.ndarray, merges: Merges
) -> tuple[np.ndarray, np.ndarray]:
    """Apply all merges within each piece, and return the remaining symbols with new offsets.

    Symbols are stored as doubly linked lists. Each iteration applies the lowest-ranked active merge
    at all its positions at once, then reindexes only the pairs adjacent to the merged symbols.
    """
    end = len(symbols)
    symbols = np.append(symbols, _NONE).astype(np.int32)
    positions = np.arange(end + 1, dtype=np.int32)
    next_pos, prev_pos = positions + 1, positions - 1
    next_pos[offsets - 1] = prev_pos[offsets] = end

    index = _PairIndex(merges)
    for chunk in np.array_split(positions, end // 2**18 + 1):
        index.add(chunk, symbols[chunk], symbols[next_pos[chunk]])
    while index:
        rank, left_pos = index.pop_lowest()
        left, right, merged = merges.by_rank[rank].tolist()
        left_pos = left_pos[
            (symbols[left_pos] == left) & (symbols[next_pos[left_pos]] == right)
        ]
        if not len(left_pos):
            continue
        if left == right:
            left_pos = _leftmost_of_overlapping(left_pos, next_pos)
        right_pos = next_pos[left_pos]
        symbols[left_pos], symbols[right_pos] = merged, _NONE
        next_pos[left_pos] = next_pos[right_pos]
        prev_pos[next_pos[left_pos]] = left_pos
        changed = np.concatenate([prev_pos[left_pos], left_pos])
        index.add(changed, symbols[changed], symbols[next_pos[changed]])
    remaining = np.flatnonzero(symbols != _NONE)
    return symbols[remaining], np.searchsorted(remaining, offsets)
