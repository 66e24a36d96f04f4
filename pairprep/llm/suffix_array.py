"""Per-task decontamination step: build and search the suffix array of one shard.

Texts are arrays of positive word ids. ``GAP`` terminates each text and never matches, even itself.
"""

from typing import NamedTuple

import numpy as np

from pairprep.llm import arrays

GAP = 0


class Matches(NamedTuple):
    position: np.ndarray
    query_position: np.ndarray
    length: np.ndarray


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return all word positions, sorted lexicographically by their suffix up to the next ``GAP``.

    Uses prefix doubling (Manber and Myers 1993); each round sorts only the suffixes still tied.
    """
    size = len(text)
    order = np.arange(size)
    rank = np.empty(size, np.int64)
    tied, prefix_length = np.arange(size), 1
    keys = np.where(text == GAP, order - size, text)
    while len(tied):
        key_order = np.argsort(keys)
        order[tied] = suffixes = order[tied][key_order]
        is_first = arrays.run_starts(keys[key_order])
        rank[suffixes] = np.maximum.accumulate(tied * is_first)
        still_tied = ~(is_first & np.append(is_first[1:], True))
        tied = tied[still_tied]
        suffixes = suffixes[still_tied]
        keys = rank[suffixes] * size + rank[suffixes + prefix_length]
        prefix_length *= 2
    return order[np.count_nonzero(text == GAP) :]


def _lower_bound(
    words: np.ndarray,
    suffixes: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    targets: np.ndarray,
) -> np.ndarray:
    """Run a vectorized binary search for the first word >= its target in each suffix range."""
    low, high = low.copy(), high.copy()
    active = np.flatnonzero(low < high)
    while len(active):
        middle = (low[active] + high[active]) // 2
        is_less = words[suffixes[middle]] < targets[active]
        low[active[is_less]] = middle[is_less] + 1
        high[active[~is_less]] = middle[~is_less]
        active = active[low[active] < high[active]]
    return low


def find_occurrences(
    text: np.ndarray, queries: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``(position, query_index)`` for every exact match of a query span in ``text``.

    Each span narrows its range of the text's suffix array word by word. If the spans are
    distinct, a position is returned at most once per span length.
    """
    suffixes = build_suffix_array(text)
    low = np.zeros_like(starts)
    high = np.full_like(starts, len(suffixes))
    active = np.arange(len(starts))
    for depth in range(lengths.max(initial=0)):
        active = active[(low[active] < high[active]) & (depth < lengths[active])]
        words = text[depth:]
        targets = queries[starts[active] + depth]
        low[active] = _lower_bound(words, suffixes, low[active], high[active], targets)
        high[active] = _lower_bound(
            words, suffixes, low[active], high[active], targets + 1
        )
    return suffixes[arrays.ranges(low, high - low)], arrays.row_indices(
        arrays.counts_to_offsets(high - low)
    )


def build_lcp_array(text: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each sorted suffix and its predecessor.

    If both are preceded by the same word, their LCP is one less than that of the pair starting there.
    Only the remaining pairs are compared, which is O(n log n) at worst (Kärkkäinen et al. 2009).
    """
    positions = np.arange(len(text))
    previous = np.full(len(text), len(text) - 1)
    previous[suffixes[1:]] = suffixes[:-1]
    left_words = np.roll(text, 1)
    reducible = (
        (left_words == left_words[previous])
        & (left_words != GAP)
        & (text[previous] != GAP)
    )
    ends = positions.copy()
    active = np.flatnonzero(~reducible)
    width = 1
    while len(active):
        window = ends[active, None] + np.arange(width)
        words = text.take(window, mode="clip")
        is_match = words == text.take(
            window + (previous[active] - active)[:, None], mode="clip"
        )
        match_lengths = np.logical_and.accumulate(
            is_match & (words != GAP), axis=1
        ).sum(axis=1)
        ends[active] += match_lengths
        active = active[match_lengths == width]
        width = 2 * width
    return (np.maximum.accumulate(ends) - positions)[suffixes]


def longest_matches(text: np.ndarray, queries: np.ndarray) -> Matches:
    """Return a longest match in ``queries`` starting at each word of ``text``.

    In the combined suffix array, the best match is the nearest query suffix to the left or right.
    """
    combined = np.concatenate([text, queries, [GAP]])
    suffixes = build_suffix_array(combined)
    lcp = build_lcp_array(combined, suffixes)
    is_query = suffixes >= len(text)

    def find_nearest_query(step: int) -> np.ndarray:
        query_mask = is_query[::step]
        step_lcp = np.where(
            query_mask, len(combined), np.roll(lcp, min(step, 0))[::step]
        )
        offsets = np.cumsum(query_mask) * 2 * len(combined)
        query = suffixes[::step][
            np.maximum.accumulate(np.arange(len(query_mask)) * query_mask)
        ]
        return np.stack([query, np.minimum.accumulate(step_lcp - offsets) + offsets])[
            :, ::step
        ]

    left = find_nearest_query(1)
    right = find_nearest_query(-1)
    query, length = np.where(left[1] > right[1], left, right)[:, ~is_query]
    return Matches(suffixes[~is_query], query - len(text), length)
