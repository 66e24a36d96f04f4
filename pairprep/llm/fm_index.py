"""Bidirectional FM-index used within a single task to group spelling variants.

The indexed text concatenates the words, each followed by a delimiter. A pattern is represented by
equal-sized suffix array intervals in the text and its reverse, so it can be extended at either end
(Lam et al. 2009). Searches use the one-error search schemes of Kucherov et al. 2016.
"""

from typing import NamedTuple

import numpy as np

from pairprep.llm import arrays
from pairprep.llm.suffix_array import GAP, build_suffix_array

LEFT, RIGHT = -1, 1


class _BwtWaveletMatrix:
    """Burrows-Wheeler transform of a text, stored as a wavelet matrix to support any alphabet.

    Implements backward search: prepending a symbol to patterns with interval ``[low, high)``.
    """

    def __init__(self, text: np.ndarray, word_idx: np.ndarray):
        suffixes = np.append(np.flatnonzero(text == GAP), build_suffix_array(text))
        symbols = text[suffixes - 1]
        alphabet = np.arange(text.max() + 1)
        # Maps a pattern's rank, after prepending the delimiter, to the word that starts with it.
        self.words = word_idx[suffixes[symbols == GAP]]
        self._size, self._levels = len(text) + 1, []
        for shift in reversed(range(int(alphabet[-1]).bit_length())):
            is_one = (symbols >> shift & 1).astype(bool)
            ones = arrays.counts_to_offsets(is_one)
            zeros = np.arange(self._size) - ones
            transitions = np.append(zeros, zeros[-1] + ones).astype(np.int32)
            self._levels.append((transitions, (alphabet >> shift & 1) * self._size))
            symbols = np.append(symbols[~is_one], symbols[is_one])
        starts = np.flatnonzero(arrays.run_starts(symbols))
        self._to_rank = arrays.counts_to_offsets(np.bincount(text))[:-1]
        self._to_rank[symbols[starts]] -= starts

    def extend(
        self, low: np.ndarray, high: np.ndarray, symbol: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Prepend ``symbol``; return the new interval and the shift of the reverse interval's start."""
        size, n_smaller = high - low, np.zeros_like(low)
        for transitions, symbol_offsets in self._levels:
            offset = symbol_offsets[symbol]
            low = transitions[low + offset]
            high = transitions[high + offset]
            previous_size = size
            size = high - low
            n_smaller += (previous_size - size) * (offset > 0)
        return low + self._to_rank[symbol], high + self._to_rank[symbol], n_smaller

    def branches(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return ``(pattern, symbol, low, high)`` for every extension that occurs in the text."""
        pattern = np.arange(len(low))
        symbol = np.zeros_like(low)
        for transitions, _ in self._levels:
            low, high = (
                transitions[np.append(bound, bound + self._size)]
                for bound in (low, high)
            )
            nonempty = np.flatnonzero(low < high)
            bit, parent = np.divmod(nonempty, max(len(pattern), 1))
            pattern = pattern[parent]
            symbol = 2 * symbol[parent] + bit
            low, high = low[nonempty], high[nonempty]
        return (
            pattern,
            symbol,
            low + self._to_rank[symbol],
            high + self._to_rank[symbol],
        )


class _Patterns(NamedTuple):
    """Partial matches: query index, text position of the next symbol, and suffix array interval."""

    search: np.ndarray
    at: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def where(self, mask: np.ndarray) -> "_Patterns":
        indices = np.flatnonzero(mask)
        return _Patterns(*(field[indices] for field in self))


class WordIndex:
    """Bidirectional FM-index over one or more distinct, non-empty words."""

    def __init__(self, words: list[str]):
        self._lengths = np.fromiter(map(len, words), np.int64)
        offsets = arrays.counts_to_offsets(self._lengths + 1)
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        self._starts = offsets[:-1]
        self._text = np.full(offsets[-1], GAP, np.int32)
        symbol_lookup = np.cumsum(np.bincount(code_points) > 0)
        self._text[arrays.ranges(self._starts, self._lengths)] = symbol_lookup[
            code_points
        ]
        word_idx = arrays.row_indices(offsets)
        reversed_arrays = (
            np.roll(values[::-1], -1) for values in (self._text, word_idx)
        )
        self._towards = {
            LEFT: _BwtWaveletMatrix(self._text, word_idx),
            RIGHT: _BwtWaveletMatrix(*reversed_arrays),
        }

    def _exact_half(
        self, pos: np.ndarray, direction: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Match exactly from ``pos`` to the delimiter; return the opposite direction's interval."""
        reverse_low, size = np.zeros((2, len(pos)), np.int64)
        full_interval = np.zeros_like(pos), np.full_like(pos, len(self._text))
        active = _Patterns(np.arange(len(pos)), pos, *full_interval)
        while len(active.search):
            symbol = self._text[active.at]
            low, high, n_smaller = self._towards[direction].extend(
                active.low, active.high, symbol
            )
            reverse_low[active.search] += n_smaller
            size[active.search] = high - low
            active = _Patterns(active.search, active.at + direction, low, high).where(
                symbol != GAP
            )
        return reverse_low, reverse_low + size

    def _advance(
        self, patterns: _Patterns, direction: int
    ) -> tuple[_Patterns, _Patterns]:
        """Match the next symbol exactly; return the remaining partial matches and completed words."""
        symbol = self._text[patterns.at]
        low, high, _ = self._towards[direction].extend(
            patterns.low, patterns.high, symbol
        )
        extended = _Patterns(patterns.search, patterns.at + direction, low, high)
        has_match = low < high
        return extended.where(has_match & (symbol != GAP)), extended.where(
            has_match & (symbol == GAP)
        )

    def _errors(
        self,
        exact: _Patterns,
        direction: int,
        edit_start: np.ndarray,
        edit_end: np.ndarray,
    ) -> tuple[_Patterns, _Patterns]:
        """Extend exact matches by one edit: substituting a greater symbol, or inserting a symbol.

        An insertion is attributed to the following symbol, which must differ from it, or to the
        last symbol at the end of a word. This ensures that each word pair is generated only once.
        """
        parent, symbol, low, high = self._towards[direction].branches(
            exact.low, exact.high
        )
        query_idx = exact.search[parent]
        pos = exact.at[parent]
        edit_start = edit_start[query_idx]
        edit_end = edit_end[query_idx]
        next_pos = pos + (direction == LEFT)
        insert_pos = next_pos - (self._text[next_pos] == GAP)
        is_substitution = (
            (symbol > self._text[pos]) & (edit_start <= pos) & (pos < edit_end)
        )
        is_insertion = (symbol != GAP) & (symbol != self._text[next_pos])
        return (
            _Patterns(query_idx, pos + direction, low, high).where(is_substitution),
            _Patterns(query_idx, pos, low, high).where(
                is_insertion & (edit_start <= insert_pos) & (insert_pos < edit_end)
            ),
        )

    def _scheme(
        self,
        word_idx: np.ndarray,
        edit_start: np.ndarray,
        edit_end: np.ndarray,
        direction: int,
    ) -> np.ndarray:
        """Match half of each word exactly, then search the other half in ``direction`` with one edit."""
        word_start = self._starts[word_idx]
        pos = word_start + self._lengths[word_idx] // 2 - (direction == LEFT)
        exact = _Patterns(
            np.arange(len(word_idx)),
            pos,
            *self._exact_half(pos - direction, -direction)
        )
        edited = exact.where([])
        pairs = [np.zeros((2, 0), np.int64)]
        edit_start = word_start + edit_start
        edit_end = word_start + edit_end
        while len(exact.search) or len(edited.search):
            # Prune intervals of size one, which contain only the query word itself.
            exact = exact.where(exact.high - exact.low > 1)
            branches = self._errors(exact, direction, edit_start, edit_end)
            edited = _Patterns(*map(np.concatenate, zip(edited, *branches)))
            (exact, _), (edited, completed) = self._advance(
                exact, direction
            ), self._advance(edited, direction)
            pairs.append(
                [
                    word_idx[completed.search],
                    self._towards[direction].words[completed.low],
                ]
            )
        return np.concatenate(pairs, axis=1)

    def near(
        self, word_idx: np.ndarray, edit_start: np.ndarray, edit_end: np.ndarray
    ) -> np.ndarray:
        """Pair each query word with longer or lexicographically greater words at edit distance 1.

        Edits are restricted to ``[edit_start, edit_end)``, which must lie in one half of the word.
        """
        is_right = edit_start >= self._lengths[word_idx] // 2
        schemes = ((is_right, RIGHT), (~is_right, LEFT))
        return np.hstack(
            [
                self._scheme(
                    word_idx[mask], edit_start[mask], edit_end[mask], direction
                )
                for mask, direction in schemes
            ]
        )
