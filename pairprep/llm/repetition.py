"""Text quality metrics and filters based on repetition within a document."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from pairprep.llm import arrays
from pairprep.llm.columns import with_struct_fields
from pairprep.workers import sliced_udf

SYMBOLS = b"#*$%&|<>"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a text must meet to pass the quality filter.

    The two base rules require at least ``min_words`` words, with at most ``max_repeat_percent`` of
    them in repeated trigrams. ``max_ngram_coverage`` maps an n-gram size to the maximum fraction of
    word characters in repeated n-grams of that size, including first occurrences.
    ``max_surplus_coverage`` limits the same fraction excluding first occurrences. It is much
    stricter, so a phrase repeated many times fails it, whereas a passage quoted twice does not.
    ``max_line_coverage`` limits the fraction in lines that duplicate an earlier line.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_ngram_coverage: Mapping[int, float] = field(
        default_factory=lambda: {3: 0.7, 5: 0.65, 7: 0.6, 10: 0.55}
    )
    max_surplus_coverage: Mapping[int, float] = field(
        default_factory=lambda: {3: 0.3, 5: 0.28, 7: 0.26, 10: 0.25}
    )
    max_line_coverage: float = 0.3
    max_symbols_per_word: float = 0.1

    @property
    def run_limits(self) -> dict[tuple[str, int], float]:
        limits_by_kind = {
            "ngram": self.max_ngram_coverage,
            "surplus": self.max_surplus_coverage,
        }
        return {
            (kind, n): limit
            for kind, limits in limits_by_kind.items()
            for n, limit in limits.items()
        }


def _find_repeated_ngrams(
    words: arrays.Words, ngram_sizes: Sequence[int]
) -> Iterator[tuple[int, dict[str, np.ndarray]]]:
    """Yield each n-gram size with the start positions of n-grams that repeat within their text.

    ``ngram`` holds all occurrences, and ``surplus`` excludes the first occurrence of each n-gram.
    Each rolling hash is seeded with its text's index and extended by one word per step. An n-gram
    can only repeat if its prefix does, so each step checks only the previous step's repeats.
    """
    word_hashes = arrays.hash_strings(words.values)
    text_idx = arrays.row_indices(words.offsets)
    starts = np.arange(len(text_idx))
    text_ends = words.offsets[1:][text_idx]
    hashes = arrays.mix64(text_idx.view(np.uint64)) + word_hashes
    for n in range(min(2, *ngram_sizes), max(ngram_sizes) + 1):
        in_bounds = starts + n <= text_ends[starts]
        starts = starts[in_bounds]
        hashes = (
            hashes[in_bounds] * arrays.GOLDEN_RATIO_64 + word_hashes[starts + n - 1]
        )
        codes = pa.array(hashes).dictionary_encode().indices.to_numpy()
        is_repeated = np.bincount(codes)[codes] > 1
        if n in ngram_sizes:
            # Dictionary codes are assigned in order of first occurrence.
            is_first = arrays.run_starts(np.maximum.accumulate(codes))
            yield n, {"ngram": starts[is_repeated], "surplus": starts[~is_first]}
        starts = starts[is_repeated]
        hashes = hashes[is_repeated]


def _sum_coverage(
    starts: np.ndarray, ngram_size: int, prefix_sums: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Sum a per-word metric, given as ``prefix_sums``, over the words in each text's n-grams."""
    ends = starts + ngram_size
    ends[:-1] = np.minimum(ends[:-1], starts[1:])
    return arrays.row_sums(
        prefix_sums[ends] - prefix_sums[starts], np.searchsorted(starts, offsets)
    )


def _count_duplicate_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Count each text's non-blank lines that duplicate an earlier one, and their word characters."""
    content, offsets = arrays.flatten_to_bytes(texts, b"\n")
    line_offsets = np.append(0, np.flatnonzero(content == ord("\n")) + 1)
    lines = arrays.to_string_array(content, line_offsets)
    text_idx = arrays.row_indices(np.searchsorted(line_offsets, offsets))
    keys = (text_idx << 32) + lines.dictionary_encode().indices.to_numpy()
    duplicate_idx = np.delete(
        np.arange(len(keys)), np.unique(keys, return_index=True)[1]
    )
    words = arrays.split_words(
        lines.take(duplicate_idx), arrays.WHITESPACE_BYTES, lower=False
    )
    char_counts = arrays.row_sums(
        pc.utf8_length(words.values).to_numpy(), words.offsets
    )
    text_offsets = np.searchsorted(text_idx[duplicate_idx], np.arange(len(offsets)))
    return arrays.row_sums(char_counts > 0, text_offsets), arrays.row_sums(
        char_counts, text_offsets
    )


def _count_symbols(texts: pa.Array) -> np.ndarray:
    content, offsets = arrays.flatten_to_bytes(texts)
    symbol_mask = content.tobytes().translate(
        bytes(byte in SYMBOLS for byte in range(256))
    )
    return np.diff(
        np.searchsorted(np.flatnonzero(np.frombuffer(symbol_mask, bool)), offsets)
    )


def _compute_quality_metrics(texts: pa.Array, rules: QualityRules) -> pa.Array:
    words = arrays.split_words(texts, arrays.WHITESPACE_BYTES, lower=False)
    char_prefix_sums = arrays.counts_to_offsets(pc.utf8_length(words.values).to_numpy())
    n_words = words.counts
    word_chars = np.diff(char_prefix_sums[words.offsets])
    ngram_starts = dict(
        _find_repeated_ngrams(words, [3, *(n for _, n in rules.run_limits)])
    )
    word_prefix_sums = np.arange(len(char_prefix_sums))
    n_repeat_words = _sum_coverage(
        ngram_starts[3]["ngram"], 3, word_prefix_sums, words.offsets
    )
    n_dup_lines, dup_line_chars = _count_duplicate_lines(texts)
    n_symbols = _count_symbols(texts)
    divisor = np.maximum(word_chars, 1)

    base_failed = n_words < rules.min_words
    base_failed |= 100 * n_repeat_words > rules.max_repeat_percent * n_words
    coverages = {"line_coverage": dup_line_chars / divisor}
    passed = ~base_failed & (coverages["line_coverage"] <= rules.max_line_coverage)
    passed &= n_symbols <= rules.max_symbols_per_word * n_words
    for (kind, n), limit in rules.run_limits.items():
        coverage = (
            _sum_coverage(ngram_starts[n][kind], n, char_prefix_sums, words.offsets)
            / divisor
        )
        coverages[f"{kind}_coverage_{n}"] = coverage
        passed &= coverage <= limit
    return arrays.to_struct_array(
        n_words=n_words,
        word_chars=word_chars,
        n_symbols=n_symbols,
        n_dup_lines=n_dup_lines,
        n_repeat_words=n_repeat_words,
        base_failed=base_failed,
        kept=passed,
        **coverages,
    )


def quality(text: Column | str, rules: QualityRules = QualityRules()) -> Column:
    """Return a struct of quality metrics and pass/fail flags for a text.

    Words are split on whitespace and are case-sensitive. The struct contains ``n_words``,
    ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``,
    ``base_failed``, ``kept`` and ``line_coverage``, plus ``ngram_coverage_<n>`` and
    ``surplus_coverage_<n>`` for each n-gram size. All metrics are zero for null or blank text.
    Thresholds are inclusive. Each text is processed in full regardless of length, using about 20
    bytes of memory per input byte. Empty input produces empty output.
    """
    fields = [
        "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint",
        "n_repeat_words bigint, base_failed boolean, kept boolean, line_coverage double",
        *(f"{kind}_coverage_{n} double" for kind, n in rules.run_limits),
    ]
    return sliced_udf(
        partial(_compute_quality_metrics, rules=rules), ", ".join(fields)
    )(text)


def measure_quality(
    documents: DataFrame,
    rules: QualityRules = QualityRules(),
    *,
    text_column: str = "text",
) -> DataFrame:
    """Add or replace a column for each ``quality`` field, keeping all rows including duplicates."""
    return with_struct_fields(documents, quality(text_column, rules))


def drop_low_quality(
    documents: DataFrame,
    rules: QualityRules = QualityRules(),
    *,
    text_column: str = "text",
) -> DataFrame:
    """Filter to rows that pass all rules. Rows are evaluated independently, without a shuffle."""
    return documents.where(quality(text_column, rules)["kept"])
