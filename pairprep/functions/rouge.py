"""ROUGE-1, ROUGE-2, ROUGE-L and ROUGE-Lsum of a prediction against a target (Lin 2004).

Spark normalises the texts and computes scores from the counts; Python only counts the hits. The
longest common subsequence (LCS) uses a bit-parallel algorithm with one bit per target token
(Allison and Dix 1986), so it scales to full documents.
"""

from collections import Counter
from collections.abc import Hashable, Iterable, Iterator, Sequence
from itertools import chain, pairwise

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from pairprep.functions.patterns import LOWER_CASE_AND_DIGITS
from pairprep.functions.text import lowercase
from pairprep.workers import batch_udf

METRICS = ("rouge1", "rouge2", "rougeL", "rougeLsum")
MEASURES = ("precision", "recall", "fmeasure")

_BIT_REVERSAL_TABLE = bytes(int(f"{byte:08b}"[::-1], 2) for byte in range(256))
_COLUMNS_IN_MEMORY = 2048


def rouge_tokens(text: Column) -> Column:
    """Lowercase the text and extract runs of a-z and 0-9 as tokens, without stemming."""
    return F.regexp_extract_all(
        lowercase(text), F.lit(f"[{LOWER_CASE_AND_DIGITS}]+"), 0
    )


def _token_lines(text: Column) -> Column:
    """Return ROUGE tokens delimited by spaces and line feeds.

    A string transfers to Python faster than an array.
    """
    return F.regexp_replace(lowercase(text), f"[^{LOWER_CASE_AND_DIGITS} \n]", " ")


def _count_overlap(
    pred_ngrams: Iterable[Hashable], target_ngrams: Iterable[Hashable]
) -> int:
    """Return the clipped overlap: the sum of each distinct n-gram's minimum count in the inputs."""
    unmatched, hits = dict(Counter(pred_ngrams)), 0
    for ngram in filter(unmatched.get, target_ngrams):
        unmatched[ngram] -= 1
        hits += 1
    return hits


class _TargetBitmasks:
    """Bitmasks for a target text: one bit per token, and an unused guard bit before each line."""

    def __init__(self, lines: list[list[str]], prediction: list[str]):
        self.positions = dict.fromkeys(prediction, 0)
        guard_bits, line_ends, bit = 0, 0, 1
        for line in lines:
            guard_bits |= bit
            for token in line:
                bit <<= 1
                if token in self.positions:
                    self.positions[token] |= bit
            line_ends |= bit
            bit <<= 1
        self.everything = bit - 1
        self.tokens = self.everything ^ guard_bits
        self.line_ends = line_ends
        self.width = bit.bit_length() // 8 + 1

    def mirrored(self, mask: int) -> int:
        return int.from_bytes(
            mask.to_bytes(self.width, "little").translate(_BIT_REVERSAL_TABLE), "big"
        )


def _advance_lcs_column(match_masks: list[int], column: int, active_mask: int) -> int:
    """Advance the LCS table by one column per token. Zero bits mark where the length increases."""
    for match_mask in filter(None, match_masks):
        overlap = column & match_mask
        column = ((column + overlap) | (column - overlap)) & active_mask
    return column


def _iter_lcs_columns_reversed(
    match_masks: list[int], column: int, active_mask: int
) -> Iterator[int]:
    """Yield the LCS table's columns from last to first, recomputing halves to bound memory."""
    if len(match_masks) > _COLUMNS_IN_MEMORY:
        left = match_masks[: len(match_masks) // 2]
        right = match_masks[len(match_masks) // 2 :]
        yield from _iter_lcs_columns_reversed(
            right, _advance_lcs_column(left, column, active_mask), active_mask
        )
        yield from _iter_lcs_columns_reversed(left, column, active_mask)
        return
    columns = []
    for match_mask in match_masks:
        if overlap := column & match_mask:
            column = ((column + overlap) | (column - overlap)) & active_mask
        columns.append(column)
    yield from reversed(columns)


def _lcs_hits(prediction: list[str], target: _TargetBitmasks) -> int:
    match_masks = [target.positions[token] for token in prediction]
    active_mask = target.everything
    return (
        _advance_lcs_column(match_masks, active_mask, active_mask) ^ active_mask
    ).bit_count()


def _union_lcs_hits(prediction_lines: list[list[str]], target: _TargetBitmasks) -> int:
    """Count target tokens in the union LCS of all line pairs, clipped by the prediction's counts.

    Guard bits stop carry propagation, so all target lines are processed at once. During traceback,
    each line's cursor moves to the nearest position where the token matches or the LCS length
    increases, which takes a single subtraction in reversed bit order.
    """
    reversed_masks = {
        token: mask and target.mirrored(mask)
        for token, mask in target.positions.items()
    }
    line_ends = target.mirrored(target.line_ends)
    union_mask = 0
    for line in prediction_lines:
        match_masks = [target.positions[token] for token in line]
        columns = _iter_lcs_columns_reversed(match_masks, target.tokens, target.tokens)
        cursors = line_ends
        prev_column = None
        increment_mask = 0
        for token, column in zip(reversed(line), columns):
            if column != prev_column:
                prev_column = column
                increment_mask = target.mirrored(column ^ target.everything)
            stop_mask = increment_mask | reversed_masks[token]
            cursors = stop_mask & ~(stop_mask - cursors)
            if matched := cursors & reversed_masks[token]:
                union_mask |= matched
                cursors += matched
    counts = Counter(chain.from_iterable(prediction_lines))
    return sum(
        min(counts[token], (mask & union_mask).bit_count())
        for token, mask in reversed_masks.items()
        if mask
    )


def count_hits(prediction: str, target: str, metrics: Sequence[str]) -> dict[str, int]:
    """Count tokens and each metric's hits for two texts of space-separated tokens."""
    prediction_lines, target_lines = (
        list(filter(None, map(str.split, text.split("\n"))))
        for text in (prediction, target)
    )
    pred_tokens, target_tokens = (
        list(chain.from_iterable(lines)) for lines in (prediction_lines, target_lines)
    )
    counts = {
        "prediction_tokens": len(pred_tokens),
        "target_tokens": len(target_tokens),
    }
    if "rouge1" in metrics:
        counts["rouge1"] = _count_overlap(pred_tokens, target_tokens)
    if "rouge2" in metrics:
        counts["rouge2"] = _count_overlap(
            pairwise(pred_tokens), pairwise(target_tokens)
        )
    if "rougeL" in metrics or "rougeLsum" in metrics:
        target_masks = _TargetBitmasks(target_lines, pred_tokens)
        is_multiline = len(prediction_lines) * len(target_lines) > 1
        if "rougeL" in metrics or not is_multiline:
            counts["rougeL"] = counts["rougeLsum"] = _lcs_hits(
                pred_tokens, target_masks
            )
        if "rougeLsum" in metrics and is_multiline:
            counts["rougeLsum"] = _union_lcs_hits(prediction_lines, target_masks)
    return counts


def rouge_counts(
    prediction: Column, target: Column, metrics: Sequence[str] = METRICS
) -> Column:
    """Return a struct of ``prediction_tokens``, ``target_tokens`` and each metric's hit count.

    Null text is treated as empty.
    """
    if unknown := set(metrics) - set(METRICS):
        raise ValueError(f"Unknown metrics {sorted(unknown)}; choose from {METRICS}")
    fields = ["prediction_tokens", "target_tokens", *metrics]

    def count_hits_batch(predictions: pa.Array, targets: pa.Array) -> pa.Array:
        pairs = zip(
            predictions.fill_null("").to_pylist(), targets.fill_null("").to_pylist()
        )
        counts = [
            count_hits(pred_text, target_text, metrics)
            for pred_text, target_text in pairs
        ]
        return pa.array(counts, pa.struct([(field, pa.int64()) for field in fields]))

    schema = ", ".join(f"{field} bigint" for field in fields)
    return batch_udf(count_hits_batch, schema)(
        _token_lines(prediction), _token_lines(target)
    )
