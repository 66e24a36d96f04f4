"""Substring deduplication: remove long passages repeated anywhere in a corpus, using suffix trees.

Words are split on ASCII whitespace and compared without normalization. A window is ``min_words``
consecutive words. Each suffix symbol is a 64-bit hash of a word span, so suffixes are shuffled
without their text.

Maximal repeats are found with two trees (``suffix_tree``) to reduce the number of suffixes:

1. Each window selects a content-defined anchor, or minimizer (Roberts et al. 2004), shared by about
   a dozen adjacent windows. The first tree holds the suffixes at these anchors, each extending to
   the end of its windows and followed by their left context. Its deep nodes are the interiors of
   repeats. A path that branches below the anchor marks a possible repeat boundary.
2. The second tree holds every suffix around those branches, to a depth of one window. Its deep
   nodes extend the repeats to their exact first and last words.
"""

import math
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairprep.llm import arrays
from pairprep.llm.columns import temp_column_name, with_struct_fields
from pairprep.llm.suffix_tree import GROUP_SUFFIXES, find_shared_leaves, symbol_names
from pairprep.operators.joins import prefilter_by_keys, anti_join_keys
from pairprep.storage import materialize, releases_scratch
from pairprep.workers import SLICE_BYTES, batch_udf, ship_package

MIN_WORDS = 50

_DEPTH = 3
# The version is a hash of the text, which distinguishes rows with the same ID.
_KEY_COLUMNS = ["doc_id", "version"]
_LOW_32_MASK = np.uint64((1 << 32) - 1)
_GOLDEN_RATIO_64_INVERSE = np.uint64(pow(int(arrays.GOLDEN_RATIO_64), -1, 1 << 64))
_IS_WORD_BYTE = np.array([byte not in arrays.WHITESPACE_BYTES for byte in range(256)])

# Each suffix's span as start (inclusive) and end (exclusive) word indices, plus its symbols.
_Suffixes = tuple[np.ndarray, np.ndarray, list[np.ndarray]]


class _SpanHasher:
    """Polynomial hashing of arbitrary word spans in a batch of concatenated texts."""

    def __init__(self, texts: pa.Array):
        words = arrays.split_words(texts, arrays.WHITESPACE_BYTES, lower=False)
        self.offsets = words.offsets
        n_words = len(words.values)
        terms = arrays.hash_strings(words.values) * np.cumprod(
            np.full(n_words, arrays.GOLDEN_RATIO_64)
        )
        self._sums = np.insert(np.cumsum(terms), 0, 0)
        self._undo = np.cumprod(np.full(n_words + 1, _GOLDEN_RATIO_64_INVERSE))

    def name(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        return (self._sums[end] - self._sums[start]) * self._undo[start]


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _suffixes_at_anchors(
    hasher: _SpanHasher, _rows: pa.RecordBatch, window: int
) -> _Suffixes:
    """Return suffixes at each window's anchor, its leftmost minimum-hash n-gram.

    The n-gram size is one third of the window, rounded up.
    """
    anchor_size = math.ceil(window / 3)
    window_starts = arrays.ranges(
        hasher.offsets[:-1], (np.diff(hasher.offsets) - window + 1).clip(min=0)
    )
    hashes = arrays.mix64(
        hasher.name(slice(None, -anchor_size), slice(anchor_size, None))
    )
    ranks = hashes & ~_LOW_32_MASK | np.arange(len(hashes), dtype=np.uint64)
    minimizers = (
        _sliding_minima(ranks, window - anchor_size + 1)[window_starts] & _LOW_32_MASK
    ).astype(np.int64)
    is_new = arrays.run_starts(minimizers)
    anchors = minimizers[is_new]
    starts = window_starts[is_new]
    ends = window_starts[np.roll(is_new, -1)] + window
    symbol_spans = (
        (anchors, anchors + anchor_size),
        (anchors + anchor_size, ends),
        (starts, anchors),
    )
    return starts, ends, [hasher.name(*span) for span in symbol_spans]


def _flatten_spans(
    spans: pa.Array, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack each row's spans into start and end word indices relative to the whole batch."""
    row_starts = np.repeat(offsets[:-1], spans.value_lengths().fill_null(0).to_numpy())
    packed = spans.flatten().to_numpy()
    starts = row_starts + (packed >> 32)
    return starts, starts + packed.astype(np.int32)


def _suffixes_in_spans(
    hasher: _SpanHasher, rows: pa.RecordBatch, window: int
) -> _Suffixes:
    starts, ends = _flatten_spans(rows["stretches"], hasher.offsets)
    starts = arrays.ranges(starts, ends - starts - window + 1)
    boundaries = [
        0,
        *(math.ceil(window / 3**power) for power in reversed(range(_DEPTH))),
    ]
    return (
        starts,
        starts + window,
        [hasher.name(starts + a, starts + b) for a, b in pairwise(boundaries)],
    )


def _extract_suffixes(
    texts: DataFrame,
    select_suffixes: Callable[[_SpanHasher, pa.RecordBatch, int], _Suffixes],
    window: int,
) -> DataFrame:
    def encode_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in arrays.slice_text_batches(batches, SLICE_BYTES):
            hasher = _SpanHasher(rows["text"])
            starts, ends, symbols = select_suffixes(hasher, rows, window)
            row_idx = np.searchsorted(hasher.offsets, starts, "right") - 1
            key_arrays = rows.select(_KEY_COLUMNS).take(row_idx).columns
            span_arrays = np.array(
                [starts - hasher.offsets[row_idx], ends - starts], np.int32
            )
            yield pa.record_batch(
                [
                    *key_arrays,
                    *span_arrays,
                    *(symbol.view(np.int64) for symbol in symbols),
                ],
                [*_KEY_COLUMNS, "first_word", "words", *symbol_names(_DEPTH)],
            )

    key_schema = texts.select(_KEY_COLUMNS).schema.toDDL()
    symbol_schema = ", ".join(f"{name} bigint" for name in symbol_names(_DEPTH))
    return texts.mapInArrow(
        encode_suffixes, f"{key_schema}, first_word int, words int, {symbol_schema}"
    )


def _group_spans_by_document(leaves: DataFrame) -> DataFrame:
    """Materialize each document's spans, packed as ``first_word << 32 | words``.

    The size of each collected set is bounded by the document's length.
    """
    spans = F.expr(
        "collect_set(shiftleft(bigint(first_word), 32) | words) AS stretches"
    )
    return materialize(leaves.groupBy(_KEY_COLUMNS).agg(spans), "stretches")


def _join_spans(rows: DataFrame, spans: DataFrame) -> DataFrame:
    """Inner-join rows to their spans, prefiltering so that few unmatched rows are shuffled."""
    join_keys = spans.columns[:-1]
    return prefilter_by_keys(rows, spans, join_keys).join(spans, join_keys)


@releases_scratch
def _anchor_leaves(texts: DataFrame, window: int, group_suffixes: int) -> DataFrame:
    leaves = find_shared_leaves(
        _extract_suffixes(texts, _suffixes_at_anchors, window), _DEPTH, group_suffixes
    )
    return materialize(leaves, "anchor-leaves")


@releases_scratch
def _find_repeated_spans(
    texts: DataFrame, window: int, group_suffixes: int
) -> DataFrame:
    anchor_leaves = _anchor_leaves(texts, window, group_suffixes)
    branch_texts = _join_spans(
        texts, _group_spans_by_document(anchor_leaves.where("branches_off"))
    )
    boundary_leaves = find_shared_leaves(
        _extract_suffixes(branch_texts, _suffixes_in_spans, window),
        _DEPTH,
        group_suffixes,
    )
    return _group_spans_by_document(
        anchor_leaves.unionByName(boundary_leaves).where("recurs")
    )


def _remove_spans(rows: pa.RecordBatch, text_column: str) -> pa.Array:
    content, offsets = arrays.flatten_to_bytes(rows["text"])
    in_word = _IS_WORD_BYTE[content]
    word_starts = np.flatnonzero(in_word & arrays.run_starts(in_word, offsets))
    word_offsets = np.searchsorted(word_starts, offsets)

    starts, ends = map(np.sort, _flatten_spans(rows["stretches"], word_offsets))
    row_idx = np.searchsorted(word_offsets, starts, "right") - 1
    is_new_span = arrays.run_starts(row_idx) | (starts > np.roll(ends, 1))
    row_idx = row_idx[is_new_span]
    starts = starts[is_new_span]
    ends = ends[np.roll(is_new_span, -1)]
    span_offsets = np.searchsorted(row_idx, np.arange(len(offsets)))

    byte_starts = word_starts[starts]
    byte_ends = np.minimum(
        np.append(word_starts, len(content))[ends], offsets[row_idx + 1]
    )
    boundaries = np.concatenate(
        [[0], np.column_stack([byte_starts, byte_ends]).ravel(), [len(content)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    offset_shifts = arrays.counts_to_offsets(byte_ends - byte_starts)[span_offsets]
    cleaned_texts = arrays.to_string_array(content[keep_mask], offsets - offset_shifts)
    spans = arrays.to_struct_array(
        first_word=starts - word_offsets[row_idx], words=ends - starts
    )
    return arrays.to_struct_array(
        **{
            text_column: pc.if_else(
                rows["text"].is_valid(), cleaned_texts.cast(pa.string()), None
            )
        },
        n_words=np.diff(word_offsets),
        n_removed=arrays.row_sums(ends - starts, span_offsets),
        removed=arrays.to_list_array(spans, span_offsets),
    )


@releases_scratch
def remove_repeats(
    documents: DataFrame,
    min_words: int = MIN_WORDS,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    group_suffixes: int = GROUP_SUFFIXES,
) -> DataFrame:
    """Remove every sequence of ``min_words`` words that occurs more than once in the corpus.

    All occurrences are removed, including those within a single text, and duplicates are detected
    before any removal. Whitespace following a removed span is also removed; all other whitespace is
    preserved. Adds ``n_words`` (before removal), ``n_removed`` and ``removed``, the maximal removed
    spans as ``(first_word, words)`` in text order. These replace existing columns with the same
    names, and other columns are unchanged.

    Returns one row per input row. Null and empty texts have no words and are unchanged, as are rows
    with a null ID, which are not searched. Rows with the same ID are separate documents, so a
    duplicate row counts as a repeat. Each text is processed in full regardless of length, using
    about 15 bytes of memory per input byte. Empty input produces empty output. The input is scanned
    multiple times.
    """
    if min_words < 1:
        raise ValueError("A repeat has at least one word")
    ship_package(documents.sparkSession)
    join_keys = [temp_column_name() for _ in _KEY_COLUMNS]
    spans_column = temp_column_name()
    doc_id = F.col(id_column)
    text = F.col(text_column)
    keyed = documents.withColumns(dict(zip(join_keys, [doc_id, F.hash(text)])))
    texts = (
        keyed.where(doc_id.isNotNull())
        .select(*join_keys, text)
        .toDF(*_KEY_COLUMNS, "text")
    )
    repeated_spans = _find_repeated_spans(texts, min_words, group_suffixes).toDF(
        *join_keys, spans_column
    )
    unmatched = anti_join_keys(keyed, repeated_spans, join_keys)
    rows = unmatched.unionByName(
        _join_spans(keyed, repeated_spans), allowMissingColumns=True
    )

    def remove_batch_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        batch = pa.record_batch({"text": texts, "stretches": spans})
        chunks = arrays.slice_text_batches([batch], SLICE_BYTES)
        return pa.concat_arrays([_remove_spans(chunk, text_column) for chunk in chunks])

    schema = (
        f"`{text_column}` string, n_words bigint, n_removed bigint, "
        "removed array<struct<first_word: bigint, words: bigint>>"
    )
    return with_struct_fields(
        rows, batch_udf(remove_batch_spans, schema)(text, spans_column)
    ).drop(*join_keys, spans_column)
