"""Vectorized helpers for text batches stored as flat arrays of bytes, words and hashes.

Each flat array is paired with ``offsets``: row ``i`` is the slice ``offsets[i]:offsets[i + 1]``.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pairprep.workers import iter_slices

# Word separator sets: ASCII whitespace, or all non-alphanumeric ASCII characters.
WHITESPACE_BYTES = b"\t\n\x0b\x0c\r "
NON_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# 2**64 divided by the golden ratio, the usual multiplier of rolling and multiplicative hashes.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
# LOW_BYTE_MASKS[n] selects the lowest n bytes of a 64-bit integer.
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Words(NamedTuple):
    values: pa.Array
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + count)`` for all pairs."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(counts_to_offsets(values)[offsets])


def sort_rows(values: np.ndarray, offsets: np.ndarray) -> None:
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()


def run_starts(values: np.ndarray, offsets: np.ndarray | None = None) -> np.ndarray:
    """Return a mask of the elements that differ from the previous element or start a row."""
    is_start = np.ones(len(values) + 1, bool)
    is_start[1:-1] = values[1:] != values[:-1]
    if offsets is not None:
        is_start[offsets] = True
    return is_start[:-1]


def positions_in_runs(values: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run of equal values."""
    indices = np.arange(len(values))
    return indices - np.maximum.accumulate(indices * run_starts(values))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Slice batches on row boundaries, with about ``target_bytes`` of ``text`` per slice."""
    for batch in batches:
        start = 0
        for texts in iter_slices(batch["text"], target_bytes):
            yield batch.slice(start, len(texts))
            start += len(texts)


def flatten_to_bytes(
    texts: pa.Array, terminator: bytes = b""
) -> tuple[np.ndarray, np.ndarray]:
    """Return flat bytes and row offsets, ending each text in ``terminator``. Nulls count as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if terminator:
        empty, separator = (
            pa.scalar(value, pa.large_binary()) for value in (b"", terminator)
        )
        texts = pc.binary_join_element_wise(texts, empty, separator)
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[texts.offset :][: len(texts) + 1]
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_string_array(content: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy Arrow string array over UTF-8 bytes."""
    buffers = pa.py_buffer(offsets), pa.py_buffer(content)
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)


def split_words(texts: pa.Array, separators: bytes, lower: bool = True) -> Words:
    """Split texts on runs of ASCII ``separators``, lowercasing A-Z if ``lower`` is set."""
    content, offsets = flatten_to_bytes(texts, separators[:1])
    content = content.tobytes().lower() if lower else content.tobytes()
    in_word = content.translate(bytes(byte not in separators for byte in range(256)))
    boundaries = np.flatnonzero(np.diff(np.frombuffer(in_word, bool), prepend=False))
    starts, ends = boundaries[::2], boundaries[1::2]
    values = to_string_array(
        content.translate(None, separators), counts_to_offsets(ends - starts)
    )
    return Words(values, np.searchsorted(starts, offsets))


def uint64_windows(content: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Return each sliding eight-byte window as a uint64, zero-padded past the end."""
    padded = np.concatenate([content, np.zeros(8, np.uint8)])
    return np.ndarray(len(content) + 1, f"{byte_order}u8", padded, strides=1)


def hash_strings(values: pa.Array) -> np.ndarray:
    """Hash strings of any length to 64 bits, eight bytes at a time."""
    content, offsets = flatten_to_bytes(values)
    lengths = np.diff(offsets)
    chunks = uint64_windows(content)
    heads = chunks[offsets[:-1]] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(heads) + lengths.view(np.uint64) * GOLDEN_RATIO_64
    long_rows = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_rows] - 1) // 8
    rows = np.repeat(long_rows, tail_counts)
    starts = 8 * ranges(np.ones_like(tail_counts), tail_counts)
    tails = (
        chunks[offsets[rows] + starts]
        & LOW_BYTE_MASKS[np.minimum(lengths[rows] - starts, 8)]
    )
    np.add.at(hashes, rows, mix64(mix64(tails) + starts.view(np.uint64)))
    return mix64(hashes)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys in ascending order and the sum of the values for each key."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    group_starts = np.flatnonzero(run_starts(keys))
    return keys[group_starts], row_sums(
        values[order], np.append(group_starts, len(keys))
    )
