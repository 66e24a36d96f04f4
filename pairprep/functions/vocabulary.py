"""Byte-level BPE vocabularies and a codec that operates on Arrow batches."""

import functools
import hashlib
import json
import os
import re
from dataclasses import dataclass, field
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, SparkContext
from pyspark.sql import SparkSession

from pairprep import storage

MAX_FILE_BYTES = 64 << 20

# Byte-level BPE pre-tokenization regex, applied before merging (Radford et al. 2019).
_PRETOKENIZE_PATTERN = r"(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s++$|\s+(?!\S)|\s"
_BEFORE_LAST_WHITESPACE = re.compile(r"(?=[^\S\x1c-\x1f][\S\x1c-\x1f])")
_LONG_WORD = 10_000


def read_installed_tokenizer(directory: str | None = None) -> bytes:
    """Read ``byte_bpe_50k.json`` from a local folder, by default the one in ``TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            "Name a tokenizer file, or set TOKENIZER_DIR to a folder of tokenizers"
        )
    return Path(directory, "byte_bpe_50k.json").read_bytes()


@dataclass(frozen=True)
class SpecialTokens:
    """The start, padding and end token ids, and the vocabulary size including them."""

    start: int = 50257
    pad: int = 50258
    end: int = 50259
    size: int = 50260


@dataclass(frozen=True)
class Vocabulary:
    """A ``tokenizer.json`` file, broadcast to the executors, with its markers."""

    digest: str
    content: Broadcast = field(compare=False, repr=False)
    markers: SpecialTokens = field(default=SpecialTokens(), compare=False)

    @classmethod
    def from_file(
        cls, spark: SparkSession, path: str, special_tokens: SpecialTokens
    ) -> "Vocabulary":
        content = storage.read_bytes(spark, path, MAX_FILE_BYTES)
        return cls(*_broadcast_with_digest(spark.sparkContext, content), special_tokens)

    @classmethod
    def installed(
        cls, spark: SparkSession, directory: str | None = None
    ) -> "Vocabulary":
        """Load the installed ``byte_bpe_50k`` vocabulary; see ``read_installed_tokenizer``."""
        return cls(
            *_broadcast_with_digest(
                spark.sparkContext, read_installed_tokenizer(directory)
            )
        )

    def codec(self) -> "Codec":
        """Return this process's codec, building it on first use."""
        return _load_codec(self)


@functools.lru_cache(maxsize=4)
def _broadcast_with_digest(sc: SparkContext, content: bytes) -> tuple[str, Broadcast]:
    return hashlib.sha256(content).hexdigest(), sc.broadcast(content)


@functools.lru_cache(maxsize=4)
def _load_codec(vocabulary: Vocabulary) -> "Codec":
    return Codec(json.loads(vocabulary.content.value))


def unicode_to_byte_map() -> dict[int, int]:
    """Map the placeholder code points in vocabulary files back to their non-printable bytes."""
    non_printable = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    return dict(enumerate(non_printable, start=256))


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts, without copying, before each space that precedes a visible ASCII character.

    No pre-token spans such a boundary. Returns the words and their row offsets: the index of each
    text's first word, followed by the total word count.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[texts.offset :][: len(texts) + 1]
    content = np.frombuffer(data_buffer, np.uint8)[: offsets[-1]]
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[: len(content) - 1] = (content[:-1] == 32) & (
        content[1:].view(np.int8) > 32
    )
    is_boundary[: offsets[0]] = False
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), data_buffer
    )
    return words, np.searchsorted(boundaries, offsets)


def _counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts)])


class Codec:
    """A BPE codec backed by ``tiktoken``. Special token strings are treated as ordinary text."""

    def __init__(self, config: dict):
        import tiktoken

        model = config["model"]
        pre_tokenizer = config.get("pre_tokenizer") or {}
        preserves_text = not config.get("normalizer") and not pre_tokenizer.get(
            "add_prefix_space"
        )
        if not (
            preserves_text
            and pre_tokenizer.get("type") == "ByteLevel"
            and "merges" in model
        ):
            raise ValueError(
                "Expected a byte-level BPE vocabulary without prefix or normalizer"
            )
        byte_decoder = unicode_to_byte_map()
        merged_tokens = ("".join(pair).replace(" ", "") for pair in model["merges"])
        ranked_tokens = list(
            dict.fromkeys([*(t for t in model["vocab"] if len(t) == 1), *merged_tokens])
        )
        token_bytes = [
            token.translate(byte_decoder).encode("latin-1") for token in ranked_tokens
        ]
        self._id_of_rank = np.array(
            [model["vocab"][token] for token in ranked_tokens], np.int32
        )
        self._encoding = tiktoken.Encoding(
            "vocabulary",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks={token: rank for rank, token in enumerate(token_bytes)},
            special_tokens={},
        )
        # Ids without text, and one extra slot for out-of-range ids, decode to empty bytes.
        id_to_rank = np.full(self._id_of_rank.max() + 2, len(token_bytes))
        id_to_rank[self._id_of_rank] = np.arange(len(token_bytes))
        self._spelling_of_id = pa.array([*token_bytes, b""], pa.large_binary()).take(
            id_to_rank
        )

    def _ranks(self, word: str) -> list[int]:
        if len(word) < _LONG_WORD:
            return self._encoding.encode_ordinary(word)
        # tiktoken overflows its stack on a very long whitespace run, unless the run ends the text.
        parts = _BEFORE_LAST_WHITESPACE.split(word)
        return [rank for part in parts for rank in self._encoding.encode_ordinary(part)]

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode full texts to token ids, running BPE once per distinct word in the batch."""
        words, word_offsets = _words(texts)
        words = words.dictionary_encode()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False)
        ranks = pa.array(map(self._ranks, distinct_words), pa.list_(pa.int32())).take(
            words.indices
        )
        offsets = ranks.offsets.to_numpy()[word_offsets]
        ids = self._id_of_rank[ranks.values.to_numpy()]
        return pa.ListArray.from_arrays(offsets, ids, mask=texts.is_null())

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode id lists, skipping null ids and ids without text. Invalid UTF-8 becomes U+FFFD."""
        empty_id = len(self._spelling_of_id) - 1
        ids = id_lists.flatten().fill_null(empty_id).to_numpy()
        token_bytes = self._spelling_of_id.take(
            np.where((ids < 0) | (ids > empty_id), empty_id, ids)
        )
        offsets = _counts_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        row_tokens = pa.LargeListArray.from_arrays(
            offsets, token_bytes, mask=id_lists.is_null()
        )
        row_bytes = pc.binary_join(
            row_tokens, pa.scalar(b"", pa.large_binary())
        ).to_pylist()
        texts = [
            None if raw is None else raw.decode(errors="replace") for raw in row_bytes
        ]
        return pa.array(texts, pa.string())
