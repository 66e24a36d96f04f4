"""Byte-level BPE encoding and decoding of corpora, using a pair occurrence index.

Each task deduplicates the words in a multi-megabyte batch, applies BPE merges to all of their
pre-tokens at once (see ``pair_index``) and maps the ids back to every occurrence. No shuffle is
needed.
"""

import functools
import json
import re
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession

from pairprep import storage
from pairprep.functions.barriers import evaluate_once
from pairprep.functions.vocabulary import MAX_FILE_BYTES, unicode_to_byte_map
from pairprep.llm import arrays
from pairprep.llm.columns import streamed_udf
from pairprep.llm.pair_index import Merges, merge_pieces

INDEX_BYTES = 4 << 20
_DECODED_IDS = 1 << 18

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_MULTIBYTE_WHITESPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"


def _character_class(complement: str) -> str:
    """Expand a Unicode class, given its complement, into explicit ranges using ``tokenizers``.

    Python's own tables follow other Unicode versions and would split new scripts differently.
    """
    from tokenizers import Regex, normalizers

    all_code_points = np.delete(np.arange(0x110000, dtype="<u4"), slice(0xD800, 0xE000))
    normalizer = normalizers.Replace(Regex(f"{complement}+"), "")
    class_chars = normalizer.normalize_str(
        all_code_points.tobytes().decode("utf-32-le")
    )
    code_points = np.frombuffer(class_chars.encode("utf-32-le"), "<u4")
    runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    return "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in runs)


@functools.cache
def _pretokenize_pattern() -> re.Pattern:
    """Compile the byte-level BPE pre-tokenization regex (Radford et al. 2019)."""
    letter, number, space = map(_character_class, (r"\P{L}", r"\P{N}", r"\S"))
    return re.compile(
        f"'(?:s|t|re|ve|m|ll|d)| ?[{letter}]+| ?[{number}]+| ?[^{space}{letter}{number}]+"
        f"|[{space}]+(?![^{space}])|[{space}]+"
    )


@dataclass(frozen=True)
class PairCodec:
    """Encodes and decodes Arrow arrays inside a task."""

    id_of_byte: np.ndarray
    merges: Merges
    spelling_of_id: pa.Array
    special_ids: dict[str, int]
    pattern: re.Pattern

    @classmethod
    def parse(cls, config: dict) -> "PairCodec":
        model = config["model"]
        pre_tokenizer = config.get("pre_tokenizer") or {}
        added_tokens = config.get("added_tokens") or []
        unsupported = [
            pre_tokenizer.get("type") != "ByteLevel"
            or not pre_tokenizer.get("use_regex", True),
            config.get("normalizer") or pre_tokenizer.get("add_prefix_space"),
            "merges" not in model or model.get("dropout") or model.get("ignore_merges"),
            *(
                token.get(option)
                for token in added_tokens
                for option in ("single_word", "lstrip", "rstrip")
            ),
            *(" " in token["content"] for token in added_tokens),
        ]
        if any(unsupported):
            raise ValueError(
                "Expected a plain byte-level BPE tokenizer with plain added tokens"
            )
        vocab = model["vocab"]
        byte_decoder = unicode_to_byte_map()
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merges = Merges.of(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]
        )
        token_to_id = {
            token.translate(byte_decoder).encode("latin-1"): vocab[token]
            for token in vocab
        }
        byte_to_id = np.array(
            [token_to_id[bytes([byte])] for byte in range(256)], np.int32
        )
        special_ids = {token["content"]: token["id"] for token in added_tokens}
        id_to_token = {token_id: token for token, token_id in token_to_id.items()}
        id_to_token |= {
            token_id: token.encode() for token, token_id in special_ids.items()
        }
        token_bytes = [
            id_to_token.get(token_id, b"") for token_id in range(max(id_to_token) + 2)
        ]
        token_bytes = pa.array(token_bytes, pa.large_binary())
        return cls(byte_to_id, merges, token_bytes, special_ids, _pretokenize_pattern())

    def _words(self, texts: pa.Array) -> arrays.Words:
        """Split texts before each space that starts a pre-token regardless of what precedes it."""
        content, offsets = arrays.flatten_to_bytes(texts)
        ambiguous_bytes = {
            *_MULTIBYTE_WHITESPACE_LEAD_BYTES,
            *(token.encode()[0] for token in self.special_ids),
        }
        attaches_to_space = np.array(
            [byte > 32 and byte not in ambiguous_bytes for byte in range(256)]
        )
        is_boundary = np.zeros(len(content) + 1, bool)
        space_indices = np.flatnonzero(content[:-1] == ord(" "))
        is_boundary[space_indices] = attaches_to_space[content[space_indices + 1]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return arrays.Words(
            arrays.to_string_array(content, boundaries),
            np.searchsorted(boundaries, offsets),
        )

    def _pieces(self, words: pa.Array) -> pa.Array:
        """Split each word into a list of pre-tokens, keeping special tokens intact."""
        special_tokens = sorted(self.special_ids, key=len, reverse=True)
        special_pattern = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )

        def split_with_special_tokens(word: str) -> list[str]:
            pretokens = []
            for index, part in enumerate(special_pattern.split(word)):
                pretokens += [part] if index % 2 else self.pattern.findall(part)
            return pretokens

        pretokens = (
            (
                split_with_special_tokens(word)
                if special_pattern.search(word)
                else self.pattern.findall(word)
            )
            for word in words.to_numpy(zero_copy_only=False)
        )
        return pa.array(pretokens, pa.list_(pa.string()), size=len(words))

    def encode(self, texts: pa.Array) -> pa.Array:
        words = self._words(texts)
        word_dict = words.values.dictionary_encode()
        pretokens = self._pieces(word_dict.dictionary)
        pretoken_dict = pretokens.flatten().dictionary_encode()
        content, offsets = arrays.flatten_to_bytes(pretoken_dict.dictionary)
        merged_ids = arrays.to_list_array(
            *merge_pieces(self.id_of_byte[content], offsets, self.merges)
        )

        special_ids = pa.array(
            [[token_id] for token_id in self.special_ids.values()], merged_ids.type
        )
        special_indices = pc.index_in(
            pretokens.flatten(), pa.array(list(self.special_ids), pa.string())
        )
        lookup_indices = pc.coalesce(
            pc.add(special_indices, len(merged_ids)), pretoken_dict.indices
        )
        ids_by_pretoken = pa.concat_arrays([merged_ids, special_ids]).take(
            lookup_indices
        )
        ids_by_word = _concat_id_lists(
            ids_by_pretoken, pretokens.offsets.to_numpy()
        ).take(word_dict.indices)
        return _concat_id_lists(ids_by_word, words.offsets)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            list(map(self._spell, arrays.iter_slices(id_lists, _DECODED_IDS)))
        )

    def _spell(self, id_lists: pa.Array) -> pa.Array:
        empty_id = len(self.spelling_of_id) - 1
        ids = id_lists.flatten().fill_null(empty_id).to_numpy()
        token_bytes = self.spelling_of_id.take(
            np.where((ids < 0) | (ids > empty_id), empty_id, ids)
        )
        content, token_offsets = arrays.flatten_to_bytes(token_bytes)
        row_offsets = token_offsets[
            arrays.counts_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ]
        texts = [
            raw.tobytes().decode(errors="replace")
            for raw in np.split(content, row_offsets)[1:-1]
        ]
        return pa.array(texts, pa.string())


def _concat_id_lists(id_lists: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate the id lists between consecutive offsets."""
    return arrays.to_list_array(id_lists.values, id_lists.offsets.to_numpy()[offsets])


def _encode_and_check(codec: PairCodec, texts: pa.Array) -> pa.Array:
    ids = codec.encode(texts)
    return arrays.to_struct_array(
        ids=ids, round_trip=pc.equal(codec.decode(ids), texts.fill_null(""))
    )


@dataclass(frozen=True)
class Tokenizer:
    """The codec of a byte-level BPE ``tokenizer.json``, broadcast to the executors."""

    codec: Broadcast

    @classmethod
    def from_json(cls, spark: SparkSession, content: bytes) -> "Tokenizer":
        return cls(spark.sparkContext.broadcast(PairCodec.parse(json.loads(content))))

    @classmethod
    def from_file(cls, spark: SparkSession, path: str) -> "Tokenizer":
        return cls.from_json(spark, storage.read_bytes(spark, path, MAX_FILE_BYTES))

    def apply(
        self,
        func: Callable[[PairCodec, pa.Array], pa.Array],
        column: Column | str,
        return_type: str,
    ) -> Column:
        """Return a column computed by calling ``func(codec, batch)`` on batches of ``column``.

        Chaining steps inside one ``func`` avoids sending intermediate token ids through the JVM.
        """

        def apply_with_codec(batch: pa.Array) -> pa.Array:
            return func(self.codec.value, batch)

        return streamed_udf(apply_with_codec, return_type, INDEX_BYTES)(column)

    def encode(self, text: Column | str) -> Column:
        """Encode text to token ids, without truncating, padding or adding special tokens.

        Special tokens already in the text map to their ids. Null text yields an empty array.
        """
        return self.apply(PairCodec.encode, text, "array<int>")

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text, including special tokens.

        Null arrays, null ids and unknown ids decode to empty strings. Invalid UTF-8 becomes U+FFFD.
        """
        return self.apply(PairCodec.decode, ids, "string")

    def encode_and_check(self, text: Column | str) -> Column:
        """Return a struct of ``ids`` and ``round_trip``, true if they decode back to the text."""
        return self.apply(_encode_and_check, text, "ids array<int>, round_trip boolean")


def encode_documents(
    documents: DataFrame, tokenizer: Tokenizer, *, text_column: str = "text"
) -> DataFrame:
    """Add or replace the ``ids`` column with each row's token ids, keeping duplicate rows.

    Empty input produces an empty DataFrame.
    """
    return documents.withColumn("ids", evaluate_once(tokenizer.encode(text_column)))


def decode_documents(
    documents: DataFrame, tokenizer: Tokenizer, *, ids_column: str = "ids"
) -> DataFrame:
    """Add or replace the ``decoded`` column with the decoded text, keeping duplicate rows."""
    return documents.withColumn("decoded", tokenizer.decode(ids_column))
