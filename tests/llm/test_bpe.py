import json

import pyarrow as pa
import pytest
import tokenizers

from pairprep.functions.vocabulary import read_installed_tokenizer
from pairprep.llm.bpe import Tokenizer, decode_documents, encode_documents
from pairprep.session import create_small_dataframe
from tests.llm.samples import EDGE_CASE_TEXTS, make_documents, generate_text
from tests.support.compare import apply, get_physical_plan, collect_tuples
from tests.support.samples import generate_random_strings

FRAGMENTS = [
    *"  \n\t'sa1.=é配🚀\xa0\x85\x1c 　՘<",
    "the",
    "'ll",
    "'S",
    "aaa",
    "<|endoftext|>",
    "<|end",
]


@pytest.fixture(scope="module")
def tokenizer(spark):
    return Tokenizer.from_json(spark, read_installed_tokenizer())


@pytest.fixture(scope="module")
def library():
    return tokenizers.Tokenizer.from_buffer(read_installed_tokenizer())


def test_encode_matches_tokenizers_library(spark, tokenizer, library):
    unicode_sample = "".join(
        f"{chr(code_point)}'s"
        for code_point in range(0, 0x33500, 7)
        if code_point >> 11 != 27
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_random_strings(FRAGMENTS, 20_000, 12),
        generate_text(30_000, 0, "fr"),
        unicode_sample,
    ]
    texts += [
        character * count for character in "a= \n0" for count in (2, 3, 7, 65, 20_001)
    ]
    expected = library.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    for text, actual_ids, expected_encoding in zip(
        texts, apply(spark, tokenizer.encode, texts), expected, strict=True
    ):
        assert actual_ids == expected_encoding.ids, text


def test_decode_matches_tokenizers_library(spark, tokenizer, library):
    id_lists = [
        [],
        [50256, 13],
        [158],
        [8582, 248, 64],
        list(range(0, 50_257, 3)),
        [60_000, 5],
    ]
    expected = [library.decode(ids, skip_special_tokens=False) for ids in id_lists]
    decoded = apply(
        spark, tokenizer.decode, [*id_lists, None, [None, -1]], kind="array<int>"
    )
    assert decoded == [*expected, "", ""]


def test_documents_round_trip_without_shuffle(spark, tokenizer):
    rows = [(text, "clash", 7) for text in EDGE_CASE_TEXTS * 2]
    df = create_small_dataframe(spark, rows, "text string, ids string, decoded int")
    result_df = decode_documents(encode_documents(df, tokenizer), tokenizer)
    assert collect_tuples(result_df.select("text", "decoded")) == [
        (text, text or "") for text in EDGE_CASE_TEXTS * 2
    ]
    assert "Exchange" not in get_physical_plan(result_df)


def test_encode_handles_empty_and_null_input(spark, tokenizer):
    assert encode_documents(make_documents(spark, []), tokenizer).isEmpty()
    assert tokenizer.codec.value.encode(pa.array([None, ""])).to_pylist() == [[], []]


def test_rejects_unsupported_tokenizer(spark):
    definition = json.loads(read_installed_tokenizer()) | {
        "normalizer": {"type": "Lowercase"}
    }
    with pytest.raises(ValueError, match="plain byte-level"):
        Tokenizer.from_json(spark, json.dumps(definition).encode())
