import json

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers, trainers

from pairprep.functions.tokens import decode_tokens
from pairprep.functions.vocabulary import Codec, SpecialTokens, Vocabulary
from pairprep.operators.features import seq2seq_features
from pairprep.session import create_small_dataframe
from tests.support import plain

FRAGMENTS = st.sampled_from([*" \n\xa0\x1c'a1", "  ", "'s", "The", "<|endoftext|>"])
TEXTS = st.none() | st.lists(FRAGMENTS | st.text(max_size=3), max_size=12).map("".join)


@settings(max_examples=500, deadline=None, database=None)
@given(texts=st.lists(TEXTS, max_size=6), offset=st.integers(0, 2))
def test_encoding_matches_tokenizers_and_round_trips(vocabulary, texts, offset):
    encoded = vocabulary.codec().encode(pa.array(texts, pa.string())[offset:])
    expected = [None if text is None else plain.encode(text) for text in texts[offset:]]
    assert encoded.to_pylist() == expected
    assert vocabulary.codec().decode(encoded).to_pylist() == texts[offset:]


def test_long_whitespace_run_round_trips(vocabulary):
    texts = pa.array([" " * 1_100_000 + "“quoted”"])
    assert vocabulary.codec().decode(vocabulary.codec().encode(texts)) == texts


def test_supports_leading_special_tokens_and_ids_not_in_merge_rank_order(
    spark, tmp_path
):
    tokenizer = Tokenizer(models.BPE())
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    trainer = trainers.BpeTrainer(
        special_tokens=["<s>", "<pad>", "</s>"],
        initial_alphabet=pre_tokenizers.ByteLevel.alphabet(),
        show_progress=False,
    )
    tokenizer.train_from_iterator(["the then there", "other mother"], trainer)
    definition = json.loads(tokenizer.to_str())
    size = tokenizer.get_vocab_size()
    ids = definition["model"]["vocab"]
    ids.update(
        {token: size + 2 - token_id for token, token_id in ids.items() if token_id > 2}
    )
    (tmp_path / "tokenizer.json").write_text(json.dumps(definition))
    expected = Tokenizer.from_str(json.dumps(definition)).encode("then another one").ids

    vocab = Vocabulary.from_file(
        spark, str(tmp_path / "tokenizer.json"), SpecialTokens(0, 1, 2, size)
    )
    pairs_df = create_small_dataframe(
        spark, [("", "then another one")], "input string, output string"
    )
    features_df = seq2seq_features(pairs_df, vocab, max_length=5)
    assert tuple(features_df.first()) == (
        [0, 2, 1, 1, 1],
        [1, 1, 0, 0, 0],
        [0, *expected[:3], 2],
    )
    decoded_df = seq2seq_features(pairs_df, vocab).select(
        decode_tokens("labels", vocab)
    )
    assert decoded_df.first()[0] == "then another one"


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        Codec(json.loads(Tokenizer(models.WordLevel({"a": 0}, "a")).to_str()))
