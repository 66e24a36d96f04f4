import math
import random
import tracemalloc
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from pairprep.llm import context_mixing, unigram
from pairprep.llm.context_mixing import (
    Coders,
    compression,
    fit_mixing_model,
    score_documents,
)
from pairprep.session import create_small_dataframe
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    blank_words,
    make_documents,
    generate_text,
)
from tests.support.compare import apply, assert_same_rows

TRAINING = [generate_text(120, seed) for seed in range(300)]


@pytest.fixture(scope="module")
def model(spark):
    return fit_mixing_model(make_documents(spark, TRAINING), table_bits=18)


def scores(spark, model, texts, field="bits_per_byte"):
    return [
        row[field] for row in apply(spark, lambda text: compression(text, model), texts)
    ]


def coded(text):
    return " ".join(blank_words(text)).encode() + b"\xff"


def cell(context, order, bit_prefix):
    """Hash the last `order` bytes and a bit prefix (with a leading 1) to one of 2**19 counters."""
    value = int.from_bytes(context[-order:]) * 8 + order
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1)):
        value = (value ^ value >> shift) * factor % 2**64
    return value >> 45 ^ bit_prefix


@pytest.fixture(scope="module")
def own_counters():
    texts = map(coded, TRAINING)
    ngram_counts = Counter(
        text[max(i - 4, 0) : i + 1] for text in texts for i in range(len(text))
    )
    counters = Counter()
    for ngram, count in ngram_counts.items():
        for order in context_mixing.ORDERS:
            for shift in range(8):
                counters[cell(ngram[:-1], order, (256 | ngram[-1]) >> shift)] += count
    return counters


def reference_bitwise_coding(
    model, counters, text, segment=context_mixing.SEGMENT_BYTES
):
    """Return the log10 probability of a text, predicting each bit from preceding bits only."""
    content, log_probability = coded(text), 0.0
    weights = np.insert(model.weights, 4, 0.1, axis=0)
    corrections = model.corrections[48:].copy()
    weight_grads, map_grads = [], np.zeros(49)
    learning_rates = np.array([0.002] * 4 + [0.05])[:, None, None]
    for pos, byte in enumerate(content):
        if pos % segment == 0:
            match_table = {}
        if pos % segment % 1_024 == 0 or pos % segment in (8, 64, 192, 384, 640):
            weights += (
                learning_rates * sum(weight_grads) / max(len(weight_grads) / 256, 1)
            ).clip(-0.5, 0.5)
            corrections += (0.005 * map_grads).clip(-0.5, 0.5)
            weight_grads, map_grads = [], np.zeros(49)
        weight_grads.append(np.zeros(weights.shape))
        context = content[max(pos - 7, 0) : pos]
        context_count = counters[cell(context, 4, 2)] + counters[cell(context, 4, 3)]
        gate = sum(context_count >= threshold for threshold in (1, 4, 16, 64, 1024))
        predicted_byte = match_table.get(context)
        for bit_pos, shift in enumerate(reversed(range(8))):
            zero_prefix, bit = (256 | byte) >> shift & ~1, byte >> shift & 1
            slot_pairs = [
                (cell(context, n, zero_prefix), cell(context, n, zero_prefix + 1))
                for n in range(1, 5)
            ]
            counts = [[counters[slot] + 0.4 for slot in pair] for pair in slot_pairs]
            prefix_matches = (
                predicted_byte is not None
                and predicted_byte >> shift + 1 == byte >> shift + 1
            )
            match_input = 2 * (predicted_byte >> shift & 1) - 1 if prefix_matches else 0
            quantized_logits = [
                round(8 * math.log(ones / zeros)) for zeros, ones in counts
            ]
            inputs = np.append(np.clip(quantized_logits, -127, 127) / 8, match_input)
            mixed_logit = weights[:, gate, bit_pos] @ inputs
            sign = np.sign(mixed_logit)
            map_index = min(round(4 * abs(mixed_logit)), 48)
            prob_one = 1 / (
                1 + math.exp(-sign * (map_index / 4 + corrections[map_index]))
            )
            log_probability += math.log10(prob_one if bit else 1 - prob_one)
            weight_grads[-1][:, gate, bit_pos] += (bit - prob_one) * inputs
            map_grads[map_index] += (bit - prob_one) * sign * (map_index > 0)
        match_table[context] = byte
    return log_probability


def train_reference_coders(model, texts):
    coders = Coders(model, len(texts))
    coders.code(*context_mixing._normalize_bytes(pa.array(texts, pa.string())))
    return coders


def test_scores_match_causal_reference_coder(spark, model, own_counters):
    texts = [
        None,
        "",
        "A",
        " ÉCOLE  🚀\n",
        generate_text(150, "new"),
        generate_text(20, 1, "de") * 6,
    ]
    expected = [reference_bitwise_coding(model, own_counters, text) for text in texts]
    assert scores(spark, model, texts, "score") == pytest.approx(expected, rel=1e-4)


def test_coder_state_persists_across_segments(model, own_counters, monkeypatch):
    monkeypatch.setattr(context_mixing, "SEGMENT_BYTES", 300)
    texts = [generate_text(n_words, 0) * 3 for n_words in (2, 20, 50)] + [
        "a" * 299,
        "a" * 300,
    ]
    expected = [
        reference_bitwise_coding(model, own_counters, text, segment=300)
        for text in texts
    ]
    assert -train_reference_coders(model, texts).nats / math.log(10) == pytest.approx(
        expected, rel=1e-4
    )


def test_cache_collisions_do_not_change_scores(model, monkeypatch):
    batches = [
        [generate_text(400, seed, lang)] for seed in range(2) for lang in ("en", "fr")
    ]
    expected = [train_reference_coders(model, batch).nats for batch in batches]
    monkeypatch.setattr(context_mixing, "_MEMO_BITS", 6)
    small_cache_model = replace(model)
    assert [
        train_reference_coders(small_cache_model, batch).nats for batch in batches
    ] == expected


def test_short_text_updates_only_weights_of_active_gates(model):
    is_updated = (
        train_reference_coders(model, ["0123456789"]).weights[:-1, 0] != model.weights
    )
    assert is_updated.any(axis=(0, 2)).tolist() == [
        True,
        False,
        False,
        False,
        True,
        False,
    ]


def test_weight_updates_include_first_bytes_of_long_step(model):
    # Only the phrase has high-count contexts, and it ends well before its update step does.
    prefix = "7" * 1_030
    phrase = TRAINING[0][:200]
    suffix = "7" * 700
    texts = [prefix + phrase + suffix, prefix + "7" * len(phrase) + suffix]
    phrase_weights, baseline_weights = (
        train_reference_coders(model, texts).weights[:-1].swapaxes(0, 1)
    )
    unused_gates = (baseline_weights == model.weights).all(axis=(0, 2))
    assert (
        unused_gates.any() and (phrase_weights != model.weights)[:, unused_gates].any()
    )


def test_probability_map_reduces_held_out_loss(model, monkeypatch):
    texts = [
        generate_text(300, f"held out {seed}", lang)
        for seed in range(10)
        for lang in ("en", "de")
    ]
    loss_with_map = train_reference_coders(model, texts).nats.sum()
    monkeypatch.setattr(context_mixing, "_MAP_RATE", 0)
    model_without_map = replace(model, corrections=np.zeros_like(model.corrections))
    assert loss_with_map < train_reference_coders(model_without_map, texts).nats.sum()


def test_multi_segment_text_uses_bounded_memory_per_byte(model, monkeypatch):
    monkeypatch.setattr(context_mixing, "SEGMENT_BYTES", 20_000)
    text = generate_text(160_000, "long")
    # Warm up before measuring, since the fixed-size cache is allocated on first use.
    train_reference_coders(model, [text])
    tracemalloc.start()
    (nats,) = train_reference_coders(model, [text]).nats
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert 1 < nats / math.log(2) / len(text) < 2 and peak < 8 * len(text)


def test_counters_include_every_training_bit(spark, model):
    total_bits = 8 * sum(len(coded(text)) for text in TRAINING)
    assert model.counters.sum(dtype=np.float64) == total_bits * len(
        context_mixing.ORDERS
    )


def test_held_out_prose_compresses_better_than_shuffled_and_foreign_text(spark, model):
    text = generate_text(300, "held out")
    shuffled = "".join(random.Random(0).sample(text, len(text)))
    prose_score, *other_scores = scores(
        spark, model, [text, shuffled, generate_text(300, 0, "de")]
    )
    assert prose_score < 2 and min(other_scores) > 2 * prose_score


def test_mixer_training_and_online_adaptation_improve_compression(spark, model):
    uniform_model = replace(model, weights=np.full_like(model.weights, 0.25))
    held_out = [generate_text(300, "held out")]
    french_text = generate_text(40, 0, "fr") + " "
    assert scores(spark, model, held_out) < scores(spark, uniform_model, held_out)
    single_score, repeated_score = scores(
        spark, model, [french_text, french_text * 100]
    )
    assert repeated_score < single_score / 4


def test_scores_are_independent_of_partitioning_and_other_rows(spark, model):
    refit_model = fit_mixing_model(
        make_documents(spark, TRAINING[::-1]).repartition(3), table_bits=18
    )
    assert (refit_model.counters == model.counters).all() and (
        refit_model.weights == model.weights
    ).all()
    df = create_small_dataframe(
        spark,
        [(text, "clash") for text in EDGE_CASE_TEXTS * 2],
        "text string, score string",
    )
    batch_scores = [
        row.score for row in score_documents(df.coalesce(1), model).collect()
    ]
    assert batch_scores == pytest.approx(
        scores(spark, model, EDGE_CASE_TEXTS, "score") * 2, rel=1e-6
    )
    assert all(-math.inf < score < 0 for score in batch_scores)


def test_model_fit_on_empty_input_scores_eight_bits_per_byte(spark):
    untrained_model = fit_mixing_model(make_documents(spark, []), table_bits=8)
    assert scores(spark, untrained_model, ["text"]) == pytest.approx([8])


@pytest.mark.parametrize(
    "training", [[*EDGE_CASE_TEXTS, *TRAINING[:40]], []], ids=["trained", "empty"]
)
@pytest.mark.parametrize("max_frequent_words", [200, unigram.MAX_FREQUENT_WORDS])
def test_unigram_scores_match_brute_force(spark, training, max_frequent_words):
    counts = Counter(token for text in training for token in [*blank_words(text), None])
    texts = [*EDGE_CASE_TEXTS, *TRAINING[30:50]]
    expected = [
        (
            doc_id,
            len(tokens),
            sum(token in counts for token in tokens),
            math.fsum(
                math.log10((counts[t] + 1) / (counts.total() + len(counts) + 1))
                for t in tokens
            ),
        )
        for doc_id, tokens in enumerate([*blank_words(text), None] for text in texts)
    ]
    unigram_model = unigram.fit_unigram_model(make_documents(spark, training))
    profile = unigram.word_profile("text", unigram_model, max_frequent_words).alias(
        "profile"
    )
    assert_same_rows(
        unigram.with_unigram_score(
            make_documents(spark, texts).select("doc_id", profile), unigram_model
        ),
        expected,
    )
