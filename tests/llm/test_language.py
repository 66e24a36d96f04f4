import random
from pydoc_data.topics import topics

import numpy as np
import pyarrow as pa
import pytest

from pairprep.llm.language import (
    LanguageModel,
    Spectrum,
    drop_unidentified,
    fit_language_model,
    identify_language,
    predict_language,
)
from pairprep.session import create_small_dataframe
from tests.llm.samples import EDGE_CASE_TEXTS, SYLLABLES, generate_text
from tests.support.compare import apply, assert_same_rows

SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    sizes = {"en": 600, "de": 40, "fr": 40}
    rows = [
        (generate_text(5 + seed % 90, seed, lang), lang)
        for lang in sizes
        for seed in range(sizes[lang])
    ]
    rows += [rows[0]] * 500 + [
        (None, "xx"),
        ("123", "xx"),
        (generate_text(50, 0), None),
    ]
    return fit_language_model(
        create_small_dataframe(spark, rows, SCHEMA), texts_per_language=50, landmarks=30
    )


def predict(spark, model, texts):
    return [
        tuple(row.values())
        for row in apply(spark, lambda text: predict_language(text, model), texts)
    ]


def test_kernel_counts_shared_ngrams_of_all_lengths():
    texts = ["Abé abc", "abc", "xyz ab"]
    spectrum = Spectrum(longest=3, bits=20)
    encoded = [f" {text.lower()} ".encode() for text in texts]
    ngram_sets = [
        {data[i : i + n] for n in (1, 2, 3) for i in range(len(data) - n + 1)}
        for data in encoded
    ]
    presence = np.array(list(spectrum.presence(pa.array(texts))))
    expected = [
        [len(left & right) / len(left) ** 0.5 for right in ngram_sets]
        for left in ngram_sets
    ]
    assert spectrum.products(pa.array(texts), presence.T) == pytest.approx(
        np.array(expected)
    )


def test_classifies_held_out_texts_of_any_length(spark, model):
    assert model.languages == sorted(SYLLABLES)
    cases = [
        (lang, n_words) for lang in SYLLABLES for n_words in (*range(3, 100), 50_000)
    ]
    predictions = predict(
        spark,
        model,
        [generate_text(n_words, "held out", lang).upper() for lang, n_words in cases],
    )
    assert [lang for lang, _ in predictions] == [lang for lang, _ in cases]


def test_prediction_uses_end_of_long_text(spark, model):
    ((lang, _),) = predict(
        spark, model, ["ther " * 20_000 + generate_text(200, 0, "fr")]
    )
    assert lang == "fr"


def test_texts_without_letters_are_undetermined_and_scores_stay_in_range(spark, model):
    for text, (lang, score) in zip(
        EDGE_CASE_TEXTS, predict(spark, model, EDGE_CASE_TEXTS)
    ):
        assert (lang == "und") == (not any(map(str.isalpha, text or "")))
        assert 0 <= score <= (lang != "und")


def test_filter_preserves_identified_rows_and_input_columns(spark, model):
    identified = [(generate_text(60, 1, "de"), None, "clash")] * 2
    russian_text = "Это выдуманный текст на языке, которого модель никогда не видела."
    unidentified = [
        (None, "de", ""),
        ("1 2 3", "de", ""),
        (russian_text, "de", ""),
        ("配置文件" * 9, None, ""),
    ]
    df = create_small_dataframe(
        spark, identified + unidentified, f"{SCHEMA}, score string"
    )
    assert_same_rows(drop_unidentified(df, model), identified)
    assert dict(identify_language(df, model).dtypes)["score"] == "double"


def test_model_fit_on_empty_input_predicts_undetermined(spark):
    empty_df = create_small_dataframe(spark, [], SCHEMA)
    untrained_model = fit_language_model(empty_df)
    assert predict(spark, untrained_model, ["text"]) == [("und", 0)]
    assert identify_language(empty_df, untrained_model).isEmpty()


def test_score_is_stable_across_lengths_and_unknown_script_is_rejected(spark):
    def generate_zipf_text(first_codepoint, alphabet_size, length):
        weights = [1 / rank for rank in range(1, alphabet_size + 1)]
        return "".join(
            map(
                chr,
                rng.choices(
                    range(first_codepoint, first_codepoint + alphabet_size),
                    weights,
                    k=length,
                ),
            )
        )

    rng = random.Random(0)
    text_by_lang = {
        "zh": generate_zipf_text(0x4E00, 3_000, 300_000),
        "en": "".join(topics.values())[:300_000],
    }
    starts = range(0, 300_000, 2_000)
    training_rows = [
        (text[i : i + 600], lang) for lang, text in text_by_lang.items() for i in starts
    ]
    model = fit_language_model(create_small_dataframe(spark, training_rows, SCHEMA))
    for lang, text in text_by_lang.items():
        labels, scores = zip(*predict(spark, model, [text[:20_000], text, text * 10]))
        assert set(labels) == {lang} and max(scores) - 0.05 < min(scores) > 0.5
    rows = [(text, lang) for lang, text in text_by_lang.items()]
    df = create_small_dataframe(
        spark, [*rows, (generate_zipf_text(0x430, 32, 300_000), "en")], SCHEMA
    )
    assert_same_rows(drop_unidentified(df, model), rows)


@pytest.mark.parametrize("landmarks", [36, 12], ids=["all texts", "a third"])
def test_fit_matches_dense_kernel_ridge_regression(spark, landmarks):
    def to_unit_vectors(texts):
        matrix = np.vstack(list(Spectrum().presence(pa.array(texts)))).astype(float)
        return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)

    rows = [
        (generate_text(20 + seed, seed, lang), lang)
        for lang in SYLLABLES
        for seed in range(12)
    ]
    df = create_small_dataframe(spark, rows, SCHEMA)
    model = fit_language_model(df, landmarks=landmarks, ridge=0.3)
    texts = [
        row.text for row in df.selectExpr("*", "xxhash64(text)").orderBy(2, 3).collect()
    ]
    held_out = [generate_text(30, "unseen", lang) for lang in SYLLABLES]
    training = to_unit_vectors(texts)
    basis = to_unit_vectors(texts)[np.arange(36) % 12 < landmarks // 3]
    projection = np.linalg.solve(basis @ basis.T, basis @ training.T)
    kernel = training @ basis.T @ projection
    targets = np.eye(3).repeat(12, axis=0)
    dual_coef = np.linalg.solve(kernel + 0.3 * np.eye(36), targets)
    expected = to_unit_vectors(held_out) @ basis.T @ projection @ dual_coef
    actual = model.spectrum.products(pa.array(held_out), model.weights[:, :3])
    assert actual / actual.max() == pytest.approx(expected / expected.max(), abs=1e-3)


def test_tie_resolves_to_first_label(spark, model):
    tied_model = LanguageModel(
        ["a", "b"], model.weights[:, [1, 1, -2, -1]], model.spectrum
    )
    ((lang, score),) = predict(spark, tied_model, [generate_text(50, 0)])
    assert lang == "a" and 0 < score <= 0.5
