"""Language identification using a string kernel and kernel ridge regression.

The kernel of two texts is the number of byte n-grams they share, over all lengths up to a limit,
divided by the geometric mean of their distinct n-gram counts: the blended-spectrum presence kernel
(Ionescu et al. 2014). The full kernel matrix is approximated from a few landmark texts (the Nyström
method), and a one-vs-rest ridge regression is fitted for each language.

A long text contains nearly every n-gram, so the kernel compares windows of bounded length. Every
window of a text is scored, and weighted by its number of distinct n-grams.
"""

import math
from collections.abc import Collection, Iterator
from dataclasses import astuple, dataclass
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pairprep.llm import arrays
from pairprep.llm.columns import with_struct_fields
from pairprep.llm.model_files import load_arrays, save_arrays
from pairprep.storage import materialize, releases_scratch
from pairprep.workers import sliced_udf

UNDETERMINED = "und"
MIN_SCORE = 0.3
MAX_LANGUAGES = 256
WINDOW_CHARACTERS = 2_048
_TEXTS_PER_PRODUCT = 8
_FITTING_TASKS = 16


def _split_into_windows(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split each text evenly into as few windows as possible; return the windows and offsets."""
    windows, offsets = [], [0]
    for text in texts.fill_null("").to_pylist():
        size, count = len(text), math.ceil(len(text) / WINDOW_CHARACTERS) or 1
        windows += [
            text[size * n // count : size * (n + 1) // count] for n in range(count)
        ]
        offsets.append(len(windows))
    return pa.array(windows, pa.large_string()), np.array(offsets)


@dataclass(frozen=True)
class Spectrum:
    """Feature space of lowercased n-grams of 1 to ``longest`` bytes, hashed to ``bits`` bits."""

    longest: int = 4
    bits: int = 16

    def presence(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield a boolean n-gram presence vector for each text."""
        for text in texts.fill_null("").to_pylist():
            text_bytes = np.frombuffer(f" {text.lower()} ".encode(), np.uint8).astype(
                np.uint64
            )
            hashes = np.ones(len(text_bytes) + 1, np.uint64)
            present = np.zeros(1 << self.bits, bool)
            for offset in range(self.longest):
                hashes = (hashes[:-1] + text_bytes[offset:]) * arrays.GOLDEN_RATIO_64
                present[(hashes >> 64 - self.bits).view(np.int64)] = True
            yield present

    def products(self, texts: pa.Array, weights: np.ndarray) -> np.ndarray:
        """Multiply the texts' L2-normalized presence vectors by the ``weights`` matrix.

        Texts are processed in small batches, skipping n-grams that are absent from the batch.
        """
        results = [np.zeros((0, weights.shape[1]))]
        weights = np.ascontiguousarray(weights)
        for batch in map(np.array, batched(self.presence(texts), _TEXTS_PER_PRODUCT)):
            active = np.flatnonzero(batch.any(axis=0))
            features = batch.take(active, axis=1).astype(np.float32)
            counts = np.einsum("ij,ij->i", features, features).astype(np.float64)
            results.append(
                (features @ weights.take(active, axis=0)) / np.sqrt(counts)[:, None]
            )
        return np.concatenate(results)


@dataclass(frozen=True)
class LanguageModel:
    """The fitted regressions in primal form: one weight per n-gram and language.

    The last two columns of ``weights`` count a text's known n-grams and its total n-grams.
    """

    languages: list[str]
    weights: np.ndarray
    spectrum: Spectrum

    def save(self, spark: SparkSession, path: str) -> None:
        spectrum = astuple(self.spectrum)
        save_arrays(
            spark,
            path,
            languages=self.languages,
            weights=self.weights,
            spectrum=spectrum,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        saved = load_arrays(spark, path)
        spectrum = Spectrum(*saved["spectrum"].tolist())
        return cls(saved["languages"].tolist(), saved["weights"], spectrum)


def _training_sample(labelled: DataFrame, texts_per_language: int) -> DataFrame:
    """Materialize a hash-based sample of about ``texts_per_language`` distinct texts per label."""
    counts = (
        labelled.groupBy("lang")
        .agg(F.approx_count_distinct("draw"))
        .take(MAX_LANGUAGES + 1)
    )
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"Expected at most {MAX_LANGUAGES} different language labels")
    fractions = F.map_from_arrays(
        F.lit([lang for lang, _ in counts]).cast("array<string>"),
        F.lit([texts_per_language / count for _, count in counts]).cast(
            "array<double>"
        ),
    )
    sample = labelled.where(
        F.pmod("draw", F.lit(2**52)) / 2**52 < fractions[F.col("lang")]
    )
    return materialize(sample.distinct(), "language-sample")


def _packed_presence(texts: pa.Array, spectrum: Spectrum) -> pa.Array:
    windows, offsets = _split_into_windows(texts)
    mid_windows = windows.take((offsets[:-1] + offsets[1:]) // 2)
    return pa.array(
        [np.packbits(row).tobytes() for row in spectrum.presence(mid_windows)],
        pa.binary(),
    )


def _select_landmarks(
    sample: DataFrame, per_language: int, spectrum: Spectrum
) -> np.ndarray:
    """Return bit-packed presence vectors for the middle windows of each language's first texts."""
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    presence_udf = sliced_udf(partial(_packed_presence, spectrum=spectrum), "binary")
    landmarks = sample.withColumn("rank", rank).where(F.col("rank") <= per_language)
    vectors = sorted(
        vector for (vector,) in landmarks.select(presence_udf("text")).collect()
    )
    return np.array([np.frombuffer(vector, np.uint8) for vector in vectors])


def _normal_equations(
    batches: Iterator[pa.RecordBatch],
    landmarks: Broadcast,
    languages: list[str],
    spectrum: Spectrum,
) -> Iterator[pa.RecordBatch]:
    """Sum ``K'[K Y]`` over a partition, for kernel values ``K`` and one-hot targets ``Y``.

    Each window is one row, weighted so that every text has the same total weight.
    """
    basis = np.unpackbits(landmarks.value, axis=1).astype(np.float32)
    norms = np.sqrt(basis.sum(axis=1, dtype=np.float64))
    sums = np.zeros((len(basis), len(basis) + len(languages)))
    for batch in batches:
        windows, offsets = _split_into_windows(batch["text"])
        kernel = spectrum.products(windows, basis.T) / norms
        text_idx = arrays.row_indices(offsets)
        targets = np.eye(len(languages))[
            pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
        ]
        sums += (kernel.T / np.diff(offsets)[text_idx]) @ np.hstack(
            [kernel, targets[text_idx]]
        )
    yield pa.record_batch({"sums": [sums.tobytes()]})


@releases_scratch
def fit_language_model(
    documents: DataFrame,
    *,
    texts_per_language: int = 2_000,
    landmarks: int = 256,
    ridge: float = 0.1,
    spectrum: Spectrum = Spectrum(),
    text_column: str = "text",
    label_column: str = "lang",
) -> LanguageModel:
    """Fit a language classifier on the labelled rows whose text contains a letter.

    Training uses a sample of about ``texts_per_language`` distinct full texts per label, to avoid
    bias from duplicates or class imbalance. Of these, ``landmarks`` texts are used as landmarks,
    split evenly across labels. Labels of any type are cast to strings. If no rows qualify, the
    model always predicts ``und``.
    """
    label = F.col(label_column).cast("string")
    labelled = documents.select(label.alias("lang"), F.col(text_column).alias("text"))
    labelled = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    sample = _training_sample(
        labelled.withColumn("draw", F.xxhash64("text")), texts_per_language
    )
    languages = sorted(lang for (lang,) in sample.select("lang").distinct().collect())
    if not languages:
        return LanguageModel(
            [UNDETERMINED], np.zeros((1 << spectrum.bits, 3), np.float32), spectrum
        )

    packed_landmarks = _select_landmarks(
        sample, max(1, landmarks // len(languages)), spectrum
    )
    landmarks_bc = documents.sparkSession.sparkContext.broadcast(packed_landmarks)
    sum_partition = partial(
        _normal_equations,
        landmarks=landmarks_bc,
        languages=languages,
        spectrum=spectrum,
    )
    partial_sums = (
        sample.repartition(_FITTING_TASKS)
        .mapInArrow(sum_partition, "sums binary")
        .collect()
    )
    sums = sum(np.frombuffer(part) for (part,) in partial_sums).reshape(
        len(packed_landmarks), -1
    )

    basis = np.unpackbits(packed_landmarks, axis=1).astype(np.float32)
    norms = np.sqrt(basis.sum(axis=1, dtype=np.float64))[:, None]
    penalty = ridge * (basis @ basis.T / (norms * norms.T) + 1e-6 * np.eye(len(basis)))
    dual_coef = np.linalg.solve(sums[:, : len(basis)] + penalty, sums[:, len(basis) :])
    weights = basis.T @ (dual_coef / norms).astype(np.float32)
    # Quantize to small integers, which sum exactly in any order, so batching cannot affect scores.
    weights = np.rint(weights * (2**23 / np.abs(weights).sum(axis=0).max()))
    doc_freqs = basis.sum(axis=0)
    count_columns = [doc_freqs > np.median(doc_freqs), np.ones_like(doc_freqs)]
    return LanguageModel(
        languages, np.column_stack([weights, *count_columns]), spectrum
    )


def _predict(texts: pa.Array, shared: Broadcast) -> pa.Array:
    model = shared.value
    windows, offsets = _split_into_windows(texts)
    products = model.spectrum.products(windows, model.weights)
    norms = products[:, -1:]

    def sum_by_text(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, offsets[:-1])

    weighted = products[:, :-2] * norms**2
    outputs = sum_by_text(weighted)
    positive_outputs = sum_by_text(np.maximum(weighted, 0))
    n_known, n_ngrams = sum_by_text(products[:, -2:] * norms).T
    known_rate = n_known / np.maximum(n_ngrams, 1)
    chance_rate = model.weights[:, -2].mean(dtype=np.float64)
    score = positive_outputs.max(axis=1) / np.maximum(
        positive_outputs.sum(axis=1), 1e-9
    )
    score *= np.clip((known_rate - chance_rate) / (1 - chance_rate), 0, 1)
    has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
    predictions = pa.array(model.languages).take(outputs.argmax(axis=1))
    return arrays.to_struct_array(
        lang_pred=pc.if_else(has_letter, predictions, UNDETERMINED),
        score=pc.if_else(has_letter, score, 0.0),
    )


def predict_language(text: Column | str, model: LanguageModel) -> Column:
    """Return a ``(lang_pred, score)`` struct computed over the full text.

    The score is the top language's fraction of all positive regression outputs, multiplied by the
    chance-corrected fraction of the windows' n-grams known from the landmarks. It is low for
    mixed-language texts, near 0 for an unknown script, and independent of length. Ties are broken
    by label order. The result is ``und`` with score 0 if the text is null or has no letters, or if
    the model has no trained languages.
    """
    model_bc = SparkSession.active().sparkContext.broadcast(model)
    return sliced_udf(
        partial(_predict, shared=model_bc), "lang_pred string, score double"
    )(text)


def identify_language(
    documents: DataFrame, model: LanguageModel, *, text_column: str = "text"
) -> DataFrame:
    """Add the ``predict_language`` fields to every row, including duplicates.

    Existing columns with the same names are overwritten.
    """
    return with_struct_fields(documents, predict_language(text_column, model))


def drop_unidentified(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = MIN_SCORE,
    *,
    languages: Collection[str] | None = None,
    text_column: str = "text",
) -> DataFrame:
    """Keep rows predicted to be in a supported language with a score of at least ``min_score``.

    Rows are returned unchanged. ``languages`` restricts the filter to a subset of the model's
    languages; an unsupported language raises ``ValueError``.
    """
    supported = set(model.languages) - {UNDETERMINED}
    allowed = supported if languages is None else set(languages)
    if unsupported := allowed - supported:
        raise ValueError(
            f"The model knows {sorted(supported)}, but not {sorted(unsupported)}"
        )
    pred = predict_language(text_column, model)
    return documents.where(
        pred["lang_pred"].isin(sorted(allowed)) & (pred["score"] >= min_score)
    )
