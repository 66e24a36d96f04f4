"""Score texts by how well a context-mixing model compresses them (Mahoney 2005).

Texts are encoded bit by bit. Several context models count zeros and ones, keyed by a hash of the
preceding bytes, and a match model predicts whatever followed the same context earlier in the text.
A mixer computes a weighted sum of their log-odds, selecting weights by bit position and by a gate
based on the count of the highest-order context. An adaptive probability map (APM) then calibrates
the sum. The selected mixer weights and the APM are both updated online while a text is encoded.

Spark counts the byte n-grams of all training texts, and the counters, weights and APM are trained
on those counts. Every text starts from the same model, so no score depends on other rows.
"""

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from functools import cached_property, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from pairprep.llm import arrays
from pairprep.llm.columns import with_struct_fields
from pairprep.llm.key_counts import count_keys
from pairprep.llm.model_files import load_arrays, save_arrays
from pairprep.storage import releases_scratch
from pairprep.workers import ship_package, sliced_udf

ORDERS = (1, 2, 3, 4)
TABLE_BITS = 22

# This byte never occurs in UTF-8, so it is a safe terminator.
_END_OF_TEXT = b"\xff"
_PRIOR_COUNT = np.float32(0.4)
_CONFIDENCE_STEPS = np.array([1, 4, 16, 64, 1024], np.float32)
_GATES = len(_CONFIDENCE_STEPS) + 1
# Predictor log-odds are quantized to eighths so that each fits in a byte, for CPU cache efficiency.
_MIXER_INPUT_SCALE = 1 / 8
# Log-odds represented by each APM entry, before corrections are applied.
_ENTRIES_PER_UNIT, _MIDDLE_ENTRY = 4, 48
_MAP_LOG_ODDS = (
    np.arange(-_MIDDLE_ENTRY, _MIDDLE_ENTRY + 1, dtype=np.float32) / _ENTRIES_PER_UNIT
)
_MAP_ENTRIES = len(_MAP_LOG_ODDS)
_GRAMS_PER_SHARD = 1 << 16
_GRAMS_PER_STEP = 512
_TRAINING_RATE = 0.15
_SLICE_BYTES = 2 << 20
# Long texts are encoded in segments. The match model only looks back within the current segment.
SEGMENT_BYTES = 1 << 20
# Texts are batched so that the bytes processed in one step fit in the CPU cache.
_BYTES_PER_CHUNK = 1 << 14
_MEMO_BITS = 20
# The coder updates at these initial byte offsets in a segment, then at fixed intervals.
_FIRST_STEPS = (0, 8, 64, 192, 384, 640)
_BYTES_PER_STEP = 1_024
# Every byte adds to the weight gradient. Scale longer steps down to this many to avoid overshooting.
_MAX_STEP_WEIGHT = 256
# Match model inputs are sparse and small, so their weights use a higher learning rate.
_WEIGHT_RATE, _REPEAT_WEIGHT_RATE = 0.002, 0.05
_MAP_RATE = 0.005
_MAX_UPDATE = 0.5
_INITIAL_MATCH_WEIGHT = 0.1
_LEARNED_FIELDS = ("counters", "weights", "corrections")
_NORMALIZATION_TABLE = bytes(
    32 if byte in arrays.WHITESPACE_BYTES else byte for byte in range(256)
).lower()


def _normalize_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase A-Z, collapse and trim whitespace, and add terminators; return bytes and offsets."""
    content = np.frombuffer(
        arrays.flatten_to_bytes(texts, _END_OF_TEXT)[0]
        .tobytes()
        .translate(_NORMALIZATION_TABLE),
        "u1",
    )
    is_space = content == ord(" ")
    collapsed = content[
        ~(is_space & np.roll(is_space | (content == ord(_END_OF_TEXT)), 1))
    ]
    content = np.frombuffer(
        collapsed.tobytes().replace(b" " + _END_OF_TEXT, _END_OF_TEXT), np.uint8
    )
    return content, np.append(0, np.flatnonzero(content == ord(_END_OF_TEXT)) + 1)


def _pack_histories(content: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Pack each byte (least significant) and the seven preceding it in its text into a uint64."""
    padded = np.concatenate([np.zeros(7, np.uint8), content])
    histories = arrays.uint64_windows(padded, ">")[: len(content)].astype(np.uint64)
    prefix_lengths = np.minimum(np.diff(offsets), 7)
    valid_bytes = arrays.ranges(np.ones_like(prefix_lengths), prefix_lengths)
    histories[arrays.ranges(offsets[:-1], prefix_lengths)] &= arrays.LOW_BYTE_MASKS[
        valid_bytes
    ]
    return histories


@dataclass(frozen=True)
class Contexts:
    """Context model configuration: each model's order in bytes and the shared hash table size."""

    orders: Sequence[int] = ORDERS
    table_bits: int = TABLE_BITS

    def grams(self, histories: np.ndarray) -> np.ndarray:
        return histories & arrays.LOW_BYTE_MASKS[self.orders[-1] + 1]

    def gram_keys(self, texts: pa.Array) -> np.ndarray:
        return self.grams(_pack_histories(*_normalize_bytes(texts)))

    def cells(self, ngrams: np.ndarray) -> np.ndarray:
        """Return counter indices by predictor, n-gram and bit; the opposite bit is at ``cell ^ 1``."""
        ngrams = ngrams.view(np.uint64)
        hashes = [
            arrays.mix64((ngrams >> 8 & arrays.LOW_BYTE_MASKS[n]) * 8 + n)
            for n in self.orders
        ]
        base_cells = (np.stack(hashes) >> 63 - self.table_bits).astype(np.int32)
        bit_prefixes = ((ngrams & 255).astype(np.int32)[:, None] | 256) >> np.arange(
            7, -1, -1, np.int32
        )
        return base_cells[:, :, None] ^ bit_prefixes


@dataclass(frozen=True)
class MixingModel:
    """Shared bit counters, mixer ``weights`` by predictor, gate and bit, and APM corrections."""

    contexts: Contexts
    counters: np.ndarray
    weights: np.ndarray
    corrections: np.ndarray

    def save(self, spark: SparkSession, path: str) -> None:
        params = {name: getattr(self, name) for name in _LEARNED_FIELDS}
        save_arrays(spark, path, **params, **asdict(self.contexts))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "MixingModel":
        saved = load_arrays(spark, path)
        contexts = Contexts(saved["orders"].tolist(), saved["table_bits"].item())
        return cls(contexts, *(saved[name] for name in _LEARNED_FIELDS))

    @cached_property
    def memo(self) -> "_Memo":
        return _Memo(self)

    def opinions(
        self, ngrams: np.ndarray, leave_out: int = 0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return per-predictor log-odds for the bits of each n-gram's last byte, and gate indices."""
        cells = self.contexts.cells(ngrams)
        n_actual = self.counters.take(cells) - leave_out
        n_opposite = self.counters.take(cells ^ 1)
        gates = np.searchsorted(
            _CONFIDENCE_STEPS, n_actual[-1, :, 0] + n_opposite[-1, :, 0], "right"
        )
        log_odds = np.log((n_actual + _PRIOR_COUNT) / (n_opposite + _PRIOR_COUNT))
        return (
            np.rint(log_odds / _MIXER_INPUT_SCALE).clip(-127, 127).astype(np.int8),
            gates,
        )


def _quantize_log_odds(log_odds: np.ndarray) -> np.ndarray:
    """Quantize log-odds in place to APM indices, relative to the middle entry."""
    log_odds *= _ENTRIES_PER_UNIT
    return np.rint(log_odds, out=log_odds).clip(
        -_MIDDLE_ENTRY, _MIDDLE_ENTRY, out=log_odds
    )


def _map_gradients(errors: np.ndarray) -> np.ndarray:
    """Return APM gradients, which are antisymmetric because flipping a bit negates its log-odds."""
    return errors - errors[..., ::-1]


def _error_probability(log_odds: np.ndarray) -> np.ndarray:
    """Return the probability assigned to the incorrect bit."""
    return 0.5 - 0.5 * np.tanh(0.5 * log_odds)


def _count_bits(shards: GroupedData, contexts: Contexts) -> np.ndarray:
    def count_shard_bits(shard: pa.Table) -> pa.Table:
        cells = contexts.cells(shard["key"].to_numpy())
        counts = np.broadcast_to(shard["count"].to_numpy()[:, None], cells.shape)
        sums = np.bincount(cells.ravel(), counts.ravel())
        nonzero_cells = np.flatnonzero(sums).astype(np.int32)
        return pa.table({"cell": nonzero_cells, "count": sums[nonzero_cells]})

    by_cell = shards.applyInArrow(count_shard_bits, "cell int, count double").groupBy(
        "cell"
    )
    cell_counts = by_cell.agg(F.sum("count").cast("float").alias("count")).toArrow()
    counters = np.zeros(2 << contexts.table_bits, np.float32)
    counters[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
    return counters


def _train_mixer(shards: GroupedData, initial_model: MixingModel) -> MixingModel:
    """Train the mixer weights and APM online with AdaGrad per shard, then average across shards.

    Predictions use leave-one-out counts; otherwise the mixer would overfit contexts seen only once.
    """
    broadcast_model = SparkSession.active().sparkContext.broadcast(initial_model)
    shape = initial_model.weights.shape
    model_params = np.append(initial_model.weights, initial_model.corrections)

    def train_shard(shard: pa.Table) -> pa.Table:
        model = broadcast_model.value
        ngrams = shard["key"].to_numpy()
        counts = shard["count"].to_numpy()
        params = model_params.astype(np.float64)
        squared_grad_sums = np.ones(len(model_params))
        weights = params[:-_MAP_ENTRIES].reshape(shape)
        corrections = params[-_MAP_ENTRIES:]
        order = np.argsort(arrays.mix64(ngrams.view(np.uint64)))
        batches = np.array_split(order, math.ceil(len(order) / _GRAMS_PER_STEP))
        avg_params = params.copy()
        for step, batch in enumerate(batches):
            log_odds, gates = model.opinions(ngrams[batch], leave_out=1)
            mixed = (weights[:, gates] * log_odds).sum(axis=0) * _MIXER_INPUT_SCALE
            entries = _quantize_log_odds(mixed).astype(np.intp) + _MIDDLE_ENTRY
            errors = (
                _error_probability(_MAP_LOG_ODDS + corrections)[entries]
                * counts[batch, None]
            )
            weight_grads = (
                np.eye(_GATES)[:, gates] @ (log_odds * errors) * _MIXER_INPUT_SCALE
            )
            entry_errors = np.bincount(entries.ravel(), errors.ravel(), _MAP_ENTRIES)
            grads = np.append(weight_grads, _map_gradients(entry_errors))
            squared_grad_sums += grads**2
            params += _TRAINING_RATE * grads / np.sqrt(squared_grad_sums)
            # A few frequent n-grams dominate each batch, so average over steps, favoring later ones.
            avg_params += (params - avg_params) * 3 / (step + 3)
        return pa.table({"place": np.arange(len(avg_params)), "value": avg_params})

    by_param = shards.applyInArrow(train_shard, "place bigint, value double").groupBy(
        "place"
    )
    for index, value in by_param.agg(
        F.avg(F.col("value").cast("decimal(18, 9)"))
    ).collect():
        model_params[index] = value
    broadcast_model.unpersist()
    weights, corrections = np.split(model_params, [-_MAP_ENTRIES])
    return replace(
        initial_model, weights=weights.reshape(shape), corrections=corrections
    )


def from_counts(ngram_counts: DataFrame, contexts: Contexts) -> MixingModel:
    """Fit a model from materialized counts of the keys produced by ``contexts.gram_keys``."""
    ship_package(ngram_counts.sparkSession)
    shard_id = F.pmod(
        F.xxhash64("key"), F.lit(ngram_counts.count() // _GRAMS_PER_SHARD + 1)
    )
    shards = ngram_counts.withColumn("shard", shard_id).groupBy("shard")
    n_predictors = len(contexts.orders)
    uniform_weights = np.full((n_predictors, _GATES, 8), 1 / n_predictors, np.float32)
    counters = _count_bits(shards, contexts)
    zero_corrections = np.zeros(_MAP_ENTRIES, np.float32)
    return _train_mixer(
        shards, MixingModel(contexts, counters, uniform_weights, zero_corrections)
    )


@releases_scratch
def fit_mixing_model(
    documents: DataFrame,
    orders: Sequence[int] = ORDERS,
    table_bits: int = TABLE_BITS,
    *,
    text_column: str = "text",
) -> MixingModel:
    """Fit a model on the full text of every row, including duplicates; null texts count as empty.

    The model uses ``8 * 2**table_bits`` bytes regardless of corpus size. For an empty corpus, the
    counters predict 0 and 1 with equal probability.
    """
    if not orders or min(orders) < 0 or max(orders) > 7 or not 8 <= table_bits <= 26:
        raise ValueError("Expected orders from 0 to 7 and 8 to 26 table bits")
    contexts = Contexts(sorted(orders), table_bits)
    (ngram_counts,) = count_keys(documents, contexts.gram_keys, text_column=text_column)
    return from_counts(ngram_counts, contexts)


def _build_match_predictions() -> np.ndarray:
    """Build the match model's log-odds table, indexed by predicted byte XOR actual byte.

    Log-odds for the actual bit are positive before the first mismatch, negative at it, then zero.
    """
    xor_prefixes = np.arange(256)[:, None] >> np.arange(7, -1, -1)
    return (
        np.select([xor_prefixes == 0, xor_prefixes == 1], [1, -1]) / _MIXER_INPUT_SCALE
    ).astype(np.int8)


def _match_table_rows(
    content: np.ndarray, histories: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """XOR each byte with the one that last followed its 7-byte context in the text; 256 if none."""
    keys = histories >> 8
    keys *= arrays.GOLDEN_RATIO_64
    keys &= ~arrays.LOW_BYTE_MASKS[4]
    keys += np.arange(len(keys), dtype=np.uint32)
    arrays.sort_rows(keys, offsets)
    repeat_idx = np.flatnonzero(~arrays.run_starts(keys >> 32, offsets))
    current_pos = keys[repeat_idx].astype(np.uint32)
    previous_pos = keys[repeat_idx - 1].astype(np.uint32)
    rows = np.full(len(content) + 1, 256, np.int16)
    rows[current_pos] = content[current_pos] ^ content[previous_pos]
    return rows


class _Memo:
    """Per-worker cache of the log-odds (``opinions``) and gates of previously seen n-grams.

    The first n-gram to claim a hash slot is never evicted, which favors frequent n-grams. Colliding
    n-grams use overflow rows that are valid only until the next lookup. Each predictor's eight
    log-odds are packed into one int64, and the last row is all zeros.
    """

    def __init__(self, model: MixingModel):
        self._model = model
        self._grams = np.full(1 << _MEMO_BITS, -1)
        self.opinions = np.zeros((len(self._grams) + 1, len(model.weights)), np.int64)
        self.gates = np.zeros(len(self.opinions), np.uint8)

    def _slots(self, ngrams: np.ndarray) -> np.ndarray:
        hashes = ngrams.view(np.uint64) * arrays.GOLDEN_RATIO_64
        hashes >>= 64 - _MEMO_BITS
        return hashes.view(np.int64)

    def rows_of(self, ngrams: np.ndarray) -> np.ndarray:
        rows = self._slots(ngrams)
        misses = np.flatnonzero(self._grams.take(rows, mode="clip") != ngrams)
        encoded = pa.array(ngrams[misses]).dictionary_encode()
        uncached = encoded.dictionary.to_numpy()
        slots = self._slots(uncached)
        is_free = self._grams[slots] == -1
        self._grams[slots[is_free]] = uncached[is_free]
        collisions = np.flatnonzero(self._grams[slots] != uncached)
        slots[collisions] = len(self._grams) + np.arange(len(collisions))
        if (extra_rows := len(self._grams) + len(collisions) + 1 - len(self.gates)) > 0:
            self.opinions = np.pad(
                self.opinions, ((0, extra_rows + _GRAMS_PER_SHARD), (0, 0))
            )
            self.gates = np.pad(self.gates, (0, extra_rows + _GRAMS_PER_SHARD))
        for start in range(0, len(uncached), 4 * _GRAMS_PER_STEP):
            batch = slice(start, start + 4 * _GRAMS_PER_STEP)
            log_odds, self.gates[slots[batch]] = self._model.opinions(uncached[batch])
            self.opinions[slots[batch]] = log_odds.view(np.int64)[:, :, 0].T
        rows[misses] = slots[encoded.indices.to_numpy()]
        return rows


class _BitPredictions:
    """Per-predictor log-odds for every bit in a batch of segments."""

    def __init__(self, model: MixingModel, histories: np.ndarray, offsets: np.ndarray):
        rows = model.memo.rows_of(model.contexts.grams(histories).view(np.int64))
        self._by_gram = model.memo.opinions
        self._gram_rows = np.append(rows, -1)
        self._gates = model.memo.gates.take(self._gram_rows)
        match_rows = _match_table_rows(histories.astype(np.uint8), histories, offsets)
        self._repeats = match_rows
        self._by_repeat = np.append(_build_match_predictions().view(np.int64), 0)

    def at(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return log-odds by predictor, text, byte and bit, and gates. Position -1 returns zeros."""
        flat_positions = positions.ravel()
        packed = np.empty((self._by_gram.shape[1] + 1, len(flat_positions)), np.int64)
        packed[:-1] = self._by_gram.take(
            self._gram_rows.take(flat_positions), axis=0, mode="wrap"
        ).T
        packed[-1] = self._by_repeat.take(self._repeats.take(flat_positions))
        return packed.view(np.int8).reshape(-1, *positions.shape, 8), self._gates.take(
            positions
        )


class Coders:
    """Per-text coder state: mixer weights, APM corrections and cumulative code length in ``nats``."""

    def __init__(self, model: MixingModel, texts: int):
        initial_weights = np.insert(
            model.weights, len(model.weights), _INITIAL_MATCH_WEIGHT, axis=0
        )
        self.weights = np.repeat(initial_weights[:, None], texts, axis=1)
        self.corrections = np.tile(model.corrections, (texts, 1))
        self.nats = np.zeros(texts)
        rates = np.append(
            np.full(len(model.weights), _WEIGHT_RATE), _REPEAT_WEIGHT_RATE
        )
        self._model = model
        self._rates = np.float32(rates * _MIXER_INPUT_SCALE).reshape(-1, 1, 1, 1)

    def code(self, content: np.ndarray, offsets: np.ndarray) -> None:
        """Encode each text in full, one segment at a time to bound memory usage."""
        lengths = np.diff(offsets)
        for segment_start in range(0, lengths.max(initial=0), SEGMENT_BYTES):
            active = np.flatnonzero(lengths > segment_start)
            sizes, overlap = np.minimum(
                lengths[active] - segment_start, SEGMENT_BYTES
            ), min(segment_start, 7)
            spans = zip(offsets[active] + segment_start, sizes)
            segments = [
                content[start - overlap : start + size] for start, size in spans
            ]
            padded_offsets = arrays.counts_to_offsets(sizes + overlap)
            histories = _pack_histories(np.concatenate(segments), padded_offsets)
            if overlap:
                histories = np.delete(
                    histories, padded_offsets[:-1, None] + np.arange(overlap)
                )
            starts = arrays.counts_to_offsets(sizes)
            self._code_segments(
                active, _BitPredictions(self._model, histories, starts), starts, sizes
            )

    def _code_segments(
        self,
        texts: np.ndarray,
        predictions: _BitPredictions,
        starts: np.ndarray,
        sizes: np.ndarray,
    ) -> None:
        bounds = [*_FIRST_STEPS, *range(_BYTES_PER_STEP, sizes.max(), _BYTES_PER_STEP)]
        active = np.argsort(sizes)
        for start, end in pairwise(
            [*(bound for bound in bounds if bound < sizes.max()), sizes.max()]
        ):
            active = active[sizes[active] > start]
            for batch in np.array_split(
                active, math.ceil(len(active) * (end - start) / _BYTES_PER_CHUNK)
            ):
                byte_offsets = np.arange(start, min(end, sizes[batch[-1]]))
                is_padding = byte_offsets >= sizes[batch, None]
                positions = np.where(is_padding, -1, starts[batch, None] + byte_offsets)
                self._step(texts[batch], *predictions.at(positions), is_padding)

    def _step(
        self,
        texts: np.ndarray,
        inputs: np.ndarray,
        gates: np.ndarray,
        is_padding: np.ndarray,
    ) -> None:
        """Score the next bytes of a batch of texts, then update their mixer weights and APMs."""
        row_idx = np.arange(len(texts))[:, None]
        weights = self.weights.take(texts, axis=1)
        weight_idx = row_idx * _GATES + gates
        mixed = np.zeros(inputs.shape[1:], np.float32)
        for gate_weights, log_odds in zip(
            _MIXER_INPUT_SCALE * weights.reshape(len(inputs), -1, 8), inputs
        ):
            terms = gate_weights.take(weight_idx, axis=0, mode="clip")
            mixed += np.multiply(terms, log_odds, out=terms)
        entries = _quantize_log_odds(mixed).reshape(len(texts), -1)
        entries += (row_idx * _MAP_ENTRIES + _MIDDLE_ENTRY).astype(np.float32)
        entries = entries.astype(np.intp).ravel()
        entry_counts = np.bincount(
            entries, minlength=len(texts) * _MAP_ENTRIES
        ).reshape(len(texts), -1)
        entry_counts[:, _MIDDLE_ENTRY] -= 8 * is_padding.sum(axis=1)
        odds_against = np.exp(-_MAP_LOG_ODDS - self.corrections[texts])
        self.nats[texts] += (entry_counts * np.log1p(odds_against)).sum(axis=1)

        errors = odds_against / (1 + odds_against)
        bit_errors = errors.take(entries.reshape(mixed.shape), mode="clip")
        gate_mask = gates[:, None] == np.arange(_GATES, dtype=np.uint8)[:, None]
        weight_updates = self._rates * (gate_mask.astype("f4") @ (inputs * bit_errors))
        weight_updates /= np.maximum((~is_padding).sum(axis=1) / _MAX_STEP_WEIGHT, 1)[
            :, None, None
        ]
        map_updates = _MAP_RATE * _map_gradients(entry_counts * errors)
        self.weights[:, texts] = weights + weight_updates.clip(
            -_MAX_UPDATE, _MAX_UPDATE
        )
        self.corrections[texts] += map_updates.clip(-_MAX_UPDATE, _MAX_UPDATE)


def _score(texts: pa.Array, shared: Broadcast) -> pa.Array:
    content, offsets = _normalize_bytes(texts)
    coders = Coders(shared.value, len(texts))
    coders.code(content, offsets)
    nats, lengths = coders.nats, np.diff(offsets)
    return arrays.to_struct_array(
        n_bytes=lengths,
        bits_per_byte=nats / math.log(2) / lengths,
        score=-nats / math.log(10),
    )


def compression(text: Column | str, model: MixingModel) -> Column:
    """Return the struct ``(n_bytes, bits_per_byte, score)``; ``score`` is the log10 probability.

    Before encoding, A-Z is lowercased, words are joined by single spaces and a terminator is
    appended. A null or blank text contains only the terminator. Texts are never truncated; encoding
    takes about 100 MB of memory plus five bytes per input byte.
    """
    score_batch = partial(
        _score, shared=SparkSession.active().sparkContext.broadcast(replace(model))
    )
    schema = "n_bytes bigint, bits_per_byte double, score double"
    return sliced_udf(score_batch, schema, _SLICE_BYTES)(text)


def score_documents(
    documents: DataFrame, model: MixingModel, *, text_column: str = "text"
) -> DataFrame:
    """Add the fields of ``compression`` to every row, replacing columns of the same names."""
    return with_struct_fields(documents, compression(text_column, model))
