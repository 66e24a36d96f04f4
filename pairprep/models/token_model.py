"""A text-to-text model over token ids, trained using only Spark aggregations.

Each label is predicted by a mixture of three experts: bigram (``follow``), input copy (``copy``)
and unigram (``overall``). Their counts are computed once. Each epoch is then one step of
expectation-maximisation on the mixture weights, using leave-one-out counts
(deleted interpolation, Jelinek and Mercer 1980).

Bigram counts are not pruned and are joined to the label positions. The model provides a baseline
loss that a network should improve on; it does not generate text.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairprep import storage
from pairprep.functions.tokens import IGNORED_LABEL
from pairprep.functions.vocabulary import SpecialTokens

EXPERTS = ("follow", "copy", "overall")

# Contexts share weights by tier: one per power of two of their count, plus one per special token.
_COUNT_TIERS = 64
TIERS = _COUNT_TIERS + 4


@dataclass(frozen=True)
class Checkpoint:
    """The mixture weights after an epoch, one row per tier, and their mean validation loss."""

    epoch: int
    eval_loss: float | None
    weights: list[list[float]]


UNTRAINED = Checkpoint(0, None, [[1 / len(EXPERTS)] * len(EXPERTS)] * TIERS)


def count_label_events(features: DataFrame, special_ids: SpecialTokens) -> DataFrame:
    """Count label positions grouped by ``(previous, label, copy)``.

    ``previous`` is the preceding label (``special_ids.size`` for the first). ``copy`` is the
    probability of copying the label from the input's distinct ids and the end token. Trailing
    padding is truncated to two positions, with the second weighted to cover the rest.
    """
    input_ids = (
        f"array_remove(array_remove(input_ids, {special_ids.pad}), {special_ids.start})"
    )
    df = features.selectExpr(
        f"array_union({input_ids}, array({special_ids.end})) AS source",
        f"array_remove(labels, {IGNORED_LABEL}) AS labels",
    )
    unpadded_length = f"size(array_remove(labels, {special_ids.pad}))"
    is_right_padded = (
        f"array_position(labels, {special_ids.pad}) = {unpadded_length} + 1"
    )
    truncated_labels = (
        f"if({is_right_padded}, slice(labels, 1, {unpadded_length} + 2), labels)"
    )
    return (
        df.selectExpr(
            "source", "size(labels) AS length", f"{truncated_labels} AS labels"
        )
        .select("*", F.posexplode_outer("labels").alias("at", "label"))
        .where("label IS NOT NULL")
        .groupBy(
            F.expr(f"nvl(get(labels, at - 1), {special_ids.size}) AS previous"),
            "label",
            F.expr("if(array_contains(source, label), 1 / size(source), 0) AS copy"),
        )
        .agg(F.expr("sum(if(at = size(labels) - 1, length - at, 1)) AS positions"))
    )


def count_bigrams(
    events: DataFrame, prior_counts: DataFrame | None = None
) -> DataFrame:
    """Count label bigrams, adding the counts from an earlier model if given."""
    bigrams = events.selectExpr("previous", "label", "positions AS count")
    if prior_counts is not None:
        bigrams = bigrams.unionByName(prior_counts)
    return bigrams.groupBy("previous", "label").agg(F.sum("count").alias("count"))


def _token_counts(bigrams: DataFrame, special_ids: SpecialTokens) -> DataFrame:
    """Return each token's frequency, context count (``followed``) and context tier."""
    # Padding only follows the end token or itself, so it is excluded from the unigram frequency.
    unpivot = f"""stack(2, previous, count, 0L, label, 0L, if(label = {special_ids.pad}, 0L, count))
        AS (token, followed, frequency)"""
    ids = f"array({special_ids.size}, {special_ids.start}, {special_ids.end}, {special_ids.pad})"
    special_tier = f"{_COUNT_TIERS - 1} + nullifzero(array_position({ids}, token))"
    return (
        bigrams.selectExpr(unpivot)
        .groupBy("token")
        .agg(F.sum("followed").alias("followed"), F.sum("frequency").alias("frequency"))
        .withColumn(
            "tier", F.expr(f"int(nvl({special_tier}, floor(log2(followed + 1))))")
        )
    )


def label_entropy(events: DataFrame) -> tuple[int | None, float | None]:
    """Return the number of label positions and the entropy, in nats, of their ids."""
    frequencies = events.groupBy("label").agg(F.sum("positions").alias("n"))
    return tuple(
        frequencies.selectExpr("sum(n)", "ln(sum(n)) - sum(n * ln(n)) / sum(n)").first()
    )


def expert_probabilities(
    events: DataFrame, bigrams: DataFrame, special_ids: SpecialTokens
) -> DataFrame:
    """Return each event's tier and the probability of its label under each expert.

    ``follow_unseen`` is the leave-one-out estimate of ``follow``. Only per-token totals are
    broadcast. A bigram has at most one event per input length, so the join has no hot keys.
    """
    counts = storage.materialize(_token_counts(bigrams, special_ids), "token-counts")
    total_labels = counts.agg(F.sum("frequency")).scalar()
    contexts = counts.drop("frequency").withColumnRenamed("token", "previous")
    frequencies = counts.selectExpr("token AS label", "frequency")
    return (
        events.join(
            bigrams.withColumnRenamed("count", "seen"), ["previous", "label"], "left"
        )
        .join(F.broadcast(contexts), "previous", "left")
        .join(F.broadcast(frequencies), "label", "left")
        .fillna(0)
        .withColumn(
            "overall", (F.col("frequency") + 1 / special_ids.size) / (total_labels + 1)
        )
        .selectExpr(
            "tier",
            "positions",
            "(seen + overall) / (followed + 1) AS follow",
            "(greatest(seen - 1, 0) + overall) / greatest(followed, 1) AS follow_unseen",
            "copy",
            "overall",
        )
    )


def _expectation_step(
    probabilities: DataFrame, weights: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the mean loss under ``weights`` and the expected counts per tier and expert."""
    bigram_weight, copy_weight, unigram_weight = (
        f"array({', '.join(f'{weight:.17e}' for weight in column)})[tier]"
        for column in weights.T
    )
    weighted = probabilities.selectExpr(
        "tier",
        "positions",
        f"{bigram_weight} * follow AS follow_seen",
        f"{bigram_weight} * follow_unseen AS follow",
        f"{copy_weight} * copy AS copy",
        f"{unigram_weight} * overall AS overall",
    )
    by_tier = weighted.groupBy("tier").agg(
        F.sum("positions"),
        F.expr("-sum(positions * ln(follow_seen + copy + overall))"),
        *(
            F.expr(f"sum(positions * {name} / (follow + copy + overall))")
            for name in EXPERTS
        ),
    )
    totals = np.array(by_tier.collect())
    expected_counts = np.zeros_like(weights)
    expected_counts[totals[:, 0].astype(int)] = totals[:, 3:]
    return float(totals[:, 2].sum() / totals[:, 1].sum()), expected_counts


def fit_weights(
    training: DataFrame, validation: DataFrame | None, epochs: int, weight_decay: float
) -> Iterator[Checkpoint]:
    """Fit the mixture weights on ``expert_probabilities`` output, yielding a checkpoint per epoch.

    If ``validation`` is None, the training loss is reported instead. Each pass collects at most
    ``TIERS`` rows to the driver. ``weight_decay`` shrinks the weights towards uniform, which keeps
    every label's probability above zero.
    """
    training = storage.materialize(training, "training-probabilities")
    if validation is not None:
        validation = storage.materialize(validation, "validation-probabilities")
        if validation.isEmpty():
            raise ValueError("The validation features hold no usable label")
    uniform = np.array(UNTRAINED.weights)
    _, expected_counts = _expectation_step(training, uniform)
    for epoch in range(1, epochs + 1):
        smoothed = (expected_counts + uniform) / (
            expected_counts.sum(axis=1, keepdims=True) + 1
        )
        weights = (1 - weight_decay) * smoothed + weight_decay * uniform
        # Floating-point sums vary slightly with task order, so round for reproducibility.
        weights = weights.round(10)
        weights /= weights.sum(axis=1, keepdims=True)
        loss, expected_counts = _expectation_step(training, weights)
        if validation is not None:
            loss, _ = _expectation_step(validation, weights)
        yield Checkpoint(epoch, round(loss, 12), weights.tolist())
