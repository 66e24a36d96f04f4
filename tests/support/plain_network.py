"""Reference network and decoders that score the full vocabulary, one hypothesis at a time."""

import math
from itertools import pairwise

import numpy as np

from tests.support.plain import END, PAD, START, decode, encode

SIZE = 50260


class ReferenceNetwork:
    def __init__(self, rows):
        self.vectors = np.zeros((4, SIZE, 32))
        self.bias = np.zeros(SIZE)
        for row in rows:
            vectors = [
                row.input_vector,
                row.last_vector,
                row.prior_vector,
                row.output_vector,
            ]
            weights = [row.bias, *(weight for vector in vectors for weight in vector)]
            all_finite = all(
                weight is not None and math.isfinite(weight) for weight in weights
            )
            if (
                all_finite
                and set(map(len, vectors)) == {32}
                and 0 <= row.token_id < SIZE
            ):
                self.vectors[:, row.token_id], self.bias[row.token_id] = (
                    vectors,
                    row.bias,
                )
        self.nonzero = np.flatnonzero(self.vectors[3].any(axis=1) | (self.bias != 0))

    @classmethod
    def named(cls, data, name):
        rows = [row for row in data.rows("model_weights") if row.model == name]
        return cls(sorted(rows, key=lambda row: row.weight_id))

    def log_probabilities(self, inputs, outputs):
        hidden = self.vectors[0, inputs].sum(axis=0) / max(len(inputs), 1)
        hidden = hidden + sum(
            self.vectors[lag, outputs[-lag]] for lag in (1, 2)[: len(outputs)]
        )
        logits, nonzero_ids = np.zeros(SIZE), self.nonzero
        logits[nonzero_ids] = (
            self.vectors[3, nonzero_ids] @ np.tanh(hidden) + self.bias[nonzero_ids]
        )
        return logits - math.log(SIZE + np.expm1(logits[nonzero_ids]).sum())

    def label_losses(self, row):
        inputs = [
            token for token, mask in zip(row.input_ids, row.attention_mask) if mask
        ]
        decoder_ids = [PAD if label == -100 else label for label in row.labels]
        loss_cache = {}
        for pos, label in enumerate(row.labels):
            context = tuple(decoder_ids[max(pos - 2, 0) : pos])
            if label != -100:
                if (context, label) not in loss_cache:
                    loss_cache[context, label] = -self.log_probabilities(
                        inputs, context
                    )[label]
                yield label, loss_cache[context, label]

    def likeliest_answer(self, prompt):
        inputs = [START, *encode(prompt)[:510], END]
        ids = [START]
        while ids[-1] != END and len(ids) < 150:
            ids.append(int(self.log_probabilities(inputs, ids).argmax()))
        return decode(ids)

    def beam_answer(self, prompt, max_length=200):
        inputs = [START, *encode(prompt), END]
        beams = [(0.0, [START])]
        finished = []
        while len(finished) < 7:
            candidates = []
            for score, ids in beams:
                token_scores = self.log_probabilities(inputs, ids)
                token_scores[list(set(ids))] *= 1.1
                token_scores[
                    [token for prev, token in pairwise(ids) if prev == ids[-1]]
                ] = -math.inf
                top_tokens = np.argpartition(-token_scores, 8)[:8].tolist()
                candidates += [
                    (score + token_scores[token], [*ids, token]) for token in top_tokens
                ]
            candidates.sort(reverse=True)
            finished += [
                beam
                for beam in candidates[:7]
                if beam[1][-1] == END or len(beam[1]) == max_length
            ]
            beams = [beam for beam in candidates if beam[1][-1] != END][:7]
        return decode(
            max(finished, key=lambda beam: beam[0] / (len(beam[1]) - 1) ** 2)[1]
        )
