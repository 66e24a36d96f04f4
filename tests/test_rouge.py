import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pairprep.functions import rouge
from tests.support import plain

TEXTS = st.lists(st.sampled_from(["a", "b", "c", "d", "\n"]), max_size=40).map(" ".join)

# Target, prediction, and hand-computed F-measures for ROUGE-1, -2, -L and -Lsum.
WORKED_EXAMPLES = [
    ("the cat sat on the mat", "the cat on the mat", 10 / 11, 2 / 3, 10 / 11, 10 / 11),
    ("a b", "a a a", 0.4, 0.0, 0.4, 0.4),
    ("a b c d", "d c b a", 1.0, 0.0, 0.25, 0.25),
    ("a b\nc d", "c d\na b", 1.0, 2 / 3, 0.5, 1.0),
    ("CI/CD für", "ci cd f r", 1.0, 1.0, 1.0, 1.0),
    ("a", "", 0.0, 0.0, 0.0, 0.0),
    ("配置", None, 0.0, 0.0, 0.0, 0.0),
]


def assert_hit_counts_match(prediction, target):
    counts = rouge.count_hits(prediction, target, rouge.METRICS)
    for metric, scores in plain.rouge(prediction, target).items():
        assert counts[metric] == scores[0], metric


@settings(max_examples=1_000, deadline=None, database=None)
@given(TEXTS, TEXTS)
def test_hit_counts_match_reference(prediction, target):
    assert_hit_counts_match(prediction, target)


def test_hit_counts_match_when_lcs_table_exceeds_memory_limit():
    rng = random.Random(0)

    def generate_lines(*lengths):
        return "\n".join(
            " ".join(map(str, rng.choices(range(900), k=n))) for n in lengths
        )

    assert_hit_counts_match(generate_lines(5_000, 3), generate_lines(1_500, 700))


def test_rejects_unknown_metrics(spark):
    with pytest.raises(ValueError, match="rouge3"):
        rouge.rouge_counts("prediction", "target", ["rouge3"])
