"""The text model interface, and settings for generation and training."""

import functools
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from types import MappingProxyType
from typing import Any

ORIGINAL, FINE_TUNED = "original", "fine_tuned"

Settings = Mapping[str, Any]

# Generation settings for sample outputs, evaluation and interactive use.
SAMPLE_SETTINGS: Settings = MappingProxyType(
    {"max_length": 200, "early_stopping": True}
)
EVALUATION_SETTINGS: Settings = MappingProxyType(
    {"max_input_length": 512, "max_length": 150, "early_stopping": True}
)
INTERACTIVE_SETTINGS: Settings = MappingProxyType(
    {
        "max_length": 200,
        "early_stopping": True,
        "do_sample": False,
        "num_beams": 7,
        "no_repeat_ngram_size": 2,
        "length_penalty": 2.0,
        "repetition_penalty": 1.1,
    }
)
# Defaults for a fine-tuned network, unless the caller overrides them. Its context is only two
# tokens, so without these it would loop, drift from the question or stop after one sentence.
TUNED_DEFAULTS: Settings = MappingProxyType(
    {
        "min_length": 80,
        "no_repeat_ngram_size": 4,
        "repetition_penalty": 1.3,
        "encoder_repetition_penalty": 2.0,
    }
)


@dataclass(frozen=True)
class TrainingSettings:
    """Training hyperparameters. Each trainer uses those that apply to its model type.

    Each epoch is split across ``width`` parallel tasks, which merge their updates about ``rounds``
    times if they have enough steps. If ``width`` is None, it scales with the number of examples.
    """

    epochs: int = 3
    batch_size: int = 4
    validation_batch_size: int = 8
    warmup_steps: int = 500
    weight_decay: float = 0.01
    learning_rate: float = 0.2
    seed: int = 42
    width: int | None = None
    rounds: int = 4
    logging_steps: int = 10

    def __post_init__(self) -> None:
        counts = self.batch_size, self.rounds, self.logging_steps, self.width
        if any(count is not None and count < 1 for count in counts):
            raise ValueError(
                "The batch size, width, rounds and logging steps must be at least 1"
            )


# Called as ``generate(prompts, **settings)``; returns one answer per prompt.
Generate = Callable[..., list[str]]
# Called with the matrices ``input_ids``, ``attention_mask`` and ``labels``; returns a matrix with
# the loss of each label.
Score = Callable[..., Any]


@dataclass(frozen=True)
class Model:
    """A picklable, lazily loaded text generator.

    ``load`` runs once per Python worker, and the generator receives up to ``batch_size`` prompts
    per call. Copies of a ``Model`` compare equal, so a worker can cache it across tasks.
    """

    load: Callable[[], Generate] = field(compare=False)
    batch_size: int = field(default=32, compare=False)
    identity: uuid.UUID = field(default_factory=uuid.uuid4, init=False, repr=False)

    def answer(self, prompts: list[str], settings: Settings) -> list[str]:
        answers: list[str] = []
        for start in range(0, len(prompts), self.batch_size):
            batch = prompts[start : start + self.batch_size]
            answers.extend(_load_cached_model(self)(batch, **settings))
            if len(answers) != start + len(batch):
                raise ValueError("A model must return exactly one answer per prompt")
        return answers


@functools.lru_cache(maxsize=4)
def _load_cached_model(model: Model) -> Generate:
    return model.load()
