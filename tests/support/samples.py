"""Generate random strings from edge-case fragments for fuzzing parsers."""

import random


def generate_random_strings(fragments, count, max_fragments, seed=0):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(fragments, k=rng.randint(0, max_fragments)))
        for _ in range(count)
    ]
