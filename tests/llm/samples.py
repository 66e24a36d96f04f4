"""Small test corpora. All texts, including the edge cases, are synthetic."""

import random
import re
import string

from pairprep.session import create_small_dataframe

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
SYLLABLES = {
    "en": "th er on an ing ed ly wh sh ea".split(),
    "de": "sch ung keit ß ü ö ei ch pf tz".split(),
    "fr": "é è eau oi ç aux que ier ou ê".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "one\0two\x1cthree\xa0four",
    "ÉCOLE école İ ẞ",
    "🚀 配置 🚀",
    "x" * 70_000,
    "a b c",
    "a  b\nc",
    "... !!! 123",
    "la " * 5_000,
    "a\n\na\na \n \n ",
]


def blank_words(text, lower=True):
    text = text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text.translate(_LOWER) if lower else text)


def plain_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
    )


def generate_text(num_words, seed, lang="en"):
    rng = random.Random(f"{lang} {seed}")
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return " ".join(words)


def apply_random_edits(text, num_edits, seed):
    """Apply ``num_edits`` random word substitutions, deletions or insertions."""
    rng, words = random.Random(seed), text.split()
    for edit_index in range(num_edits):
        position = rng.randrange(len(words))
        new_word = f"new{seed}x{edit_index}"
        words[position : position + 1] = rng.choice(
            [[new_word], [], [new_word, words[position]]]
        )
    return " ".join(words)


def make_documents(spark, texts):
    return create_small_dataframe(
        spark, list(enumerate(texts)), "doc_id bigint, text string"
    )


def collect_by_id(df):
    return {row["doc_id"]: row for row in df.toArrow().to_pylist()}
