from collections import Counter

import pytest

from pairprep.llm.repetition import drop_low_quality, measure_quality, quality
from pairprep.session import create_small_dataframe
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    blank_words,
    make_documents,
    generate_text,
)
from tests.support.compare import apply, assert_same_rows, get_physical_plan
from tests.support.samples import generate_random_strings


def words_in_repeated_ngrams(words, n):
    ngrams = [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]
    counts = Counter(ngrams)
    positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(n)
    }
    return [words[pos] for pos in positions]


def words_in_previously_seen_ngrams(words, n):
    first_seen = {}
    ngrams = (tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    repeat_starts = [
        i for i, ngram in enumerate(ngrams) if first_seen.setdefault(ngram, i) < i
    ]
    return [
        words[pos] for pos in {i + offset for i in repeat_starts for offset in range(n)}
    ]


def brute_force(text):
    words = blank_words(text, lower=False)
    lines = (text or "").split("\n")
    duplicate_lines = [
        line for i, line in enumerate(lines) if blank_words(line) and line in lines[:i]
    ]

    def char_fraction(subset):
        return len("".join(subset)) / max(len("".join(words)), 1)

    return {
        "n_words": len(words),
        "word_chars": len("".join(words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(duplicate_lines),
        "n_repeat_words": len(words_in_repeated_ngrams(words, 3)),
        "base_failed": len(words) < 50
        or 2 * len(words_in_repeated_ngrams(words, 3)) > len(words),
        "line_coverage": char_fraction(blank_words(" ".join(duplicate_lines))),
        **{
            f"ngram_coverage_{n}": char_fraction(words_in_repeated_ngrams(words, n))
            for n in (3, 5, 7, 10)
        },
        **{
            f"surplus_coverage_{n}": char_fraction(
                words_in_previously_seen_ngrams(words, n)
            )
            for n in (3, 5, 7, 10)
        },
    }


def test_quality_metrics_match_brute_force(spark):
    fragments = ["a ", "A ", "bé ", "🚀\n", "a b c d e ", "\n", "\r\n", "#<", " "]
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_random_strings(fragments, 3_000, 70),
        generate_text(200_000, 0),
    ]
    for text, metrics in zip(texts, apply(spark, quality, texts), strict=True):
        assert not (metrics.pop("kept") and metrics["base_failed"])
        assert metrics == pytest.approx(brute_force(text)), text


def test_rules_reject_low_quality_text_and_keep_prose(spark):
    long_words = " ".join(f"{'long' * 8}{i}" for i in range(10))
    distinct_words = [f"w{i}" for i in range(50)]
    valid_texts = [
        generate_text(400, 0),
        " ".join(distinct_words),
        f"Read more\n{generate_text(100, 1)}\nRead more",
    ]
    valid_texts.append(
        f"{generate_text(60, 'quoted')} {generate_text(160, 5)} {generate_text(60, 'quoted')}"
    )
    low_quality_texts = [
        None,
        " ".join(distinct_words[1:]),
        "buy it now " * 40,
        f"{long_words} {generate_text(60, 2)} {long_words}",
        generate_text(60, 3) + "".join(f"\n{'menu' * 20}\n{i}" for i in range(8)),
        generate_text(80, 4).replace(" ", " | "),
    ]
    df = create_small_dataframe(
        spark,
        [(text, "clash") for text in valid_texts * 2 + low_quality_texts],
        "text string, kept string",
    )
    assert_same_rows(
        drop_low_quality(df), [(text, "clash") for text in valid_texts * 2]
    )
    assert [row.kept for row in measure_quality(df).collect()] == [True] * 8 + [
        False
    ] * 6


def test_measure_quality_has_one_python_eval_and_handles_empty_input(spark):
    assert (
        get_physical_plan(measure_quality(make_documents(spark, ["a"]))).count(
            "EvalPython"
        )
        == 1
    )
    assert measure_quality(make_documents(spark, [])).isEmpty()


def test_rejects_frequently_repeated_phrase_but_keeps_passage_quoted_twice(spark):
    def make_text(prefix, count):
        return " ".join(f"{prefix}{i:03}" for i in range(count))

    repeated_phrase = " ".join(
        f"{make_text('aa', 10)} {make_text(f'{n:02}', 11)}" for n in range(24)
    )
    quoted_twice = " ".join(
        f"{make_text('aa', 120)} {make_text(f'{n:02}', 132)}" for n in range(2)
    )
    rejected, accepted = apply(spark, quality, [repeated_phrase, quoted_twice])
    assert (
        rejected["ngram_coverage_10"]
        == accepted["ngram_coverage_10"]
        == pytest.approx(10 / 21)
    )
    assert accepted["kept"] and not rejected["kept"] and not rejected["base_failed"]
