import random
import re
import string
from collections import Counter, defaultdict
from itertools import combinations, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pairprep.llm.fm_index import WordIndex
from pairprep.llm.spelling import (
    group_variants,
    assign_cells,
    near_pairs,
    spelling_variants,
)
from pairprep.session import create_small_dataframe
from tests.llm.samples import EDGE_CASE_TEXTS, make_documents, generate_text
from tests.support.compare import assert_same_rows

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def extract_words(text):
    return re.findall("[a-zÀ-ÿ]+", (text or "").translate(_LOWER))


def are_one_edit_apart(word, other):
    if len(word) == len(other):
        return sum(char != other_char for char, other_char in zip(word, other)) == 1
    return any(other[:i] + other[i + 1 :] == word for i in range(len(other)))


def all_one_edit_pairs(words):
    sorted_words = sorted(words, key=lambda word: (len(word), word))
    return [pair for pair in combinations(sorted_words, 2) if are_one_edit_apart(*pair)]


def reference_spelling_groups(counts, min_length=7, min_count=2, ratio=10):
    counts = {
        word: n
        for word, n in counts.items()
        if len(word) >= min_length and n >= min_count
    }
    deletion_index = defaultdict(set)
    neighbors = defaultdict(set)
    preferred_forms = {}
    for word in counts:
        for i in range(len(word) + 1):
            deletion_index[word[:i] + word[i + 1 :]].add(word)
    for word, other in (
        pair for words in deletion_index.values() for pair in all_one_edit_pairs(words)
    ):
        neighbors[word].add(other)
        neighbors[other].add(word)
    for word, candidates in neighbors.items():
        most_frequent = min(
            candidates, key=lambda candidate: (-counts[candidate], candidate)
        )
        preferred_forms[word] = (
            most_frequent if counts[most_frequent] >= ratio * counts[word] else None
        )

    def find_root(word):
        return find_root(preferred_forms[word]) if preferred_forms.get(word) else word

    return [
        (
            word,
            preferred_forms.get(word),
            find_root(word),
            n,
            len(neighbors[word]),
            counts.get(preferred_forms.get(word)),
        )
        for word, n in counts.items()
    ]


def make_words_df(spark, words):
    return create_small_dataframe(spark, [(word,) for word in words], "word string")


@settings(deadline=None, max_examples=200)
@given(
    st.sampled_from(["ab", "a\0é🚀", "abcdefghi"]).flatmap(
        lambda alphabet: st.lists(
            st.text(alphabet, min_size=1, max_size=6), min_size=1, unique=True
        )
    )
)
def test_combined_search_schemes_find_each_pair_exactly_once(words):
    halves = [
        (word_id, start, end)
        for word_id, word in enumerate(words)
        for start, end in ((0, len(word) // 2), (len(word) // 2, len(word)))
        if start < end
    ]
    pairs = WordIndex(words).near(*np.transpose(halves))
    assert sorted((words[a], words[b]) for a, b in pairs.T) == sorted(
        all_one_edit_pairs(words)
    )


@pytest.mark.parametrize("shard_characters", [60, 1 << 20])
def test_near_pairs_matches_brute_force(spark, shard_characters):
    words = [
        "".join(letters)
        for length in range(1, 9)
        for letters in product("aé", repeat=length)
    ]
    pairs_df = near_pairs(make_words_df(spark, [*words, None, ""]), shard_characters)
    assert_same_rows(pairs_df, all_one_edit_pairs(words))


def test_words_with_common_prefix_are_split_into_bounded_cells(spark):
    rng = random.Random(0)
    words = {"internation" + "".join(rng.choices("abcd", k=5)) for _ in range(700)}
    cell_sizes_df = (
        assign_cells(make_words_df(spark, words), 800).groupBy("cell").count()
    )
    assert max(cell_sizes_df.toArrow()["count"].to_pylist()) <= 800 // 15
    assert_same_rows(
        near_pairs(make_words_df(spark, words), 800), all_one_edit_pairs(words)
    )


def test_group_variants_resolves_ties_and_long_chains(spark):
    chain = {"x" * (7 + step): 2 ** (step + 1) for step in range(9)}
    counts = Counter(
        chain, bandana=2, bandanz=4, bandané=4, bandanb=3, bandanc=1, bandan=99
    )
    result_df = group_variants(
        make_words_df(spark, [*counts.elements(), None, None, "", ""]), ratio=2
    )
    rows_by_word = {row.word: tuple(row)[1:] for row in result_df.collect()}
    assert rows_by_word["bandana"] == ("bandanz", "bandanz", 2, 3, 4)
    assert rows_by_word["bandanb"] == (None, "bandanb", 3, 3, None)
    assert rows_by_word["x" * 7] == ("x" * 8, "x" * 15, 2, 1, 4)
    assert_same_rows(result_df, reference_spelling_groups(counts, ratio=2))


def test_handles_edge_case_texts_duplicate_rows_and_column_collisions(spark):
    texts = [generate_text(3_000, seed, "fr") for seed in range(4)] * 2 + [
        "Écolier ÉCOLIER écolier"
    ]
    texts += [text for text in EDGE_CASE_TEXTS if len(text or "") < 20_000]
    documents_df = make_documents(spark, texts).selectExpr(
        "*", "1 AS word", "2 AS n", "3 AS form"
    )
    expected = reference_spelling_groups(
        Counter(word for text in texts for word in extract_words(text)), 3, 1, 3
    )
    assert any(form and root != form for _, form, root, *_ in expected)
    assert_same_rows(spelling_variants(documents_df, 3, 1, 3), expected)


def test_long_words_are_not_truncated(spark):
    long_word = "ab" * 1_500
    unmatched_word = "x" * 70_000
    result_df = spelling_variants(
        make_documents(spark, [long_word] * 20 + [f"{long_word}c {unmatched_word}"] * 2)
    )
    expected = [
        (long_word, None, long_word, 20, 1, None),
        (unmatched_word, None, unmatched_word, 2, 0, None),
    ]
    assert_same_rows(
        result_df, [*expected, (f"{long_word}c", long_word, long_word, 2, 1, 20)]
    )


@pytest.mark.parametrize("texts", [[], [None, "", "short"]])
def test_returns_empty_result_without_eligible_words(spark, texts):
    assert spelling_variants(make_documents(spark, texts)).collect() == []
