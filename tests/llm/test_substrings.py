import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from pairprep.llm.substrings import remove_repeats
from pairprep.llm.suffix_tree import Subtrees, assign_groups
from pairprep.session import create_small_dataframe
from pairprep.storage import materialize
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    blank_words,
    collect_by_id,
    make_documents,
    apply_random_edits,
    generate_text,
)
from tests.support.compare import assert_same_rows


def reference_coverage(texts, window):
    """Yield ``(word, is_duplicate)`` pairs for each text, flagging words in a repeated n-gram."""
    doc_words = [blank_words(text, lower=False) for text in texts]
    doc_ngrams = [
        list(zip(*(words[offset:] for offset in range(window)))) for words in doc_words
    ]
    counts = Counter(ngram for ngrams in doc_ngrams for ngram in ngrams)
    for words, ngrams in zip(doc_words, doc_ngrams):
        covered = {
            start + n
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for n in range(window)
        }
        yield [(word, i in covered) for i, word in enumerate(words)]


def assert_equals_brute_force(spark, texts, window, **options):
    rows_by_id = collect_by_id(
        remove_repeats(make_documents(spark, texts), window, **options)
    )
    assert len(rows_by_id) == len(texts)
    for doc_id, words in enumerate(reference_coverage(texts, window)):
        row = rows_by_id[doc_id]
        expected_words = [word for word, is_duplicate in words if not is_duplicate]
        runs = groupby(range(len(words)), lambda i: words[i][1])
        spans = [list(run) for is_duplicate, run in runs if is_duplicate]
        assert blank_words(row["text"], lower=False) == expected_words
        assert (row["n_words"], row["n_removed"]) == (
            len(words),
            len(words) - len(expected_words),
        )
        assert row["removed"] == [
            {"first_word": span[0], "words": len(span)} for span in spans
        ]
        assert spans or row["text"] == texts[doc_id]


@given(st.lists(st.tuples(*[st.integers(-1, 1)] * 3), min_size=1))
def test_subtree_nodes_match_common_prefixes(paths):
    trees = Subtrees(list(np.transpose(paths)))
    leaf_paths = [paths[leaf] for leaf in trees.leaves]
    assert leaf_paths == sorted(paths)
    for depth in (1, 2, 3):
        prefixes = [path[:depth] for path in leaf_paths]
        is_first_occurrence = [
            prefixes.index(prefix) == i for i, prefix in enumerate(prefixes)
        ]
        expected = list(zip(is_first_occurrence, map(prefixes.count, prefixes)))
        assert list(zip(*trees.nodes(depth))) == expected


def test_assign_groups_extends_prefixes_to_balance_skew(spark):
    # The suffixes fall into four equal sets that share zero, one, two or all three symbols.
    symbols = [f"if(id % 4 > {level}, -1, id) AS symbol_{level}" for level in range(3)]
    suffixes_df = materialize(
        spark.range(48_000).selectExpr("id", *symbols), "suffixes"
    )
    assignments = assign_groups(suffixes_df, 3, group_suffixes=1_000).toArrow()
    assert (assignments["crowded"].to_numpy() == assignments["id"].to_numpy() % 4).all()
    assert np.bincount(assignments["group"].to_numpy()).max() < 1_200


def test_removes_duplicate_documents_passages_and_phrases_at_exact_word_boundaries(
    spark,
):
    texts = [generate_text(400, "copy")] * 3 + [
        apply_random_edits(generate_text(600, "near"), 6, seed) for seed in range(4)
    ]
    for length in (33, 34, 35, 36, 47, 70):
        passage = generate_text(length, length)
        texts += [
            f"{generate_text(length, variant)} {variant}\n{passage}\t{variant}{length}"
            for variant in "AB"
        ]
    texts += [
        f"{generate_text(40, 'own')} x {generate_text(40, 'own')}",
        generate_text(70, 70).upper(),
        "ab cd " * 18,
    ]
    texts += [
        generate_text(35, 35),
        "ab cd " * 17 + "ef",
        "one two three " * 13,
        *EDGE_CASE_TEXTS,
    ]
    assert_equals_brute_force(spark, texts, 35)


@pytest.mark.parametrize("window, alphabet", [(1, 3000), (2, 60), (7, 3), (12, 2)])
def test_removes_short_repeats_from_random_texts(spark, window, alphabet):
    rng = random.Random(window)
    texts = [
        " ".join(map(str, rng.choices(range(alphabet), k=size))) for size in range(80)
    ]
    assert_equals_brute_force(spark, texts, window, group_suffixes=100)


def test_removes_passage_shared_by_most_documents(spark):
    passage = generate_text(12, "everywhere")
    texts = [
        f"{generate_text(seed % 5, seed)} {passage} {generate_text(seed % 3, -seed)}"
        for seed in range(900)
    ]
    assert_equals_brute_force(
        spark, [*texts, generate_text(50, "other")], 9, group_suffixes=200
    )


def test_removes_duplicate_at_end_of_long_text(spark):
    long_text = " ".join(map(str, range(300_000)))
    rows_by_id = collect_by_id(
        remove_repeats(make_documents(spark, [long_text, long_text[-7 * 50 :]]))
    )
    assert rows_by_id[0]["removed"] == [{"first_word": 299_950, "words": 50}]
    assert (rows_by_id[0]["text"], rows_by_id[1]["text"]) == (
        long_text[: -7 * 50 + 1],
        " ",
    )


def test_handles_duplicate_rows_null_ids_and_column_collisions(spark):
    rows = [("a", "p q r")] * 2 + [
        ("a", " x\ty\np q r\n z "),
        (None, "p q r"),
        ("b", None),
    ]
    documents_df = create_small_dataframe(
        spark, rows, "name string, body string"
    ).selectExpr(
        "*",
        "1 AS key",
        "2 AS stretches",
        "3 AS text",
        "4 AS doc_id",
        "'old' AS n_removed",
    )
    deduplicated_df = remove_repeats(
        documents_df, 3, id_column="name", text_column="body"
    )
    assert deduplicated_df.columns == [*documents_df.columns, "n_words", "removed"]
    expected = [
        ("a", "", 3),
        ("a", "", 3),
        ("a", " x\ty\nz ", 3),
        (None, "p q r", 0),
        ("b", None, 0),
    ]
    assert_same_rows(
        deduplicated_df.select(documents_df.columns),
        [(*row[:2], 1, 2, 3, 4, row[2]) for row in expected],
    )


@pytest.mark.parametrize("texts", [[], [None], ["too short"] * 2])
def test_handles_input_without_a_full_window(spark, texts):
    assert_equals_brute_force(spark, texts, 35)
