import time
import tracemalloc
from collections import Counter
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from pairprep.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    prepare_block,
    search_shard,
)
from pairprep.llm.suffix_array import build_lcp_array, build_suffix_array
from pairprep.session import create_small_dataframe
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    plain_words,
    generate_text,
)
from tests.support.compare import assert_same_rows, get_physical_plan
from tests.support.samples import generate_random_strings


def benchmark(spark, items):
    return create_small_dataframe(spark, items, "item_id bigint, text string")


def maximal_matches(words, items, window):
    for item_id, item_words in (
        (item_id, plain_words(text)) for item_id, text in set(items)
    ):
        for start in range(len(words)):
            for item_start in range(len(item_words)):
                word_matches = map(str.__eq__, words[start:], item_words[item_start:])
                length = [*word_matches, False].index(False)
                extends_left = (
                    start
                    and item_start
                    and words[start - 1] == item_words[item_start - 1]
                )
                if length >= min(window, len(item_words)) and not extends_left:
                    yield start, length, str(item_id), item_start


@given(st.lists(st.integers(0, 3)))
def test_suffix_array_is_sorted_with_correct_lcp(word_ids):
    tokens = [*word_ids, 0]
    suffix_array = build_suffix_array(np.array(tokens)).tolist()
    assert sorted(suffix_array) == [
        position for position, token in enumerate(tokens) if token
    ]
    suffixes = [
        tokens[position : tokens.index(0, position)] for position in suffix_array
    ]
    assert suffixes == sorted(suffixes)
    lcp = build_lcp_array(np.array(tokens), np.array(suffix_array, int))
    assert lcp.tolist() == [
        len(commonprefix(pair)) for pair in zip([[], *suffixes], suffixes)
    ]


@pytest.mark.parametrize(
    "block_bytes", [1 << 20, 200], ids=["one block", "several blocks"]
)
def test_find_contamination_matches_brute_force(spark, block_bytes):
    fragments = ["a ", "B, ", "b\n", "é-", "a "]
    items = list(
        enumerate(
            [*generate_random_strings(fragments, 30, 14, seed=1), None, "?!", "a " * 12]
        )
    )
    items += [items[0], (0, "é é a b")]
    texts = [
        *EDGE_CASE_TEXTS[:8],
        *generate_random_strings([*fragments, "other "], 200, 30),
        "a " * 60,
        "a " * 60,
    ]
    result_df = find_contamination(
        make_documents(spark, texts),
        benchmark(spark, items),
        5,
        block_bytes=block_bytes,
    )
    rows_by_id = collect_by_id(result_df)
    assert len(rows_by_id) == result_df.count() == len(texts)
    for doc_id, words in enumerate(map(plain_words, texts)):
        expected, row = sorted(maximal_matches(words, items, 5)), rows_by_id[doc_id]
        spans = {(start, start + length) for start, length, *_ in expected}
        outermost_spans = [
            (a, b) for a, b in spans if sum(c <= a and b <= d for c, d in spans) == 1
        ]
        matches = [tuple(match.values()) for match in row["matches"]]
        assert [(start, start + length) for start, length, *_ in matches] == sorted(
            outermost_spans
        )
        assert set(matches) <= set(expected)
        assert row["item_ids"] == sorted({item_id for _, _, item_id, _ in expected})
        hit_positions = {
            position
            for start, length, *_ in expected
            for position in range(start, start + length)
        }
        assert (row["n_words"], row["n_hit"]) == (len(words), len(hit_positions))


def test_drops_only_documents_with_at_least_five_percent_overlap(spark):
    item_words = generate_text(40, "item", "fr").split()
    overlapping_texts = [
        f"{generate_text(num_clean, 0)} {' '.join(item_words[5 : 5 + num_copied])}"
        for num_clean, num_copied in ((247, 13), (248, 13), (0, 12))
    ]
    rows = [
        (text, "clash", None)
        for text in (
            *overlapping_texts,
            overlapping_texts[1],
            None,
            generate_text(100_000, 1),
        )
    ]
    df = create_small_dataframe(
        spark, rows, "text string, contaminated string, matches int"
    )
    clean_df = drop_contaminated(df, benchmark(spark, [(None, " ".join(item_words))]))
    assert_same_rows(clean_df, rows[1:])
    assert "Exchange" not in get_physical_plan(clean_df)


def test_duplicate_texts_do_not_skew_partitions_with_multi_block_benchmark(
    spark, configure
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        }
    )
    items = [(item_id, generate_text(15, item_id, "fr")) for item_id in range(6)]
    contaminated_text = " and ".join(text for _, text in items)
    df = make_documents(
        spark, [contaminated_text] * 8_000 + [None, generate_text(50, 0)]
    )
    result_df = find_contamination(
        df, benchmark(spark, items), block_bytes=len(contaminated_text)
    )
    rows = result_df.selectExpr("n_hit", "spark_partition_id() AS task").collect()
    assert Counter(row.n_hit for row in rows) == {90: 8_000, 0: 2}
    assert max(Counter(row.task for row in rows).values()) < 5_000


def test_empty_tables(spark):
    assert find_contamination(
        make_documents(spark, []), benchmark(spark, [(1, "a")])
    ).isEmpty()
    result_df = find_contamination(
        make_documents(spark, ["a b", None]), benchmark(spark, [])
    )
    assert_same_rows(
        result_df.drop("text"), [(0, 2, 0, [], [], False), (1, 0, 0, [], [], False)]
    )


def make_benchmark_block(items):
    ids = [str(index) for index in range(len(items))]
    return prepare_block(pa.table({"item_id": ids, "text": items}), 13)


def test_memory_is_bounded_when_all_items_share_a_preamble():
    preamble = generate_text(15, "preamble", "de")
    block = make_benchmark_block(
        [
            f"{preamble} {index} {generate_text(10, index, 'fr')}"
            for index in range(10_000)
        ]
    )
    texts = pa.array(
        [
            f"{generate_text(130, n)} {preamble} {generate_text(130, -n)}"
            for n in range(50)
        ]
        * 40
    )
    tracemalloc.start()
    counts = Counter()
    for chunk in search_shard(texts, block, list_items=True):
        assert chunk.nbytes < 8 << 20
        list_lengths = (
            chunk.field(name).value_lengths().to_pylist()
            for name in ("matches", "item_ids")
        )
        counts.update(zip(chunk.field("n_hit").to_pylist(), *list_lengths))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert counts == {(15, 1, 10_000): 2_000} and peak_bytes < 100 << 20


@pytest.mark.parametrize("distinct_words", [1, 100_000])
def test_long_item_search_runs_in_subquadratic_time(distinct_words):
    item_text = " ".join(f"w{index % distinct_words}" for index in range(100_000))
    start_time = time.process_time()
    ((result,),) = search_shard(
        pa.array([f"before {item_text} after"]), make_benchmark_block([item_text]), True
    )
    assert time.process_time() - start_time < 10
    assert [tuple(match.values()) for match in result["matches"].as_py()] == [
        (1, 100_000, "0", 0)
    ]
