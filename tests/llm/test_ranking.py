import math
from collections import Counter
from itertools import batched

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pairprep.llm import arrays, ranking
from pairprep.llm.range_search import PostingLists, RangeMaxima
from pairprep.llm.ranking import Bm25, add_to_index, rank_documents, search_index
from pairprep.session import create_small_dataframe
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents,
    plain_words,
    generate_text,
)
from tests.support.compare import assert_same_rows, get_physical_plan

TEXTS = (
    [generate_text(5 + n * 7 % 90, n) for n in range(150)]
    + [generate_text(40, "copy")] * 30
    + EDGE_CASE_TEXTS
)
QUERIES = [generate_text(1 + seed, f"query {seed}") for seed in range(25)] + [
    generate_text(9, "copy"),
    *EDGE_CASE_TEXTS,
]


def reference_ranking(rows, queries, count=20, k1=12, b=25):
    docs = [
        (doc_id, Counter(plain_words(text)))
        for doc_id, text in rows
        if plain_words(text)
    ]
    n_docs = len(docs)
    total_terms = sum(term_freqs.total() for _, term_freqs in docs)
    doc_freqs = Counter(term for _, term_freqs in docs for term in term_freqs)

    def score_term(term, term_freqs):
        idf = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[term] + 1)))
        length_norm = 100 - b + b * term_freqs.total() * n_docs // total_terms
        return idf * (
            10**9 * term_freqs[term] // (1000 * term_freqs[term] + k1 * length_norm)
        )

    for query_id, text in queries:
        query_terms = Counter(plain_words(text))
        scores = [
            (
                -sum(
                    query_terms[term] * score_term(term, term_freqs)
                    for term in query_terms
                    if term in term_freqs
                ),
                doc_id,
            )
            for doc_id, term_freqs in docs
        ]
        top_hits = sorted(hit for hit in scores if hit[0] < 0)[:count]
        for rank, (neg_score, doc_id) in enumerate(top_hits, start=1):
            yield query_id, rank, doc_id, -neg_score


def make_queries(spark, texts):
    return make_documents(spark, texts).toDF("query_id", "text")


def make_posting_lists(impacts):
    """Build posting lists from a term-by-document impact matrix, where 0 means no posting."""
    return PostingLists(
        np.nonzero(impacts)[1],
        impacts[impacts > 0],
        arrays.counts_to_offsets((impacts > 0).sum(axis=1)),
    )


@given(
    st.lists(
        st.lists(st.integers(0, 9), min_size=1, max_size=20), min_size=1, max_size=4
    )
)
def test_range_maxima_match_brute_force(lists):
    lists.sort(key=len, reverse=True)
    values = np.concatenate(lists)
    offsets = arrays.counts_to_offsets([len(items) for items in lists])
    ends = offsets[1:][arrays.row_indices(offsets)]
    spans = [
        (start, end + 1)
        for start in range(len(values))
        for end in range(start, ends[start])
    ]
    actual = RangeMaxima(values, offsets)(*np.transpose(spans))
    assert actual.tolist() == [values[start:end].max() for start, end in spans]


@settings(deadline=None)
@given(st.integers(0, 2**32), st.integers(1, 8), st.sampled_from([1, 3, 1000]))
def test_best_first_search_matches_exhaustive_scoring(seed, count, levels):
    rng = np.random.default_rng(seed)
    has_posting = rng.random((6, 70)) < rng.random((6, 1))
    impacts = rng.integers(1, levels + 1, has_posting.shape) * has_posting
    impacts[:, 0] = 1
    impacts = impacts[np.argsort(-(impacts > 0).sum(axis=1))]
    weights = rng.integers(0, 3, (5, 6))
    postings = make_posting_lists(impacts)
    query_terms = (*np.nonzero(weights), weights[weights > 0])
    expected = [
        (query_id, doc_id, scores[doc_id])
        for query_id, scores in enumerate(weights @ impacts)
        for doc_id in np.argsort(-scores, kind="stable")[:count]
        if scores[doc_id]
    ]
    assert list(zip(*postings.search(*query_terms, count)[0])) == expected
    min_scores = np.sort(weights @ impacts)[:, -4].clip(min=1) + rng.integers(2, size=5)
    expected_filtered = [hit for hit in expected if hit[2] >= min_scores[hit[0]]]
    assert (
        list(zip(*postings.search(*query_terms, count, min_scores)[0]))
        == expected_filtered
    )


@pytest.mark.parametrize("levels", [1, 1000])
def test_search_prunes_most_documents_even_with_tied_scores(levels):
    impacts = np.random.default_rng(0).integers(1, levels + 1, (2, 50_000))
    query_terms = np.array([[0, 0], [0, 1], [1, 50]])
    hits, n_scored = make_posting_lists(impacts).search(*query_terms, 10)
    assert (
        hits.document.tolist()
        == np.argsort(-query_terms[2] @ impacts, kind="stable")[:10].tolist()
    )
    assert n_scored < 1_000


def test_cross_shard_pruning_preserves_tie_breaking(monkeypatch):
    def search_spy(*args, original=PostingLists.search):
        hits, n_scored = original(*args)
        scored_counts.append(n_scored)
        return hits, n_scored

    def build_shard_batches(rows):
        doc_batch = pa.record_batch(list(zip(*rows)), ["doc_id", "text"])
        (postings,) = ranking._build_shards(
            [doc_batch], pa.array(["red"]), ranking.SHARD_POSTINGS
        )
        query_columns = {
            "block": 0,
            "weight": idf,
            "askers": [{"query": 7, "repeats": 1}],
        }
        for name, value in query_columns.items():
            postings = postings.append_column(name, pa.array([value] * len(postings)))
        return postings[:1], postings[1:]

    # Many scores tie and ties resolve to the smallest IDs, so put those in the last shard.
    term_freqs = np.random.default_rng(0).binomial(6, 0.25, 8_000)
    rows = [
        (-n, "red " * freq + "hay " * (6 - freq)) for n, freq in enumerate(term_freqs)
    ]
    idf = math.floor(1000 * math.log(16_002 / (2 * np.count_nonzero(term_freqs) + 1)))
    scored_counts = []
    monkeypatch.setattr(PostingLists, "search", search_spy)
    batches = (
        batch for shard in batched(rows, 200) for batch in build_shard_batches(shard)
    )
    actual = pa.Table.from_batches(
        ranking._search_shards(batches, 20, Bm25(), (8_000, 48_000))
    )
    expected = [
        (query_id, *hit) for query_id, _, *hit in reference_ranking(rows, [(7, "red")])
    ]
    assert [tuple(hit.values()) for hit in actual.to_pylist()] == expected
    assert len(scored_counts) == 40 and sum(scored_counts[-10:]) < scored_counts[0]


def test_ranking_matches_brute_force_without_cross_join(spark):
    result_df = rank_documents(
        make_documents(spark, TEXTS), make_queries(spark, QUERIES)
    )
    assert_same_rows(result_df, reference_ranking(enumerate(TEXTS), enumerate(QUERIES)))
    assert "Cartesian" not in get_physical_plan(
        result_df
    ) and "NestedLoop" not in get_physical_plan(result_df)


def test_ranking_is_independent_of_sharding_blocking_and_term_filter(
    spark, monkeypatch
):
    monkeypatch.setattr(ranking, "MAX_FILTER_BYTES", 0)
    monkeypatch.setattr(ranking, "_POSTINGS_PER_SALT", 20)
    input_dfs = make_documents(spark, TEXTS).repartition(3), make_queries(
        spark, QUERIES
    )
    result_df = rank_documents(
        *input_dfs, 3, Bm25(20, 75), shard_postings=700, block_terms=90
    )
    assert_same_rows(
        result_df, reference_ranking(enumerate(TEXTS), enumerate(QUERIES), 3, 20, 75)
    )


def test_incremental_index_matches_full_corpus_ranking(spark, tmp_path):
    for remainder in range(2):
        add_to_index(
            make_documents(spark, TEXTS).where(f"doc_id % 2 = {remainder}"), tmp_path
        )
    result_df = search_index(
        spark.read.parquet(str(tmp_path)), make_queries(spark, QUERIES), 5
    )
    assert_same_rows(
        result_df, reference_ranking(enumerate(TEXTS), enumerate(QUERIES), 5)
    )


def test_handles_string_and_null_ids_duplicates_column_collisions_and_long_text(spark):
    long_text = "hay " * 400_000 + "needle"
    doc_rows = [("b", "red fox"), ("b", "red fox"), ("a", "Red hen"), ("é", long_text)]
    query_rows = [("q", "red"), ("r", "needle fox")]
    colliding_columns = [
        "1 AS doc_id",
        "2 AS term",
        "3 AS score",
        "4 AS shard",
        "5 AS text",
        "6 AS query",
    ]
    schema = "name string, body string"
    input_dfs = (
        create_small_dataframe(spark, [*rows, (None, "red")], schema).selectExpr(
            "*", *colliding_columns
        )
        for rows in (doc_rows, query_rows * 2)
    )
    column_names = {
        "id_column": "name",
        "text_column": "body",
        "query_id": "name",
        "query_text": "body",
    }
    assert_same_rows(
        rank_documents(*input_dfs, **column_names),
        reference_ranking(doc_rows, query_rows),
    )


@pytest.mark.parametrize(
    "texts, queries", [([], ["a"]), (["a"], []), ([None, "b"], ["a", None])]
)
def test_returns_no_rows_when_nothing_matches(spark, texts, queries):
    assert (
        rank_documents(
            make_documents(spark, texts), make_queries(spark, queries)
        ).collect()
        == []
    )
