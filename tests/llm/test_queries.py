import hashlib
import math
import struct
import zlib
from collections import Counter
from statistics import fmean

import pytest
import tokenizers

from pairprep.functions.vocabulary import read_installed_tokenizer
from pairprep.llm import queries, queries_sql
from tests.llm.samples import blank_words
from tests.llm.test_urls import plain_verdict
from tests.support.compare import assert_same_rows, collect_tuples

SQL_EQUIVALENTS = {
    queries.jaccard_join: queries_sql.JACCARD_COMPONENTS,
    queries.license_scan: queries_sql.LICENSE_PHRASES,
    queries.benchmark_overlap: queries_sql.BENCHMARK_HITS,
    queries.quality_report: queries_sql.REPETITION_COUNTS,
    queries.ranked_search: queries_sql.BEST_DOCUMENTS,
    queries.substring_dedup: queries_sql.WORDS_OUTSIDE_REPEATS,
}


def held_out(doc, n_folds):
    return zlib.crc32(str(doc.doc_id).encode()) % n_folds == 2


@pytest.mark.parametrize("query", SQL_EQUIVALENTS)
def test_query_matches_sql_equivalent(spark, corpus, query):
    expected = corpus.sql(SQL_EQUIVALENTS[query])
    assert_same_rows(query(spark, corpus.path).select(expected.column_names), expected)


def test_bpe_round_trip(spark, corpus):
    tokenizer = tokenizers.Tokenizer.from_buffer(read_installed_tokenizer())
    expected = []
    for doc in corpus.rows("documents"):
        ids = tokenizer.encode(doc.text or "", add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            tokenizer.decode(ids, False).encode(),
        )
        expected.append(
            (
                doc.doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert_same_rows(queries.bpe_round_trip(spark, corpus.path), expected)


def test_lm_scores(spark, corpus):
    rows = [(doc, [*blank_words(doc.text), None]) for doc in corpus.rows("documents")]
    counts = Counter(
        token for doc, tokens in rows if not held_out(doc, 7) for token in tokens
    )
    total = counts.total()
    expected = [
        (
            doc.doc_id,
            held_out(doc, 7),
            len(tokens),
            sum(token in counts for token in tokens),
            total,
        )
        + (
            math.fsum(
                math.log10((counts[token] + 1) / (total + len(counts) + 1))
                for token in tokens
            ),
        )
        for doc, tokens in rows
    ]
    scored_rows = collect_tuples(queries.lm_scores(spark, corpus.path))
    assert_same_rows([row[:6] for row in scored_rows], expected)
    assert all(-math.inf < row[6] < 0 for row in scored_rows)


def test_shard_assignment(spark, corpus):
    payloads = [
        (doc.doc_id, (doc.text or "").encode()) for doc in corpus.rows("documents")
    ]
    rows = queries.shard_assignment(spark, corpus.path).collect()
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text), "rows") for doc_id, text in payloads
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    assert sorted((row.slot, row.shard) for row in rows) == [
        divmod(n, 40) for n in range(len(rows))
    ]


def test_language_id(spark, corpus):
    documents = corpus.rows("documents")
    results = {
        row.doc_id: row for row in queries.language_id(spark, corpus.path).collect()
    }
    assert [results[doc.doc_id].held_out for doc in documents] == [
        held_out(doc, 4) for doc in documents
    ]
    eval_docs = [doc for doc in documents if held_out(doc, 4) and doc.lang and doc.text]
    is_correct = [results[doc.doc_id].lang_pred == doc.lang for doc in eval_docs]
    assert not documents or fmean(is_correct) > 0.97


def test_url_verdicts(spark, corpus):
    pages = corpus.rows("pages")
    results = {
        row[0]: row[1:5]
        for row in collect_tuples(queries.url_verdicts(spark, corpus.path))
    }
    assert len(results) == len(pages)
    for page in pages:
        *url_parts, verdict = plain_verdict(page.url)
        assert results[page.page_id] in [
            (*url_parts, verdict or fallback) for fallback in ("allow", "block")
        ]
