import pytest

from pairprep.queries import corpus, corpus_sql
from tests.support import plain
from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.dataset import content, newest

SQL_EQUIVALENTS = {
    corpus.constant_columns: corpus_sql.PAIRS_WITH_EMPTY_LINKS,
    corpus.blank_sentinel: corpus_sql.ARTICLES_WITH_BLANKED_SENTINEL,
    corpus.align_schema: corpus_sql.ALIGNED_ARTICLES,
    corpus.union_corpora: corpus_sql.STACKED_CORPORA,
    corpus.na_to_null: corpus_sql.PAIRS_WITH_NULLS,
    corpus.drop_missing: corpus_sql.COMPLETE_ROWS,
    corpus.null_profile: corpus_sql.NULL_PROFILE,
    corpus.html_unescape: corpus_sql.UNESCAPED_ARTICLES,
    corpus.strip_tags: corpus_sql.ARTICLES_WITHOUT_TAGS,
    corpus.collapse_whitespace: corpus_sql.ARTICLES_WITH_SINGLE_SPACES,
    corpus.strip_edges: corpus_sql.TRIMMED_ARTICLES,
    corpus.lowercase: corpus_sql.LOWER_CASE_ARTICLES,
    corpus.clean_text: corpus_sql.CLEANED_PAIRS,
    corpus.prepare_corpus: corpus_sql.PREPARED_CORPUS,
    corpus.corpus_row_audit: corpus_sql.ROW_AUDIT,
    corpus.corpus_funnel: corpus_sql.FUNNEL,
    corpus.cleaning_impact: corpus_sql.CLEANING_IMPACT,
    corpus.csv_sink: corpus_sql.ARTICLES_THROUGH_CSV,
}


@pytest.mark.parametrize("query", SQL_EQUIVALENTS)
def test_query_matches_sql_equivalent(spark, data, query):
    assert_matches_sql(query(spark, data.path), data, SQL_EQUIVALENTS[query])


def test_csv_file_report(spark, data):
    expected = []
    for file in data.rows("corpus_files"):
        status, records, rejected = plain.corpus_file(file.body)
        null_counts = (
            sum(record[column] is None for record in records) for column in (0, 1)
        )
        complete = sum(None not in record[:2] for record in records)
        expected.append(
            (file.file_id, status, len(records), rejected, *null_counts, complete)
        )
    assert_same_rows(corpus.csv_file_report(spark, data.path), expected)


def test_repair_failed_articles(spark, data):
    latest_successes = newest(
        (
            row
            for row in data.rows("page_fetches")
            if row.error is None and row.html is not None
        ),
        lambda fetch: fetch.url,
        lambda fetch: (fetch.fetched_at, fetch.fetch_id),
    )
    expected = []
    for row in data.rows("scraped_articles"):
        fetch = latest_successes.get(row.link) if row.content == plain.FAILED else None
        repaired = (content(fetch), fetch.fetch_id) if fetch else (row.content, None)
        expected.append((row.article_id, row.title, row.link, row.snippet, *repaired))
    assert_same_rows(corpus.repair_failed_articles(spark, data.path), expected)
