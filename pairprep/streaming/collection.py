"""Streaming article collection from search replies and page fetches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pairprep import storage
from pairprep.functions.urls import HITS_PER_KEYWORD
from pairprep.operators import pages
from pairprep.operators.search import search_hits
from pairprep.sources import layouts
from pairprep.sources.keyed_table import KeyedTable
from pairprep.sources.lookup_table import LookupTable
from pairprep.streaming.feed import Feed
from pairprep.streaming.state import deduplicate_by_id

_ARTICLES_SCHEMA = (
    "reply_id bigint, hit_pos int, keyword string, title string, link string, snippet string, "
    "content string"
)


def current_page_texts(fetches: DataFrame, path: str | None = None) -> LookupTable:
    """Precompute each URL's text from a fetch log, so that micro-batches need not parse HTML.

    If ``path`` is given, later runs can reuse the table with ``LookupTable.open``.
    """
    texts = pages.page_texts(pages.latest_attempts(fetches))
    return LookupTable.write(texts.select("url", "status", "text"), "url", path)


def collect_articles(feed: Feed, text_lookup: LookupTable, path: str) -> StreamingQuery:
    """Append the articles of each incoming search reply, with content from ``current_page_texts``.

    Each micro-batch reads only the ``text_lookup`` buckets that can contain its links. It writes to
    its own output partition, which is overwritten on replay, so the write is idempotent.
    """

    @storage.releases_scratch
    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        hits = storage.materialize(batch_df, "hits")
        batch_texts = text_lookup.narrowed_to(hits.selectExpr("link AS url"))
        articles = pages.attach_content(hits, batch_texts, ["reply_id", "hit_pos"])
        articles.write.parquet(
            storage.join_path(path, f"batch={batch_id}"), mode="overwrite"
        )

    replies = deduplicate_by_id(feed.read(layouts.SEARCH_REPLIES), "reply_id")
    return feed.for_each_batch(search_hits(replies, HITS_PER_KEYWORD), append_batch)


def read_articles(spark: SparkSession, path: str) -> DataFrame:
    """Read the table that ``collect_articles`` appends to."""
    return spark.read.schema(_ARTICLES_SCHEMA).parquet(str(path)).drop("batch")


def article_store(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of each URL's latest text. An older attempt never replaces a newer one."""
    schema = "url string, fetch_id bigint, fetched_at timestamp, content string"
    return KeyedTable(spark, path, schema, ("url",), newest=pages.ATTEMPT_ORDER)


def update_article_store(feed: Feed, path: str) -> StreamingQuery:
    """Upsert fetch attempts into ``article_store``, even if out of order or arbitrarily late."""

    def upsert_batch(attempts: DataFrame, _batch_id: int) -> None:
        store = article_store(feed.spark, path)
        texts = pages.page_texts(pages.latest_attempts(attempts))
        store.upsert(texts.withColumn("content", pages.article_content()))
        feed.tidy(store)

    return feed.for_each_batch(feed.read(layouts.PAGE_FETCHES), upsert_batch)
