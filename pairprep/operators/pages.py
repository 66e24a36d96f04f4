"""Fetch linked pages and extract their article text."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairprep.functions.barriers import evaluate_once, drop_null_rows
from pairprep.functions.charsets import decode_page
from pairprep.functions.markup import container_selector, extract_article
from pairprep.functions.missing import CONTENT_NOT_FOUND, FETCH_FAILED
from pairprep.functions.text import clean_text, lowercase
from pairprep.operators.joins import salted_join, prefilter_by_keys
from pairprep.operators.logs import latest_per_key

OK = "ok"
NOT_FOUND = "not_found"
FAILED = "failed"
ATTEMPT_ORDER = ("fetched_at", "fetch_id")

# A fetch function adds ``fetch_id``, ``html`` and ``error`` to a DataFrame of distinct ``url``
# values. It may evaluate its input more than once. See also ``sources.web.live_fetch``.
Fetch = Callable[[DataFrame], DataFrame]


def latest_attempts(fetches: DataFrame) -> DataFrame:
    """Return the latest fetch attempt for each URL, whether or not it succeeded."""
    return latest_per_key(fetches, ["url"], ATTEMPT_ORDER)


def stored_fetch(fetches: DataFrame) -> Fetch:
    """Return a fetch function that looks up each URL's latest logged attempt."""

    def fetch(links: DataFrame) -> DataFrame:
        attempts = latest_attempts(prefilter_by_keys(fetches, links, ["url"]))
        # Attempts are already partitioned and sorted by URL, so a sort-merge join avoids
        # shuffling the pages again.
        responses = attempts.select("url", "fetch_id", "html", "error").hint("merge")
        fetched = links.join(responses, "url", "left")
        return fetched.withColumn(
            "error", F.nvl2("fetch_id", "error", F.lit("not_fetched"))
        )

    return fetch


def fetch_pages(links: DataFrame, fetch: Fetch) -> DataFrame:
    """Fetch each link once. Exactly one of the resulting ``html`` and ``error`` is null."""
    error = F.coalesce("error", F.when(F.isnull("html"), "no_body"))
    return fetch(links).withColumns({"html": _usable_html(), "error": error})


def _usable_html() -> Column:
    return F.when(F.isnull("error"), F.col("html"))


def _status(result_col: str) -> Column:
    return (
        F.when(F.col("failed"), FAILED)
        .when(F.isnull(result_col), NOT_FOUND)
        .otherwise(OK)
    )


def _parse_pages(
    pages: DataFrame, result_col: str, parse: Callable[[Column], Column]
) -> DataFrame:
    html = _usable_html()
    parsed = pages.withColumns({"failed": F.isnull(html), result_col: parse(html)})
    return parsed.withColumn("status", _status(result_col)).drop("html", "failed")


def classify_pages(pages: DataFrame) -> DataFrame:
    """Replace ``html`` with the page's ``status`` and the ``selector`` matching its main text."""
    return _parse_pages(pages, "selector", container_selector)


def page_texts(pages: DataFrame) -> DataFrame:
    """Replace ``html`` with the page's ``status`` and main ``text`` (null unless status is ok)."""
    return _parse_pages(pages, "text", extract_article)


def extract_articles(fetches: DataFrame) -> DataFrame:
    """Return one ``(fetch_id, content)`` row per logged fetch with extractable article text."""
    content = drop_null_rows(extract_article(_usable_html())).alias("content")
    return fetches.select("fetch_id", content).dropDuplicates(["fetch_id"])


def decode_responses(responses: DataFrame) -> DataFrame:
    """Replace the raw ``content`` and the header's ``charset`` with ``encoding`` and ``html``."""
    page = evaluate_once(decode_page(F.col("content"), F.col("charset")))
    decoded = responses.withColumn("page", page).drop("content", "charset")
    return decoded.select("*", "page.*").drop("page")


def decode_articles(responses: DataFrame) -> DataFrame:
    """Extract article text from raw responses, one ``(fetch_id, encoding, content)`` row each."""
    content = F.coalesce(
        extract_article(F.col("html")), F.lit(CONTENT_NOT_FOUND)
    ).alias("content")
    pages = decode_responses(responses.where("content IS NOT NULL"))
    return pages.select("fetch_id", "encoding", content).dropDuplicates(["fetch_id"])


def article_content() -> Column:
    """Return a ``page_texts`` row's text or a sentinel. Unmatched rows count as failed fetches."""
    sentinel = F.when(F.col("status") == NOT_FOUND, CONTENT_NOT_FOUND).otherwise(
        FETCH_FAILED
    )
    return F.coalesce("text", sentinel)


def attach_content(
    hits: DataFrame,
    texts: DataFrame,
    id_cols: Sequence[str],
    link_counts: DataFrame | None = None,
) -> DataFrame:
    """Join each hit to its link's ``content``. ``texts`` is ``page_texts`` of distinct URLs."""
    link_texts = texts.select(F.col("url").alias("link"), "status", "text")
    joined = salted_join(
        hits, link_texts, "link", id_cols, wide=True, key_counts=link_counts
    )
    return joined.select(*hits.columns, article_content().alias("content"))


def crawl_to_targets(pages: DataFrame) -> DataFrame:
    """Replace crawled ``html`` with a ``status`` and the cleaned, lowercased ``output``."""
    texts = page_texts(pages.withColumn("error", F.lit(None).cast("string")))
    return texts.withColumn("output", lowercase(clean_text(F.col("text")))).drop(
        "text", "error"
    )
