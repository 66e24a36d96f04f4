"""Reports on crawl outcomes, by keyword and by web host."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairprep.functions.markup import SELECTORS
from pairprep.functions.missing import CONTENT_NOT_FOUND, is_present
from pairprep.functions.urls import url_host
from pairprep.operators.joins import salted_join, prefilter_by_keys
from pairprep.operators.pages import (
    ATTEMPT_ORDER,
    FAILED,
    NOT_FOUND,
    OK,
    latest_attempts,
    page_texts,
    classify_pages,
)
from pairprep.operators.search import unpack_hits

# 2^14 registers give a standard error of 0.8%.
_SKETCH_BITS = 14


def keyword_yield(results: DataFrame, fetches: DataFrame) -> DataFrame:
    """Count hits by their latest fetch outcome for each row of ``keyword_results``.

    Pages are parsed map-side, so only a status and a flag per attempt are shuffled.
    """
    hits = unpack_hits(results).select(
        "keyword",
        "entries",
        "hit_pos",
        "link",
        is_present(F.col("title")).alias("has_title"),
    )
    texts = page_texts(
        prefilter_by_keys(fetches, hits.selectExpr("link AS url"), ["url"])
    )
    has_text = is_present(F.col("text")) & (F.col("text") != CONTENT_NOT_FOUND)
    attempts = texts.select("url", *ATTEMPT_ORDER, "status", has_text.alias("has_text"))
    outcomes = latest_attempts(attempts).selectExpr("url AS link", "status", "has_text")
    hit_outcomes = salted_join(hits, outcomes, "link", ["keyword", "hit_pos"])
    all_keywords = results.select("keyword", "entries")
    return (
        hit_outcomes.unionByName(all_keywords, allowMissingColumns=True)
        .groupBy("keyword", "entries")
        .agg(
            F.count("hit_pos").alias("hits"),
            F.expr(
                f"count(hit_pos) FILTER (WHERE nvl(status, '{FAILED}') = '{FAILED}') AS failed"
            ),
            F.expr(f"count_if(status = '{NOT_FOUND}') AS not_found"),
            F.expr(f"count_if(status = '{OK}') AS extracted"),
            F.expr("count_if(has_title AND has_text) AS usable"),
        )
    )


def host_fetch_report(fetches: DataFrame) -> DataFrame:
    """Count each host's fetch attempts, and its URLs by their latest outcome.

    Pages are classified map-side, so no HTML is shuffled.
    """
    outcome = F.coalesce("selector", "status").alias("outcome")
    attempts = classify_pages(fetches).select("url", *ATTEMPT_ORDER, outcome).distinct()
    url_stats = attempts.groupBy("url").agg(
        F.count("*").alias("attempts"),
        F.expr(f"count_if(outcome = '{FAILED}') AS failed_attempts"),
        F.max_by("outcome", F.struct(*ATTEMPT_ORDER)).alias("outcome"),
    )
    return url_stats.groupBy(url_host(F.col("url")).alias("host")).agg(
        F.sum("attempts").alias("attempts"),
        F.sum("failed_attempts").alias("failed_attempts"),
        F.count("*").alias("urls"),
        *(F.expr(f"count_if(outcome = '{name}') AS by_{name}") for name in SELECTORS),
        *(
            F.expr(f"count_if(outcome = '{name}') AS {name}")
            for name in (NOT_FOUND, FAILED)
        ),
    )


def _distinct_estimate(column: str) -> Column:
    # Hash the values first because the HLL sketch ignores empty strings.
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64(column), _SKETCH_BITS))


def link_count_estimate(hits: DataFrame) -> DataFrame:
    """Estimate distinct links and keywords per host with HLL sketches, in a single shuffle."""
    return (
        hits.where("link IS NOT NULL")
        .groupBy(url_host(F.col("link")).alias("host"))
        .agg(
            _distinct_estimate("link").alias("links"),
            _distinct_estimate("keyword").alias("keywords"),
        )
    )
