"""Queries that combine, clean and audit the corpus, end to end and as individual steps."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pairprep import storage
from pairprep.functions import text
from pairprep.operators import corpus, corpus_reports, profiles
from pairprep.plans import maintenance, preparation
from pairprep.sources import corpus_files
from pairprep.sources.files import write_rows
from pairprep.sources.tables import read_table, table_path

_TEXT_COLUMNS = ("input", "output", "link", "snippet", "topic")


def _read_pairs(spark: SparkSession, data_dir: str, spread: bool = False) -> DataFrame:
    return read_table(spark, data_dir, "legacy_pairs", spread)


def _read_articles(
    spark: SparkSession, data_dir: str, spread: bool = False
) -> DataFrame:
    return read_table(spark, data_dir, "scraped_articles", spread).drop("collected_at")


def combined_corpus(
    spark: SparkSession, data_dir: str, spread: bool = True
) -> DataFrame:
    """Combine the stored pairs and articles into one unfiltered corpus."""
    return corpus.combine(
        _read_pairs(spark, data_dir, spread), _read_articles(spark, data_dir, spread)
    )


def write_prepared_corpus(
    spark: SparkSession, data_dir: str, output_path: str
) -> DataFrame:
    """Run the preparation job on the stored pairs and articles."""
    input_paths = (
        table_path(data_dir, name) for name in ("legacy_pairs", "scraped_articles")
    )
    return preparation.prepare_corpus(spark, *input_paths, output_path).rows


def prepare_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cleaned training corpus from the legacy pairs and scraped articles."""
    return write_prepared_corpus(spark, data_dir, storage.scratch_path(spark, "corpus"))


def constant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set ``link`` and ``snippet`` to empty strings in the legacy pairs."""
    return corpus.clear_link_columns(_read_pairs(spark, data_dir))


def blank_sentinel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the content-not-found sentinel in the articles with an empty string."""
    return corpus.blank_sentinels(_read_articles(spark, data_dir))


def align_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the article columns to match the corpus schema."""
    return corpus.align_articles(_read_articles(spark, data_dir))


def union_corpora(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the pairs and articles without cleaning their values."""
    return corpus.union_corpora(
        _read_pairs(spark, data_dir), _read_articles(spark, data_dir)
    )


def na_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace NA strings in the legacy pairs with null."""
    return corpus.nullify_missing_values(_read_pairs(spark, data_dir))


def drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop rows with a missing input or output from the uncleaned combined corpus."""
    return corpus.drop_missing(combined_corpus(spark, data_dir, spread=False))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each text column of the combined corpus."""
    return profiles.null_profile(
        combined_corpus(spark, data_dir, spread=False), _TEXT_COLUMNS
    )


def _transform_article_texts(
    spark: SparkSession, data_dir: str, transform: Callable[[Column], Column]
) -> DataFrame:
    text_columns = (
        transform(F.col(name)).alias(name) for name in ("title", "snippet", "content")
    )
    return _read_articles(spark, data_dir).select("article_id", *text_columns)


def html_unescape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode HTML entities in the article text columns."""
    return _transform_article_texts(spark, data_dir, text.html_unescape)


def strip_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip HTML tags from the article text columns."""
    return _transform_article_texts(spark, data_dir, text.strip_tags)


def collapse_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse consecutive whitespace to a single space in the article text columns."""
    return _transform_article_texts(spark, data_dir, text.collapse_whitespace)


def strip_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim leading and trailing whitespace from the article text columns."""
    return _transform_article_texts(spark, data_dir, text.strip_edges)


def lowercase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase the article text columns."""
    return _transform_article_texts(spark, data_dir, text.lowercase)


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode entities, strip tags and normalize whitespace in the legacy pairs, preserving case."""
    pairs_df = _read_pairs(spark, data_dir, spread=True).select(
        "pair_id", *corpus.PAIR_COLUMNS
    )
    return corpus.transform_pair_columns(pairs_df, text.clean_text)


def corpus_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rows that preparation drops or that are unfit for training, each with a reason."""
    return corpus_reports.row_audit(
        _read_pairs(spark, data_dir, spread=True),
        _read_articles(spark, data_dir, spread=True),
    )


def corpus_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and characters per origin, before and after cleaning."""
    return corpus_reports.funnel(combined_corpus(spark, data_dir))


def cleaning_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much text each cleaning step changes or removes."""
    return corpus_reports.cleaning_impact(combined_corpus(spark, data_dir))


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the articles as CSV and read them back."""
    return write_rows(
        _read_articles(spark, data_dir), storage.scratch_path(spark, "articles.csv")
    )


def csv_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the status and accepted, rejected and incomplete record counts per source CSV file."""
    return corpus_files.file_report(
        read_table(spark, data_dir, "corpus_files", spread=True)
    )


def repair_failed_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the articles with failed fetches backfilled from later successful ones."""
    return maintenance.repair_failed_articles(
        _read_articles(spark, data_dir),
        read_table(spark, data_dir, "page_fetches"),
        storage.scratch_path(spark, "articles"),
    )
