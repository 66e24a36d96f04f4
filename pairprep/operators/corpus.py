"""Build a cleaned corpus from existing pairs and collected articles, without shuffling."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairprep.functions.missing import CONTENT_NOT_FOUND, NA_VALUES
from pairprep.functions.text import clean_text, lowercase
from pairprep.sources import layouts

OLD, NEW = "old", "new"
PAIR_COLUMNS = ("input", "output")


def transform_pair_columns(
    pairs: DataFrame, transform: Callable[[Column], Column]
) -> DataFrame:
    """Apply a column function to ``input`` and ``output``."""
    return pairs.withColumns(
        {column: transform(F.col(column)) for column in PAIR_COLUMNS}
    )


def clear_link_columns(pairs: DataFrame) -> DataFrame:
    """Set ``link`` and ``snippet`` to empty strings, overwriting any existing values."""
    return pairs.withColumns({"link": F.lit(""), "snippet": F.lit("")})


def blank_sentinels(
    articles: DataFrame, sentinels: Sequence[str] = (CONTENT_NOT_FOUND,)
) -> DataFrame:
    """Replace ``content`` with an empty string where it exactly matches one of ``sentinels``."""
    return (
        articles.replace(list(sentinels), "", subset=["content"])
        if sentinels
        else articles
    )


def nullify_missing_values(df: DataFrame) -> DataFrame:
    """Replace ``NA_VALUES`` with null in every string column, as a CSV round trip would."""
    return df.replace(list(NA_VALUES), None)


def drop_missing(pairs: DataFrame) -> DataFrame:
    """Drop rows with a null ``input`` or ``output``. Blank strings are kept."""
    return pairs.where("input IS NOT NULL AND output IS NOT NULL")


def align_pairs(pairs: DataFrame) -> DataFrame:
    """Map existing pairs to the corpus schema, keeping their extra columns."""
    pairs = layouts.PAIRS.conform(pairs)
    text_cols = [*PAIR_COLUMNS, "link", "snippet"]
    known_cols = {"origin", "row_id", "pair_id", *text_cols}
    extra_cols = [f"`{column}`" for column in pairs.columns if column not in known_cols]
    return clear_link_columns(pairs).select(
        F.lit(OLD).alias("origin"),
        F.col("pair_id").alias("row_id"),
        *text_cols,
        *extra_cols,
    )


def align_articles(articles: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Map articles to the corpus schema, with title as ``input`` and content as ``output``."""
    articles = layouts.ARTICLES.conform(articles)
    id_col = next(name for name in layouts.ARTICLES.ids if name in articles.columns)
    return articles.select(
        F.lit(NEW).alias("origin"),
        F.col(id_col).alias("row_id"),
        F.col("title").alias("input"),
        F.col("content").alias("output"),
        "link",
        "snippet",
        *carry,
    )


def union_corpora(pairs: DataFrame, articles: DataFrame) -> DataFrame:
    """Union pairs and articles, keyed by ``(origin, row_id)``, without filtering or deduplicating.

    Newly collected articles are identified only by a keyword file and a position within it. In
    that case the position columns become part of the key and are set to -1 for the pairs.
    """
    position_cols = [
        column for column in layouts.HIT_POSITION if column in articles.columns
    ]
    pair_rows = align_pairs(pairs).withColumns(dict.fromkeys(position_cols, F.lit(-1)))
    return pair_rows.unionByName(
        align_articles(articles, position_cols), allowMissingColumns=True
    )


def combine(
    pairs: DataFrame,
    articles: DataFrame,
    sentinels: Sequence[str] = (CONTENT_NOT_FOUND,),
) -> DataFrame:
    """Return the combined corpus, with missing values normalized to null.

    Add ``FETCH_FAILED`` to ``sentinels`` to also exclude failed fetches from training.
    """
    return nullify_missing_values(
        union_corpora(pairs, blank_sentinels(articles, sentinels))
    )


def combined_pairs(pairs: DataFrame) -> DataFrame:
    """Return the rows that ``combine`` produces for existing pairs."""
    return nullify_missing_values(align_pairs(pairs))


def combined_articles(articles: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Return the rows that ``combine`` produces for articles. Supports streaming DataFrames."""
    return nullify_missing_values(align_articles(blank_sentinels(articles), carry))


def clean(combined: DataFrame, lower: bool = True) -> DataFrame:
    """Drop incomplete pairs and clean the rest. Text emptied by cleaning is kept as ``''``."""
    cleaned = transform_pair_columns(drop_missing(combined), clean_text)
    return transform_pair_columns(cleaned, lowercase) if lower else cleaned


def unpivot_pairs(pairs: DataFrame, *id_cols: str) -> DataFrame:
    """Unpivot each pair into two ``(side, text)`` rows."""
    return pairs.unpivot(list(id_cols), list(PAIR_COLUMNS), "side", "text")
