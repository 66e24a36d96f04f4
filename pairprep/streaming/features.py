"""Streaming token feature extraction from incoming articles."""

from pyspark.sql.streaming import StreamingQuery

from pairprep.functions.tokens import MAX_LENGTH
from pairprep.functions.vocabulary import Vocabulary
from pairprep.operators.corpus import PAIR_COLUMNS, clean, combined_articles
from pairprep.operators.features import seq2seq_features
from pairprep.sources import layouts
from pairprep.streaming.feed import Feed


def append_features(
    feed: Feed, path: str, vocabulary: Vocabulary, max_length: int = MAX_LENGTH
) -> StreamingQuery:
    """Clean and tokenize each incoming article as the batch jobs do, without state or a shuffle."""
    cleaned = clean(combined_articles(feed.read(layouts.STORED_ARTICLES)))
    pairs = cleaned.selectExpr("row_id AS article_id", *PAIR_COLUMNS)
    return feed.append_to(seq2seq_features(pairs, vocabulary, max_length), path)
