"""Corpus pipeline: language and quality filtering, deduplication, decontamination, BPE encoding.

Run it with ``spark-submit corpus_pipeline.py TABLES OUTPUT``, where ``TABLES`` is a directory with
``documents.parquet`` and ``benchmark.parquet``. The first four stages filter rows and leave all
columns unchanged. Every stage returns an empty DataFrame for empty input.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairprep.functions.vocabulary import read_installed_tokenizer
from pairprep.llm import bpe, decontamination, jaccard, language, repetition
from pairprep.llm.columns import use_small_batches
from pairprep.llm.tables import read_corpus_table, read_documents
from pairprep.session import build_session
from pairprep.storage import materialize, releases_scratch


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the labelled rows and drop documents it cannot identify.

    Texts that are null, contain no letters or match no known language are dropped. Unlabelled rows
    are classified like any other row. If no row is labelled, the result is empty.
    """
    use_small_batches(spark)
    return language.drop_unidentified(docs, language.fit_language_model(docs))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, too short, repetitive or symbol-heavy."""
    use_small_batches(spark)
    return repetition.drop_low_quality(docs)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each near-duplicate cluster.

    Documents match when the Jaccard similarity of their five-word shingles is at least 80%.
    Duplicate rows are reduced to one. Rows with no id or no words never match and are kept.
    """
    use_small_batches(spark)
    return jaccard.drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents where at least 5% of the words overlap the benchmark; keep null texts."""
    use_small_batches(spark)
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ``ids``, token count and round-trip flag; null counts as empty."""
    use_small_batches(spark)
    tokenizer = bpe.Tokenizer.from_json(spark, read_installed_tokenizer())
    encoded = docs.select("doc_id", tokenizer.encode_and_check("text").alias("tokens"))
    return encoded.select(
        "doc_id",
        "tokens.ids",
        F.expr("bigint(size(tokens.ids)) AS n_tokens"),
        "tokens.round_trip",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_rules", keep_good_quality),
    ("jaccard_join", keep_one_per_group),
    ("decontamination", keep_uncontaminated),
    ("bpe", encode),
]


@releases_scratch
def _materialize_final_stage(
    spark: SparkSession, sf_dir: str, stages: list
) -> DataFrame:
    """Materialize the last stage's output, then release the previous stage's scratch table."""
    *upstream, (name, stage) = stages
    docs = (
        _materialize_final_stage(spark, sf_dir, upstream)
        if upstream
        else read_documents(spark, sf_dir)
    )
    return materialize(stage(spark, docs, sf_dir), name)


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages in order to ``documents``.

    Each result is written as Parquet to shared storage and read back as the next stage's input.
    At most two intermediate copies of the corpus exist at a time.
    """
    return _materialize_final_stage(spark, sf_dir, STAGES)


if __name__ == "__main__":
    tables, output = sys.argv[1:]
    run(build_session("corpus-pipeline"), tables).write.parquet(output)
