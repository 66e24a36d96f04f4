"""Readers for corpus tables, each a ``<name>.parquet`` file or directory in one data directory."""

from pyspark.sql import DataFrame, SparkSession

from pairprep.llm.columns import use_small_batches
from pairprep.sources.files import repartition_small_input
from pairprep.sources.tables import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``benchmark``, ``pages`` or ``conversations`` with all its columns."""
    return spark.read.parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``documents`` for a CPU-bound job: enable small batches and partition for all cores."""
    use_small_batches(spark)
    path = table_path(data_dir, "documents")
    return repartition_small_input(spark.read.parquet(path), path)
