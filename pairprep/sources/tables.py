"""The standard tables, each stored as a ``<name>.parquet`` file or folder in one data folder."""

from pyspark.sql import DataFrame, SparkSession

from pairprep import storage
from pairprep.sources import layouts
from pairprep.sources.files import repartition_small_input

TABLES = {
    "keyword_files": layouts.FILE_BODIES,
    "search_replies": layouts.SEARCH_REPLIES,
    "page_fetches": layouts.PAGE_FETCHES,
    "pages": layouts.CRAWL,
    "scraped_articles": layouts.STORED_ARTICLES,
    "legacy_pairs": layouts.STORED_PAIRS,
    "corpus_files": layouts.FILE_BODIES,
    "documents": layouts.DOCUMENTS,
    "token_features": layouts.STORED_FEATURES,
    "model_checkpoints": layouts.CHECKPOINTS,
    "model_weights": layouts.NETWORK_WEIGHTS,
    "eval_pairs": layouts.STORED_EVAL_PAIRS,
    "model_predictions": layouts.PREDICTIONS,
    "prompt_requests": layouts.PROMPT_REQUESTS,
}


def table_path(data_dir: str, name: str) -> str:
    return storage.join_path(data_dir, f"{name}.parquet")


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read a standard table with its declared schema.

    Set ``spread`` when CPU-heavy work directly follows the scan; see ``repartition_small_input``.
    """
    layout = TABLES[name]
    path = table_path(data_dir, name)
    # An explicit schema would silently fill missing columns with nulls, so validate one footer.
    if first_file := next(storage.data_files(spark, path), None):
        columns = storage.parquet_footer(spark, first_file.path).columns
        folders = first_file.path.split("/")[:-1]
        layout.check(
            columns + [folder.split("=")[0] for folder in folders if "=" in folder]
        )
    df = spark.read.schema(layout.required).parquet(path)
    return repartition_small_input(df, path) if spread else df
