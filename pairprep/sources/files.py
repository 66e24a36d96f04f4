"""Read and write the datasets exchanged between jobs.

A path ending in ``.csv`` is CSV with a header, either a single file or a directory of part files.
Any other path is Parquet, which scales better: it is splittable, allows pruning and keeps types.
"""

import math
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pairprep import storage
from pairprep.session import small_batches
from pairprep.sources.csv_files import read_csv
from pairprep.sources.layouts import Layout

# RFC 4180: quotes are doubled, backslashes are literal and whitespace is kept. The reader drops
# NUL characters next to quotes unless charToEscapeQuoteEscaping is set.
CSV_READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "enforceSchema": "false",
}
CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # Most readers cannot split these files, so the file count determines read parallelism.
    "maxRecordsPerFile": "100000",
}

_MIN_BYTES_PER_TASK = 128 << 10


def is_csv(path: str) -> bool:
    return str(path).rstrip("/").lower().endswith(".csv")


def repartition_small_input(df: DataFrame, path: str) -> DataFrame:
    """Repartition ``df`` if its source files at ``path`` have far fewer input splits than cores.

    Parquet only splits between row groups and a small CSV file not at all, so a few files would
    leave cores idle during parsing or tokenizing. An input with enough splits is not shuffled.
    """
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    files = list(islice(storage.data_files(spark, path), num_cores))
    total_bytes = sum(file.size for file in files)
    num_tasks = min(num_cores, math.ceil(total_bytes / _MIN_BYTES_PER_TASK))
    num_splits = len(files)
    if 0 < 2 * num_splits <= num_tasks and not is_csv(path):
        largest_file = max(files, key=lambda file: file.size)
        num_splits = (
            storage.parquet_footer(spark, largest_file.path).row_groups
            * total_bytes
            / largest_file.size
        )
    return df.repartition(num_tasks) if 0 < 2 * num_splits <= num_tasks else df


@storage.releases_scratch
def read_rows(
    spark: SparkSession,
    path: str,
    layout: Layout,
    repartition: bool = True,
    declared_only: bool = False,
) -> DataFrame:
    """Read a job's input, failing fast if it lacks a column that ``layout`` requires.

    Columns are resolved by name and cast to their declared types, without schema inference.
    Undeclared columns are passed through unless ``declared_only`` is set.
    """
    if is_csv(path):
        df = read_csv(spark, path, layout, declared_only)
    else:
        df = spark.read.parquet(str(path))
        df = df.drop(*(set(df.columns) - set(layout.types))) if declared_only else df
    df = layout.conform(df)
    return repartition_small_input(df, path) if repartition else df


def read_output(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of ``write_rows``. In CSV, both nulls and empty strings are read as null."""
    reader = spark.read.schema(schema)
    if is_csv(path):
        return reader.options(**CSV_READ_OPTIONS).csv(str(path))
    return reader.parquet(str(path))


def write_rows(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the directory at ``path`` with ``df`` and return the data read back from it."""
    if storage.reads_from_path(df, path):
        raise ValueError(f"Writing to {path} would destroy the job's own input")
    writer = df.write.mode("overwrite")
    with small_batches(df.sparkSession):
        if is_csv(path):
            writer.options(**CSV_WRITE_OPTIONS).csv(str(path))
        else:
            writer.parquet(str(path))
    return read_output(df.sparkSession, path, df.schema)


def report_path(output_path: str, name: str) -> str:
    """Return a report path under ``output_path`` that is hidden from readers of that directory."""
    return storage.join_path(output_path, "_reports", name)
