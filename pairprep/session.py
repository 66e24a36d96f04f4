"""SparkSession defaults and helpers for sizing partitions and batches."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streams and training rounds rerun the same plans; cache generated code to avoid recompiling.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_SMALL_BATCH_BYTES = 2 << 20
_PARTITION_SETTINGS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
)


def build_session(
    app_name: str = "pairprep", settings: dict[str, str] | None = None
) -> SparkSession:
    """Return a session with the library's defaults, overridden by ``settings``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=DEFAULTS | (settings or {}))
        .getOrCreate()
    )


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` to config keys that are not set on the session."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def small_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit Arrow batches sent to Python to 2 MiB, unless a size is already set."""
    return default_settings(spark, {BATCH_SETTING: str(_SMALL_BATCH_BYTES)})


def runs_locally(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def task_count(spark: SparkSession) -> int:
    """Return how many partitions a CPU-bound or stateful stage should have."""
    partition_counts = [spark.conf.get(key, None) for key in _PARTITION_SETTINGS]
    if not runs_locally(spark):
        # Executors may still be starting, so also consider Spark's default shuffle partition count.
        partition_counts.append(spark.conf.get(_PARTITION_SETTINGS[0]))
    return max(
        [
            spark.sparkContext.defaultParallelism,
            *map(int, filter(None, partition_counts)),
        ]
    )


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow to avoid a Python worker stage."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
