"""A static table hash-partitioned by key, so that lookups read only the relevant files."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pairprep import storage
from pairprep.operators.joins import prefilter_by_keys
from pairprep.session import task_count

_BUCKET, _LAYOUT = "key_bucket", "_layout.json"


def _bucket(key: Column, num_buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(num_buckets)).cast("int")


@dataclass(frozen=True)
class LookupTable:
    """A table with one file per hash bucket of ``key``. Files are listed once, on open."""

    stored: DataFrame
    key: str
    buckets: int

    @classmethod
    @storage.releases_scratch
    def write(cls, df: DataFrame, key: str, path: str | None = None) -> "LookupTable":
        """Overwrite the table at ``path`` (a scratch folder by default) with ``df``.

        File count and file size both scale with the square root of the data size: 1 GB gives about
        1,000 files of 1 MB, and 1 TB about 32,000 files of 32 MB.
        """
        spark = df.sparkSession
        path = str(path or storage.scratch_path(spark, "lookup"))
        if storage.reads_from_path(df, path):
            raise ValueError(f"Writing to {path} would destroy the table's own input")
        staged = storage.materialize(df, "unbucketed")
        num_buckets = max(math.isqrt(storage.listed_bytes(staged) >> 10), 1)
        bucketed = staged.withColumn(_BUCKET, _bucket(F.col(key), num_buckets))
        partitioned = bucketed.repartitionById(
            min(task_count(spark), num_buckets), _BUCKET
        )
        partitioned.write.parquet(path, "overwrite", partitionBy=_BUCKET)
        layout = {"key": key, "buckets": num_buckets, "schema": bucketed.schema.toDDL()}
        storage.write_json(spark, storage.join_path(path, _LAYOUT), layout)
        return cls.open(spark, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "LookupTable":
        if not storage.exists(spark, storage.join_path(path, _LAYOUT)):
            raise ValueError(f"{path} holds no finished lookup table")
        layout = storage.read_json(spark, storage.join_path(path, _LAYOUT))
        df = spark.read.schema(layout["schema"]).parquet(str(path))
        return cls(df, layout["key"], layout["buckets"])

    def narrowed_to(self, keys_df: DataFrame) -> DataFrame:
        """Apply ``prefilter_by_keys`` after pruning buckets that no requested key hashes to."""
        key = F.col(self.key).try_cast(self.stored.schema[self.key].dataType)
        bucket_ids = (
            keys_df.where(key.isNotNull()).select(_bucket(key, self.buckets)).distinct()
        )
        in_list = ", ".join(map(str, [-1, *bucket_ids.toArrow()[0].to_pylist()]))
        pruned = self.stored.where(f"{_BUCKET} IN ({in_list})").drop(_BUCKET)
        return prefilter_by_keys(pruned, keys_df, [self.key])
