"""Test that Python worker batch sizes stay bounded regardless of task size, using synthetic text."""

from types import SimpleNamespace

import pyarrow as pa
from pyspark.sql import functions as F

from pairprep.functions.tokens import encode_tokens
from pairprep.sources.files import write_rows
from pairprep.sources.layouts import DOCUMENTS
from pairprep.sources.lookup_table import LookupTable
from pairprep.streaming.feed import Feed
from pairprep.workers import batch_udf

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def make_large_text_df(spark):
    return spark.range(0, 2_000, 1, 1).selectExpr(
        "id", "concat(id, repeat(' word', 2000)) AS text"
    )


def measure_batch_bytes(text_col):
    def measure(texts: pa.Array) -> pa.Array:
        return pa.array([texts.nbytes] * len(texts))

    return batch_udf(measure, "bigint")(text_col)


def test_encodes_large_batch_in_slices_without_splitting_texts(spark):
    def measure(texts):
        return pa.array(
            [[texts.nbytes, len(str(text))] for text in texts], pa.list_(pa.int32())
        )

    df = make_large_text_df(spark)
    vocabulary = SimpleNamespace(codec=lambda: SimpleNamespace(encode=measure))
    rows = df.select(
        encode_tokens(F.col("text"), vocabulary), F.length("text")
    ).collect()
    assert len(rows) == 2_000
    assert all(
        nbytes < 2 << 20 and length == expected for (nbytes, length), expected in rows
    )


def test_write_rows_defaults_to_small_batches_and_preserves_conf(
    spark, tmp_path, configure
):
    def get_max_batch_bytes():
        sizes_df = make_large_text_df(spark).select(
            measure_batch_bytes("text").alias("size")
        )
        return write_rows(sizes_df, tmp_path / "sizes").agg(F.max("size")).first()[0]

    configure({MAX_BATCH_BYTES_KEY: str(32 << 20)})
    assert get_max_batch_bytes() > 16 << 20
    spark.conf.unset(MAX_BATCH_BYTES_KEY)
    assert (
        get_max_batch_bytes() < 4 << 20
        and spark.conf.get(MAX_BATCH_BYTES_KEY, None) is None
    )


def test_lookup_table_uses_small_arrow_batches(spark, configure):
    configure({MAX_BATCH_BYTES_KEY: "1"})
    spark.conf.unset(MAX_BATCH_BYTES_KEY)
    sizes_df = make_large_text_df(spark).select(
        "id", measure_batch_bytes("text").alias("size")
    )
    row_count, max_bytes = (
        LookupTable.write(sizes_df, "id")
        .stored.agg(F.count("*"), F.max("size"))
        .first()
    )
    assert row_count == 2_000 and max_bytes < 4 << 20


def test_stream_uses_small_arrow_batches(spark, tmp_path, configure):
    configure({MAX_BATCH_BYTES_KEY: "1"})
    spark.conf.unset(MAX_BATCH_BYTES_KEY)
    source, checkpoint, output = (
        str(tmp_path / name) for name in ("in", "checkpoint", "out")
    )
    make_large_text_df(spark).withColumnRenamed("id", "doc_id").write.parquet(source)
    feed = Feed(spark, source, checkpoint)
    sizes_df = feed.read(DOCUMENTS).select(measure_batch_bytes("text").alias("size"))
    feed.append_to(sizes_df, output).awaitTermination()
    row_count, max_bytes = (
        spark.read.parquet(output).agg(F.count("*"), F.max("size")).first()
    )
    assert row_count == 2_000 and max_bytes < 4 << 20
