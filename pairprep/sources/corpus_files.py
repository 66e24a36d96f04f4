"""Ingestion of external corpus CSV files, each of which has its own header and may be malformed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairprep import storage
from pairprep.functions.barriers import evaluate_once
from pairprep.functions.csv_text import csv_cells, unquote
from pairprep.functions.missing import NA_VALUES
from pairprep.session import task_count
from pairprep.sources.csv_files import cell, folder_records, split_records
from pairprep.sources.text_files import EMPTY, TextFolder

CELL_COLUMNS = ("input", "output", "link", "snippet")
BAD_HEADER = "bad_header"
TOO_MANY_CELLS = "too_many_cells"

_LARGE_BODY_BYTES = 4 << 20
_ACCEPTED_CONDITION = "reason IS NULL AND record IS NOT NULL"


def parse_records(records_df: DataFrame) -> DataFrame:
    """Extract the corpus columns by header name and add a rejection ``reason`` for invalid rows.

    Missing columns, missing trailing fields and NA strings become null; other text is unchanged.
    """
    reason = F.expr(f"""CASE
            WHEN header IS NULL THEN '{EMPTY}'
            WHEN NOT array_contains(header, 'input') THEN '{BAD_HEADER}'
            WHEN NOT array_contains(header, 'output') THEN '{BAD_HEADER}'
            WHEN array_size(cells) > array_size(header) THEN '{TOO_MANY_CELLS}'
        END""")
    corpus_columns = {name: cell(name) for name in CELL_COLUMNS}
    return (
        records_df.withColumn("cells", evaluate_once(csv_cells(F.col("record"))))
        .withColumns({"reason": reason} | corpus_columns)
        .withColumns({name: unquote(F.col(name)) for name in CELL_COLUMNS})
        .replace(list(NA_VALUES), None, list(CELL_COLUMNS))
        .drop("header", "cells")
    )


@storage.releases_scratch
def read_corpus_files(
    spark: SparkSession, path: str, split_above_bytes: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Read a directory of ``*.csv`` files and return the accepted and rejected records.

    Rejected records keep their raw text and rejection reason so they can be repaired. Rejected
    and non-CSV files are reported with them. Both results share one materialized parse.
    """
    folder = TextFolder(spark, path, "csv")
    audit_columns = {
        "is_file": F.isnull("record"),
        "record": F.when(F.isnotnull("reason"), F.col("record")),
    }
    parsed_df = parse_records(folder_records(folder, split_above_bytes)).withColumns(
        audit_columns
    )
    parsed_df = storage.materialize(parsed_df, "csv-records")
    rejected_df = parsed_df.where("reason IS NOT NULL").select(
        "file_id", "file_name", "reason", "record"
    )
    return (
        parsed_df.where("reason IS NULL AND NOT is_file").select(
            "file_id", *CELL_COLUMNS
        ),
        rejected_df.unionByName(
            folder.unread_files(parsed_df.where("is_file")), allowMissingColumns=True
        ),
    )


def file_report(files_df: DataFrame) -> DataFrame:
    """Report each file's status and count its accepted, rejected and incomplete records."""
    is_large = F.expr(f"nvl(octet_length(body), 0) > {_LARGE_BODY_BYTES}")
    repartitioned_df = split_records(files_df.where(is_large)).repartition(
        task_count(files_df.sparkSession)
    )
    parsed_df = parse_records(
        split_records(files_df.where(~is_large)).unionByName(repartitioned_df)
    )
    file_errors = (
        F.when(F.bool_or(F.col("reason") == reason), reason)
        for reason in (EMPTY, BAD_HEADER)
    )
    return parsed_df.groupBy("file_id").agg(
        F.coalesce(*file_errors, F.lit("ok")).alias("status"),
        F.expr(f"count_if({_ACCEPTED_CONDITION}) AS accepted"),
        F.expr(f"count_if(reason = '{TOO_MANY_CELLS}') AS rejected"),
        F.expr(f"count_if({_ACCEPTED_CONDITION} AND input IS NULL) AS missing_input"),
        F.expr(f"count_if({_ACCEPTED_CONDITION} AND output IS NULL) AS missing_output"),
        F.expr(
            f"count_if({_ACCEPTED_CONDITION} AND input IS NOT NULL AND output IS NOT NULL) AS complete"
        ),
    )
