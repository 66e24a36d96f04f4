import pandas as pd
import pytest
from pairprep.session import create_small_dataframe
from pairprep.sources import layouts
from pairprep.sources.corpus_files import read_corpus_files
from pairprep.sources.files import read_rows, write_rows
from tests.support import plain
from tests.support.compare import assert_same_rows, collect_tuples
from tests.support.odd_tables import EDGE_CASE_CSV_BODIES
from tests.support.samples import generate_random_strings

CELL_FRAGMENTS = [*'a,""\\\n\r \t\0#\ufeffé\u2028', "\r\n", "NA"]
FILE_FRAGMENTS = [*'ab,,""\\\n\n\r é', "\r\n", '""', ',"', "NA"]


def test_csv_values_round_trip_in_spark_and_pandas(spark, tmp_path):
    columns = [
        generate_random_strings(CELL_FRAGMENTS, 5_000, 5, seed) for seed in (1, 2)
    ]
    df = create_small_dataframe(
        spark, list(zip(range(5_000), *columns)), "id bigint, a string, b string"
    )
    path = tmp_path / "cells.csv"
    write_rows(df.limit(3), path)
    expected = [(key, a or None, b or None) for key, a, b in collect_tuples(df)]
    assert_same_rows(write_rows(df, path), expected)
    parts = [
        pd.read_csv(part, na_filter=False, engine="python")
        for part in path.glob("*.csv")
    ]
    assert_same_rows(pd.concat(parts).itertuples(index=False), df)


def test_reads_pandas_csv_by_column_name_with_declared_types(spark, tmp_path):
    pandas_df = pd.DataFrame(
        [{"output": 'a "b"\nc', "extra": "007", "pair_id": 7, "input": " x"}]
    )
    pandas_df.to_csv(tmp_path / "pairs.csv", index=False)
    df = read_rows(spark, tmp_path / "pairs.csv", layouts.PAIRS)
    assert [row.asDict() for row in df.collect()] == pandas_df.to_dict("records")


@pytest.mark.parametrize("split_above_bytes", [None, 0], ids=["whole", "in blocks"])
def test_read_corpus_files_matches_reference_parser(
    spark, configure, tmp_path, split_above_bytes
):
    # Synthetic files, most of them deliberately malformed.
    bodies = [body or "" for body in EDGE_CASE_CSV_BODIES]
    bodies += [
        "\ufeffinput,output,link\n" + rest
        for rest in generate_random_strings(FILE_FRAGMENTS, 20, 150)
    ]
    bodies += [
        '"output",input\r\n' + rest
        for rest in generate_random_strings(FILE_FRAGMENTS, 100, 8)
    ]
    for file_id, body in enumerate(bodies):
        (tmp_path / f"{file_id}.csv").write_bytes(body.encode())
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "60",
            "spark.sql.files.maxPartitionNum": "8",
        }
    )

    accepted, rejected = read_corpus_files(spark, tmp_path, split_above_bytes)
    parsed = list(enumerate(map(plain.corpus_file, bodies)))
    assert_same_rows(
        accepted, [(key, *row) for key, (_, rows, _) in parsed for row in rows]
    )
    reasons = collect_tuples(rejected.select("file_id", "reason"))
    assert {key: reason for key, reason in reasons if reason != "too_many_cells"} == {
        key: status for key, (status, _, _) in parsed if status != "ok"
    }
    for key, (_, _, rejected_count) in parsed:
        assert reasons.count((key, "too_many_cells")) == rejected_count


def test_arbitrary_file_names_get_unique_ids(spark, tmp_path):
    names = [
        "7.csv",
        "07.csv",
        "-7.csv",
        "a b+c%.csv",
        "9" * 30 + ".csv",
        "7.CSV",
        "7.txt",
    ]
    for name in names:
        (tmp_path / name).write_text("wrong,header\n")
    _, rejected = read_corpus_files(spark, tmp_path)
    ids = dict(collect_tuples(rejected.select("file_name", "file_id")))
    assert sorted(ids) == sorted(names) and len(set(ids.values())) == len(names)
    assert (ids["7.csv"], ids["-7.csv"]) == (7, -7)


@pytest.mark.parametrize("split_above_bytes", [None, 0], ids=["whole", "in blocks"])
def test_duplicate_file_names_get_distinct_ids_and_skipped_files_are_reported(
    spark, tmp_path, split_above_bytes
):
    bodies = {
        "team=a/corpus.csv": "input,output\nq1,a1\n",
        "team=b/corpus.csv": "output,input\na2,q2\n",
        "2.CSV": "input,output\nq3,a3",
        "sub folder/2.csv": "input,output\nq4,a4",
        "team=c/corpus.csv": "",
        "sub folder/notes.txt": "input,output\nq5,a5",
    }
    for name, body in bodies.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(body)
    accepted, rejected = read_corpus_files(spark, tmp_path, split_above_bytes)
    assert_same_rows(
        accepted.select("input", "output"), [(f"q{n}", f"a{n}") for n in range(1, 5)]
    )
    assert accepted.select("file_id").distinct().count() == 4
    assert_same_rows(
        rejected.select("file_name", "reason"),
        zip(list(bodies)[4:], ["empty", "other_type"]),
    )


def test_record_with_extra_fields_raises_input_error(spark, tmp_path):
    (tmp_path / "pairs.csv").write_text("input,output\nq1,first part, second part\n")
    with pytest.raises(
        layouts.InputError, match="pairs.csv has more cells .* second part"
    ):
        read_rows(spark, tmp_path / "pairs.csv", layouts.PAIRS)


def test_eval_pair_ids_are_independent_of_row_order(spark, tmp_path):
    lines = [f"q{i % 7},a" for i in range(9)]
    for name, ordered_lines in {"one.csv": lines, "other.csv": lines[::-1]}.items():
        (tmp_path / name).write_text("\n".join(["input,output", *ordered_lines]))
    first_df, second_df = (
        read_rows(spark, path, layouts.EVAL_PAIRS) for path in tmp_path.iterdir()
    )
    assert_same_rows(first_df, second_df)
    assert_same_rows(first_df.select("example_id"), zip(range(9)))


def test_declared_only_drops_extra_columns(spark, tmp_path):
    (tmp_path / "pairs.csv").mkdir()
    (tmp_path / "pairs.csv" / "a.csv").write_text(
        'notes,output,input,example_id\nx,"a ""b""",q,1'
    )
    (tmp_path / "pairs.csv" / "b.csv").write_text(
        'example_id,input,output,header\n2,"",a,y'
    )
    df = read_rows(
        spark, tmp_path / "pairs.csv", layouts.EVAL_PAIRS, declared_only=True
    )
    assert df.columns == ["example_id", "input", "output"]
    assert_same_rows(df, [(1, "q", 'a "b"'), (2, None, "a")])
