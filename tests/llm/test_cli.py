"""End-to-end tests of chained CLI commands. All texts, URLs and chat turns are synthetic."""

import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pairprep.llm.cli import commands
from tests.llm.samples import SYLLABLES, generate_text


@pytest.fixture
def run(spark, tmp_path):
    def run_commands(*command_lines):
        for line in command_lines:
            commands.run([arg.replace("@", f"{tmp_path}/") for arg in line.split()])

    return run_commands


def test_pipeline_from_raw_documents_to_decoded_shards(run, tmp_path):
    texts, langs = zip(
        *(
            (generate_text(90, seed, lang), lang)
            for lang in SYLLABLES
            for seed in range(4)
        )
    )
    rejected_texts = ["1 2 3", "too short", texts[1]]
    columns = {
        "doc_id": range(15),
        "text": [*texts, *rejected_texts],
        "lang": [*langs, *[None] * 3],
    }
    pq.write_table(pa.table(columns), tmp_path / "raw")
    pq.write_table(
        pa.table({"item_id": [1], "text": texts[:1]}), tmp_path / "benchmark"
    )
    run(
        "fit-languages --input @raw --output @languages",
        "filter-languages --input @raw --model @languages --output @known",
        "filter-quality --input @known --output @good",
        "deduplicate --input @good --output @distinct",
        "decontaminate --input @distinct --benchmark @benchmark --output @clean",
        "scan-licenses --input @clean --output @licenses",
        "fit-compression --input @clean --output @mixer",
        "score --input @clean --model @mixer --output @scored",
        "encode --input @scored --output @encoded",
        "shard --input @encoded --shards 2 --output @shards",
        "decode --input @shards --output @decoded",
    )
    decoded = pq.read_table(tmp_path / "decoded").sort_by("doc_id").to_pydict()
    assert decoded["text"] == list(texts[1:]) and max(decoded["bits_per_byte"]) < 3


def test_custom_language_decontamination_and_license_options(run, tmp_path):
    texts, langs = zip(
        *(
            (generate_text(90, seed, lang), lang)
            for lang in SYLLABLES
            for seed in range(2)
        )
    )
    pq.write_table(
        pa.table({"doc_id": range(6), "text": texts, "lang": langs}), tmp_path / "raw"
    )
    prefixes = [" ".join(text.split()[:4]) for text in texts]
    pq.write_table(
        pa.table({"item_id": [1], "text": prefixes[:1]}), tmp_path / "benchmark"
    )
    (tmp_path / "notices").write_text(json.dumps([["house", prefixes[5], 1]]))
    run(
        "fit-languages --input @raw --output @languages",
        "filter-languages --input @raw --model @languages --keep en fr --output @chosen",
        "decontaminate --input @chosen --benchmark @benchmark --output @clean "
        "--window 4 --min-hit-percent 0",
        "scan-licenses --input @clean --templates @notices --output @scanned",
    )
    scanned = pq.read_table(tmp_path / "scanned").to_pylist()
    labels = {
        row["doc_id"]: [span["label"] for span in row["spans"]] for row in scanned
    }
    assert labels == {1: [], 4: [], 5: ["house"]}
    with pytest.raises(ValueError, match="but not"):
        run("filter-languages --input @raw --model @languages --keep xx --output @none")


def test_saved_model_classifies_urls_and_rules_override_it(run, tmp_path):
    urls = [
        f"http://site{index}.{suffix}/"
        for index in range(20)
        for suffix in ("biz", "org")
    ]
    pq.write_table(pa.table({"url": urls}), tmp_path / "pages")
    (tmp_path / "rules").write_text('[["block", "biz"], ["allow", "org"]]')
    run(
        "fit-urls --input @pages --rules @rules --output @trees",
        "judge-urls --input @pages --model @trees --output @judged",
        "validate-urls --input @pages --rules @rules --output @validated",
    )
    assert pq.read_table(tmp_path / "validated")["accuracy"].to_pylist() == [1]
    assert (
        pq.read_table(tmp_path / "judged")["verdict"].to_pylist()
        == ["block", "allow"] * 20
    )

    rules = pa.table({"verdict": ["block"], "host": ["org"], "path": ["/"]})
    pq.write_table(rules, tmp_path / "rules.parquet")
    run(
        "judge-urls --input @pages --model @trees --rules @rules.parquet --output @overruled"
    )
    assert (
        pq.read_table(tmp_path / "overruled")["verdict"].to_pylist() == ["block"] * 40
    )


def test_formats_preference_pairs(run, tmp_path):
    columns = {
        side: [[{"role": "assistant", "text": side}]] for side in ("chosen", "rejected")
    }
    pq.write_table(pa.table(columns), tmp_path / "pairs")
    run("format-preferences --input @pairs --output @formatted")
    assert pq.read_table(tmp_path / "formatted")["status"].to_pylist() == ["ok"]


def test_span_deduplication_search_and_spelling_grouping(run, tmp_path):
    texts = [
        "all rights are reserved " + "database " * 3,
        "all rights are reserved databse",
    ]
    pq.write_table(pa.table({"doc_id": [1, 2], "text": texts}), tmp_path / "raw")
    pq.write_table(
        pa.table({"query_id": [7], "text": ["Reserved database"]}), tmp_path / "asked"
    )
    run(
        "cut-repeats --input @raw --min-words 4 --output @cut",
        "index --input @cut --index @index",
        "search --input @asked --index @index --output @found",
        "group-spellings --input @cut --min-count 1 --ratio 3 --output @words",
    )
    assert pq.read_table(tmp_path / "found")["doc_id"].to_pylist() == [1]
    assert pq.read_table(tmp_path / "words")["root"].to_pylist() == ["database"] * 2
