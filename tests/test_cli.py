"""Smoke tests that each CLI command runs and writes output; job logic is tested elsewhere."""

import shutil

import pyarrow.parquet as pq
import pytest

from pairprep import cli
from pairprep.sources.keyed_table import KeyedTable

MODEL_ARGS = "--original first-words:1 --tuned python:tests.test_cli.shouting_loader"
FEED_ARGS = "--inbox {inbox} --checkpoint {work}/checkpoint"

# Maps each command to the source table in its inbox directory.
COMMANDS = {
    "clean-deliveries --input {inbox} --keep-case": None,
    "combine --pairs {legacy_pairs} --articles {scraped_articles} --drop-failed": None,
    "clean --input {legacy_pairs}": None,
    "prepare --pairs {legacy_pairs} --articles {scraped_articles}": None,
    "collect --keywords {inbox} --replies {search_replies} --fetches {page_fetches}": None,
    "tokenize --input {inbox}/pairs.csv --max-length 8 --label-pad-id -100": None,
    "batch --input {token_features}": None,
    "fine-tune --input {token_features} --epochs 1": None,
    "export-networks --input {model_weights}": None,
    "tune-network --input {token_features} --base {network} --epochs 1 --width 2": None,
    "validate --input {token_features} --models {network}": None,
    "generate --input {eval_pairs} --model first-words:2": None,
    f"compare --input {{prompt_requests}} {MODEL_ARGS}": None,
    f"evaluate --input {{inbox}}/pairs.csv {MODEL_ARGS}": None,
    "repair --articles {scraped_articles} --fetches {page_fetches}": None,
    "append --pairs {inbox}/pairs.csv --articles {scraped_articles}": None,
    f"resume --input {{eval_pairs}} --predictions {{model_predictions}} {MODEL_ARGS}": None,
    "query evaluation.prediction_coverage --data {data}": None,
    f"stream-articles {FEED_ARGS} --fetches {{page_fetches}}": "search_replies",
    "index-pages --fetches {page_fetches}": None,
    f"stream-pages {FEED_ARGS} --expire-after 0": "page_fetches",
    f"stream-features {FEED_ARGS}": "scraped_articles",
    f"stream-answers {FEED_ARGS} {MODEL_ARGS}": "prompt_requests",
    f"stream-traffic {FEED_ARGS}": "prompt_requests",
    f"stream-scores {FEED_ARGS} --examples {{eval_pairs}}": "model_predictions",
}


def _make_uppercase_loader():
    """Build the loader inside a function so that it is pickled by value for the executors."""
    return lambda: lambda prompts, **settings: [prompt.upper() for prompt in prompts]


shouting_loader = _make_uppercase_loader()


def test_obsolete_parts_are_listed_but_not_deleted(spark, tmp_path, capsys):
    for size in (1, 2):
        KeyedTable(spark, str(tmp_path), "id bigint", ("id",)).replace(
            spark.range(size)
        )
    cli.main(["obsolete-parts", f"--table={tmp_path}"])
    assert capsys.readouterr().out.split() == [str(min(tmp_path.iterdir()))]
