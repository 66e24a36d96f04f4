"""Columns that an operator does not use pass through it, whatever their names and types."""

import pytest
from pyspark.sql import functions as F

from pairprep.functions.vocabulary import read_installed_tokenizer
from pairprep.llm import (
    bpe,
    context_mixing,
    decontamination,
    jaccard,
    language,
    preferences,
    repetition,
    sharding,
    urls,
)
from pairprep.session import create_small_dataframe
from pairprep.storage import materialize
from tests.llm.samples import generate_text

INTERNAL_COLUMN_NAMES = """
    version size rows row key content copy range place position salt salts hot_key digest col
    features prediction probability label parts draw
""".split()
EDGE_CASE_COLUMNS = {
    "meta.origin": "'dotted'",
    "two words": "2",
    "back`tick": "array(3)",
    "headers": "map('kind', 'html')",
    "raw": "X'FF00'",
    "loose": """parse_json('{"a": 1}')""",
}
TEXTS = [generate_text(80, seed, lang) for seed in range(3) for lang in ("en", "de")]


@pytest.fixture(scope="module")
def table(spark):
    """Clean documents, of which the first comes twice, with numbers as their language labels."""
    rows = [
        (at, text, at % 2, f"http://site{at}.example/") for at, text in enumerate(TEXTS)
    ]
    plain = create_small_dataframe(
        spark, rows + rows[:1], "doc_id int, text string, lang int, url string"
    )
    extras = {name: F.lit(name) for name in INTERNAL_COLUMN_NAMES}
    extras |= {name: F.expr(value) for name, value in EDGE_CASE_COLUMNS.items()}
    return materialize(plain.withColumns(extras), "documents")


def identify(rows):
    return language.drop_unidentified(rows, language.fit_language_model(rows))


def decontaminate(rows):
    items = [(item_id, generate_text(15, item_id, "fr")) for item_id in range(2)]
    benchmark = create_small_dataframe(
        rows.sparkSession, items, "item_id int, text string"
    )
    return decontamination.drop_contaminated(rows, benchmark, block_bytes=150)


def encode(rows):
    tokenizer = bpe.Tokenizer.from_json(rows.sparkSession, read_installed_tokenizer())
    return bpe.decode_documents(bpe.encode_documents(rows, tokenizer), tokenizer)


def score(rows):
    return context_mixing.score_documents(
        rows, context_mixing.fit_mixing_model(rows, table_bits=8)
    )


def judge(rows):
    labelled = rows.withColumn("blocked", F.col("lang") == 1)
    return urls.classify_urls(rows, [], urls.fit_url_model(labelled, trees=1, depth=1))


def pair_up(rows):
    turns = F.expr("array(struct('assistant' AS role, text))")
    return preferences.format_preferences(
        rows.withColumns({"chosen": turns, "rejected": turns})
    )


def shard(rows):
    return sharding.assign_shards(rows, 3)


OPERATORS = [identify, decontaminate, encode, score, judge, pair_up, shard]
OPERATORS += [repetition.drop_low_quality, jaccard.drop_near_duplicates]


@pytest.mark.parametrize("operator", OPERATORS, ids=lambda operator: operator.__name__)
def test_every_input_column_comes_out_unchanged(table, operator):
    def distinct_rows(rows):
        columns = (f"`{name.replace('`', '``')}`" for name in table.columns)
        return set(rows.select(F.to_json(F.struct(*columns))).collect())

    result = operator(table)
    assert result.dtypes[: len(table.columns)] == table.dtypes
    assert distinct_rows(materialize(result, "result")) == distinct_rows(table)
