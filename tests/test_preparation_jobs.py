import json

import pandas as pd
import pytest
from pairprep.sources.layouts import MissingColumnsError
from pairprep.sources.tables import read_table, table_path
from tests.support.compare import assert_same_rows, collect_tuples


@pytest.fixture
def inputs(awkward):
    return [
        table_path(awkward.path, name) for name in ("legacy_pairs", "scraped_articles")
    ]


def test_read_table_raises_on_missing_columns(spark, tmp_path):
    incomplete_df = pd.DataFrame({"feature_id": [1], "input_ids": [[1]]})
    incomplete_df.to_parquet(table_path(tmp_path, "token_features"))
    with pytest.raises(MissingColumnsError, match="attention_mask"):
        read_table(spark, tmp_path, "token_features")


def test_read_table_supports_partitioned_directories(spark, tmp_path, awkward):
    predictions = read_table(spark, awkward.path, "model_predictions")
    predictions.write.parquet(
        table_path(tmp_path, "model_predictions"), partitionBy="model"
    )
    actual = read_table(spark, tmp_path, "model_predictions", spread=True)
    assert_same_rows(actual.select(predictions.columns), predictions)
