from collections import Counter

import pytest

from pairprep.models.interface import Model
from pairprep.plans import maintenance
from pairprep.queries.inference_sql import COMPLETED_PREDICTIONS
from pairprep.sources.tables import read_table
from tests.support.compare import assert_same_rows, collect_tuples


def test_repair_failed_articles_is_idempotent(spark, tmp_path, awkward):
    table_names = ("scraped_articles", "page_fetches")
    input_dfs = [read_table(spark, awkward.path, name) for name in table_names]
    first_run_rows = collect_tuples(
        maintenance.repair_failed_articles(*input_dfs, str(tmp_path))
    )
    assert any(row[-1] is not None for row in first_run_rows)
    assert_same_rows(
        maintenance.repair_failed_articles(*input_dfs, str(tmp_path)), first_run_rows
    )


def test_overlapping_batches_build_full_corpus_without_duplicates(
    spark, tmp_path, awkward
):
    path = str(tmp_path)
    articles_df = read_table(spark, awkward.path, "scraped_articles")
    for batch_df in (
        articles_df.where("article_id > 20"),
        articles_df.where("article_id < 40"),
    ):
        maintenance.initialize_corpus(
            read_table(spark, awkward.path, "legacy_pairs"), path
        )
        maintenance.append_articles(batch_df, path)
    corpus_df = maintenance.corpus_table(spark, path).read()
    assert_same_rows(
        corpus_df.select("origin", "row_id", "input", "output"), awkward.corpus
    )

    date_by_id = {
        row.article_id: row.collected_at.date()
        for row in awkward.rows("scraped_articles")
    }
    growth_rows = sorted(collect_tuples(maintenance.corpus_growth(spark, path)))
    expected_daily_counts = Counter(
        date_by_id[row[1]] for row in awkward.corpus if row[0] == "new"
    )
    assert [row[:2] for row in growth_rows] == sorted(expected_daily_counts.items())
    assert growth_rows[-1][-1] == len(awkward.corpus)


def test_resume_generation_preserves_completed_slices_after_failure(
    spark, tmp_path, awkward
):
    def run(prediction, stop_at=None):
        def generate(prompts, **_settings):
            assert stop_at not in prompts, "stopped"
            return [prediction] * len(prompts)

        examples_df = spark.range(90).selectExpr(
            "id AS example_id", "string(pmod(xxhash64(id), 3)) AS input"
        )
        logged_predictions_df = read_table(spark, awkward.path, "model_predictions")
        models = {"new": Model(lambda: generate)}
        result_df = maintenance.resume_generation(
            examples_df, logged_predictions_df, models, str(tmp_path), slices=3
        )
        return collect_tuples(
            result_df.join(examples_df, "example_id").select("input", "prediction")
        )

    with pytest.raises(Exception, match="stopped"):
        run("first run", stop_at="2")
    rows = run("second run")
    assert len(rows) == 90 and set(rows) == {
        ("0", "first run"),
        ("1", "first run"),
        ("2", "second run"),
    }
