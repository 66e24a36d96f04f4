"""Shared Spark session and dataset fixtures."""

import os
from pathlib import Path

import pytest

from pairprep.functions.vocabulary import Vocabulary
from pairprep.session import build_session
from tests.support import odd_tables
from tests.support.dataset import ReferenceDataset

# Dataset directories under TEST_DATA_DIR to test against, in addition to the two generated ones.
STORED_DATASETS = os.environ.get("TEST_DATASETS", "sf0.001").split()


def stored_dataset(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return ReferenceDataset(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        # Disable the optimising JIT compiler, which would double the runtime of these tiny jobs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        # Reduce the time spent on repeated codegen and explain output for the same plans.
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.shuffle.partitions": "8",
        # Results must not depend on the time zone, so use one with a fractional-hour UTC offset.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("pairprep-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def vocabulary(spark):
    return Vocabulary.installed(spark)


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    odd_tables.write_tables(data_dir, odd_tables.build_edge_case_rows())
    return ReferenceDataset(data_dir)


@pytest.fixture(scope="session")
def medium():
    return stored_dataset("sf0.01")


@pytest.fixture(scope="session", params=["awkward", "empty", *STORED_DATASETS])
def data(request, tmp_path_factory):
    if request.param == "awkward":
        return request.getfixturevalue("awkward")
    if request.param == "empty":
        data_dir = tmp_path_factory.mktemp("empty")
        odd_tables.write_tables(data_dir, {})
        return ReferenceDataset(data_dir)
    return stored_dataset(request.param)


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    original_settings = {}

    def apply_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
