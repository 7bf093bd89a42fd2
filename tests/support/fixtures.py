"""Shared pytest fixtures for the Spark session and input directories."""

import os
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from fieldwright.operators.narrowing import (
    MAX_LISTED_SETTING,
    PRUNING_THRESHOLD_SETTING,
)
from fieldwright.session import SESSION_SETTINGS
from tests.support.messy import generate_messy_dataset


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config(map=SESSION_SETTINGS)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tables_at():
    """Return a function that maps a scale factor such as 'sf0.01' to its sample data directory."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return lambda scale: os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def messy():
    return generate_messy_dataset(seed=1)


@pytest.fixture(scope="session")
def messy_dir(messy, tmp_path_factory):
    return messy.save(tmp_path_factory.mktemp("messy"))


@pytest.fixture
def target_dir(tmp_path):
    return str(tmp_path / "target")


@contextmanager
def configured(spark, settings):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


# Force large-data code paths on small inputs: many partitions, shuffle joins and pruned scans.
LARGE_DATA_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    MAX_LISTED_SETTING: "0",
    PRUNING_THRESHOLD_SETTING: "0",
}


@pytest.fixture
def as_if_large(spark):
    with configured(spark, LARGE_DATA_SETTINGS):
        yield
