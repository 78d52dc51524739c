"""Fixtures: a shared SparkSession, an empty lakehouse per test, and an extract with edge-case rows."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.odd_extract import write_extract
from wardflow.plans.lakehouse import Lakehouse
from wardflow.session import get_local_session
from wardflow.settings import Settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    options = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = get_local_session(options=options)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def lake(spark: SparkSession, tmp_path: Path) -> Lakehouse:
    return Lakehouse(spark, Settings(str(tmp_path / "lake")))


@pytest.fixture
def configure(spark: SparkSession) -> Iterator:
    """Yield a setter for Spark config options and restore the original values after the test."""
    original_conf = {}

    def set_option(name: str, value: object) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_option
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample extracts",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def extract_dir(data_dir: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path to a copy of the smallest sample extract with edge-case rows and files added."""
    return write_extract(data_dir / "sf0.001", tmp_path_factory.mktemp("extract"))
