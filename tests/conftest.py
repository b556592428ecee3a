"""Shared fixtures: a local Spark session and the generated test tables under ``TEST_DATA_DIR``."""

import os
from pathlib import Path

import pytest

from tests.odd_tables import write_edge_case_tables
from tests.support import write_input_table
from tilth.session import build_session
from tilth.sources.schemas import TABLE_SCHEMAS


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd(spark, tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for name in TABLE_SCHEMAS:
        write_input_table(data_dir, name, [])
    return str(data_dir)


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")
