"""Fixtures for the Spark session and test data. ``TEST_DATA_DIR`` contains sf0.001, sf0.01 and sf0.1."""

import os
from pathlib import Path

import pytest

from quadra.runtime import MAX_BROADCAST_BYTES_KEY, MAX_GROUP_ROWS_KEY, session_builder
from tests.awkward_tables import write_edge_case_tables
from tests.support import settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder("quadra tests")
        .master("local[*]")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.driver.memory", "4g")
        # The tests run thousands of tiny jobs, for which the optimizing JIT compiler costs more time than it saves.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture
def as_if_large(spark):
    """Lower the size thresholds so that small tables exercise the hot-key and large-lookup code paths."""
    conf_overrides = {
        MAX_GROUP_ROWS_KEY: 40,
        MAX_BROADCAST_BYTES_KEY: 0,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": 3,
    }
    with settings(spark, conf_overrides):
        yield


@pytest.fixture(params=["sample", "awkward", "awkward as if large"])
def tables(request) -> str:
    """Return the directory of each dataset that the queries are tested against."""
    if request.param.endswith("as if large"):
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(f"{request.param.split()[0]}_dir")
