"""Fixtures for the SparkSession and the data directories that every query is tested against."""

from __future__ import annotations

import pytest

from ordermill.session import build_session
from ordermill.sources.catalog import Database
from ordermill.sources.folders import ScratchStorage, unique_name
from tests.awkward import generate_edge_case_tables
from tests.support import get_sample_dir, write_data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": (
            "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
        ),
        "spark.buffer.pageSize": "1m",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("tests", "local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture
def scratch(spark):
    return ScratchStorage(spark)


@pytest.fixture
def database(spark, tmp_path_factory):
    return Database(spark, f"test_{unique_name()}").create(
        str(tmp_path_factory.mktemp("database"))
    )


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_data_dir(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_data_dir(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request):
    if request.param == "sample":
        return get_sample_dir("sf0.001")
    return request.getfixturevalue(f"{request.param}_dir")
