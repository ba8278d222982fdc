"""Fixtures shared by all tests."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tagtide.operators.joins import BROADCAST_LIMIT_SETTING
from tagtide.session import build_session
from tagtide.sources.catalog import SCHEMAS
from tests.awkward import make_edge_case_tables
from tests.support import append_input_file, session_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """A local SparkSession, set far from UTC because no result may depend on the time zone."""
    return build_session(
        "tagtide-tests",
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "4g",
            "spark.log.level": "ERROR",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )


def _sample_folder(name: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {name}.", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """A data directory with one week of realistic posts."""
    return _sample_folder("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    """A data directory with ten times as many posts as `sample_dir`, for model evaluation."""
    return _sample_folder("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """A data directory of small edge-case tables, each split across two files."""
    folder = tmp_path_factory.mktemp("awkward")
    for table_name, rows in make_edge_case_tables().items():
        append_input_file(folder, table_name, rows[::2])
        append_input_file(folder, table_name, rows[1::2])
    return str(folder)


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """A data directory in which every table is empty."""
    folder = tmp_path_factory.mktemp("empty")
    for table_name in SCHEMAS:
        append_input_file(folder, table_name, [])
    return str(folder)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the sample and edge-case data directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def nothing_is_small(spark: SparkSession) -> Iterator[None]:
    """Disable size-based broadcasts so that joins use the large-table strategy."""
    settings = {BROADCAST_LIMIT_SETTING: -1, "spark.sql.autoBroadcastJoinThreshold": -1}
    with session_settings(spark, settings):
        yield


@pytest.fixture(params=["broadcast", "salted"])
def either_join(request: pytest.FixtureRequest) -> None:
    """Parametrize a test over the broadcast and salted join strategies."""
    if request.param == "salted":
        request.getfixturevalue("nothing_is_small")
