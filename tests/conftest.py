"""Shared fixtures for the Spark session and test data folders."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from stintwise.session import MAX_BROADCAST_BYTES, MAX_GROUP_ROWS, session_builder
from tests.awkward import generate_edge_case_tables
from tests.builders import settings, write_data_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    local_conf = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = (
        session_builder("tests").master("local[*]").config(map=local_conf).getOrCreate()
    )
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def tiny_limits(spark: SparkSession) -> Iterator[None]:
    """Lower the group size and broadcast thresholds so that small tables use the plans meant for large data."""
    with settings(spark, {MAX_GROUP_ROWS: "6", MAX_BROADCAST_BYTES: "0"}):
        yield


@pytest.fixture
def plans(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> list[str]:
    """Capture the physical plan of every DataFrame that the test checkpoints, writes or collects, in order."""
    captured_plans = []
    dataframe_cls = type(spark.range(0))

    def with_plan_capture(action: Callable) -> Callable:
        def wrapper(frame: DataFrame) -> object:
            captured_plans.append(frame._jdf.queryExecution().executedPlan().toString())
            return action(frame)

        return wrapper

    for name in ("checkpoint", "collect", "toArrow"):
        monkeypatch.setattr(
            dataframe_cls, name, with_plan_capture(getattr(dataframe_cls, name))
        )
    monkeypatch.setattr(
        dataframe_cls, "write", property(with_plan_capture(dataframe_cls.write.fget))
    )
    return captured_plans


def get_test_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"Set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_dir() -> str:
    return get_test_data_path("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return get_test_data_path("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_data_folder(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_data_folder(tmp_path_factory.mktemp("empty"))
