from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from crowdgauge.operators.joins import BROADCAST_SETTING
from crowdgauge.session import build_session
from tests.awkward_tables import generate_edge_case_tables
from tests.warehouse import Warehouse, get_query_plan, write_tables


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--warehouse",
        action="append",
        help="check the jobs on this data instead: 'awkward', 'empty', or a folder (absolute or in TEST_DATA_DIR)",
    )


def pytest_generate_tests(metafunc: pytest.Metafunc) -> None:
    if "warehouse" in metafunc.fixturenames:
        names = metafunc.config.getoption("warehouse") or ["sf0.01", "awkward"]
        metafunc.parametrize("warehouse", names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.driver.memory": "6g",
        # Disable the optimising JIT compiler: its overhead outweighs the gain on thousands of tiny queries.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        # Let streaming queries reuse the generated code compiled by earlier ones.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.shuffle.partitions": "3",
        # Use a zone with DST to verify that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("crowdgauge-tests", "local[4]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> Warehouse:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> Warehouse:
    return write_tables(
        tmp_path_factory.mktemp("empty"),
        segment_rules=[("male", None, "M"), ("all", None, None)],
    )


@pytest.fixture(scope="session")
def warehouse(request: pytest.FixtureRequest) -> Warehouse:
    if request.param in ("awkward", "empty"):
        return request.getfixturevalue(request.param)
    return Warehouse(os.path.join(os.environ["TEST_DATA_DIR"], request.param))


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def settings(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides Spark session config for the duration of the test."""
    original_conf: dict[str, str | None] = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def written_plans(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> list[str]:
    """Capture the query plan of every DataFrame written during the test."""
    plans, dataframe_cls = [], type(spark.range(0))
    original_write = dataframe_cls.write.fget

    def write_spy(df: DataFrame) -> DataFrameWriter:
        plans.append(get_query_plan(df))
        return original_write(df)

    monkeypatch.setattr(dataframe_cls, "write", property(write_spy))
    return plans


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(request: pytest.FixtureRequest, settings) -> str:
    """Run a test twice: with the default config, and with broadcasting disabled to force shuffle joins."""
    if request.param == "shuffle":
        settings({BROADCAST_SETTING: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"})
    return request.param
