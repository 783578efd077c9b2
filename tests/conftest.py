from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from cyclewatch.ordering import MAX_GROUP_ROWS
from cyclewatch.session import local_session
from tests import made_up_plant


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    # On tables this small, the JVM's optimising JIT compiler (C2) costs more time than it saves.
    session = local_session(java_options="-XX:TieredStopAtLevel=1")
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("workspace")))
    return session


@pytest.fixture(params=["whole", "cut"])
def any_layout(
    request: pytest.FixtureRequest, spark: SparkSession
) -> Iterator[SparkSession]:
    """Yield the session in two configurations: groups unsplit, and all but the smallest groups split into blocks."""
    if request.param == "cut":
        spark.conf.set(MAX_GROUP_ROWS, "3")
    yield spark
    spark.conf.unset(MAX_GROUP_ROWS)


@pytest.fixture(scope="session")
def sample_tables() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    return made_up_plant.write_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    return made_up_plant.write_tables(tmp_path_factory.mktemp("empty"), empty=True)
