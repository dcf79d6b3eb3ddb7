import os
from pathlib import Path

import pytest

from doorstep.session import build_session
from tests.support.awkward import make_edge_case_tables
from tests.support.build import write_tables


@pytest.fixture(scope="session")
def spark():
    return build_session(
        "tests",
        {
            "spark.master": "local[4,2]",
            "spark.driver.memory": "6g",
            # The optimising JIT compiler is not worth its overhead on tiny test tables.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.log.level": "OFF",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
        },
    )


@pytest.fixture(scope="session")
def samples() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(samples) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session", params=["sample", "awkward"])
def data_dir(request) -> str:
    """Run a test against realistic sample data, then against small, schema-valid edge-case tables."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def settings(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_values = []

    def override_conf(values: dict[str, str]) -> None:
        for name, value in values.items():
            original_values.append((name, spark.conf.get(name, None)))
            spark.conf.set(name, value)

    yield override_conf
    for name, value in reversed(original_values):
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
