import os
from pathlib import Path

import pytest

from tests.odd_rows import write_edge_case_archive
from tests.support import write_archive
from tillhouse.runtime import start_session
from tillhouse.storage.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark():
    settings = {
        # This time zone has historical DST gaps, which expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/Sao_Paulo",
        "spark.sql.shuffle.partitions": "3",
        "spark.driver.memory": "4g",
        # Query planning dominates test time, so the JVM's optimising JIT compiler costs more than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = start_session(local_cores=8, settings=settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_archive() -> str:
    """Return the path to the sample dataset of about 5,000 realistic orders."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_archive(tmp_path_factory) -> str:
    return write_edge_case_archive(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_archive(tmp_path_factory) -> str:
    return write_archive(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    # The space in the directory name checks that paths round-trip through URI encoding.
    return Warehouse(spark, str(tmp_path / "the warehouse"))
