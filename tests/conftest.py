import os
from collections.abc import Iterator
from unittest.mock import patch

import pytest
from pyspark.sql import SparkSession

from beaconlake.session import local_options, start_session
from tests.awkward import generate_edge_case_tables
from tests.rows import write_source

# Dates and timestamps assumed by the sample tables and the reference SQL queries.
SAMPLE_TIMES = {
    "BEACONLAKE_AS_OF": "2025-03-10T18:00",
    "BEACONLAKE_HISTORY_END": "2025-03-09",
    "BEACONLAKE_FORECAST_START": "2025-03-10",
    "BEACONLAKE_CUTOFFS": "2025-03-06,2025-03-09",
    "BEACONLAKE_RETENTION_CUTOFF": "2025-03-07",
}


def sample_folder(scale: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session", autouse=True)
def sample_times() -> Iterator[None]:
    with patch.dict(os.environ, SAMPLE_TIMES):
        yield


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    options = {
        **local_options(os.cpu_count()),
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # This zone's DST transition (02:00 to 03:00 on 2025-03-09) must not affect any result.
        "spark.sql.session.timeZone": "America/New_York",
    }
    with start_session("tests", options) as session:
        session.sparkContext.setLogLevel("OFF")
        yield session


@pytest.fixture(scope="session")
def sample() -> str:
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def large_sample() -> str:
    return sample_folder("sf0.1")


@pytest.fixture(scope="session")
def source_with(tmp_path_factory):
    """Return a factory that writes table rows to a source directory. Omitted tables are empty."""
    return lambda **tables: write_source(tmp_path_factory.mktemp("source"), **tables)


@pytest.fixture(scope="session")
def awkward(source_with) -> str:
    return source_with(**generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty(source_with) -> str:
    return source_with()


@pytest.fixture
def destination(tmp_path) -> str:
    return str(tmp_path / "destination")
