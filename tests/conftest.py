"""Shared fixtures for Spark sessions and test data directories."""

import os
import time
from pathlib import Path

import pytest

from parcelpledge.operators import skew
from parcelpledge.schemas import TABLES
from parcelpledge.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.rows import append_parquet_files

# The JVM's optimising JIT compiler isn't worth its overhead on tiny tables.
_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Tests use naive datetimes, which PySpark interprets in the local time zone.
    os.environ["TZ"] = "UTC"
    time.tzset()
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.sql.shuffle.partitions": "4",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": _JVM_OPTIONS,
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "OFF",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def big_spark(spark):
    """Yield a session with automatic broadcast joins disabled and a hot key threshold of 20 rows.

    This makes small tables exercise the salting and slicing code paths used for large ones.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(skew, "HOT_KEY_ROWS", 20)
        patch.setattr(skew, "SAMPLE_FRACTION", 1.0)
        yield session


@pytest.fixture(params=["spark", "big_spark"])
def any_spark(request):
    """Parametrize a test over both Spark sessions."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of sample tables with about 6,000 bookings."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    """Return the sample directory with about 60,000 bookings, enough for model evaluation."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Return a directory of the edge-case tables from ``tests.awkward``, each in three files."""
    folder = tmp_path_factory.mktemp("awkward")
    tables = generate_edge_case_tables()
    for part in range(3):
        append_parquet_files(
            folder, **{name: rows[part::3] for name, rows in tables.items()}
        )
    return str(folder)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Return a directory with an empty version of every table."""
    return append_parquet_files(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(TABLES, ())
    )


@pytest.fixture
def root(tmp_path) -> str:
    """Return an empty storage root."""
    return str(tmp_path / "root")
