import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from starmart.runtime import build_session
from starmart.sources.warehouse import Warehouse
from starmart.stars import RETAIL_SCHEMA
from tests.frames import LARGE_DATA_CONF, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "4g",
            # Test inputs are tiny, so tune the JVM for startup time rather than throughput.
            "spark.driver.extraJavaOptions": (
                "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m"
            ),
            # Use a time zone with DST to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the landed tables at several scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"), RETAIL_SCHEMA.name)


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Disable auto-broadcast and partition coalescing so small inputs are planned like large ones."""
    with settings(spark, LARGE_DATA_CONF):
        yield
