import os
from collections.abc import Callable, Iterator
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from floorcast.session import build_session
from floorcast.sources.landing import Landing
from floorcast.storage.warehouse import Warehouse
from tests import made_up

# The tests run thousands of tiny jobs, each of which would allocate multi-megabyte buffers by default.
SMALL_DATA_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.broadcast.blockSize": "256k",
    "spark.buffer.pageSize": "1m",
}


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Provide a local SparkSession that retries failed tasks once, to mimic a cluster."""
    session = build_session("local[*,2]", SMALL_DATA_SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def made_up_market(tmp_path_factory) -> str:
    """Return a directory of all landing tables for 300 synthetic auctions, including edge cases."""
    return made_up.write_landing_tables(
        tmp_path_factory.mktemp("market"), made_up.generate_market_tables(300)
    )


@pytest.fixture
def landing_of(spark, tmp_path) -> Callable[[made_up.Tables], Landing]:
    """Return a factory that writes rows to a new landing zone. Omitted tables are empty."""
    counter = count()
    return lambda tables: Landing(
        spark, made_up.write_landing_tables(tmp_path / f"in{next(counter)}", tables)
    )


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"), key_buckets=2)
