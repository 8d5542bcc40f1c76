from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from barloom.operators.joins import BROADCAST_BYTES_SETTING
from barloom.operators.segments import SEGMENT_ROWS_SETTING
from barloom.queries.streams import MAX_FAILURES_SETTING
from barloom.session import build_session
from barloom.sources.market_data import MarketData
from tests.awkward_data import make_edge_case_market, write_market

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.log.level": "OFF",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        MAX_FAILURES_SETTING: "1",
        # For hundreds of tiny queries, the optimizing JIT and per-session class loaders are not worth the overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.artifact.isolation.enabled": "false",
    }
    session = build_session("local[*]", settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def strained(spark: SparkSession) -> SparkSession:
    """Return a session with a 20-row hot-key threshold, lookup broadcasts disabled and a non-UTC time zone."""
    session = spark.newSession()
    session.conf.set(SEGMENT_ROWS_SETTING, 20)
    session.conf.set(BROADCAST_BYTES_SETTING, 0)
    session.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(spark: SparkSession, data_root: Path) -> MarketData:
    return MarketData(spark, str(data_root / "sf0.01"))


@pytest.fixture(scope="session")
def awkward(
    strained: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> MarketData:
    return MarketData(
        strained,
        write_market(tmp_path_factory.mktemp("awkward"), make_edge_case_market()),
    )


@pytest.fixture(scope="session")
def split(
    strained: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> MarketData:
    """Return a second edge-case dataset with too few duplicates to trigger deduplication before segmentation."""
    return MarketData(
        strained,
        write_market(
            tmp_path_factory.mktemp("split"),
            make_edge_case_market(seed=1, crowds=False),
        ),
    )


@pytest.fixture(scope="session")
def empty(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> MarketData:
    return MarketData(spark, write_market(tmp_path_factory.mktemp("empty"), {}))
