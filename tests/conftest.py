from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import pytest
from pyspark.sql import DataFrame, SparkSession

from stallwatch.session import build_session
from stallwatch.sources.schemas import SCHEMAS
from tests import marketplaces
from tests.support import make_arrow_table, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # AQE would coalesce small inputs into one partition, hiding cross-partition bugs.
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def table(spark: SparkSession) -> Callable[[str, Iterable[Sequence[Any]]], DataFrame]:
    """Return a factory that builds a DataFrame from rows, using the named input table's schema."""
    return lambda name, rows: spark.createDataFrame(
        make_arrow_table(name, rows), SCHEMAS[name]
    )


@pytest.fixture(scope="session")
def three_sellers(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("three_sellers"), **marketplaces.THREE_SELLERS
    )


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **marketplaces.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def extreme(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("extreme"), **marketplaces.make_extreme_value_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
