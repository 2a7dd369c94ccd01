"""Shared test fixtures. Set ``TEST_DATA_DIR`` to the directory containing the sample warehouses."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests import odd_tables
from wordloom.scaling import ordering
from wordloom.scaling.joins import BROADCAST_BYTES_KEY
from wordloom.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    return build_session(
        "wordloom-tests",
        {
            "spark.master": "local[4]",
            "spark.sql.shuffle.partitions": "4",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            # Use a large UTC offset to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Kiritimati",
            # Test tables are tiny, so zeroing large memory pages would dominate the run time.
            "spark.buffer.pageSize": "1m",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "OFF",
        },
    )


@pytest.fixture(scope="session")
def samples() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_warehouse(samples) -> str:
    return os.path.join(samples, "sf0.001")


@pytest.fixture(scope="session")
def medium_warehouse(samples) -> str:
    return os.path.join(samples, "sf0.01")


@pytest.fixture(scope="session")
def odd_warehouse(tmp_path_factory) -> str:
    return odd_tables.write_warehouse(
        tmp_path_factory.mktemp("odd"), odd_tables.build_edge_case_rows()
    )


@pytest.fixture(scope="session")
def empty_warehouse(tmp_path_factory) -> str:
    return odd_tables.write_warehouse(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def settings(spark) -> Iterator:
    """Yield a function that overrides Spark session config for the duration of a test."""
    original_conf = {}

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
def executed(capsys):
    """Return a function that executes a DataFrame and returns its final physical plan."""

    def get_final_plan(df):
        df.collect()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_final_plan


@pytest.fixture
def as_if_large(settings, monkeypatch) -> None:
    """Force the large-table code paths on small inputs: no broadcasts and many blocks."""
    settings(
        {
            BROADCAST_BYTES_KEY: "0",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    monkeypatch.setattr(ordering, "BLOCK_BITS", 8)
