"""Shared fixtures. `TEST_DATA_DIR` must point to a directory containing sf0.001, sf0.01 and sf0.1."""

from __future__ import annotations

import os
from datetime import datetime
from pathlib import Path

import pytest

from feedweir import clock
from feedweir.operators import skew
from feedweir.operators.skew import HOT_KEY_SETTING
from feedweir.session import get_session
from feedweir.sources.warehouse import RANGE_ROWS_SETTING, Warehouse
from tests.helpers import NOW, settings
from tests.odd_tables import EdgeCaseRowGenerator, write_tables

clock.pin_times(
    now=NOW,
    claimed_by=datetime(2026, 4, 28),
    last_copy=datetime(2026, 4, 24),
    look_back=datetime(2026, 3, 15),
)


@pytest.fixture(scope="session")
def spark():
    """Create a session that retries failed tasks once. Results must not depend on its time zone."""
    session = get_session(
        "feedweir-tests",
        {
            "spark.master": "local[4,2]",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.sql.ui.explainMode": "simple",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def hot_keys(spark, monkeypatch):
    """Simulate large tables by lowering the hot-key and broadcast thresholds to three rows."""
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 3)
    overrides = {
        HOT_KEY_SETTING: "3",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, overrides):
        yield


@pytest.fixture
def small_ranges(spark):
    """Store tables in range partitions of about ten rows."""
    with settings(spark, {RANGE_ROWS_SETTING: "10"}):
        yield


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_rows() -> dict[str, list[tuple]]:
    return EdgeCaseRowGenerator(0).tables()


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory, odd_rows) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), odd_rows)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse.create(spark, str(tmp_path / "ware house"))
