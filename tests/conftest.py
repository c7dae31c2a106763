"""Fixtures for the shared Spark session and the sample tables under ``TEST_DATA_DIR``."""

import os
from pathlib import Path

import pytest

from featureloom import runtime
from featureloom.operators import timeline
from featureloom.session import build_session
from tests.support import configured


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        # Use an unusual offset to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("featureloom-tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


def _get_sample_path(name: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def tiny_data():
    return _get_sample_path("sf0.001")


@pytest.fixture(scope="session")
def data():
    return _get_sample_path("sf0.01")


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Lower the size thresholds so a few hundred rows count as a large table, and disable automatic broadcast joins."""
    monkeypatch.setattr(runtime, "TASK_ROWS", 150)
    monkeypatch.setattr(runtime, "LEAST_ROW_BYTES", 0)
    monkeypatch.setattr(timeline, "STORED_BYTES_PER_ROW", 0)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
