from __future__ import annotations

import os
import uuid
from pathlib import Path

import pytest

from playmart.operators.ordered import HOT_GROUP_SETTING
from playmart.session import build_session, session_settings
from playmart.sources.event_log import EventLog
from playmart.sources.warehouse import Warehouse
from tests.awkward import make_edge_case_tables
from tests.support import LANDED_SCHEMAS, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_dir / "catalog"),
            # Use a zone far from UTC to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def get_sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample tables in {name}",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Realistic landed tables for about 200 listeners."""
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    """Realistic landed tables for about 2,000 listeners, enough to evaluate estimates and models."""
    return get_sample_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Small landed tables covering edge cases: ties, nulls, duplicates and boundary values."""
    return write_tables(tmp_path_factory.mktemp("awkward"), make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(LANDED_SCHEMAS, [])
    )


@pytest.fixture
def tiny_tasks(spark):
    """Treat groups of a few dozen rows as hot, and disable coalescing so that their slices run in separate tasks."""
    settings = {
        HOT_GROUP_SETTING: "20",
        "spark.sql.shuffle.partitions": "12",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"), f"test_{uuid.uuid4().hex}")


@pytest.fixture
def log(spark, tmp_path) -> EventLog:
    return EventLog(spark, str(tmp_path / "log"))
