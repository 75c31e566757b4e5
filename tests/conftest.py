"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from cardledger.session import build_session
from cardledger.sources.ledger import Ledger
from tests.odd_tables import write_edge_case_tables
from tests.support import settings


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.log.level": "ERROR",
            "spark.sql.shuffle.partitions": "8",
            # Results must not depend on the session time zone, so test with a non-UTC zone that has DST.
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    tables_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(tables_dir)
    return str(tables_dir)


@pytest.fixture
def ledger(spark, tmp_path) -> Ledger:
    return Ledger(spark, str(tmp_path / "ledger"))


@pytest.fixture
def as_if_large(spark):
    """Force large-table query plans: disable auto-broadcast joins and lower skew join thresholds."""
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with settings(spark, conf_overrides):
        yield
