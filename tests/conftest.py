from __future__ import annotations

import os
from pathlib import Path

import pytest

from shelfscore.runtime.session import build_session
from tests.odd_shop import EDGE_CASE_TABLES
from tests.support import planned_as_huge, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "8g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("shelfscore-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_shop() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def shop() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_shop(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd_shop"), **EDGE_CASE_TABLES)


@pytest.fixture
def as_if_huge(spark):
    with planned_as_huge(spark):
        yield
