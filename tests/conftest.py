"""Shared fixtures: the Spark session, test extracts and an empty warehouse."""

from __future__ import annotations

import shutil

import pytest
from tallymart.session import new_session
from tallymart.sources.warehouse import Warehouse
from tests.odd_rows import EDGE_CASE_ROWS
from tests.support import data_folder, write_extracts


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = (
        new_session()
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.checkpoint.dir", str(tmp_dir / "shared"))
        .config("spark.sql.warehouse.dir", str(tmp_dir / "catalog"))
        # This zone's October DST gap at midnight exposes any use of timezone-aware timestamps.
        .config("spark.sql.session.timeZone", "America/Sao_Paulo")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample() -> str:
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def odd(tmp_path_factory) -> str:
    return write_extracts(tmp_path_factory.mktemp("odd"), EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_extracts(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def new_warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "new"))
