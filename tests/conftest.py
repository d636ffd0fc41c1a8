"""Shared fixtures. ``TEST_DATA_DIR`` names the folder that holds sf0.001, sf0.01 and sf0.1."""

from __future__ import annotations

import os

import pytest

from fitloom.runtime import build_session
from tests.odd_tables import write_edge_case_tables


def data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
    }
    session = build_session("fitloom-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tiny_dir, tmp_path_factory) -> str:
    """The sf0.001 tables plus edge-case rows, shuffled and split into several part files each."""
    return write_edge_case_tables(tiny_dir, tmp_path_factory.mktemp("odd"))
