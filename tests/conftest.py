"""Shared fixtures: one local Spark session with its own scratch lakehouse."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import SparkSession

from helpers import TEST_KEY_HEX


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("phi_lakehouse_tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", scratch + "/warehouse")
        .config("spark.phi_lakehouse.root", scratch + "/lakehouse")
        .config("spark.phi_lakehouse.tokenKey", TEST_KEY_HEX)
        .config("spark.checkpoint.dir", scratch + "/checkpoints")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def scratch():
    """A fresh scratch folder for one test."""
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture
def key() -> bytes:
    return bytes.fromhex(TEST_KEY_HEX)
