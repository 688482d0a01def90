"""Shared fixtures: one local Spark session and a scratch folder per test."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

# Python workers import the library from where the tests do.
ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [ROOT, os.environ.get("PYTHONPATH")]))


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[4]").appName("meteoscope-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.driver.memory", "4g"))
    session = builder.getOrCreate()
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="meteoscope-test-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture
def scratch():
    """A fresh folder for one test's files."""
    return tempfile.mkdtemp(prefix="meteoscope-case-")
