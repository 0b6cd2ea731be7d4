"""Shared fixtures: a local Spark session for the tests."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import SparkSession

from camtrail.session import DEFAULT_CONF


@pytest.fixture(scope="session")
def spark():
    builder = SparkSession.builder.master("local[4]").appName("camtrail-tests")
    for k, v in DEFAULT_CONF.items():
        builder = builder.config(k, v)
    builder = (builder.config("spark.sql.shuffle.partitions", "4")
               .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="camtrail-test-ckpt-")))
    s = builder.getOrCreate()
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()
