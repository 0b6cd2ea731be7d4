"""Key-value writers: per-row failures are counted, a lost connection fails the batch, replays are idempotent."""

from __future__ import annotations

import sys

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from camtrail.streaming.consumer import ClientStore, LogStore, kv_rows
from camtrail.operators.decode import ingest_detections
from camtrail.sources import tables as t
from row_compare import data_root

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class FlakyClient:
    """A made-up store client that refuses keys of track 3 and keeps nothing."""

    def set(self, key, value, ex=None):
        if key.endswith(":3"):
            raise OSError("write refused")
        assert ex == 900


def flaky_factory():
    return FlakyClient()


def broken_factory():
    raise ConnectionError("store unreachable")


@pytest.fixture(scope="module")
def rows(spark):
    flat = ingest_detections(t.frame_messages(spark, f"{data_root()}/sf0.01"),
                             keep=["kafka_ts", "kafka_partition", "kafka_offset"])
    return kv_rows(flat)


def test_failed_rows_are_counted(spark, rows):
    store = ClientStore(spark, flaky_factory)
    store.upsert(rows, 0)
    expected = rows.select("key").distinct().filter(F.col("key").endswith(":3")).count()
    assert store.failed_writes.value == expected


def test_lost_connection_fails_the_batch(spark, rows):
    with pytest.raises(Exception):
        ClientStore(spark, broken_factory).upsert(rows, 0)


def test_log_store_replay_is_idempotent(spark, rows, tmp_path):
    store = LogStore(str(tmp_path / "log"))
    store.upsert(rows, 7)
    first = sorted(map(tuple, store.view(spark).select("key", "value").collect()))
    store.upsert(rows, 7)
    assert sorted(map(tuple, store.view(spark).select("key", "value").collect())) == first
    assert store.log(spark).count() == rows.select("key").distinct().count()
