"""Readers for the detection data sets kept as Parquet.

Each table lives at ``<data_dir>/<name>.parquet`` (a file or a folder of part
files).  Reads are lazy: Catalyst prunes columns and pushes filters into the
Parquet scan of whatever the caller keeps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from camtrail.session import ensure_utc

TABLES = ("frame_messages", "detections", "kv_writes", "tracker_rows", "videos",
          "cameras", "object_classes", "track_labels")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table with its times as TIMESTAMP.

    Times are stored without zone as UTC wall clock and the session is pinned
    to UTC, so reading them as TIMESTAMP keeps every value.  Asking the scan for
    that type, instead of casting afterwards, lets time filters reach Parquet.
    """
    ensure_utc(spark)
    path = table_path(data_dir, name)
    table = spark.read.parquet(path)
    if not any(isinstance(f.dataType, T.TimestampNTZType) for f in table.schema):
        return table
    return spark.read.schema(T.StructType([
        T.StructField(f.name, T.TimestampType() if isinstance(f.dataType, T.TimestampNTZType) else f.dataType)
        for f in table.schema])).parquet(path)


def frame_messages(spark, data_dir):
    """Raw records of the frame topic: topic, partition, offset, broker time, value."""
    return read_table(spark, data_dir, "frame_messages")


def detections(spark, data_dir):
    """Flat detection lake: one row per tracked box per frame."""
    return read_table(spark, data_dir, "detections")


def kv_writes(spark, data_dir):
    """Log of every write to the key-value store."""
    return read_table(spark, data_dir, "kv_writes")


def tracker_rows(spark, data_dir):
    """Tracker output of catalogued videos, one row per box."""
    return read_table(spark, data_dir, "tracker_rows")


def videos(spark, data_dir):
    """Video catalogue."""
    return read_table(spark, data_dir, "videos")


def cameras(spark, data_dir):
    """Camera dimension: native resolution and expected frame rate."""
    return read_table(spark, data_dir, "cameras")


def object_classes(spark, data_dir):
    """Class dictionary: class id to class name and category."""
    return read_table(spark, data_dir, "object_classes")


def track_labels(spark, data_dir):
    """Manual annotations of tracks."""
    return read_table(spark, data_dir, "track_labels")
