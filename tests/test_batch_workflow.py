"""The daily workflow and the replay of catalogued videos as live cameras."""

import json

import pytest
from pyspark.sql import functions as F

from camtrail.operators import  workflow
from camtrail.sources import tables as t
from row_compare import data_root


@pytest.fixture(scope="module")
def tables(spark):
    d = f"{data_root()}/odd"
    # Every frame's second box gets an impossible confidence, made up for the test.
    tracker = t.tracker_rows(spark, d).withColumn("conf", F.when(F.col("det_idx") == 1, 1.5).otherwise(F.col("conf")).cast("float"))
    return tracker, t.videos(spark, d), t.object_classes(spark, d)


def _rows(df):
    return sorted(map(str, df.select(sorted(df.columns)).collect()))


def test_small_days_are_one_file_a_camera(spark, tables, tmp_path):
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(coalesce)
    spark.conf.set(coalesce, "false")  # otherwise all rows of the test lie in one partition anyway
    try:
        workflow.run_days(spark, *tables, str(tmp_path))
    finally:
        spark.conf.set(coalesce, before)
    files = [f.parent for f in tmp_path.glob("runs/*/detections/table=*/date=*/camera=*/*.parquet")]
    assert len(files) == len(set(files)) > 1
