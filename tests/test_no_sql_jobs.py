"""Jobs whose result SQL cannot state exactly: error bounds, round trips, brute force, built inputs."""

from __future__ import annotations

import datetime as dt
import json
import math

import pytest
from pyspark.sql import functions as F
from camtrail.operators import review
from camtrail.plans import lake
from camtrail.sources import tables as t
from row_compare import data_root


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def d01(request):
    return f"{data_root()}/{request.param}"


def test_approx_distinct_tracks_within_bound(spark, d01):
    det = t.detections(spark, d01)
    exact = {(r["camera"], r["date"]): (r["n"], r["k"]) for r in det.groupBy("camera", "date").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("track_id").alias("k")).collect()}
    for r in lake.approx_distinct_tracks(spark, d01).collect():
        n, k = exact[(r["camera"], r["date"])]
        assert r["detections"] == n
        assert abs(r["est_tracks"] - k) <= (1 if k < 20 else 0.05 * k)


def test_speed_quantiles_rank_bounds(spark, d01):
    from camtrail.operators.kinematics import motion_features

    speeds = {}
    for r in motion_features(t.detections(spark, d01), keep=["class_name"]).collect():
        if r["speed"] is not None:
            speeds.setdefault(r["class_name"], []).append(r["speed"])
    got = lake.speed_quantiles_approx(spark, d01).collect()
    assert {r["class_name"] for r in got} == set(speeds)
    for r in got:
        vals = sorted(speeds[r["class_name"]])
        n = len(vals)
        assert r["n"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            below = sum(1 for x in vals if x < v)
            at_most = sum(1 for x in vals if x <= v)
            assert below <= q * n + 0.01 * n and at_most >= q * n - 0.01 * n


def test_annotation_sample_reproducible_and_bounded(spark, d01):
    a = {(r["camera"], r["track_id"]) for r in lake.annotation_sample(spark, d01, p=0.2, seed=5).collect()}
    b = {(r["camera"], r["track_id"]) for r in lake.annotation_sample(spark, d01, p=0.2, seed=5).collect()}
    assert a == b
    tracks = t.detections(spark, d01).select("camera", "track_id").distinct().groupBy("camera").count().collect()
    for r in tracks:
        n, p = r["count"], 0.2
        got = sum(1 for c, _ in a if c == r["camera"])
        assert got >= 1
        assert abs(got - max(1, n * p)) <= 3 * math.sqrt(n * p * (1 - p)) + 1


# Rows below are made up for the test: one still car, one moving pair that
# brakes into each other, and rows with null boxes and times.
def _built_lake(spark):
    base = dt.datetime(2025, 5, 24, 10, 0, 0)
    rows = []
    for i in range(90):
        rows.append((base + dt.timedelta(seconds=i), i, "CAM", 1, 100.0, 100.0, 120.0, 110.0, "car", 0))
    speeds_a = [10.0] * 5 + [2.0] * 3
    x = 300.0
    for i, v in enumerate(speeds_a):
        x += v
        rows.append((base + dt.timedelta(seconds=i), i, "CAM", 2, x, 300.0, x + 40.0, 330.0, "car", 1))
        rows.append((base + dt.timedelta(seconds=i), i, "CAM", 3, x + 20.0, 300.0, x + 60.0, 330.0, "car", 2))
    rows.append((None, 5, "CAM", 4, None, None, None, None, None, 3))
    rows.append((base, 7, None, 5, 1.0, 1.0, 2.0, 2.0, "car", 0))
    df = spark.createDataFrame(rows, "timestamp timestamp, frame_id int, camera string, track_id int, x_min float, "
                                     "y_min float, x_max float, y_max float, class_name string, det_idx int")
    return df.withColumns({"vehicles": F.lit(3), "elapsed_time_sec": F.col("frame_id").cast("float"),
                           "confiance": F.lit(0.9).cast("float"), "date": F.lit("2025-05-24"),
                           "period": F.lit("period1"), "ingested_at": F.col("timestamp")})


def test_stalled_and_collisions_on_built_rows(spark):
    df = _built_lake(spark)
    stalled = review.stalled_tracks(df).collect()
    assert [(r["camera"], r["track_id"]) for r in stalled] == [("CAM", 1)]
    assert stalled[0]["still_sec"] == 88
    coll = {(r["track_a"], r["track_b"]) for r in review.collision_candidates(df).collect()}
    assert coll == {(2, 3)}


def test_hourly_merge_equals_one_shot_and_is_idempotent(spark, tmp_path):
    from camtrail.operators import quality as q
    from row_compare import assert_same_rows, spark_rows

    det = t.detections(spark, f"{data_root()}/odd")
    root = str(tmp_path / "table")
    merged = q.merge_arrivals(spark, det, root, str(tmp_path / "quarantine"))
    one_shot = q.lake_upsert(det)
    assert_same_rows(spark_rows(merged), spark_rows(one_shot))
    again = q.merge_detections(merged, det.limit(500).select(*q.LAKE_COLUMNS))
    assert_same_rows(spark_rows(again), spark_rows(one_shot))
    quarantined = spark.read.parquet(str(tmp_path / "quarantine")).count()
    assert quarantined == det.filter("camera is null or timestamp is null or frame_id is null").count()
