"""Data-quality, reconciliation and upsert jobs over the detection lake."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from camtrail.operators import quality as q
from camtrail.sources import tables as t


def dq_checks(spark, data_dir):
    """One row per named quality check with failing rows and rate."""
    return q.dq_checks(t.detections(spark, data_dir), t.object_classes(spark, data_dir))


def store_dq_checks(spark, data_dir, out_path: str, run_date: str | None = None):
    """Append this run's check results under ``run_date=...`` so trends can be followed."""
    run_date = run_date or dt.date.today().isoformat()
    res = dq_checks(spark, data_dir).withColumn("run_date", F.lit(run_date))
    (res.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run_date").parquet(out_path))
    return res


def dq_quarantine(spark, data_dir):
    """Lake rows failing a row-level check, with the sorted failed checks."""
    return q.dq_quarantine(t.detections(spark, data_dir), t.object_classes(spark, data_dir))


def write_curated(spark, data_dir, quarantine_path: str, curated_path: str, mode: str = "errorifexists"):
    """Write failing rows to the quarantine table and passing rows to the curated table."""
    bad, good = q.split_curated(t.detections(spark, data_dir), t.object_classes(spark, data_dir))
    bad.write.mode(mode).parquet(quarantine_path)
    good.write.mode(mode).partitionBy("date").parquet(curated_path)


def duplicate_detections(spark, data_dir):
    """Tracks reported more than once in a camera frame."""
    return q.duplicate_detections(t.detections(spark, data_dir))


def unknown_classes(spark, data_dir):
    """Tracker class ids missing from the dictionary."""
    return q.unknown_classes(t.tracker_rows(spark, data_dir), t.object_classes(spark, data_dir))


def camera_coverage(spark, data_dir):
    """Cameras of the lake reconciled with the camera dimension."""
    return q.camera_coverage(t.detections(spark, data_dir), t.cameras(spark, data_dir))


def lake_upsert(spark, data_dir):
    """Keyed lake table after merging all arrivals, latest arrival winning."""
    return q.lake_upsert(t.detections(spark, data_dir))


def lake_upsert_by_hour(spark, data_dir, table_root: str, quarantine_path: str):
    """Merge the lake's arrivals hour by hour into a versioned keyed table."""
    return q.merge_arrivals(spark, t.detections(spark, data_dir), table_root, quarantine_path)


# Reference SQL (DuckDB dialect) for the jobs above.  NaN is tested through its
# text form: DuckDB prunes Parquet row groups on an isnan() filter by min/max
# statistics that leave NaN out.

_CHECKS = """
WITH known AS (SELECT DISTINCT class_name AS known FROM object_classes),
f AS (
  SELECT d.*,
    d.timestamp IS NULL AS null_timestamp,
    (d.x_min IS NULL OR d.y_min IS NULL OR d.x_max IS NULL OR d.y_max IS NULL) AS null_coordinate,
    (d.x_min IS NOT NULL AND d.y_min IS NOT NULL AND d.x_max IS NOT NULL AND d.y_max IS NOT NULL
       AND (d.x_max <= d.x_min OR d.y_max <= d.y_min)) AS bad_box,
    (d.confiance IS NULL OR lower(CAST(d.confiance AS VARCHAR)) = 'nan' OR d.confiance < 0 OR d.confiance > 1)
      AS confiance_out_of_range,
    d.class_name IS NULL AS null_class,
    (d.class_name IS NOT NULL AND k.known IS NULL) AS unknown_class
  FROM detections d LEFT JOIN known k ON d.class_name = k.known)
"""

DQ_CHECKS_SQL = _CHECKS + """,
n AS (SELECT COUNT(*) AS rows FROM detections),
dr AS (SELECT COUNT(*) AS c FROM (SELECT DISTINCT * FROM detections)),
dt AS (SELECT COUNT(*) AS c FROM (SELECT DISTINCT camera, timestamp, frame_id, track_id FROM detections)),
c AS (
  SELECT 'null_timestamp' AS "check", COUNT(*) FILTER (WHERE null_timestamp) AS failed FROM f
  UNION ALL SELECT 'null_coordinate', COUNT(*) FILTER (WHERE null_coordinate) FROM f
  UNION ALL SELECT 'bad_box', COUNT(*) FILTER (WHERE bad_box) FROM f
  UNION ALL SELECT 'confiance_out_of_range', COUNT(*) FILTER (WHERE confiance_out_of_range) FROM f
  UNION ALL SELECT 'null_class', COUNT(*) FILTER (WHERE null_class) FROM f
  UNION ALL SELECT 'unknown_class', COUNT(*) FILTER (WHERE unknown_class) FROM f
  UNION ALL SELECT 'duplicate_row', (SELECT rows FROM n) - (SELECT c FROM dr)
  UNION ALL SELECT 'duplicate_track_in_frame', (SELECT rows FROM n) - (SELECT c FROM dt))
SELECT "check", CAST(failed AS BIGINT) AS failed, n.rows,
       CASE WHEN n.rows > 0 THEN CAST(failed AS DOUBLE) / n.rows END AS rate
FROM c, n
"""

DQ_QUARANTINE_SQL = _CHECKS + """,
r AS (
  SELECT *, list_filter([CASE WHEN bad_box THEN 'bad_box' END,
                         CASE WHEN confiance_out_of_range THEN 'confiance_out_of_range' END,
                         CASE WHEN null_class THEN 'null_class' END,
                         CASE WHEN null_coordinate THEN 'null_coordinate' END,
                         CASE WHEN null_timestamp THEN 'null_timestamp' END,
                         CASE WHEN unknown_class THEN 'unknown_class' END], lambda x: x IS NOT NULL) AS reasons
  FROM f)
SELECT timestamp, frame_id, vehicles, elapsed_time_sec, camera, x_min, y_min, x_max, y_max, track_id, confiance,
       class_name, date, period, det_idx, ingested_at, reasons
FROM r WHERE len(reasons) > 0
"""

DUPLICATE_DETECTIONS_SQL = """
WITH g AS (SELECT camera, timestamp, frame_id, track_id, COUNT(*) AS rows FROM detections GROUP BY ALL),
dr AS (SELECT camera, timestamp, frame_id, track_id, COUNT(*) AS distinct_rows
       FROM (SELECT DISTINCT * FROM detections) GROUP BY ALL)
SELECT g.camera, g.timestamp, g.frame_id, g.track_id, g.rows, dr.distinct_rows,
       CASE WHEN dr.distinct_rows = 1 THEN 'replay' ELSE 'conflict' END AS kind
FROM g JOIN dr ON g.camera IS NOT DISTINCT FROM dr.camera AND g.timestamp IS NOT DISTINCT FROM dr.timestamp
              AND g.frame_id IS NOT DISTINCT FROM dr.frame_id AND g.track_id IS NOT DISTINCT FROM dr.track_id
WHERE g.rows > 1
"""

UNKNOWN_CLASSES_SQL = """
WITH t AS (SELECT *, TRY_CAST(trunc(class) AS INTEGER) AS class_id FROM tracker_rows)
SELECT class_id, COUNT(*) AS rows, COUNT(DISTINCT video_id) AS videos,
       COUNT(*) FILTER (WHERE track_id IS NOT NULL AND NOT isnan(track_id)) AS tracked_rows
FROM t WHERE class_id NOT IN (SELECT class_id FROM object_classes) OR class_id IS NULL
GROUP BY class_id
"""

CAMERA_COVERAGE_SQL = """
WITH s AS (SELECT camera, COUNT(*) AS n FROM detections GROUP BY camera),
c AS (SELECT DISTINCT camera FROM cameras)
SELECT COALESCE(s.camera, c.camera) AS camera, c.camera IS NOT NULL AS in_dimension,
       COALESCE(s.n, 0) AS detections,
       CASE WHEN c.camera IS NOT NULL AND s.n IS NOT NULL THEN 'ok'
            WHEN s.n IS NOT NULL THEN 'unknown_camera' ELSE 'no_data' END AS status
FROM s FULL OUTER JOIN c ON s.camera = c.camera
"""

LAKE_UPSERT_SQL = """
WITH k AS (SELECT * FROM detections
           WHERE camera IS NOT NULL AND timestamp IS NOT NULL AND frame_id IS NOT NULL AND det_idx IS NOT NULL),
r AS (SELECT *, ROW_NUMBER() OVER (
        PARTITION BY camera, timestamp, frame_id, det_idx
        ORDER BY ingested_at DESC NULLS LAST, track_id DESC NULLS LAST,
                 CASE WHEN isnan(x_min) THEN NULL ELSE x_min END DESC NULLS LAST,
                 CASE WHEN isnan(y_min) THEN NULL ELSE y_min END DESC NULLS LAST,
                 CASE WHEN isnan(confiance) THEN NULL ELSE confiance END DESC NULLS LAST,
                 timestamp DESC NULLS LAST, frame_id DESC NULLS LAST, vehicles DESC NULLS LAST,
                 elapsed_time_sec DESC NULLS LAST, camera COLLATE C DESC NULLS LAST, x_min DESC NULLS LAST,
                 y_min DESC NULLS LAST, x_max DESC NULLS LAST, y_max DESC NULLS LAST, track_id DESC NULLS LAST,
                 confiance DESC NULLS LAST, class_name COLLATE C DESC NULLS LAST, date COLLATE C DESC NULLS LAST,
                 period COLLATE C DESC NULLS LAST) AS rn
      FROM k)
SELECT timestamp, frame_id, vehicles, elapsed_time_sec, camera, x_min, y_min, x_max, y_max, track_id, confiance,
       class_name, date, period, det_idx, ingested_at
FROM r WHERE rn = 1
"""
