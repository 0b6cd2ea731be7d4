"""Jobs over the flat detection lake (``detections``)."""

from __future__ import annotations

import uuid

from camtrail.operators import archive, near_misses as misses, passes
from camtrail.operators import kinematics as kin
from camtrail.operators import summaries as sm
from camtrail.session import checkpoint_root
from camtrail.sources import tables as t


def camera_track_kinematics(spark, data_dir):
    """Displacement and velocity per camera track."""
    return kin.camera_track_kinematics(t.detections(spark, data_dir))


def motion_features(spark, data_dir, brake_limit: float = 3.0):
    """Speed, acceleration, heading and hard-braking flag per detection."""
    return kin.motion_features(t.detections(spark, data_dir), brake_limit)


def track_speed_elapsed(spark, data_dir):
    """Speed in pixels per second from elapsed capture time."""
    return kin.track_speed_elapsed(t.detections(spark, data_dir))


def next_position_residual(spark, data_dir):
    """Constant-velocity prediction error per detection."""
    return kin.next_position_residual(t.detections(spark, data_dir))


def track_summary(spark, data_dir):
    """One summary row per camera track."""
    return kin.track_summary(t.detections(spark, data_dir))


def class_density(spark, data_dir):
    """Detections per class, most frequent first."""
    return sm.class_density(t.detections(spark, data_dir))


def camera_bounds(spark, data_dir, margin: float = 50.0):
    """Centre bounds per camera widened by a margin."""
    return sm.camera_bounds(t.detections(spark, data_dir), margin)


def hourly_class_counts(spark, data_dir):
    """Detections and tracks per camera, hour and class."""
    return sm.hourly_class_counts(t.detections(spark, data_dir))


def position_heatmap(spark, data_dir, cell: int = 32):
    """Detections and tracks per grid cell per camera."""
    return sm.position_heatmap(t.detections(spark, data_dir), cell)


def top_busy_cameras(spark, data_dir, k: int = 10):
    """Busiest cameras of each day."""
    return sm.top_busy_cameras(t.detections(spark, data_dir), k)


def detection_report(spark, data_dir):
    """Report per date, period and camera with subtotals."""
    return sm.detection_report(t.detections(spark, data_dir))


def approx_distinct_tracks(spark, data_dir):
    """Approximate distinct tracks per camera and day."""
    return sm.approx_distinct_tracks(t.detections(spark, data_dir))


def speed_quantiles_approx(spark, data_dir):
    """Approximate speed percentiles per class."""
    return sm.speed_quantiles_approx(t.detections(spark, data_dir))


def daily_motion_kpis(spark, data_dir):
    """Daily motion indicators per camera."""
    return sm.daily_motion_kpis(t.detections(spark, data_dir))


def trajectories(spark, data_dir):
    """Ordered polyline of centres per camera track."""
    return sm.trajectories(t.detections(spark, data_dir))


def track_filter(spark, data_dir, track: int = 1, camera: str | None = None):
    """Every detection of one track id in trajectory order."""
    return sm.track_filter(t.detections(spark, data_dir), track, camera)


def annotation_sample(spark, data_dir, p: float = 0.01, seed: int = 7):
    """Reproducible random sample of tracks per camera for annotation."""
    return sm.annotation_sample(t.detections(spark, data_dir), p, seed)


def offline_head_slice(spark, data_dir, n: int = 300):
    """The notebook preview: first rows in arrival order, re-ordered by time."""
    from camtrail.operators import offline

    return offline.offline_head_slice(t.detections(spark, data_dir), n)


def offline_trajectories(spark, data_dir):
    """Trajectory per track id across cameras with shared plot bounds."""
    from camtrail.operators import offline

    return offline.offline_trajectories(t.detections(spark, data_dir))


def stalled_tracks(spark, data_dir, still_speed: float = 0.5, min_still_sec: int = 60):
    """Stretches where a track stays nearly still for a long time."""
    from camtrail.operators import review

    return review.stalled_tracks(t.detections(spark, data_dir), still_speed, min_still_sec)


def collision_candidates(spark, data_dir, brake_limit: float = 3.0):
    """Track pairs whose boxes meet while both brake hard."""
    from camtrail.operators import review

    return review.collision_candidates(t.detections(spark, data_dir), brake_limit)


def kalman_tracks(spark, data_dir, gap_sec: int = 10):
    """Kalman-filter state and innovation per detection, per track segment."""
    from camtrail.operators import models

    return models.kalman_tracks(t.detections(spark, data_dir), gap_sec)


def object_tracking(spark, data_dir):
    """Boxes joined into objects by predicted position and best assignment, beside the tracker's own ids."""
    from camtrail.operators import tracking

    return tracking.object_tracking(t.detections(spark, data_dir))


def traffic_flow(spark, data_dir, line: float = 0.5):
    """Road users per camera and hour, and how many crossed the middle of the view each way."""
    return passes.traffic_flow(t.detections(spark, data_dir), t.cameras(spark, data_dir), line)


def near_misses(spark, data_dir, limit: float = 20.0):
    """Pairs of road users that pass within ``limit`` pixels of each other, with the moment and how fast they closed in."""
    return misses.near_misses(t.detections(spark, data_dir), limit)


def trajectory_archive(spark, data_dir, max_error: float = 3.0, dates: list[str] | None = None, root: str | None = None):
    """Short polylines of all passes, archived by date; the archive of the given dates (default: every date) is replaced.

    ``root`` holds the archive; without it, it is written to a new folder below ``spark.checkpoint.dir``.
    """
    root = root or f"{checkpoint_root(spark)}/trajectories-{uuid.uuid4().hex}"
    short = archive.short_trajectories(t.detections(spark, data_dir), t.cameras(spark, data_dir), max_error)
    return archive.archive_days(spark, short, root, dates).drop("date")


def archive_detection_report(spark, data_dir, archive_path: str):
    """Write the report as Parquet partitioned by date (dynamic overwrite of the dates present)."""
    report = sm.detection_report(t.detections(spark, data_dir))
    (report.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("date").parquet(archive_path))
    return report


# Reference SQL (DuckDB dialect, tables registered as views under their names),
# stating independently what each job above returns.

_TRACK_ROWS = """
WITH d AS (
  SELECT *, CAST(x_min + x_max AS DOUBLE) / 2 AS x_centre, CAST(y_min + y_max AS DOUBLE) / 2 AS y_centre
  FROM detections),
w AS (
  SELECT *, LAG(x_centre, 1) OVER tw AS px1, LAG(y_centre, 1) OVER tw AS py1,
            LAG(x_centre, 2) OVER tw AS px2, LAG(y_centre, 2) OVER tw AS py2,
            LAG(elapsed_time_sec, 1) OVER tw AS pe1, ROW_NUMBER() OVER tw - 1 AS pos
  FROM d
  WINDOW tw AS (PARTITION BY camera, track_id
                ORDER BY timestamp ASC NULLS LAST, frame_id ASC NULLS FIRST, det_idx ASC NULLS FIRST,
                         ingested_at ASC NULLS FIRST, x_min ASC NULLS FIRST, y_min ASC NULLS FIRST,
                         x_max ASC NULLS FIRST, y_max ASC NULLS FIRST, elapsed_time_sec ASC NULLS FIRST)),
k AS (
  SELECT *, COALESCE(x_centre - px1, 0.0) AS x_delta, COALESCE(y_centre - py1, 0.0) AS y_delta,
            COALESCE(px1 - px2, 0.0) AS pdx, COALESCE(py1 - py2, 0.0) AS pdy
  FROM w)
"""

CAMERA_TRACK_KINEMATICS_SQL = _TRACK_ROWS + """
SELECT camera, track_id, timestamp, frame_id, det_idx, ingested_at, x_centre, y_centre, x_delta, y_delta,
       x_delta / 30.0 AS x_velocity, y_delta / 30.0 AS y_velocity
FROM k
"""

_MOTION = _TRACK_ROWS + """,
m AS (
  SELECT *, sqrt(x_delta * x_delta + y_delta * y_delta) AS speed,
         CASE WHEN pos = 0 THEN 0.0
              ELSE sqrt(x_delta * x_delta + y_delta * y_delta) - sqrt(pdx * pdx + pdy * pdy) END AS accel,
         CASE WHEN x_delta = 0 AND y_delta = 0 THEN NULL
              WHEN degrees(atan2(y_delta, x_delta)) = -180 THEN 180.0
              ELSE degrees(atan2(y_delta, x_delta)) END AS heading_deg
  FROM k)
"""

MOTION_FEATURES_SQL = _MOTION + """
SELECT camera, track_id, timestamp, frame_id, det_idx, ingested_at, speed, accel, heading_deg,
       accel < -3.0 AS hard_brake
FROM m
"""

TRACK_SPEED_ELAPSED_SQL = _TRACK_ROWS + """
SELECT camera, track_id, timestamp, frame_id, det_idx, ingested_at,
       CASE WHEN pos >= 1 THEN CAST(elapsed_time_sec AS DOUBLE) - CAST(pe1 AS DOUBLE) END AS dt,
       CASE WHEN pos >= 1 AND CAST(elapsed_time_sec AS DOUBLE) - CAST(pe1 AS DOUBLE) > 0
            THEN (x_centre - px1) / (CAST(elapsed_time_sec AS DOUBLE) - CAST(pe1 AS DOUBLE)) END AS x_velocity,
       CASE WHEN pos >= 1 AND CAST(elapsed_time_sec AS DOUBLE) - CAST(pe1 AS DOUBLE) > 0
            THEN (y_centre - py1) / (CAST(elapsed_time_sec AS DOUBLE) - CAST(pe1 AS DOUBLE)) END AS y_velocity,
       CASE WHEN pos >= 1 AND CAST(elapsed_time_sec AS DOUBLE) - CAST(pe1 AS DOUBLE) > 0
            THEN sqrt(pow((x_centre - px1) / (CAST(elapsed_time_sec AS DOUBLE) - CAST(pe1 AS DOUBLE)), 2)
                    + pow((y_centre - py1) / (CAST(elapsed_time_sec AS DOUBLE) - CAST(pe1 AS DOUBLE)), 2)) END
         AS speed
FROM k
"""

NEXT_POSITION_RESIDUAL_SQL = _TRACK_ROWS + """
SELECT camera, track_id, timestamp, frame_id, det_idx, ingested_at,
       CASE WHEN pos >= 2 THEN 2 * px1 - px2 END AS pred_x,
       CASE WHEN pos >= 2 THEN 2 * py1 - py2 END AS pred_y,
       CASE WHEN pos >= 2 THEN sqrt(pow(x_centre - (2 * px1 - px2), 2) + pow(y_centre - (2 * py1 - py2), 2)) END
         AS residual
FROM k
"""

TRACK_SUMMARY_SQL = _TRACK_ROWS + """,
cls AS (
  SELECT camera, track_id, class_name, COUNT(*) AS c FROM detections WHERE class_name IS NOT NULL
  GROUP BY ALL),
mc AS (
  SELECT camera, track_id, arg_min(class_name, (-c, class_name)) AS main_class, COUNT(*) AS n_classes
  FROM cls GROUP BY ALL)
SELECT k.camera, k.track_id, COUNT(*) AS n_points, MIN(timestamp) AS first_ts, MAX(timestamp) AS last_ts,
       CAST(epoch(MAX(timestamp)) - epoch(MIN(timestamp)) AS BIGINT) AS duration_sec,
       SUM(sqrt(x_delta * x_delta + y_delta * y_delta)) AS path_length,
       arg_max(x_centre, pos) FILTER (WHERE x_centre IS NOT NULL)
         - arg_min(x_centre, pos) FILTER (WHERE x_centre IS NOT NULL) AS net_dx,
       arg_max(y_centre, pos) FILTER (WHERE y_centre IS NOT NULL)
         - arg_min(y_centre, pos) FILTER (WHERE y_centre IS NOT NULL) AS net_dy,
       AVG(CAST(confiance AS DOUBLE)) FILTER (WHERE confiance IS NOT NULL AND NOT isnan(confiance))
         AS mean_confiance,
       ANY_VALUE(mc.main_class) AS main_class, COALESCE(ANY_VALUE(mc.n_classes), 0) AS n_classes
FROM k LEFT JOIN mc ON k.camera IS NOT DISTINCT FROM mc.camera AND k.track_id = mc.track_id
GROUP BY k.camera, k.track_id
"""

CLASS_DENSITY_SQL = """
SELECT class_name, COUNT(*) AS count,
       CAST(ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, class_name COLLATE C ASC) AS INTEGER) AS rank
FROM detections WHERE class_name IS NOT NULL GROUP BY class_name
"""

CAMERA_BOUNDS_SQL = """
WITH d AS (SELECT camera, CAST(x_min + x_max AS DOUBLE) / 2 AS x, CAST(y_min + y_max AS DOUBLE) / 2 AS y
           FROM detections)
SELECT camera, MIN(x) - 50 AS x_lo, MAX(x) + 50 AS x_hi, MIN(y) - 50 AS y_lo, MAX(y) + 50 AS y_hi,
       COUNT(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) AS points
FROM d GROUP BY camera
"""

HOURLY_CLASS_COUNTS_SQL = """
SELECT camera, date_trunc('hour', timestamp) AS hour, class_name, COUNT(*) AS detections,
       COUNT(DISTINCT track_id) AS tracks,
       AVG(CAST(confiance AS DOUBLE)) FILTER (WHERE confiance IS NOT NULL AND NOT isnan(confiance)) AS mean_confiance
FROM detections WHERE timestamp IS NOT NULL GROUP BY ALL
"""

POSITION_HEATMAP_SQL = """
WITH d AS (SELECT *, CAST(x_min + x_max AS DOUBLE) / 2 AS x, CAST(y_min + y_max AS DOUBLE) / 2 AS y
           FROM detections)
SELECT camera, CAST(floor(x / 32) AS INTEGER) AS cell_x, CAST(floor(y / 32) AS INTEGER) AS cell_y,
       COUNT(*) AS detections, COUNT(DISTINCT track_id) AS tracks,
       AVG(CAST(confiance AS DOUBLE)) FILTER (WHERE confiance IS NOT NULL AND NOT isnan(confiance)) AS mean_confiance
FROM d WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY ALL
"""

TOP_BUSY_CAMERAS_SQL = """
WITH c AS (SELECT CAST(timestamp AS DATE) AS day, camera, COUNT(*) AS detections,
                  COUNT(DISTINCT track_id) AS tracks
           FROM detections WHERE timestamp IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY day ORDER BY detections DESC, camera ASC) AS INTEGER) AS rank
      FROM c)
SELECT * FROM r WHERE rank <= 10
"""

DETECTION_REPORT_SQL = """
SELECT CASE WHEN GROUPING(camera) = 0 THEN 'camera' WHEN GROUPING(date) = 0 THEN 'date' ELSE 'all' END AS level,
       date, period, camera, COUNT(*) AS detections, COUNT(DISTINCT (camera, track_id)) AS tracks,
       AVG(CAST(confiance AS DOUBLE)) FILTER (WHERE confiance IS NOT NULL AND NOT isnan(confiance)) AS mean_confiance,
       COUNT(*) FILTER (WHERE timestamp IS NULL) AS null_timestamps,
       MIN(timestamp) AS first_ts, MAX(timestamp) AS last_ts
FROM detections
GROUP BY GROUPING SETS ((date, period, camera), (date), ())
"""

DAILY_MOTION_KPIS_SQL = _MOTION + """
SELECT camera, date, COUNT(*) AS detections, COUNT(DISTINCT track_id) AS tracks, AVG(speed) AS mean_speed,
       AVG(CASE WHEN speed > 0.5 THEN 1.0 ELSE 0.0 END) AS moving_share,
       COUNT(*) FILTER (WHERE accel < -3.0) AS hard_brakes
FROM m GROUP BY camera, date
"""

TRAJECTORIES_SQL = """
WITH d AS (SELECT *, CAST(x_min + x_max AS DOUBLE) / 2 AS x_centre, CAST(y_min + y_max AS DOUBLE) / 2 AS y_centre
           FROM detections)
SELECT camera, track_id, COUNT(*) AS n_points, MIN(timestamp) AS first_ts, MAX(timestamp) AS last_ts,
       list({'frame_id': frame_id, 'timestamp': timestamp, 'x_centre': x_centre, 'y_centre': y_centre}
            ORDER BY timestamp ASC NULLS LAST, frame_id ASC NULLS FIRST, det_idx ASC NULLS FIRST,
                     x_centre ASC NULLS FIRST, y_centre ASC NULLS FIRST) AS points
FROM d GROUP BY camera, track_id
"""

TRACK_FILTER_SQL = """
SELECT ROW_NUMBER() OVER (ORDER BY timestamp ASC NULLS LAST, frame_id ASC NULLS FIRST, det_idx ASC NULLS FIRST,
                                   camera ASC NULLS FIRST, ingested_at ASC NULLS FIRST) - 1 AS seq,
       camera, timestamp, frame_id, det_idx, CAST(x_min + x_max AS DOUBLE) / 2 AS x_centre,
       CAST(y_min + y_max AS DOUBLE) / 2 AS y_centre, confiance
FROM detections WHERE track_id = 1
"""

OFFLINE_HEAD_SLICE_SQL = """
WITH h AS (SELECT * FROM detections
           ORDER BY ingested_at ASC NULLS FIRST, camera ASC NULLS FIRST, frame_id ASC NULLS FIRST,
                    det_idx ASC NULLS FIRST, track_id ASC NULLS FIRST LIMIT 300)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY timestamp ASC NULLS LAST, frame_id ASC NULLS FIRST,
                                        det_idx ASC NULLS FIRST, camera ASC NULLS FIRST) - 1 AS INTEGER) AS seq,
       timestamp, frame_id, camera, track_id, x_min, x_max, y_min, y_max,
       (CAST(x_min AS DOUBLE) + CAST(x_max AS DOUBLE)) / 2 AS x_centre, (CAST(y_min AS DOUBLE) + CAST(y_max AS DOUBLE)) / 2 AS y_centre
FROM h
"""

OFFLINE_TRAJECTORIES_SQL = """
WITH d AS (SELECT *, (CAST(x_min AS DOUBLE) + CAST(x_max AS DOUBLE)) / 2 AS x_centre, (CAST(y_min AS DOUBLE) + CAST(y_max AS DOUBLE)) / 2 AS y_centre
           FROM detections),
g AS (SELECT *, ROW_NUMBER() OVER (ORDER BY timestamp ASC NULLS LAST, frame_id ASC NULLS FIRST,
                                            det_idx ASC NULLS FIRST, camera ASC NULLS FIRST,
                                            x_centre ASC NULLS FIRST, track_id ASC NULLS FIRST,
                                            y_centre ASC NULLS FIRST) AS gpos
      FROM d),
b AS (SELECT MIN(x_centre) - 50 AS x_lo, MAX(x_centre) + 50 AS x_hi, MIN(y_centre) - 50 AS y_lo,
             MAX(y_centre) + 50 AS y_hi FROM d),
t AS (SELECT track_id, COUNT(*) AS n_points,
             list({'timestamp': timestamp, 'frame_id': frame_id, 'x_centre': x_centre, 'y_centre': y_centre}
                  ORDER BY gpos) AS points, MIN(gpos) AS first_pos
      FROM g GROUP BY track_id)
SELECT track_id, n_points, points, CAST(ROW_NUMBER() OVER (ORDER BY first_pos) - 1 AS INTEGER) AS track_order,
       x_lo, x_hi, y_lo, y_hi
FROM t, b
"""


STALLED_TRACKS_SQL = _TRACK_ROWS + """,
s AS (SELECT *, COALESCE(sqrt(pow(x_centre - px1, 2) + pow(y_centre - py1, 2)) <= 0.5, FALSE) AS still FROM k),
i AS (SELECT *, SUM(CASE WHEN still THEN 0 ELSE 1 END) OVER (
                  PARTITION BY camera, track_id
                  ORDER BY timestamp ASC NULLS LAST, frame_id ASC NULLS FIRST, det_idx ASC NULLS FIRST,
                           ingested_at ASC NULLS FIRST, x_min ASC NULLS FIRST, y_min ASC NULLS FIRST,
                           x_max ASC NULLS FIRST, y_max ASC NULLS FIRST, elapsed_time_sec ASC NULLS FIRST
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stretch
      FROM s),
g AS (SELECT camera, track_id, stretch, MIN(timestamp) AS still_start, MAX(timestamp) AS still_end,
             COUNT(*) AS points, AVG(x_centre) AS x_centre, AVG(y_centre) AS y_centre
      FROM i WHERE still AND timestamp IS NOT NULL GROUP BY ALL)
SELECT camera, track_id, still_start, still_end, CAST(epoch(still_end) - epoch(still_start) AS BIGINT) AS still_sec,
       points, x_centre, y_centre
FROM g WHERE epoch(still_end) - epoch(still_start) >= 60
"""

COLLISION_CANDIDATES_SQL = _MOTION + """,
h AS (SELECT * FROM m
      WHERE accel < -3.0 AND x_min IS NOT NULL AND y_min IS NOT NULL AND x_max IS NOT NULL AND y_max IS NOT NULL
        AND NOT isnan(x_min) AND NOT isnan(y_min) AND NOT isnan(x_max) AND NOT isnan(y_max)
        AND x_max >= x_min AND y_max >= y_min)
SELECT DISTINCT a.camera, a.timestamp, a.frame_id, a.track_id AS track_a, b.track_id AS track_b,
       a.accel AS accel_a, b.accel AS accel_b,
       CAST(greatest(least(a.x_max, b.x_max) - greatest(a.x_min, b.x_min), 0) AS DOUBLE)
         * CAST(greatest(least(a.y_max, b.y_max) - greatest(a.y_min, b.y_min), 0) AS DOUBLE) AS overlap_px
FROM h a JOIN h b ON a.camera = b.camera AND a.timestamp = b.timestamp AND a.frame_id = b.frame_id
                 AND a.track_id < b.track_id
WHERE a.x_min <= b.x_max AND b.x_min <= a.x_max AND a.y_min <= b.y_max AND b.y_min <= a.y_max
"""

TRAFFIC_FLOW_SQL = """
WITH r AS (SELECT *, CAST(x_min + x_max AS DOUBLE) / 2 AS x_centre FROM detections
           WHERE timestamp IS NOT NULL AND frame_id IS NOT NULL AND x_min + x_max IS NOT NULL),
l AS (SELECT *, LAG(timestamp) OVER w AS before, LAG(frame_id) OVER w AS frame_before FROM r
      WINDOW w AS (PARTITION BY camera, track_id ORDER BY timestamp, frame_id, det_idx, ingested_at, x_centre)),
p AS (SELECT *, SUM(CASE WHEN before IS NULL OR timestamp - before > INTERVAL 60 SECOND OR frame_id < frame_before
                         THEN 1 ELSE 0 END)
                OVER (PARTITION BY camera, track_id ORDER BY timestamp, frame_id, det_idx, ingested_at, x_centre
                      ROWS UNBOUNDED PRECEDING) AS pass FROM l),
e AS (SELECT camera, date_trunc('hour', MAX(timestamp)) AS hour,
             arg_min(x_centre, (timestamp, frame_id, det_idx, ingested_at, x_centre)) AS first_x,
             arg_max(x_centre, (timestamp, frame_id, det_idx, ingested_at, x_centre)) AS last_x
      FROM p GROUP BY camera, track_id, pass),
s AS (SELECT camera, trunc(frame_w * 640.0 / greatest(frame_w, frame_h)) * 0.5 AS x FROM cameras)
SELECT e.camera, hour, COUNT(*) AS passes, COUNT(*) FILTER (first_x < x AND last_x >= x) AS to_right,
       COUNT(*) FILTER (first_x >= x AND last_x < x) AS to_left
FROM e JOIN s ON e.camera = s.camera GROUP BY e.camera, hour
"""
