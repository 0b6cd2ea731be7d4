"""Per-track displacement, velocity and motion features over the detection lake.

A track is ``(camera, track_id)`` ordered by frame time (nulls last), frame
id, box position and arrival time.  Lags come from
:func:`camtrail.functions.sequence.sequence`, which partitions by
``(camera, track_id, hour)`` so a long-lived track id never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from camtrail.functions.exprs import centre, clean_mean
from camtrail.functions.sequence import Order, hour_bucket, lag_name, sequence

TRACK_KEYS = ["camera", "track_id"]
# The dashboard divides the per-frame displacement by this constant.
VELOCITY_DIVISOR = 30.0


# Rows tied on (timestamp, frame_id, det_idx, ingested_at) but different
# elsewhere are ordered by the values the track outputs depend on (box and
# capture time), so results are deterministic while scans still read only
# the columns a job needs.
TIE_BREAK = ["x_min", "y_min", "x_max", "y_max", "elapsed_time_sec"]


def track_order() -> Order:
    return Order(("timestamp", "nulls_last"), "frame_id", "det_idx", "ingested_at", *TIE_BREAK)


def with_centres(df: DataFrame) -> DataFrame:
    return df.withColumns({"x_centre": centre("x_min", "x_max"), "y_centre": centre("y_min", "y_max")})


def _delta(c: str, prev: str):
    return F.coalesce(F.col(c) - F.col(prev), F.lit(0.0))


def sequenced_tracks(detections: DataFrame, depth: int = 1, extra_lags: list[str] = ()) -> DataFrame:
    """Lake rows with centres and lags of the centres (and ``extra_lags``) up to ``depth``."""
    rows = with_centres(detections)
    return sequence(rows, TRACK_KEYS, track_order(), hour_bucket("timestamp"),
                    lag_cols=["x_centre", "y_centre", *extra_lags], depth=depth)


def camera_track_kinematics(detections: DataFrame) -> DataFrame:
    """Displacement since the previous row of the camera track and velocity (delta / 30)."""
    s = sequenced_tracks(detections)
    return s.select(
        "camera", "track_id", "timestamp", "frame_id", "det_idx", "ingested_at", "x_centre", "y_centre",
        _delta("x_centre", lag_name("x_centre", 1)).alias("x_delta"),
        _delta("y_centre", lag_name("y_centre", 1)).alias("y_delta"),
    ).withColumns({"x_velocity": F.col("x_delta") / F.lit(VELOCITY_DIVISOR),
                   "y_velocity": F.col("y_delta") / F.lit(VELOCITY_DIVISOR)})


def motion_features(detections: DataFrame, brake_limit: float = 3.0, keep: list[str] = ()) -> DataFrame:
    """Speed (px per frame), acceleration, heading and a hard-braking flag per row."""
    s = sequenced_tracks(detections, depth=2)
    x1, y1 = lag_name("x_centre", 1), lag_name("y_centre", 1)
    x2, y2 = lag_name("x_centre", 2), lag_name("y_centre", 2)
    dx, dy = _delta("x_centre", x1), _delta("y_centre", y1)
    # Previous row's deltas: zero when it is the track's first row or an operand is null.
    pdx, pdy = F.coalesce(F.col(x1) - F.col(x2), F.lit(0.0)), F.coalesce(F.col(y1) - F.col(y2), F.lit(0.0))
    has_prev = F.col("_pos") >= 1
    speed = F.sqrt(dx * dx + dy * dy)
    prev_speed = F.sqrt(pdx * pdx + pdy * pdy)
    accel = F.when(has_prev, speed - prev_speed).otherwise(F.lit(0.0))
    heading = F.when((dx != 0.0) | (dy != 0.0), F.degrees(F.atan2(dy, dx)))
    # atan2 gives (-180, 180] except -0.0 deltas giving -180; fold that onto 180.
    heading = F.when(heading == -180.0, F.lit(180.0)).otherwise(heading)
    out = s.select(*keep, "camera", "track_id", "timestamp", "frame_id", "det_idx", "ingested_at",
                   speed.alias("speed"), accel.alias("accel"), heading.alias("heading_deg"))
    return out.withColumn("hard_brake", F.col("accel") < F.lit(-float(brake_limit)))


def track_speed_elapsed(detections: DataFrame) -> DataFrame:
    """True speed in px/s: displacement over elapsed capture time since the previous row."""
    s = sequenced_tracks(detections, extra_lags=["elapsed_time_sec"])
    dt = F.col("elapsed_time_sec").cast("double") - F.col(lag_name("elapsed_time_sec", 1)).cast("double")
    ok = (F.col("_pos") >= 1) & (dt > 0)
    dx = F.col("x_centre") - F.col(lag_name("x_centre", 1))
    dy = F.col("y_centre") - F.col(lag_name("y_centre", 1))
    vx, vy = F.when(ok, dx / dt), F.when(ok, dy / dt)
    return s.select("camera", "track_id", "timestamp", "frame_id", "det_idx", "ingested_at",
                    F.when(F.col("_pos") >= 1, dt).alias("dt"), vx.alias("x_velocity"), vy.alias("y_velocity"),
                    F.sqrt(vx * vx + vy * vy).alias("speed"))


def next_position_residual(detections: DataFrame) -> DataFrame:
    """Constant-velocity prediction from the two previous centres and its miss distance."""
    s = sequenced_tracks(detections, depth=2)
    ok = F.col("_pos") >= 2
    px = F.when(ok, F.lit(2.0) * F.col(lag_name("x_centre", 1)) - F.col(lag_name("x_centre", 2)))
    py = F.when(ok, F.lit(2.0) * F.col(lag_name("y_centre", 1)) - F.col(lag_name("y_centre", 2)))
    return s.select("camera", "track_id", "timestamp", "frame_id", "det_idx", "ingested_at",
                    px.alias("pred_x"), py.alias("pred_y"),
                    F.sqrt((F.col("x_centre") - px) ** 2 + (F.col("y_centre") - py) ** 2).alias("residual"))


def track_summary(detections: DataFrame) -> DataFrame:
    """One row per camera track: span, points, path length, net displacement, confidence, class.

    Everything is a mergeable aggregate (partial aggregation before the
    shuffle); the main class comes from a separate (track, class) count so no
    per-track list is ever collected.
    """
    s = sequenced_tracks(detections)
    dx = _delta("x_centre", lag_name("x_centre", 1))
    dy = _delta("y_centre", lag_name("y_centre", 1))
    pos = F.col("_pos")
    xy_ok = F.col("x_centre").isNotNull()
    yy_ok = F.col("y_centre").isNotNull()
    agg = (s.groupBy(*TRACK_KEYS).agg(
        F.count(F.lit(1)).alias("n_points"),
        F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"),
        F.sum(F.sqrt(dx * dx + dy * dy)).alias("path_length"),
        F.min_by("x_centre", F.when(xy_ok, pos)).alias("_fx"), F.max_by("x_centre", F.when(xy_ok, pos)).alias("_lx"),
        F.min_by("y_centre", F.when(yy_ok, pos)).alias("_fy"), F.max_by("y_centre", F.when(yy_ok, pos)).alias("_ly"),
        clean_mean("confiance").alias("mean_confiance")))
    classes = (detections.filter(F.col("class_name").isNotNull())
               .groupBy(*TRACK_KEYS, "class_name").agg(F.count(F.lit(1)).alias("_c"))
               .groupBy(*TRACK_KEYS)
               .agg(F.min_by("class_name", F.struct(-F.col("_c"), F.col("class_name"))).alias("main_class"),
                    F.count(F.lit(1)).cast("int").alias("n_classes")))
    cond = F.col("camera").eqNullSafe(F.col("_cam")) & (F.col("track_id") == F.col("_tid"))
    classes = classes.select(F.col("camera").alias("_cam"), F.col("track_id").alias("_tid"), "main_class",
                             "n_classes")
    out = agg.join(classes, cond, "left")
    return out.select(
        "camera", "track_id", "n_points", "first_ts", "last_ts",
        (F.unix_seconds("last_ts") - F.unix_seconds("first_ts")).cast("long").alias("duration_sec"),
        "path_length", (F.col("_lx") - F.col("_fx")).alias("net_dx"), (F.col("_ly") - F.col("_fy")).alias("net_dy"),
        "mean_confiance", "main_class", F.coalesce("n_classes", F.lit(0)).alias("n_classes"))
