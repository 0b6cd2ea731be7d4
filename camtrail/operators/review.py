"""Tracks worth a human look: stalled vehicles and possible collisions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from camtrail.functions.sequence import Order, hour_bucket, lag_name, sequence
from camtrail.operators.kinematics import TRACK_KEYS, motion_features, track_order, with_centres

BOX = ["x_min", "y_min", "x_max", "y_max"]


def stalled_tracks(detections: DataFrame, still_speed: float = 0.5, min_still_sec: int = 60) -> DataFrame:
    """Stretches where a camera track stays nearly still for at least ``min_still_sec``.

    A row is still when its centre moved at most ``still_speed`` pixels since
    the previous row of the track.  Consecutive still rows form a stretch
    (a running count of non-still rows numbers the stretches); stretches are
    aggregated and kept when their time span is long enough.
    """
    s1 = sequence(with_centres(detections), TRACK_KEYS, track_order(), hour_bucket("timestamp"),
                  lag_cols=["x_centre", "y_centre"])
    dx = F.col("x_centre") - F.col(lag_name("x_centre", 1))
    dy = F.col("y_centre") - F.col(lag_name("y_centre", 1))
    still = F.coalesce(F.sqrt(dx * dx + dy * dy) <= F.lit(float(still_speed)), F.lit(False))
    flagged = s1.select("camera", "track_id", "timestamp", F.col("_pos").alias("_at"),
                        "x_centre", "y_centre", still.alias("_still"), F.when(still, 0).otherwise(1).alias("_moves"))
    s2 = sequence(flagged, TRACK_KEYS, Order("_at"), hour_bucket("timestamp"), sum_cols=["_moves"])
    stretches = (s2.filter(F.col("_still") & F.col("timestamp").isNotNull())
                 .groupBy("camera", "track_id", F.col("_cum__moves").alias("stretch"))
                 .agg(F.min("timestamp").alias("still_start"), F.max("timestamp").alias("still_end"),
                      F.count(F.lit(1)).alias("points"), F.avg("x_centre").alias("x_centre"),
                      F.avg("y_centre").alias("y_centre")))
    secs = (F.unix_seconds("still_end") - F.unix_seconds("still_start")).cast("long")
    return (stretches.withColumn("still_sec", secs).filter(F.col("still_sec") >= min_still_sec)
            .select("camera", "track_id", "still_start", "still_end", "still_sec", "points", "x_centre", "y_centre"))


def collision_candidates(detections: DataFrame, brake_limit: float = 3.0, cell: int = 64) -> DataFrame:
    """Pairs of tracks of one frame whose boxes meet while both brake hard.

    Only hard-braking boxes take part.  Each is indexed under every grid cell
    of ``cell`` pixels it covers, and pairs are formed by an equi-join on
    (camera, timestamp, frame_id, cell): boxes that meet share a cell, and
    boxes far apart are never compared.
    """
    mf = motion_features(detections, brake_limit, keep=BOX).filter(F.col("hard_brake"))
    c = float(cell)
    cells = F.flatten(F.transform(
        F.sequence(F.floor(F.col("x_min") / c), F.floor(F.col("x_max") / c)),
        lambda cx: F.transform(F.sequence(F.floor(F.col("y_min") / c), F.floor(F.col("y_max") / c)),
                               lambda cy: F.struct(cx.alias("cx"), cy.alias("cy")))))
    valid = F.lit(True)
    for b in BOX:
        valid = valid & F.col(b).isNotNull() & ~F.isnan(b)
    valid = valid & (F.col("x_max") >= F.col("x_min")) & (F.col("y_max") >= F.col("y_min"))
    idx = mf.filter(valid).withColumn("_cell", F.explode(cells))
    keys = ["camera", "timestamp", "frame_id", "_cell"]
    a = idx.select(*keys, *[F.col(c2).alias(f"a_{c2}") for c2 in ["track_id", "det_idx", "accel", *BOX]])
    b = idx.select(*keys, *[F.col(c2).alias(f"b_{c2}") for c2 in ["track_id", "det_idx", "accel", *BOX]])
    pairs = a.join(b, keys).filter(F.col("a_track_id") < F.col("b_track_id"))
    meet = ((F.col("a_x_min") <= F.col("b_x_max")) & (F.col("b_x_min") <= F.col("a_x_max"))
            & (F.col("a_y_min") <= F.col("b_y_max")) & (F.col("b_y_min") <= F.col("a_y_max")))
    ix = F.greatest(F.least("a_x_max", "b_x_max") - F.greatest("a_x_min", "b_x_min"), F.lit(0.0))
    iy = F.greatest(F.least("a_y_max", "b_y_max") - F.greatest("a_y_min", "b_y_min"), F.lit(0.0))
    return (pairs.filter(meet)
            .select("camera", "timestamp", "frame_id", F.col("a_track_id").alias("track_a"),
                    F.col("b_track_id").alias("track_b"), F.col("a_accel").alias("accel_a"),
                    F.col("b_accel").alias("accel_b"), (ix.cast("double") * iy.cast("double")).alias("overlap_px"))
            .distinct())
