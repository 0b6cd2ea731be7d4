"""The offline notebook's trajectory job over a Parquet detection folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from camtrail.functions.sequence import Order, int_bucket, sequence


def _centre(low: str, high: str) -> F.Column:
    """Centre in double precision, also of float columns."""
    return (F.col(low).cast("double") + F.col(high).cast("double")) / 2


# Notebook preview size and plot margin.
HEAD_ROWS = 300
PLOT_MARGIN = 50.0


def offline_head_slice(detections: DataFrame, n: int = HEAD_ROWS) -> DataFrame:
    """The first ``n`` rows in arrival order, with centres, re-ordered by time and frame.

    ``orderBy(...).limit(n)`` plans as a top-n per task merged on one task
    (n rows), never a full sort; the final numbering runs over those n rows.
    """
    head = detections.orderBy("ingested_at", "camera", "frame_id", "det_idx", "track_id").limit(n)
    w = Window.orderBy(F.col("timestamp").asc_nulls_last(), "frame_id", "det_idx", "camera")
    return head.select(
        (F.row_number().over(w) - 1).cast("int").alias("seq"), "timestamp", "frame_id", "camera", "track_id",
        "x_min", "x_max", "y_min", "y_max",
        _centre("x_min", "x_max").alias("x_centre"), _centre("y_min", "y_max").alias("y_centre"))


def offline_trajectories(detections: DataFrame, margin: float = PLOT_MARGIN) -> DataFrame:
    """One trajectory per track id (across cameras) with shared plot bounds.

    Points are ordered inside each track's array by the global order
    (timestamp nulls last, frame_id, det_idx, camera, x_centre, track_id).
    Tracks are ranked by their first points, and the bounds are one global aggregate read as a scalar.
    """
    x, y = _centre("x_min", "x_max"), _centre("y_min", "y_max")
    rows = detections.select("timestamp", "frame_id", "det_idx", "camera", "track_id",
                             x.alias("x_centre"), y.alias("y_centre"))
    key = F.struct(F.col("timestamp").isNull().alias("k0"), F.col("timestamp").alias("k1"),
                   F.col("frame_id").alias("k2"), F.col("det_idx").alias("k3"), F.col("camera").alias("k4"),
                   F.col("x_centre").alias("k5"), F.col("track_id").alias("k6"))
    point = F.struct(key.alias("k"), F.col("y_centre").alias("y"))
    per = rows.groupBy("track_id").agg(F.count(F.lit(1)).alias("n_points"),
                                       F.sort_array(F.collect_list(point)).alias("_pts"))
    pts = F.transform("_pts", lambda p: F.struct(p["k"]["k1"].alias("timestamp"), p["k"]["k2"].alias("frame_id"),
                                                 p["k"]["k5"].alias("x_centre"), p["y"].alias("y_centre")))
    m = F.lit(float(margin))
    bounds = rows.agg(F.struct((F.min("x_centre") - m).alias("x_lo"), (F.max("x_centre") + m).alias("x_hi"),
                               (F.min("y_centre") - m).alias("y_lo"), (F.max("y_centre") + m).alias("y_hi"))
                      .alias("b")).scalar()
    # Tracks are ranked within minutes; only one row per minute passes through a single task.
    first = rows.groupBy(F.col("track_id").alias("_track")).agg(F.min(key).alias("_first")).select(
        "_track", "_first.*", F.unix_seconds("_first.k1").alias("_second"))
    ranked = sequence(first, [], Order(("k1", "nulls_last"), "k2", "k3", "k4", "k5", "k6"), int_bucket("_second", 60, nulls_last=True))
    ranked = ranked.select("_track", F.col("_pos").cast("int").alias("track_order"))
    return per.join(ranked, F.col("track_id").eqNullSafe(F.col("_track"))).select(
                      "track_id", "n_points", pts.alias("points"), "track_order",
                      bounds["x_lo"].alias("x_lo"), bounds["x_hi"].alias("x_hi"),
                      bounds["y_lo"].alias("y_lo"), bounds["y_hi"].alias("y_hi"))
