"""Aggregate views of the detection lake for the dashboard and daily reports.

All are grouped aggregations with mergeable functions, so Spark combines
map-side before the shuffle and a busy camera costs one partial row per task
rather than its raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from camtrail.functions.exprs import centre, clean_mean
from camtrail.operators.kinematics import motion_features, track_summary


def class_density(detections: DataFrame) -> DataFrame:
    """Detections per class name, most frequent first (rank from 1, ties by name)."""
    counts = (detections.filter(F.col("class_name").isNotNull())
              .groupBy("class_name").agg(F.count(F.lit(1)).alias("count")))
    # One row per class: the ranking window runs over an already reduced table.
    w = Window.orderBy(F.desc("count"), F.asc("class_name"))
    return counts.withColumn("rank", F.row_number().over(w).cast("int"))


def camera_bounds(detections: DataFrame, margin: float = 50.0) -> DataFrame:
    """Smallest and largest box centre per camera widened by ``margin`` pixels."""
    x, y = centre("x_min", "x_max"), centre("y_min", "y_max")
    m = F.lit(float(margin))
    return (detections.groupBy("camera").agg(
        (F.min(x) - m).alias("x_lo"), (F.max(x) + m).alias("x_hi"),
        (F.min(y) - m).alias("y_lo"), (F.max(y) + m).alias("y_hi"),
        F.count(F.when(x.isNotNull() & y.isNotNull(), F.lit(1))).alias("points")))


def hourly_class_counts(detections: DataFrame) -> DataFrame:
    """Detections, distinct tracks and mean confidence per camera, hour and class."""
    return (detections.filter(F.col("timestamp").isNotNull())
            .groupBy("camera", F.date_trunc("hour", "timestamp").alias("hour"), "class_name")
            .agg(F.count(F.lit(1)).alias("detections"),
                 F.count_distinct("track_id").alias("tracks"),
                 clean_mean("confiance").alias("mean_confiance")))


def position_heatmap(detections: DataFrame, cell: int = 32) -> DataFrame:
    """Detections and distinct tracks per cell of a ``cell``-pixel grid per camera."""
    x, y = centre("x_min", "x_max"), centre("y_min", "y_max")
    c = F.lit(float(cell))
    return (detections.filter(x.isNotNull() & y.isNotNull())
            .groupBy("camera", F.floor(x / c).cast("int").alias("cell_x"), F.floor(y / c).cast("int").alias("cell_y"))
            .agg(F.count(F.lit(1)).alias("detections"),
                 F.count_distinct("track_id").alias("tracks"),
                 clean_mean("confiance").alias("mean_confiance")))


def top_busy_cameras(detections: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` cameras with most detections per UTC day of the frame time."""
    per = (detections.filter(F.col("timestamp").isNotNull())
           .groupBy(F.to_date("timestamp").alias("day"), "camera")
           .agg(F.count(F.lit(1)).alias("detections"), F.count_distinct("track_id").alias("tracks")))
    w = Window.partitionBy("day").orderBy(F.desc("detections"), F.asc("camera"))
    return (per.withColumn("rank", F.row_number().over(w).cast("int"))
            .filter(F.col("rank") <= k))


def detection_report(detections: DataFrame) -> DataFrame:
    """Report per (date, period, camera) with date subtotals and a grand total.

    Distinct (camera, track_id) pairs are counted exactly at every level by
    first reducing to one row per (date, period, camera, track_id); the
    rollup then runs over that reduced table.
    """
    conf_ok = F.col("confiance").isNotNull() & ~F.isnan("confiance")
    per_track = (detections.groupBy("date", "period", "camera", "track_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum(F.when(conf_ok, F.col("confiance").cast("double"))).alias("_csum"),
        F.count(F.when(conf_ok, F.lit(1))).alias("_cn"),
        F.count(F.when(F.col("timestamp").isNull(), F.lit(1))).alias("_nullts"),
        F.min("timestamp").alias("_first"), F.max("timestamp").alias("_last")))

    def level(df, name, keys):
        g = df.groupBy(*keys).agg(
            F.sum("_rows").alias("detections"),
            F.count_distinct(F.struct("camera", "track_id")).alias("tracks"),
            (F.sum("_csum") / F.sum("_cn")).alias("mean_confiance"),
            F.sum("_nullts").alias("null_timestamps"),
            F.min("_first").alias("first_ts"), F.max("_last").alias("last_ts"))
        for k in ("date", "period", "camera"):
            if k not in keys:
                g = g.withColumn(k, F.lit(None).cast("string"))
        return g.withColumn("level", F.lit(name))

    cols = ["level", "date", "period", "camera", "detections", "tracks", "mean_confiance",
            "null_timestamps", "first_ts", "last_ts"]
    cam = level(per_track, "camera", ["date", "period", "camera"]).select(*cols)
    day = level(per_track, "date", ["date"]).select(*cols)
    total = level(per_track, "all", []).select(*cols)
    return (cam.unionByName(day).unionByName(total)
            .withColumn("detections", F.coalesce(F.col("detections").cast("long"), F.lit(0).cast("long")))
            .withColumn("null_timestamps", F.coalesce(F.col("null_timestamps").cast("long"), F.lit(0).cast("long"))))


def approx_distinct_tracks(detections: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact detections and a HyperLogLog++ estimate of distinct tracks per (camera, date)."""
    return (detections.groupBy("camera", "date")
            .agg(F.count(F.lit(1)).alias("detections"),
                 F.approx_count_distinct("track_id", rsd).cast("double").alias("est_tracks")))


def speed_quantiles_approx(detections: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of per-frame speed per class."""
    mf = motion_features(detections, keep=["class_name"])
    q = F.percentile_approx("speed", [0.5, 0.9, 0.99], accuracy)
    return (mf.filter(F.col("speed").isNotNull())
            .groupBy("class_name").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("class_name", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def daily_motion_kpis(detections: DataFrame, brake_limit: float = 3.0, moving_speed: float = 0.5) -> DataFrame:
    """Volume, distinct tracks, mean speed, moving share and hard brakes per (camera, date)."""
    mf = motion_features(detections, brake_limit=brake_limit, keep=["date"])
    return (mf.groupBy("camera", "date").agg(
        F.count(F.lit(1)).alias("detections"),
        F.count_distinct("track_id").alias("tracks"),
        F.avg("speed").alias("mean_speed"),
        F.avg(F.when(F.col("speed") > moving_speed, 1.0).otherwise(0.0)).alias("moving_share"),
        F.count(F.when(F.col("hard_brake"), F.lit(1))).alias("hard_brakes")))


def trajectories(detections: DataFrame) -> DataFrame:
    """One polyline of box centres per camera track, in track order.

    Points are collected per track with partial aggregation and sorted inside
    the array by a struct whose leading fields are the order keys, so there
    is no window and no global sort.
    """
    x, y = centre("x_min", "x_max"), centre("y_min", "y_max")
    ts_null = F.col("timestamp").isNull()
    point = F.struct(ts_null.alias("k0"), F.col("timestamp").alias("k1"), F.col("frame_id").alias("k2"),
                     F.col("det_idx").alias("k3"), x.alias("k4"), y.alias("k5"))
    agg = (detections.groupBy("camera", "track_id").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"),
        F.sort_array(F.collect_list(point)).alias("_pts")))
    pts = F.transform("_pts", lambda p: F.struct(p["k2"].alias("frame_id"), p["k1"].alias("timestamp"),
                                                 p["k4"].alias("x_centre"), p["k5"].alias("y_centre")))
    return agg.select("camera", "track_id", "n_points", "first_ts", "last_ts", pts.alias("points"))


def track_filter(detections: DataFrame, track: int = 1, camera: str | None = None) -> DataFrame:
    """All detections of one track id in trajectory order, numbered from 0.

    The equality filters reach the Parquet scan.  Positions come from the
    bucketed sequence helper over hours of frame time, so even a track id
    holding a large share of the lake is numbered by many tasks.
    """
    from camtrail.functions.sequence import Order, hour_bucket, sequence

    rows = detections.filter(F.col("track_id") == F.lit(int(track)))
    if camera is not None:
        rows = rows.filter(F.col("camera") == F.lit(camera))
    order = Order(("timestamp", "nulls_last"), "frame_id", "det_idx", "camera", "ingested_at")
    s = sequence(rows, [], order, hour_bucket("timestamp"))
    return s.select(
        F.col("_pos").cast("long").alias("seq"), "camera", "timestamp", "frame_id", "det_idx",
        centre("x_min", "x_max").alias("x_centre"), centre("y_min", "y_max").alias("y_centre"), "confiance")


def annotation_sample(detections: DataFrame, p: float = 0.01, seed: int = 7) -> DataFrame:
    """Reproducible Bernoulli sample of camera tracks, at least one per camera.

    Each track draws a uniform number from a hash of (seed, camera, track_id),
    so the draw does not depend on partitioning or on the other tracks.  A
    camera whose draw selects nothing keeps its track with the smallest draw.
    """
    tracks = detections.groupBy("camera", "track_id").agg(F.count("*").alias("n_points"))
    u = (F.xxhash64(F.lit(int(seed)), F.col("camera"), F.col("track_id")).bitwiseAND(F.lit((1 << 53) - 1))
         .cast("double") / F.lit(float(1 << 53)))
    drawn = tracks.withColumn("_u", u)
    fallback = drawn.groupBy("camera").agg(F.min_by("track_id", F.struct("_u", "track_id")).alias("_first"),
                                           F.min("_u").alias("_minu"))
    out = drawn.join(fallback, drawn["camera"].eqNullSafe(fallback["camera"]), "left").drop(fallback["camera"])
    return (out.filter((F.col("_u") < F.lit(float(p))) | (F.col("track_id") == F.col("_first")))
            .select("camera", "track_id", "n_points"))
