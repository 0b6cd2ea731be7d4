"""Data-quality checks, quarantine and reconciliation of the detection lake."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from camtrail.functions.joins import bounded_broadcast
from camtrail.schemas import LAKE_COLUMNS

# Row-level checks, in ascending name order (the order reasons are listed in).
ROW_CHECKS = ["bad_box", "confiance_out_of_range", "null_class", "null_coordinate", "null_timestamp",
              "unknown_class"]
# Order of the summary rows.
SUMMARY_CHECKS = ["null_timestamp", "null_coordinate", "bad_box", "confiance_out_of_range", "null_class",
                  "unknown_class", "duplicate_row", "duplicate_track_in_frame"]
BOX = ["x_min", "y_min", "x_max", "y_max"]


def _with_known_class(detections: DataFrame, classes: DataFrame) -> DataFrame:
    """Flag rows whose class name is in the dictionary.

    The class dictionary is a fixed list of a few dozen names: after a size
    check it is broadcast, so the lake side is never shuffled for this lookup.
    """
    names = bounded_broadcast(classes.select(F.col("class_name").alias("_known")).distinct())
    return (detections.join(names, detections["class_name"] == names["_known"], "left")
            .withColumn("_known", F.col("_known").isNotNull()))


def row_checks() -> dict:
    """Condition under which a row fails each check, by name."""
    any_null = F.lit(False)
    for c in BOX:
        any_null = any_null | F.col(c).isNull()
    all_set = ~any_null
    conf = F.col("confiance")
    return {
        "null_timestamp": F.col("timestamp").isNull(),
        "null_coordinate": any_null,
        "bad_box": all_set & ((F.col("x_max") <= F.col("x_min")) | (F.col("y_max") <= F.col("y_min"))),
        "confiance_out_of_range": conf.isNull() | F.isnan(conf) | (conf < 0) | (conf > 1),
        "null_class": F.col("class_name").isNull(),
        "unknown_class": F.col("class_name").isNotNull() & ~F.col("_known"),
    }


def dq_checks(detections: DataFrame, classes: DataFrame) -> DataFrame:
    """One row per named check: failing rows, total rows, failure rate."""
    checks = row_checks()
    flagged = _with_known_class(detections, classes)
    distinct_rows = detections.distinct().select(F.count(F.lit(1))).scalar()
    distinct_tracks = (detections.select("camera", "timestamp", "frame_id", "track_id").distinct()
                       .select(F.count(F.lit(1))).scalar())
    counts = flagged.agg(F.count(F.lit(1)).alias("rows"),
                         *[F.count(F.when(e, F.lit(1))).alias(n) for n, e in checks.items()])
    counts = counts.withColumns({"duplicate_row": F.col("rows") - distinct_rows,
                                 "duplicate_track_in_frame": F.col("rows") - distinct_tracks})
    stacked = ", ".join(f"'{n}', cast({n} as bigint)" for n in SUMMARY_CHECKS)
    return (counts.selectExpr(f"stack({len(SUMMARY_CHECKS)}, {stacked}) as (check, failed)", "rows")
            .select("check", "failed", F.col("rows").cast("long").alias("rows"),
                    F.when(F.col("rows") > 0, F.col("failed") / F.col("rows")).alias("rate")))


def with_reasons(detections: DataFrame, classes: DataFrame) -> DataFrame:
    """Every lake row with ``reasons``: the sorted names of the row checks it fails."""
    checks = row_checks()
    flagged = _with_known_class(detections, classes)
    reasons = F.filter(F.array(*[F.when(checks[n], F.lit(n)) for n in ROW_CHECKS]), lambda r: r.isNotNull())
    return flagged.withColumn("reasons", reasons).drop("_known")


def dq_quarantine(detections: DataFrame, classes: DataFrame) -> DataFrame:
    """Lake rows failing at least one row check, with the checks they fail."""
    return (with_reasons(detections, classes).filter(F.size("reasons") > 0)
            .select(*LAKE_COLUMNS, "reasons"))


def split_curated(detections: DataFrame, classes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(quarantined rows with reasons, clean rows) from one evaluation of the checks."""
    r = with_reasons(detections, classes)
    return (r.filter(F.size("reasons") > 0).select(*LAKE_COLUMNS, "reasons"),
            r.filter(F.size("reasons") == 0).select(*LAKE_COLUMNS))


def duplicate_detections(detections: DataFrame) -> DataFrame:
    """Tracks reported more than once in one camera frame: replays or conflicts.

    Exact copies are first collapsed by a full-row aggregate (map-side
    combined), so a row replayed a million times is one partial row per task.
    """
    keys = ["camera", "timestamp", "frame_id", "track_id"]
    per_row = detections.groupBy(*detections.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = per_row.groupBy(*keys).agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
    return (per_key.filter(F.col("rows") > 1)
            .select(*keys, F.col("rows").cast("long").alias("rows"), "distinct_rows",
                    F.when(F.col("distinct_rows") == 1, F.lit("replay")).otherwise(F.lit("conflict")).alias("kind")))


def unknown_classes(tracker: DataFrame, classes: DataFrame) -> DataFrame:
    """Tracker class ids missing from the class dictionary, with counts."""
    ids = bounded_broadcast(classes.select(F.col("class_id").alias("_id")))
    rows = tracker.withColumn("class_id", F.col("class").try_cast("int"))
    unknown = rows.join(ids, rows["class_id"] == ids["_id"], "left_anti")
    tracked = F.col("track_id").isNotNull() & ~F.isnan("track_id")
    return unknown.groupBy("class_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("video_id").alias("videos"),
        F.count(F.when(tracked, F.lit(1))).alias("tracked_rows"))


def camera_coverage(detections: DataFrame, cameras: DataFrame) -> DataFrame:
    """Cameras of the lake against the camera dimension."""
    seen = detections.groupBy("camera").agg(F.count(F.lit(1)).alias("_n"))
    dim = cameras.select(F.col("camera").alias("_dim")).distinct()
    out = seen.join(dim, seen["camera"] == dim["_dim"], "full_outer")
    in_dim = F.col("_dim").isNotNull()
    has = F.col("_n").isNotNull()
    return out.select(
        F.coalesce("camera", "_dim").alias("camera"), in_dim.alias("in_dimension"),
        F.coalesce("_n", F.lit(0)).cast("long").alias("detections"),
        F.when(in_dim & has, "ok").when(has, "unknown_camera").otherwise("no_data").alias("status"))


LAKE_KEY = ["camera", "timestamp", "frame_id", "det_idx"]


def _nan_low(c: str):
    return F.when(~F.isnan(F.col(c)), F.col(c))


def _winner_order():
    return F.struct(F.col("ingested_at"), F.col("track_id"), _nan_low("x_min").alias("_x"),
                    _nan_low("y_min").alias("_y"), _nan_low("confiance").alias("_c"))


def merge_detections(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch of lake rows into a keyed table: per key the latest arrival wins.

    Ties on arrival time go to the greatest (track_id, x_min, y_min,
    confiance) with nulls and NaN lowest, then to the greatest full row, so
    merging is associative and idempotent: the result does not depend on
    how arrivals are batched or whether a batch is merged twice.
    """
    rows = current.unionByName(batch).filter(_key_complete())
    rest = [c for c in LAKE_COLUMNS]
    ranked = F.max(F.struct(_winner_order().alias("_o"), F.struct(*rest).alias("_r")))
    return rows.groupBy(*LAKE_KEY).agg(ranked.alias("_w")).select(*[F.col(f"_w._r.{c}").alias(c) for c in rest])


def _key_complete():
    cond = F.lit(True)
    for k in LAKE_KEY:
        cond = cond & F.col(k).isNotNull()
    return cond


def lake_quarantine(batch: DataFrame) -> DataFrame:
    """Rows that cannot be merged because a key column is null."""
    return batch.filter(~_key_complete())


def lake_upsert(detections: DataFrame) -> DataFrame:
    """The keyed lake table after merging every arrival."""
    empty = detections.limit(0)
    return merge_detections(empty, detections.select(*LAKE_COLUMNS))


def merge_arrivals(spark, arrivals: DataFrame, table_root: str, quarantine_path: str,
                   batch_col: str = "ingested_at", unit: str = "hour", mode: str = "errorifexists") -> DataFrame:
    """Merge arrivals into a keyed lake table one ingestion ``unit`` at a time, in order.

    Each batch is merged with :func:`merge_detections` into a new version of
    the table (published atomically); rows with a null key column go to the
    quarantine folder.  The batch list is the distinct ingestion hours, a
    calendar-sized list; the data itself never passes through the driver.
    Because the merge is associative and idempotent, replaying a batch (for
    instance after a failure between two versions) leaves the table as it was.
    """
    from camtrail.sources import versioned

    rows = arrivals.select(*LAKE_COLUMNS).withColumn("_batch", F.date_trunc(unit, batch_col))
    lake_quarantine(rows.drop("_batch")).write.mode(mode).parquet(quarantine_path)
    batches = [r["_batch"] for r in rows.select("_batch").distinct().orderBy("_batch").collect()]
    for b in batches:
        cond = F.col("_batch").isNull() if b is None else (F.col("_batch") == F.lit(b))
        batch = rows.filter(cond).drop("_batch")
        current = versioned.read_current(spark, table_root)
        merged = merge_detections(current if current is not None else batch.limit(0), batch)
        versioned.publish(merged, table_root, versioned.current_version(spark, table_root) + 1)
    return versioned.read_current(spark, table_root)
