"""The daily batch workflow: ingest catalogued videos, set bad detections aside, store the rest, report.

The day's detections are computed once and written once, already divided into
lake and quarantine; the report is counted from what was written.  The three
tables take effect together (``sources/daily.py``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from camtrail.operators.catalogue import batch_video_ingest, kept_registrations
from camtrail.operators.quality import row_checks
from camtrail.sources import daily

# What keeps a detection out of the lake, in the order in which reasons are listed.
DAY_CHECKS = ["bad_box", "confiance_out_of_range", "null_class", "null_coordinate"]
DETECTIONS, REPORT = "detections", "report"
REPORT_COLUMNS = (
    "date string, camera string, videos bigint, silent_videos bigint, quarantined bigint, detections bigint, "
    "tracks bigint, mean_confiance double, first_ts timestamp, last_ts timestamp")


def checked_detections(tracker: DataFrame, videos: DataFrame, classes: DataFrame) -> DataFrame:
    """Flat detections of the catalogued videos with ``reasons``, the sorted checks that each fails."""
    checks = row_checks()
    failed = F.array_compact(F.array(*[F.when(checks[name], F.lit(name)) for name in DAY_CHECKS]))
    return batch_video_ingest(tracker, videos, classes).withColumn("reasons", failed)


def day_report(entries: DataFrame, tracker: DataFrame, written: DataFrame) -> DataFrame:
    """One row per date and camera of the catalogue ``entries``, also for those without detections.

    ``written`` holds the detections with ``table`` telling lake rows from
    quarantined ones.
    """
    seen = tracker.select("video_id").distinct().withColumn("seen", F.lit(True))
    listed = entries.join(seen, "video_id", "left").groupBy("date", "camera").agg(
        F.count("*").alias("videos"), F.count_if(F.col("seen").isNull()).alias("silent_videos"))
    clean = F.col("table") == "lake"
    per_camera = written.groupBy("date", "camera").agg(
        F.count_if(~clean).alias("quarantined"), F.count_if(clean).alias("detections"),
        F.count_distinct(F.when(clean, F.struct("video_id", "track_id"))).alias("tracks"),
        F.avg(F.when(clean, F.col("confiance").cast("double"))).alias("mean_confiance"),
        F.min(F.when(clean, F.col("timestamp"))).alias("first_ts"),
        F.max(F.when(clean, F.col("timestamp"))).alias("last_ts"))
    return listed.join(per_camera, ["date", "camera"], "left").fillna(0, ["quarantined", "detections", "tracks"])


def run_days(spark: SparkSession, tracker: DataFrame, videos: DataFrame, classes: DataFrame, root: str,
             dates: list[str] | None = None) -> DataFrame:
    """Run the workflow for the given dates (default: every date) and return their report.

    Lake, quarantine and report of a date are replaced as a whole, also for
    cameras that have no rows any more; read them with ``lake``,
    ``quarantine`` and ``report``.
    """
    entries = kept_registrations(videos)
    if dates is None:
        days = {r["date"] for r in entries.select("date").distinct().toLocalIterator()}  # one row per day
        dates = sorted(days | set(daily.committed(spark, root)))
    entries = entries.filter(F.col("date").isin(dates))
    run = daily.new_run()
    rows = checked_detections(tracker, entries, classes)
    rows = rows.withColumn("table", F.when(F.size("reasons") == 0, "lake").otherwise("quarantine"))
    folders = ["table", "date", "camera"]
    detections = daily.table_folder(root, run, DETECTIONS)
    # One file a folder, and more only where a camera's day is large enough to be split over tasks.
    rows.hint("rebalance", *[F.col(c) for c in folders]).write.partitionBy(*folders).parquet(detections)
    written = spark.read.schema(rows.schema).parquet(detections)
    (day_report(entries, tracker, written).write.partitionBy("date")
     .parquet(daily.table_folder(root, run, REPORT)))
    daily.commit(spark, root, run, dates)
    return report(spark, root, dates)


def _detections(spark: SparkSession, root: str, table: str, schema: T.StructType, dates: list[str] | None) -> DataFrame:
    added = [T.StructField("reasons", T.ArrayType(T.StringType())), T.StructField("table", T.StringType())]
    rows = daily.read_days(spark, root, DETECTIONS, T.StructType([*schema.fields, *added]), dates)
    return rows.filter(F.col("table") == table).drop("table")


def lake(spark: SparkSession, root: str, schema: T.StructType, dates: list[str] | None = None) -> DataFrame:
    """Clean detections as last committed; ``schema`` is that of ``batch_video_ingest``."""
    return _detections(spark, root, "lake", schema, dates).drop("reasons")


def quarantine(spark: SparkSession, root: str, schema: T.StructType, dates: list[str] | None = None) -> DataFrame:
    """Quarantined detections as last committed, with their ``reasons``."""
    return _detections(spark, root, "quarantine", schema, dates)


def report(spark: SparkSession, root: str, dates: list[str] | None = None) -> DataFrame:
    """The archived reports as last committed."""
    return daily.read_days(spark, root, REPORT, REPORT_COLUMNS, dates)
