"""Content index of the stored videos: in which file and seconds a kind of object is in view."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from camtrail.operators.catalogue import class_lookup, kept_registrations


def footage_index(tracker: DataFrame, videos: DataFrame, classes: DataFrame, gap: float = 2.0) -> DataFrame:
    """One row per scene: a stretch of a video that shows a class with no break of more than ``gap`` seconds.

    Untracked boxes count, too; boxes of classes that the dictionary lacks do
    not.  Of a file registered more than once only the first registration is
    indexed.  Boxes are counted per frame first, so the window that cuts the
    scenes orders at most one short row per frame of a video.
    """
    kept = kept_registrations(videos).select("video_id", "path", "camera", "fps", "recorded_at")
    shown = (class_lookup(tracker, classes).filter("class_name IS NOT NULL")
             .groupBy("video_id", "class_name", "frame_idx").agg(F.count("*").alias("objects")))
    in_video = Window.partitionBy("video_id", "class_name").orderBy("frame_idx")
    pause = (F.col("frame_idx") - F.lag("frame_idx").over(in_video)) / F.col("fps")
    scenes = (shown.join(kept, "video_id").withColumn("cut", F.coalesce(pause > gap, F.lit(False)).cast("int"))
              .withColumn("scene", F.sum("cut").over(in_video))
              .groupBy("video_id", "class_name", "scene", "path", "camera", "fps", "recorded_at")
              .agg(F.min("frame_idx").alias("start_frame"), F.max("frame_idx").alias("end_frame"),
                   F.max("objects").alias("max_objects")))
    start, end = (F.col(c) / F.col("fps") for c in ("start_frame", "end_frame"))
    starts_at = F.timestamp_micros(F.unix_micros("recorded_at") + F.round(start * 1000).cast("long") * 1000)
    return scenes.select("video_id", "path", "camera", "class_name", "start_frame", "end_frame", start.alias("start_sec"),
                         end.alias("end_sec"), starts_at.alias("starts_at"), "max_objects")
