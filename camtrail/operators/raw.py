"""Checks and summaries of the raw frame topic.

Inputs are raw records (topic, kafka_partition, kafka_offset, kafka_ts,
value).  Landed copies share (topic, partition, offset); producer retries
share the value text under a new offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from camtrail.functions.exprs import seconds_between
from camtrail.functions.sequence import Order, hour_bucket, int_bucket, lag_name, sequence
from camtrail.operators.decode import decode_messages

OFFSET_BUCKET = 1 << 20


def distinct_messages(raw: DataFrame) -> DataFrame:
    """One record per distinct value text, the earliest arrival, with its copy count.

    Grouping on the value is a hash aggregate with map-side combine, so a
    value sent a million times costs one partial row per task.
    """
    # Only fixed-width fields in the aggregation buffer, so Spark keeps a hash
    # aggregate instead of sorting the value texts.
    first = F.min(F.struct("kafka_ts", "kafka_partition", "kafka_offset"))
    return (raw.filter(F.col("value").isNotNull())
            .groupBy("value").agg(first.alias("_f"), F.count(F.lit(1)).alias("copies"))
            .select(F.col("_f.kafka_partition").alias("kafka_partition"),
                    F.col("_f.kafka_offset").alias("kafka_offset"), F.col("_f.kafka_ts").alias("kafka_ts"),
                    "value", "copies"))


def message_dedup(raw: DataFrame) -> DataFrame:
    return distinct_messages(raw).select("kafka_partition", "kafka_offset", "kafka_ts", "value", "copies")


def unique_records(raw: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset): landed copies are identical."""
    return raw.dropDuplicates(["topic", "kafka_partition", "kafka_offset"])


# Reasons a record yields no detections, in the order they are tested.
CORRUPT_REASONS = ["null_value", "bad_json", "no_detections", "bad_timestamp", "no_camera"]


def corrupt_messages(raw: DataFrame) -> DataFrame:
    """Records that cannot yield detections, each with its first failing reason."""
    d = decode_messages(raw)
    reason = (F.when(F.col("value").isNull(), F.lit("null_value"))
              .when(F.col("corrupt"), F.lit("bad_json"))
              .when(F.col("detections").isNull(), F.lit("no_detections"))
              .when(F.col("timestamp").isNull(), F.lit("bad_timestamp"))
              .when(F.col("camera").isNull(), F.lit("no_camera")))
    return (d.withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .select("kafka_partition", "kafka_offset", "kafka_ts", "reason", "value"))


def offset_gaps(raw: DataFrame) -> DataFrame:
    """Maximal ranges of offsets missing between the first and last present offset.

    Consecutive present offsets come from the bucketed sequence helper, so a
    partition with billions of offsets is spread over offset ranges.
    """
    present = (raw.groupBy("topic", "kafka_partition", "kafka_offset")
               .agg(F.min("kafka_ts").alias("kafka_ts")))
    s = sequence(present, ["topic", "kafka_partition"], Order("kafka_offset"),
                 int_bucket("kafka_offset", OFFSET_BUCKET), lag_cols=["kafka_offset", "kafka_ts"])
    prev_off, prev_ts = F.col(lag_name("kafka_offset", 1)), F.col(lag_name("kafka_ts", 1))
    return (s.filter(prev_off.isNotNull() & (F.col("kafka_offset") > prev_off + 1))
            .select("topic", "kafka_partition", (prev_off + 1).alias("first_missing"),
                    (F.col("kafka_offset") - 1).alias("last_missing"),
                    (F.col("kafka_offset") - prev_off - 1).alias("missing"),
                    prev_ts.alias("before_ts"), F.col("kafka_ts").alias("after_ts")))


def late_messages(raw: DataFrame, limit_sec: float = 60.0) -> DataFrame:
    """Per camera: messages, those later than ``limit_sec`` after frame time, worst lateness."""
    d = decode_messages(unique_records(raw))
    d = d.filter(F.col("camera").isNotNull() & F.col("timestamp").isNotNull())
    lateness = seconds_between("kafka_ts", "timestamp")
    return (d.withColumn("_late", lateness).groupBy("camera").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("_late") > F.lit(float(limit_sec)), F.lit(1))).alias("late"),
        F.max("_late").alias("max_lateness_sec"))
        .withColumn("late_share", F.col("late") / F.col("messages")))


def _tracked_ids(detections_col: str = "detections"):
    ids = F.transform(F.col(detections_col), lambda d: d["track_id"])
    return F.array_distinct(F.filter(ids, lambda t: t.isNotNull() & ~F.isnan(t)))


def vehicle_count_check(raw: DataFrame) -> DataFrame:
    """Frames whose reported vehicles differ from their distinct tracked boxes."""
    d = decode_messages(unique_records(raw))
    d = d.filter(~F.col("corrupt") & F.col("detections").isNotNull())
    tracked = F.size(_tracked_ids()).cast("int")
    return (d.withColumn("tracked", tracked)
            .filter(F.col("vehicles").isNull() | (F.col("vehicles") != F.col("tracked")))
            .select("kafka_partition", "kafka_offset", "camera", "frame_id", "vehicles", "tracked",
                    F.col("n_detections").alias("boxes")))


def decoded_distinct(raw: DataFrame) -> DataFrame:
    """Distinct messages (first arrival of each value), decoded, corrupt ones removed."""
    return decode_messages(distinct_messages(raw)).filter(~F.col("corrupt"))


def camera_stream_stats(raw: DataFrame) -> DataFrame:
    """Per camera: messages, empty frames, boxes, untracked boxes and time range."""
    d = decoded_distinct(raw).filter(F.col("camera").isNotNull())
    untracked = F.size(F.filter("detections", lambda x: x["track_id"].isNull() | F.isnan(x["track_id"])))
    boxes = F.coalesce(F.size("detections"), F.lit(0))
    agg = d.groupBy("camera").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.size("detections") == 0, F.lit(1))).alias("empty_frames"),
        F.sum(boxes).cast("long").alias("boxes"),
        F.sum(F.when(F.col("detections").isNotNull(), untracked).otherwise(F.lit(0))).cast("long").alias("untracked"),
        F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"),
        F.count(F.when(F.col("timestamp").isNull(), F.lit(1))).alias("bad_timestamps"))
    return agg.select("camera", "messages", "empty_frames", "boxes", "untracked",
                      (F.col("boxes") - F.col("untracked")).alias("tracked_boxes"),
                      "first_ts", "last_ts", "bad_timestamps")


def producer_runs(raw: DataFrame) -> DataFrame:
    """Split each camera's messages into producer runs (frame ids restart at 0).

    Two passes of the bucketed sequence: the first finds run starts (frame
    id below the previous one), the second numbers runs by a running count.
    """
    d = (decoded_distinct(raw)
         .filter(F.col("camera").isNotNull() & F.col("timestamp").isNotNull() & F.col("frame_id").isNotNull())
         .select("camera", "timestamp", "frame_id", "kafka_ts", "kafka_offset", "kafka_partition"))
    order = Order("timestamp", "frame_id", "kafka_ts", "kafka_offset", "kafka_partition")
    s1 = sequence(d, ["camera"], order, hour_bucket("timestamp"), lag_cols=["frame_id"])
    prev = F.col(lag_name("frame_id", 1))
    flagged = s1.select("camera", "timestamp", "frame_id", "kafka_ts", "kafka_offset", "kafka_partition",
                        F.when(prev.isNull() | (F.col("frame_id") < prev), F.lit(1)).otherwise(F.lit(0))
                        .alias("_runstart"))
    s2 = sequence(flagged, ["camera"], order, hour_bucket("timestamp"), sum_cols=["_runstart"])
    return (s2.groupBy("camera", F.col("_cum__runstart").cast("int").alias("run_no")).agg(
        F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"),
        F.min("frame_id").alias("first_frame_id"), F.max("frame_id").alias("last_frame_id"),
        F.count(F.lit(1)).alias("messages"), F.count_distinct("frame_id").alias("_distinct"))
        .select("camera", "run_no", "first_ts", "last_ts", "first_frame_id", "last_frame_id", "messages",
                (F.col("last_frame_id").cast("long") - F.col("first_frame_id") + 1 - F.col("_distinct"))
                .alias("missing_frames")))


def frame_rate_check(raw: DataFrame, cameras: DataFrame) -> DataFrame:
    """Observed messages per minute against each camera's configured frame rate."""
    d = decoded_distinct(raw).filter(F.col("camera").isNotNull() & F.col("timestamp").isNotNull())
    per_min = (d.groupBy("camera", F.date_trunc("minute", "timestamp").alias("minute"))
               .agg(F.count(F.lit(1)).alias("frames")))
    dim = cameras.select(F.col("camera").alias("_cam"), F.col("fps").alias("expected_fps"))
    out = per_min.join(dim, per_min["camera"] == dim["_cam"], "left")
    return out.select("camera", "minute", "frames", (F.col("frames") / F.lit(60.0)).alias("observed_fps"),
                      "expected_fps", (F.col("frames") / F.lit(60.0) / F.col("expected_fps")).alias("ratio"))


def _camera_times(raw: DataFrame) -> DataFrame:
    d = decode_messages(raw)
    return d.filter(~F.col("corrupt") & F.col("camera").isNotNull() & F.col("timestamp").isNotNull())


def stream_silences(raw: DataFrame, limit_sec: int = 60) -> DataFrame:
    """Intervals longer than ``limit_sec`` between consecutive message times of a camera."""
    times = _camera_times(raw).select("camera", "timestamp").distinct()
    return silences(times, limit_sec)


def silences(times: DataFrame, limit_sec: int = 60) -> DataFrame:
    """Gaps above ``limit_sec`` between consecutive distinct (camera, timestamp) rows."""
    s = sequence(times, ["camera"], Order("timestamp"), hour_bucket("timestamp"), lag_cols=["timestamp"])
    prev = F.col(lag_name("timestamp", 1))
    secs = (F.unix_seconds("timestamp") - F.unix_seconds(prev)).cast("long")
    return (s.filter(prev.isNotNull() & (seconds_between("timestamp", prev) > F.lit(float(limit_sec))))
            .select("camera", prev.alias("silence_start"), F.col("timestamp").alias("silence_end"),
                    secs.alias("seconds")))


def presence_gaps(raw: DataFrame, cameras: DataFrame) -> DataFrame:
    """Expected one-minute slots without any message, between a camera's first and last.

    Built from the gaps between consecutive observed minutes (no calendar
    spine is materialised for minutes that do have data); only missing slots
    are generated, and stretches are numbered per camera.
    """
    listed = cameras.select("camera").distinct()
    minutes = (_camera_times(raw).select("camera", F.date_trunc("minute", "timestamp").alias("timestamp"))
               .distinct().join(listed, "camera", "left_semi"))
    s = sequence(minutes, ["camera"], Order("timestamp"), hour_bucket("timestamp"), lag_cols=["timestamp"])
    prev = F.col(lag_name("timestamp", 1))
    gaps = (s.filter(prev.isNotNull() & (F.col("timestamp") > prev + F.expr("INTERVAL 1 MINUTE")))
            .select("camera", prev.alias("_after"), F.col("timestamp").alias("_before")))
    gs = sequence(gaps, ["camera"], Order("_after"), hour_bucket("_after"))
    slots = F.sequence(F.col("_after") + F.expr("INTERVAL 1 MINUTE"), F.col("_before") - F.expr("INTERVAL 1 MINUTE"),
                       F.expr("INTERVAL 1 MINUTE"))
    return gs.select("camera", F.explode(slots).alias("slot"), (F.col("_pos") + 1).cast("int").alias("gap_no"))
