"""Decoding of frame messages and flattening to one row per tracked box.

The same functions serve batch tables and streaming DataFrames: they only
add Catalyst expressions (``from_json``, ``posexplode_outer``), so the plan
has a single JSON parse per record and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from camtrail.functions.exprs import centre, to_int_track
from camtrail.functions.json_text import is_one_object, parse_framed, text_only
from camtrail.schemas import DETECTION_STRUCT, FRAME_MESSAGE, FRAME_TS_FORMAT

# The text members once more, with their JSON type kept.
_TEXT_MEMBERS = T.StructType([
    T.StructField("source_id", T.VariantType()),
    T.StructField("detections", T.ArrayType(T.StructType([T.StructField("class_name", T.VariantType())])))])
# A text member followed by something else than text or null.
_OTHER_THAN_TEXT = r'"(?:source_id|class_name)"\s*:\s*[^"\sn]'

DECODED_COLUMNS = ["corrupt", "timestamp", "vehicles", "frame_id", "elapsed_time_sec",
                   "camera", "detections", "n_detections"]


def _text_members(value: F.Column, parsed: F.Column, other: F.Column) -> tuple[F.Column, F.Column]:
    """Camera and detections of a parsed message, with null for text members that hold no text.

    Only messages where a quick look finds such a member (``other``) are parsed again.
    """
    typed = F.get(parse_framed(value, _TEXT_MEMBERS)["value"], F.lit(0))
    names = [f.name for f in DETECTION_STRUCT.fields if f.name != "class_name"]

    def checked(d, i):
        name = text_only(F.get(typed["detections"], i)["class_name"], d["class_name"])
        return F.when(d.isNotNull(), F.struct(*[d[n].alias(n) for n in names], name.alias("class_name")))

    return (F.when(other, text_only(typed["source_id"], parsed["source_id"])).otherwise(parsed["source_id"]),
            F.when(other, F.transform(parsed["detections"], checked)).otherwise(parsed["detections"]))


def decode_messages(raw: DataFrame, value_col: str = "value") -> DataFrame:
    """Add the decoded frame members to every raw record.

    ``corrupt`` is true when the value is null or is not exactly one JSON object; all
    decoded members are then null.  A member missing or of the wrong type is
    null on its own.  The timestamp must read exactly 'yyyy-MM-ddTHH:mm:ss'
    (UTC); anything else is null.
    """
    value = F.col(value_col)
    p = F.get(F.col("_m")["value"], F.lit(0))
    camera, detections = _text_members(value, p, F.col("_other"))
    ok = ~F.col("corrupt")

    def member(e):
        return F.when(ok, e)

    return (raw
            .withColumns({"_m": parse_framed(value, FRAME_MESSAGE), "_other": value.rlike(_OTHER_THAN_TEXT)})
            .withColumn("corrupt", ~is_one_object(F.col("_m")))
            .withColumns({
                "timestamp": member(F.try_to_timestamp(p["timestamp"], F.lit(FRAME_TS_FORMAT))),
                "vehicles": member(p["vehicles"]),
                "frame_id": member(p["frame_id"]),
                "elapsed_time_sec": member(p["elapsed_time_sec"]),
                "camera": member(camera),
                "detections": member(detections),
            })
            .withColumn("n_detections", F.size("detections").cast("int"))
            .withColumn("n_detections", F.when(F.col("detections").isNotNull(), F.col("n_detections")))
            .drop("_m", "_other"))


def decode_frames(raw: DataFrame) -> DataFrame:
    """One typed row per raw record, landed copies included."""
    return decode_messages(raw).select("kafka_partition", "kafka_offset", "kafka_ts", *DECODED_COLUMNS)


def flatten_boxes(decoded: DataFrame, date: str = "2025-05-24", period: str = "period1",
                  keep: list[str] | None = None) -> DataFrame:
    """One row per box of every decoded record, tracked or not, and one with null ``det_idx`` for a record without boxes.

    ``posexplode_outer`` keeps the box position as ``det_idx`` and lets the
    optimiser keep one JSON parse (plain ``explode`` makes it copy the parse
    into an inferred filter).
    """
    keep = keep or []
    exploded = decoded.select(*keep, "timestamp", "frame_id", "vehicles", "elapsed_time_sec", "camera",
                              F.posexplode_outer("detections").alias("det_idx", "d"))
    d = F.col("d")
    return exploded.select(
        *keep,
        "timestamp", "frame_id", "vehicles", "elapsed_time_sec", "camera",
        d["x_min"].alias("x_min"), d["y_min"].alias("y_min"),
        d["x_max"].alias("x_max"), d["y_max"].alias("y_max"),
        to_int_track(d["track_id"]).alias("track_id"),
        d["conf"].alias("confiance"), d["class_name"].alias("class_name"),
        F.lit(date).alias("date"), F.lit(period).alias("period"),
        centre(d["x_min"], d["x_max"]).alias("x_centre"),
        centre(d["y_min"], d["y_max"]).alias("y_centre"),
        F.col("det_idx").cast("int").alias("det_idx"),
    )


def flatten_detections(decoded: DataFrame, date: str = "2025-05-24", period: str = "period1",
                       keep: list[str] | None = None) -> DataFrame:
    """One row per tracked box of every decoded frame.

    Boxes whose track id truncates to null (null, NaN, out of range) are
    dropped, as are frames without boxes.
    """
    return flatten_boxes(decoded, date, period, keep).filter(F.col("track_id").isNotNull())


def ingest_detections(raw: DataFrame, date: str = "2025-05-24", period: str = "period1",
                      keep: list[str] | None = None) -> DataFrame:
    """Raw frame records to flat detections: decode, explode, keep tracked boxes."""
    return flatten_detections(decode_messages(raw), date, period, keep)
