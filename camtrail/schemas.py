"""Schemas of the frame message, the flat detection row and the store log."""

from pyspark.sql import types as T

# One tracked box inside a frame message.
DETECTION_STRUCT = T.StructType([
    T.StructField("x_min", T.FloatType()),
    T.StructField("y_min", T.FloatType()),
    T.StructField("x_max", T.FloatType()),
    T.StructField("y_max", T.FloatType()),
    T.StructField("track_id", T.FloatType()),
    T.StructField("conf", T.FloatType()),
    T.StructField("class_name", T.StringType()),
])

# One JSON message per video frame, as producers publish it.  Fixed and
# explicit: never inferred from the data.
FRAME_MESSAGE = T.StructType([
    T.StructField("timestamp", T.StringType()),
    T.StructField("vehicles", T.IntegerType()),
    T.StructField("frame_id", T.IntegerType()),
    T.StructField("elapsed_time_sec", T.FloatType()),
    T.StructField("source_id", T.StringType()),
    T.StructField("detections", T.ArrayType(DETECTION_STRUCT)),
])

# Text format of the message timestamp (one-second resolution, UTC).
FRAME_TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"

# Flat detection row, in the column order of the CSV sink.
FLAT_DETECTION = T.StructType([
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("frame_id", T.IntegerType()),
    T.StructField("vehicles", T.IntegerType()),
    T.StructField("elapsed_time_sec", T.FloatType()),
    T.StructField("camera", T.StringType()),
    T.StructField("x_min", T.FloatType()),
    T.StructField("y_min", T.FloatType()),
    T.StructField("x_max", T.FloatType()),
    T.StructField("y_max", T.FloatType()),
    T.StructField("track_id", T.IntegerType()),
    T.StructField("confiance", T.FloatType()),
    T.StructField("class_name", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("period", T.StringType()),
    T.StructField("x_centre", T.DoubleType()),
    T.StructField("y_centre", T.DoubleType()),
])
FLAT_COLUMNS = [f.name for f in FLAT_DETECTION.fields]

# Payload stored under a detection key: the flat row as JSON, timestamp as
# 'yyyy-MM-ddTHH:mm:ss.SSSZ' text.
KV_PAYLOAD = T.StructType([
    T.StructField("timestamp", T.StringType()),
    T.StructField("frame_id", T.IntegerType()),
    T.StructField("vehicles", T.IntegerType()),
    T.StructField("elapsed_time_sec", T.FloatType()),
    T.StructField("camera", T.StringType()),
    T.StructField("x_min", T.FloatType()),
    T.StructField("y_min", T.FloatType()),
    T.StructField("x_max", T.FloatType()),
    T.StructField("y_max", T.FloatType()),
    T.StructField("track_id", T.IntegerType()),
    T.StructField("confiance", T.FloatType()),
    T.StructField("class_name", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("period", T.StringType()),
    T.StructField("x_centre", T.DoubleType()),
    T.StructField("y_centre", T.DoubleType()),
])
KV_TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"
KV_KEY_TS_FORMAT = "yyyy-MM-dd HH:mm:ss"
DETECTION_KEY_PREFIX = "detection:"

# Lake detection table: the flat row without centres, plus its position in
# the frame message and the arrival time in the lake.
LAKE_COLUMNS = ["timestamp", "frame_id", "vehicles", "elapsed_time_sec", "camera",
                "x_min", "y_min", "x_max", "y_max", "track_id", "confiance",
                "class_name", "date", "period", "det_idx", "ingested_at"]
