"""Jobs over the raw frame topic (``frame_messages``).

Each job takes ``(spark, data_dir)`` plus keyword parameters and returns a
lazy DataFrame.
"""

from __future__ import annotations

from camtrail.operators import decode as dec
from camtrail.operators import raw
from camtrail.sources import tables as t


def decode_frames(spark, data_dir):
    """Every raw record decoded with the fixed frame schema, corrupt ones flagged."""
    return dec.decode_frames(t.frame_messages(spark, data_dir))


def corrupt_messages(spark, data_dir):
    """Records that cannot yield detections, with the first failing reason."""
    return raw.corrupt_messages(t.frame_messages(spark, data_dir))


def message_dedup(spark, data_dir):
    """Each distinct message once, at its first arrival, with its copy count."""
    return raw.message_dedup(t.frame_messages(spark, data_dir))


def offset_gaps(spark, data_dir):
    """Offset ranges missing inside each topic partition."""
    return raw.offset_gaps(t.frame_messages(spark, data_dir))


def late_messages(spark, data_dir, limit_sec: float = 60.0):
    """Per camera share of messages that reached the topic late."""
    return raw.late_messages(t.frame_messages(spark, data_dir), limit_sec)


def vehicle_count_check(spark, data_dir):
    """Frames whose vehicles count disagrees with their distinct tracked boxes."""
    return raw.vehicle_count_check(t.frame_messages(spark, data_dir))


def camera_stream_stats(spark, data_dir):
    """Per camera summary of distinct messages."""
    return raw.camera_stream_stats(t.frame_messages(spark, data_dir))


def producer_runs(spark, data_dir):
    """Producer runs per camera, split where frame ids restart."""
    return raw.producer_runs(t.frame_messages(spark, data_dir))


def frame_rate_check(spark, data_dir):
    """Messages per minute against the configured frame rate."""
    return raw.frame_rate_check(t.frame_messages(spark, data_dir), t.cameras(spark, data_dir))


def presence_gaps(spark, data_dir):
    """Minutes without messages between each camera's first and last message."""
    return raw.presence_gaps(t.frame_messages(spark, data_dir), t.cameras(spark, data_dir))


def stream_silences(spark, data_dir, limit_sec: int = 60):
    """Silences longer than ``limit_sec`` between consecutive message times."""
    return raw.stream_silences(t.frame_messages(spark, data_dir), limit_sec)


def detections_flat(spark, data_dir, date: str = "2025-05-24", period: str = "period1"):
    """Flat tracked detections decoded from every raw record (copies included)."""
    return dec.ingest_detections(t.frame_messages(spark, data_dir), date, period)



def quarantine_corrupt_messages(spark, data_dir, quarantine_path: str, mode: str = "errorifexists"):
    """Write records that cannot yield detections to their own folder; return counts per reason."""
    from pyspark.sql import functions as F

    bad = raw.corrupt_messages(t.frame_messages(spark, data_dir))
    bad.write.mode(mode).partitionBy("reason").parquet(quarantine_path)
    return spark.read.parquet(quarantine_path).groupBy("reason").agg(F.count(F.lit(1)).alias("records"))

# Reference SQL (DuckDB dialect) for the jobs that need no JSON decoding.

MESSAGE_DEDUP_SQL = """
SELECT arg_min(kafka_partition, (kafka_ts, kafka_partition, kafka_offset)) AS kafka_partition,
       arg_min(kafka_offset, (kafka_ts, kafka_partition, kafka_offset)) AS kafka_offset,
       MIN(kafka_ts) AS kafka_ts, value, COUNT(*) AS copies
FROM frame_messages WHERE value IS NOT NULL GROUP BY value
"""

OFFSET_GAPS_SQL = """
WITH o AS (SELECT topic, kafka_partition, kafka_offset, MIN(kafka_ts) AS kafka_ts FROM frame_messages GROUP BY ALL),
l AS (SELECT *, LAG(kafka_offset) OVER w AS prev_off, LAG(kafka_ts) OVER w AS prev_ts FROM o
      WINDOW w AS (PARTITION BY topic, kafka_partition ORDER BY kafka_offset))
SELECT topic, kafka_partition, prev_off + 1 AS first_missing, kafka_offset - 1 AS last_missing,
       kafka_offset - prev_off - 1 AS missing, prev_ts AS before_ts, kafka_ts AS after_ts
FROM l WHERE prev_off IS NOT NULL AND kafka_offset > prev_off + 1
"""


# Decoding in DuckDB for the reference SQL below.  DuckDB's JSON reader
# rejects the NaN token that Spark's accepts, so NaN is rewritten as the
# string "NaN" and cast back to a NaN float where a number is expected (Spark
# also reads the string "NaN" as NaN there); members of the wrong JSON type
# are null; the timestamp must match 'yyyy-MM-ddTHH:mm:ss' exactly.
def _float_member(doc: str, path: str) -> str:
    return (f"CASE WHEN json_type({doc}, '{path}') IN ('BIGINT','UBIGINT','DOUBLE') "
            f"THEN CAST(json_extract_string({doc}, '{path}') AS FLOAT) "
            f"WHEN json_extract_string({doc}, '{path}') = 'NaN' THEN CAST('NaN' AS FLOAT) END")


_DECODED = r"""
src AS (
  SELECT topic, kafka_partition, kafka_offset, kafka_ts, value,
         CASE WHEN value IS NOT NULL THEN replace(value, 'NaN', '"NaN"') END AS v
  FROM frame_messages),
obj AS (
  SELECT *, CASE WHEN v IS NOT NULL AND json_valid(v) THEN json_type(v) END = 'OBJECT' AS is_obj FROM src),
dec AS (
  SELECT topic, kafka_partition, kafka_offset, kafka_ts, value,
         NOT COALESCE(is_obj, FALSE) AS corrupt,
         CASE WHEN is_obj THEN v END AS j
  FROM obj),
frames AS (
  SELECT *,
    CASE WHEN regexp_full_match(json_extract_string(j, '$.timestamp'), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}')
         THEN try_strptime(json_extract_string(j, '$.timestamp'), '%Y-%m-%dT%H:%M:%S') END AS timestamp,
    CASE WHEN json_type(j, '$.vehicles') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract_string(j, '$.vehicles') AS INTEGER) END AS vehicles,
    CASE WHEN json_type(j, '$.frame_id') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract_string(j, '$.frame_id') AS INTEGER) END AS frame_id,
    """ + _float_member("j", "$.elapsed_time_sec") + r""" AS elapsed_time_sec,
    json_extract_string(j, '$.source_id') AS camera,
    CASE WHEN json_type(j, '$.detections') = 'ARRAY' THEN json_array_length(j, '$.detections') END AS n_det
  FROM dec),
boxes AS (
  SELECT f.topic, f.kafka_partition, f.kafka_offset, f.kafka_ts, f.timestamp, f.vehicles, f.frame_id,
         f.elapsed_time_sec, f.camera, CAST(i AS INTEGER) AS det_idx,
         json_extract(f.j, '$.detections[' || i || ']') AS d
  FROM frames f, range(CAST(0 AS BIGINT), CAST(COALESCE(f.n_det, 0) AS BIGINT)) t(i)),
box_vals AS (
  SELECT *,
    """ + ",\n    ".join([_float_member("d", f"$.{f}") + f" AS {f}" for f in ("x_min", "y_min", "x_max", "y_max")]
                        + [_float_member("d", "$.track_id") + " AS track_f", _float_member("d", "$.conf") + " AS conf"]) + r""",
    CASE WHEN json_type(d, '$.class_name') = 'VARCHAR' THEN json_extract_string(d, '$.class_name') END AS class_name
  FROM boxes),
flat AS (
  SELECT topic, kafka_partition, kafka_offset, kafka_ts, timestamp, frame_id, vehicles, elapsed_time_sec, camera,
         x_min, y_min, x_max, y_max, track_id, conf AS confiance, class_name,
         '2025-05-24' AS date, 'period1' AS period,
         CAST(x_min + x_max AS DOUBLE) / 2 AS x_centre, CAST(y_min + y_max AS DOUBLE) / 2 AS y_centre, det_idx
  FROM (SELECT *, CASE WHEN NOT isnan(track_f) THEN TRY_CAST(trunc(track_f) AS INTEGER) END AS track_id
        FROM box_vals)
  WHERE track_id IS NOT NULL)
"""

_DETECTIONS_LIST = """list_transform(range(CAST(n_det AS BIGINT)), lambda i: {
      'x_min': """ + _float_member("json_extract(j, '$.detections[' || i || ']')", "$.x_min") + """,
      'y_min': """ + _float_member("json_extract(j, '$.detections[' || i || ']')", "$.y_min") + """,
      'x_max': """ + _float_member("json_extract(j, '$.detections[' || i || ']')", "$.x_max") + """,
      'y_max': """ + _float_member("json_extract(j, '$.detections[' || i || ']')", "$.y_max") + """,
      'track_id': """ + _float_member("json_extract(j, '$.detections[' || i || ']')", "$.track_id") + """,
      'conf': """ + _float_member("json_extract(j, '$.detections[' || i || ']')", "$.conf") + """,
      'class_name': CASE WHEN json_type(json_extract(j, '$.detections[' || i || ']'), '$.class_name') = 'VARCHAR'
                         THEN json_extract_string(json_extract(j, '$.detections[' || i || ']'), '$.class_name') END})"""

DECODE_FRAMES_SQL = "WITH" + _DECODED + """
SELECT kafka_partition, kafka_offset, kafka_ts, corrupt, timestamp, vehicles, frame_id, elapsed_time_sec, camera,
       CASE WHEN n_det IS NOT NULL THEN """ + _DETECTIONS_LIST + """ END AS detections,
       CAST(n_det AS INTEGER) AS n_detections
FROM frames
"""

DETECTIONS_FLAT_SQL = "WITH" + _DECODED + """
SELECT timestamp, frame_id, vehicles, elapsed_time_sec, camera, x_min, y_min, x_max, y_max, track_id, confiance,
       class_name, date, period, x_centre, y_centre, det_idx FROM flat
"""

CORRUPT_MESSAGES_SQL = "WITH" + _DECODED + """
SELECT kafka_partition, kafka_offset, kafka_ts,
       CASE WHEN value IS NULL THEN 'null_value' WHEN corrupt THEN 'bad_json' WHEN n_det IS NULL THEN 'no_detections'
            WHEN timestamp IS NULL THEN 'bad_timestamp' WHEN camera IS NULL THEN 'no_camera' END AS reason, value
FROM frames
WHERE value IS NULL OR corrupt OR n_det IS NULL OR timestamp IS NULL OR camera IS NULL
"""

LATE_MESSAGES_SQL = "WITH" + _DECODED + """,
u AS (SELECT DISTINCT ON (kafka_partition, kafka_offset) * FROM frames)
SELECT camera, COUNT(*) AS messages,
       COUNT(*) FILTER (WHERE (epoch_us(kafka_ts) - epoch_us(timestamp)) / 1e6 > 60) AS late,
       MAX((epoch_us(kafka_ts) - epoch_us(timestamp)) / 1e6) AS max_lateness_sec,
       CAST(COUNT(*) FILTER (WHERE (epoch_us(kafka_ts) - epoch_us(timestamp)) / 1e6 > 60) AS DOUBLE) / COUNT(*)
         AS late_share
FROM u WHERE camera IS NOT NULL AND timestamp IS NOT NULL GROUP BY camera
"""

VEHICLE_COUNT_CHECK_SQL = "WITH" + _DECODED + """,
u AS (SELECT DISTINCT ON (kafka_partition, kafka_offset) * FROM frames WHERE NOT corrupt AND n_det IS NOT NULL),
t AS (SELECT kafka_partition, kafka_offset, COUNT(DISTINCT track_f) AS tracked
      FROM (SELECT DISTINCT ON (kafka_partition, kafka_offset, det_idx) * FROM box_vals)
      WHERE track_f IS NOT NULL AND NOT isnan(track_f) GROUP BY ALL)
SELECT u.kafka_partition, u.kafka_offset, u.camera, u.frame_id, u.vehicles,
       CAST(COALESCE(t.tracked, 0) AS INTEGER) AS tracked, CAST(u.n_det AS INTEGER) AS boxes
FROM u LEFT JOIN t ON u.kafka_partition = t.kafka_partition AND u.kafka_offset = t.kafka_offset
WHERE u.vehicles IS NULL OR u.vehicles <> COALESCE(t.tracked, 0)
"""

_DISTINCT_FRAMES = """,
firsts AS (SELECT value, arg_min(kafka_offset, (kafka_ts, kafka_partition, kafka_offset)) AS fo,
                  arg_min(kafka_partition, (kafka_ts, kafka_partition, kafka_offset)) AS fp
           FROM frame_messages WHERE value IS NOT NULL GROUP BY value),
dframes AS (SELECT f.* FROM frames f JOIN firsts x ON f.value = x.value AND f.kafka_offset = x.fo
                                                AND f.kafka_partition = x.fp
            QUALIFY ROW_NUMBER() OVER (PARTITION BY f.value ORDER BY f.kafka_ts) = 1)
"""

CAMERA_STREAM_STATS_SQL = "WITH" + _DECODED + _DISTINCT_FRAMES + """,
unt AS (SELECT b.kafka_partition, b.kafka_offset, COUNT(*) AS untracked
        FROM (SELECT DISTINCT ON (kafka_partition, kafka_offset, det_idx) * FROM box_vals) b
        WHERE b.track_f IS NULL OR isnan(b.track_f) GROUP BY ALL)
SELECT d.camera, COUNT(*) AS messages, COUNT(*) FILTER (WHERE d.n_det = 0) AS empty_frames,
       CAST(SUM(COALESCE(d.n_det, 0)) AS BIGINT) AS boxes,
       CAST(SUM(COALESCE(u.untracked, 0)) AS BIGINT) AS untracked,
       CAST(SUM(COALESCE(d.n_det, 0)) - SUM(COALESCE(u.untracked, 0)) AS BIGINT) AS tracked_boxes,
       MIN(d.timestamp) AS first_ts, MAX(d.timestamp) AS last_ts,
       COUNT(*) FILTER (WHERE d.timestamp IS NULL) AS bad_timestamps
FROM dframes d LEFT JOIN unt u ON d.kafka_partition = u.kafka_partition AND d.kafka_offset = u.kafka_offset
WHERE NOT d.corrupt AND d.camera IS NOT NULL
GROUP BY d.camera
"""

STREAM_SILENCES_SQL = "WITH" + _DECODED + """,
t AS (SELECT DISTINCT camera, timestamp FROM frames WHERE NOT corrupt AND camera IS NOT NULL AND timestamp IS NOT NULL),
l AS (SELECT camera, LAG(timestamp) OVER (PARTITION BY camera ORDER BY timestamp) AS prev, timestamp FROM t)
SELECT camera, prev AS silence_start, timestamp AS silence_end,
       CAST(epoch(timestamp) - epoch(prev) AS BIGINT) AS seconds
FROM l WHERE prev IS NOT NULL AND epoch(timestamp) - epoch(prev) > 60
"""

FRAME_RATE_CHECK_SQL = "WITH" + _DECODED + _DISTINCT_FRAMES + """,
m AS (SELECT camera, date_trunc('minute', timestamp) AS minute, COUNT(*) AS frames
      FROM dframes WHERE NOT corrupt AND camera IS NOT NULL AND timestamp IS NOT NULL GROUP BY ALL)
SELECT m.camera, m.minute, m.frames, m.frames / 60.0 AS observed_fps, c.fps AS expected_fps,
       m.frames / 60.0 / c.fps AS ratio
FROM m LEFT JOIN cameras c ON m.camera = c.camera
"""

PRODUCER_RUNS_SQL = "WITH" + _DECODED + _DISTINCT_FRAMES + """,
r AS (SELECT camera, timestamp, frame_id, kafka_ts, kafka_offset, kafka_partition,
             LAG(frame_id) OVER w AS prev_fid
      FROM dframes WHERE NOT corrupt AND camera IS NOT NULL AND timestamp IS NOT NULL AND frame_id IS NOT NULL
      WINDOW w AS (PARTITION BY camera ORDER BY timestamp, frame_id, kafka_ts, kafka_offset, kafka_partition)),
n AS (SELECT *, SUM(CASE WHEN prev_fid IS NULL OR frame_id < prev_fid THEN 1 ELSE 0 END)
                  OVER (PARTITION BY camera ORDER BY timestamp, frame_id, kafka_ts, kafka_offset, kafka_partition
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_no
      FROM r)
SELECT camera, CAST(run_no AS INTEGER) AS run_no, MIN(timestamp) AS first_ts, MAX(timestamp) AS last_ts,
       MIN(frame_id) AS first_frame_id, MAX(frame_id) AS last_frame_id, COUNT(*) AS messages,
       CAST(MAX(frame_id) - MIN(frame_id) + 1 - COUNT(DISTINCT frame_id) AS BIGINT) AS missing_frames
FROM n GROUP BY camera, run_no
"""

PRESENCE_GAPS_SQL = "WITH" + _DECODED + """,
m AS (SELECT DISTINCT camera, date_trunc('minute', timestamp) AS minute FROM frames
      WHERE NOT corrupt AND camera IS NOT NULL AND timestamp IS NOT NULL
        AND camera IN (SELECT camera FROM cameras)),
g AS (SELECT camera, LAG(minute) OVER (PARTITION BY camera ORDER BY minute) AS after_m, minute AS before_m FROM m),
gaps AS (SELECT camera, after_m, before_m,
                ROW_NUMBER() OVER (PARTITION BY camera ORDER BY after_m) AS gap_no
         FROM g WHERE after_m IS NOT NULL AND before_m > after_m + INTERVAL 1 MINUTE)
SELECT camera, UNNEST(generate_series(after_m + INTERVAL 1 MINUTE, before_m - INTERVAL 1 MINUTE,
                                      INTERVAL 1 MINUTE)) AS slot,
       CAST(gap_no AS INTEGER) AS gap_no
FROM gaps
"""
