"""Reference SQL (DuckDB dialect) for what the streaming jobs hold after a whole stream.

Each constant states the final result of one job over every record of the
``frame_messages`` table, decoded by the same DuckDB decoder as the batch
topic jobs.  (No record in a replayed table is later than the lateness
limits, so the too-late rules drop nothing here.)
"""

from camtrail.plans.topic import _DECODED

_FLAT = """
SELECT timestamp, frame_id, vehicles, elapsed_time_sec, camera, x_min, y_min, x_max, y_max, track_id, confiance,
       class_name, date, period, x_centre, y_centre, det_idx
FROM flat
"""

STREAM_INGEST_DETECTIONS_SQL = "WITH" + _DECODED + _FLAT

CONSUMER_ENTRY_SQL = "WITH" + _DECODED + _FLAT

CSV_SINK_READBACK_SQL = "WITH" + _DECODED + """
SELECT timestamp, frame_id, vehicles, elapsed_time_sec, camera, x_min, y_min, x_max, y_max, track_id, confiance,
       class_name, date, period, x_centre, y_centre
FROM flat
"""

STREAM_LAKE_SINK_SQL = "WITH" + _DECODED + """
SELECT timestamp, frame_id, vehicles, elapsed_time_sec, camera, x_min, y_min, x_max, y_max, track_id, confiance,
       class_name, date, period, x_centre, y_centre, det_idx, kafka_partition, kafka_offset
FROM flat
"""

_LIVE = "WITH" + _DECODED + """,
live AS (SELECT * FROM flat WHERE timestamp IS NOT NULL AND camera IS NOT NULL)
"""

STREAM_KINEMATICS_SQL = _LIVE + """,
k AS (SELECT *, CASE WHEN timestamp - LAG(timestamp) OVER w < INTERVAL 900 SECOND
                     THEN COALESCE(x_centre - LAG(x_centre) OVER w, 0.0) ELSE 0.0 END AS x_delta,
                CASE WHEN timestamp - LAG(timestamp) OVER w < INTERVAL 900 SECOND
                     THEN COALESCE(y_centre - LAG(y_centre) OVER w, 0.0) ELSE 0.0 END AS y_delta
      FROM live
      WINDOW w AS (PARTITION BY camera, track_id ORDER BY timestamp, frame_id, det_idx, kafka_partition,
                                                            kafka_offset))
SELECT camera, track_id, timestamp, frame_id, det_idx, kafka_partition, kafka_offset, x_centre, y_centre,
       x_delta, y_delta, x_delta / 30.0 AS x_velocity, y_delta / 30.0 AS y_velocity
FROM k
"""

STREAM_HALT_ALERTS_SQL = _LIVE + """,
sizes AS (SELECT camera, trunc(frame_w * 640.0 / greatest(frame_w, frame_h)) AS w,
                 trunc(frame_h * 640.0 / greatest(frame_w, frame_h)) AS h FROM cameras),
inside AS (SELECT l.* FROM live l JOIN sizes s ON l.camera = s.camera
           WHERE frame_id IS NOT NULL AND x_min > 0 AND y_min > 0 AND x_max < w AND y_max < h
           QUALIFY ROW_NUMBER() OVER (PARTITION BY l.camera, track_id, timestamp, frame_id
                                      ORDER BY kafka_ts, kafka_partition, kafka_offset, det_idx) = 1),
starts AS (SELECT *, CASE WHEN timestamp - LAG(timestamp) OVER w <= INTERVAL 60 SECOND AND frame_id >= LAG(frame_id) OVER w
                          THEN 0 ELSE 1 END AS start
           FROM inside WINDOW w AS (PARTITION BY camera, track_id ORDER BY timestamp, frame_id)),
passes AS (SELECT *, SUM(start) OVER (PARTITION BY camera, track_id ORDER BY timestamp, frame_id ROWS UNBOUNDED PRECEDING) AS pass
           FROM starts),
speeds AS (SELECT *, sqrt(power(x_centre - LAG(x_centre, 7) OVER w, 2) + power(y_centre - LAG(y_centre, 7) OVER w, 2)) / 7 AS speed
           FROM passes WINDOW w AS (PARTITION BY camera, track_id, pass ORDER BY timestamp, frame_id)),
halts AS (SELECT *, MAX(speed) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS top_speed
          FROM speeds WINDOW w AS (PARTITION BY camera, track_id, pass ORDER BY timestamp, frame_id)
          QUALIFY speed <= 0.5 AND LAG(speed) OVER w > 0.5)
SELECT camera, track_id, timestamp, frame_id, class_name, x_centre, y_centre, top_speed FROM halts
QUALIFY ROW_NUMBER() OVER (PARTITION BY camera, track_id, pass ORDER BY timestamp, frame_id) = 1
"""

STREAM_CLASS_COUNTS_SQL = _LIVE + """
SELECT camera, make_timestamp(CAST(floor(epoch_us(timestamp) / 10000000) AS BIGINT) * 10000000) AS window_start,
       class_name, COUNT(*) AS detections, COUNT(DISTINCT track_id) AS tracks
FROM live GROUP BY ALL
"""

STREAM_DISTINCT_TRACKS_SQL = _LIVE + """
SELECT camera, date_trunc('hour', timestamp) AS hour, COUNT(DISTINCT track_id) AS tracks, COUNT(*) AS detections
FROM live GROUP BY ALL
"""

STREAM_PRESENCE_MONITOR_SQL = "WITH" + _DECODED + """,
t AS (SELECT DISTINCT camera, timestamp FROM frames WHERE NOT corrupt AND camera IS NOT NULL AND timestamp IS NOT NULL),
l AS (SELECT camera, LAG(timestamp) OVER (PARTITION BY camera ORDER BY timestamp) AS prev, timestamp FROM t)
SELECT camera, prev AS silence_start, timestamp AS silence_end,
       CAST(epoch(timestamp) - epoch(prev) AS BIGINT) AS seconds
FROM l WHERE prev IS NOT NULL AND epoch(timestamp) - epoch(prev) > 60
"""

STREAM_DASHBOARD_TABLES_SQL = "WITH" + _DECODED + """,
c AS (SELECT * FROM flat WHERE camera IS NOT NULL),
top AS (SELECT camera, arg_min(class_name, (-n, class_name)) AS top_class
        FROM (SELECT camera, class_name, COUNT(*) AS n FROM c WHERE class_name IS NOT NULL GROUP BY ALL)
        GROUP BY camera)
SELECT c.camera, COUNT(*) AS detections, COUNT(DISTINCT track_id) AS tracks, MAX(timestamp) AS last_timestamp,
       AVG(CAST(confiance AS DOUBLE)) FILTER (WHERE confiance IS NOT NULL AND NOT isnan(confiance)) AS mean_confiance,
       ANY_VALUE(top.top_class) AS top_class
FROM c LEFT JOIN top ON c.camera = top.camera
GROUP BY c.camera
"""

STREAM_DEDUP_SQL = """
WITH RECURSIVE r AS (
  SELECT kafka_partition, kafka_offset, kafka_ts, value,
         ROW_NUMBER() OVER (PARTITION BY value ORDER BY kafka_ts, kafka_partition, kafka_offset) AS rn
  FROM frame_messages WHERE value IS NOT NULL),
walk(value, rn, kept_ts, keep, kafka_partition, kafka_offset, kafka_ts) AS (
  SELECT value, rn, kafka_ts, TRUE, kafka_partition, kafka_offset, kafka_ts FROM r WHERE rn = 1
  UNION ALL
  SELECT r.value, r.rn,
         CASE WHEN r.kafka_ts - w.kept_ts > INTERVAL 10 MINUTE THEN r.kafka_ts ELSE w.kept_ts END,
         r.kafka_ts - w.kept_ts > INTERVAL 10 MINUTE, r.kafka_partition, r.kafka_offset, r.kafka_ts
  FROM walk w JOIN r ON r.value = w.value AND r.rn = w.rn + 1)
SELECT kafka_partition, kafka_offset, kafka_ts, value FROM walk WHERE keep
"""


def reference_sql() -> dict[str, str]:
    """Streaming job name -> reference SQL of its final result."""
    return {name[:-4].lower(): val for name, val in globals().items()
            if name.endswith("_SQL") and not name.startswith("_") and isinstance(val, str)}
