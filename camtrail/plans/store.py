"""Jobs over the key-value store's write log (``kv_writes``)."""

from __future__ import annotations

from camtrail.operators import store as st
from camtrail.sources import tables as t


def kv_latest(spark, data_dir):
    """Current store content: the last write of every key."""
    return st.kv_latest(t.kv_writes(spark, data_dir))


def kv_ttl_view(spark, data_dir, as_of=None, ttl_sec: int = st.TTL_SEC):
    """Store content at ``as_of`` (default: the last write) with 900 s expiry."""
    return st.kv_ttl_view(t.kv_writes(spark, data_dir), as_of, ttl_sec).drop("det_idx")


def kv_payload(spark, data_dir):
    """Live detection keys decoded into flat detection columns."""
    return st.kv_payload(t.kv_writes(spark, data_dir))


def kv_payload_skipped(spark, data_dir):
    """Live detection keys at every dashboard refresh, and those left out for a null or undecodable value."""
    return st.kv_payload_skipped(t.kv_writes(spark, data_dir))


def kv_key_collisions(spark, data_dir):
    """Detection keys written by more than one camera."""
    return st.kv_key_collisions(t.kv_writes(spark, data_dir))


def kv_batch_replays(spark, data_dir):
    """Micro-batches written to the store more than once."""
    return st.kv_batch_replays(t.kv_writes(spark, data_dir))


def kv_live_keys_timeline(spark, data_dir):
    """Live detection keys at every minute under the 900 s expiry."""
    return st.kv_live_keys_timeline(t.kv_writes(spark, data_dir))


def track_kinematics(spark, data_dir):
    """Per track id displacement and velocity of live store detections."""
    kin = st.kv_track_kinematics(st.kv_payload(t.kv_writes(spark, data_dir)))
    return kin.select("key", "track_id", "frame_id", "det_idx", "camera", "timestamp", "x_centre", "y_centre",
                      "x_delta", "y_delta", "x_velocity", "y_velocity")


def dashboard_metrics(spark, data_dir):
    """Distinct tracks and mean horizontal velocity over the whole live store."""
    return st.dashboard_metrics(st.kv_track_kinematics(st.kv_payload(t.kv_writes(spark, data_dir))))


def track_index(spark, data_dir):
    """Track ids with rank and palette colour index."""
    return st.track_index(st.kv_payload(t.kv_writes(spark, data_dir)))


def scatter_points(spark, data_dir):
    """Centre, track and confidence of every live detection, as the dashboard plots them."""
    return st.scatter_points(st.kv_payload(t.kv_writes(spark, data_dir)))


def recent_by_time(spark, data_dir, n: int = st.DASHBOARD_TAIL):
    """Newest live detections by frame time."""
    return st.recent_by_time(st.kv_payload(t.kv_writes(spark, data_dir)), n)


def dashboard_refresh(spark, data_dir, as_of=None):
    """The dashboard's rounded display table over its 1000-row tail."""
    return st.dashboard_refresh(t.kv_writes(spark, data_dir), as_of)


def dashboard_summaries(spark, data_dir, as_of=None):
    """Side tables of all live detections: metrics, class counts, bounds, trajectories."""
    return st.dashboard_summaries(t.kv_writes(spark, data_dir), as_of)


# Reference SQL (DuckDB dialect) for the jobs above.

_LATEST = """
ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY key ORDER BY written_at DESC NULLS LAST, batch_id DESC NULLS LAST,
                               frame_id DESC NULLS LAST, det_idx DESC NULLS LAST, value DESC NULLS LAST) AS rn,
         COUNT(*) OVER (PARTITION BY key) AS writes
  FROM src),
latest AS (SELECT * FROM ranked WHERE rn = 1)
"""

_PAYLOAD_CTE = """
payload AS (
  SELECT key, try_strptime(value->>'timestamp', '%Y-%m-%dT%H:%M:%S.%gZ') AS timestamp,
         TRY_CAST(value->>'frame_id' AS INTEGER) AS frame_id, TRY_CAST(value->>'vehicles' AS INTEGER) AS vehicles,
         TRY_CAST(value->>'elapsed_time_sec' AS FLOAT) AS elapsed_time_sec, value->>'camera' AS camera,
         TRY_CAST(value->>'x_min' AS FLOAT) AS x_min, TRY_CAST(value->>'y_min' AS FLOAT) AS y_min,
         TRY_CAST(value->>'x_max' AS FLOAT) AS x_max, TRY_CAST(value->>'y_max' AS FLOAT) AS y_max,
         TRY_CAST(value->>'track_id' AS INTEGER) AS track_id, TRY_CAST(value->>'confiance' AS FLOAT) AS confiance,
         value->>'class_name' AS class_name, value->>'date' AS date, value->>'period' AS period,
         TRY_CAST(value->>'x_centre' AS DOUBLE) AS x_centre, TRY_CAST(value->>'y_centre' AS DOUBLE) AS y_centre,
         det_idx
  FROM (SELECT key, det_idx,
               CASE WHEN (CASE WHEN json_valid(value) THEN json_type(value) END) = 'OBJECT' THEN value END AS value
        FROM latest WHERE starts_with(key, 'detection:'))
  WHERE value IS NOT NULL)
"""

_KIN_CTE = """
kin AS (
  SELECT *, COALESCE(x_centre - LAG(x_centre) OVER w, 0.0) AS x_delta,
            COALESCE(y_centre - LAG(y_centre) OVER w, 0.0) AS y_delta
  FROM payload WHERE track_id IS NOT NULL
  WINDOW w AS (PARTITION BY track_id ORDER BY frame_id NULLS FIRST, det_idx NULLS FIRST, camera NULLS FIRST,
                                              timestamp NULLS FIRST, key))
"""

_PAYLOAD = "WITH src AS (SELECT * FROM kv_writes)," + _LATEST + "," + _PAYLOAD_CTE
_KV_KIN = _PAYLOAD + "," + _KIN_CTE

KV_LATEST_SQL = "WITH src AS (SELECT * FROM kv_writes)," + _LATEST + """
SELECT key, value, batch_id, frame_id, det_idx, written_at, writes FROM latest
"""

KV_TTL_VIEW_SQL = """
WITH a AS (SELECT MAX(written_at) AS as_of FROM kv_writes),
src AS (SELECT k.* FROM kv_writes k, a WHERE k.written_at <= a.as_of),""" + _LATEST + """
SELECT key, value, written_at, written_at + INTERVAL 900 SECOND AS expires_at
FROM latest, a WHERE written_at > a.as_of - INTERVAL 900 SECOND
"""

KV_PAYLOAD_SQL = _PAYLOAD + "SELECT * FROM payload"

KV_KEY_COLLISIONS_SQL = "WITH src AS (SELECT * FROM kv_writes)," + _LATEST + """,
cam AS (
  SELECT key, CASE WHEN (CASE WHEN json_valid(value) THEN json_type(value) END) = 'OBJECT'
                   THEN value END->>'camera' AS camera
  FROM kv_writes WHERE starts_with(key, 'detection:')),
per AS (SELECT key, COUNT(DISTINCT camera) AS cameras, COUNT(*) AS writes FROM cam WHERE camera IS NOT NULL
        GROUP BY key HAVING COUNT(DISTINCT camera) >= 2)
SELECT per.key, cameras, per.writes,
       CASE WHEN (CASE WHEN json_valid(l.value) THEN json_type(l.value) END) = 'OBJECT'
            THEN l.value END->>'camera' AS winner_camera
FROM per JOIN latest l ON per.key = l.key
"""

KV_BATCH_REPLAYS_SQL = """
WITH d AS (SELECT * FROM kv_writes WHERE starts_with(key, 'detection:')),
b AS (SELECT batch_id, COUNT(*) AS rows, COUNT(DISTINCT (key, value, frame_id, det_idx)) AS distinct_writes,
             MIN(written_at) AS first_written_at, MAX(written_at) AS last_written_at
      FROM d GROUP BY batch_id)
SELECT batch_id, rows, distinct_writes, first_written_at, last_written_at,
       CAST(rows AS DOUBLE) / distinct_writes AS copies
FROM b WHERE rows > distinct_writes
"""

KV_LIVE_KEYS_TIMELINE_SQL = """
WITH d AS (SELECT key, written_at FROM kv_writes WHERE starts_with(key, 'detection:')),
m AS (SELECT UNNEST(generate_series(date_trunc('minute', MIN(written_at)),
                                    date_trunc('minute', MAX(written_at)) + INTERVAL 1 MINUTE,
                                    INTERVAL 1 MINUTE)) AS minute FROM d)
SELECT minute,
       (SELECT COUNT(DISTINCT key) FROM d WHERE written_at > minute - INTERVAL 900 SECOND
                                            AND written_at <= minute) AS live_keys,
       (SELECT COUNT(*) FROM d WHERE written_at > minute - INTERVAL 60 SECOND AND written_at <= minute) AS writes
FROM m
"""

TRACK_KINEMATICS_SQL = _KV_KIN + """
SELECT key, track_id, frame_id, det_idx, camera, timestamp, x_centre, y_centre, x_delta, y_delta,
       x_delta / 30.0 AS x_velocity, y_delta / 30.0 AS y_velocity
FROM kin
"""

DASHBOARD_METRICS_SQL = _KV_KIN + """
SELECT COUNT(DISTINCT track_id) AS vehicles, AVG(x_delta / 30.0) AS mean_x_velocity,
       round_even(AVG(x_delta / 30.0) * 100, 0) / 100 AS mean_x_velocity_2dp, COUNT(*) AS rows
FROM kin
"""

TRACK_INDEX_SQL = _PAYLOAD + """,
t AS (SELECT track_id, COUNT(*) AS rows FROM payload WHERE track_id IS NOT NULL GROUP BY track_id)
SELECT track_id, CAST(ROW_NUMBER() OVER (ORDER BY track_id) - 1 AS INTEGER) AS idx,
       CAST((ROW_NUMBER() OVER (ORDER BY track_id) - 1) % 10 AS INTEGER) AS color_index, rows
FROM t
"""

RECENT_BY_TIME_SQL = _PAYLOAD + """
SELECT key, timestamp, frame_id, det_idx, camera, track_id, x_centre, y_centre, confiance, class_name
FROM payload WHERE timestamp IS NOT NULL
ORDER BY timestamp DESC, frame_id DESC NULLS LAST, det_idx DESC NULLS LAST, camera DESC NULLS LAST, key DESC
LIMIT 1000
"""

DASHBOARD_REFRESH_SQL = """
WITH a AS (SELECT MAX(written_at) AS as_of FROM kv_writes),
src AS (SELECT k.* FROM kv_writes k, a WHERE k.written_at <= a.as_of AND starts_with(k.key, 'detection:')),
ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY key ORDER BY written_at DESC NULLS LAST, batch_id DESC NULLS LAST,
                               frame_id DESC NULLS LAST, det_idx DESC NULLS LAST, value DESC NULLS LAST) AS rn
  FROM src),
latest AS (SELECT ranked.* FROM ranked, a WHERE rn = 1 AND written_at > a.as_of - INTERVAL 900 SECOND),
""" + _PAYLOAD_CTE + "," + _KIN_CTE + """,
tail AS (SELECT * FROM kin ORDER BY track_id DESC, frame_id DESC NULLS LAST, det_idx DESC NULLS LAST,
                                    camera DESC NULLS LAST, timestamp DESC NULLS LAST LIMIT 1000)
SELECT track_id, round_even(x_centre * 100, 0) / 100 AS x_centre, round_even(y_centre * 100, 0) / 100 AS y_centre,
       frame_id, round_even(x_delta / 30.0 * 100, 0) / 100 AS x_velocity,
       round_even(y_delta / 30.0 * 100, 0) / 100 AS y_velocity,
       round_even(CAST(confiance AS DOUBLE) * 100, 0) / 100 AS confiance, det_idx, camera, timestamp
FROM tail
"""

SCATTER_POINTS_SQL = _PAYLOAD + """
SELECT x_centre, y_centre, track_id, confiance FROM payload
"""

KV_PAYLOAD_SKIPPED_SQL = """
WITH r AS (SELECT UNNEST(generate_series(CAST(ceil(epoch_us(MIN(written_at)) / 1e7) AS BIGINT),
                                         CAST(ceil((epoch_us(MAX(written_at)) + 900000000) / 1e7) AS BIGINT))) AS slot
           FROM kv_writes),
t AS (SELECT make_timestamp(slot * 10000000) AS refresh_at FROM r),
live AS (SELECT t.refresh_at, k.key, arg_max(struct_pack(v := k.value), (k.written_at, COALESCE(k.batch_id, -1),
                                             COALESCE(k.frame_id, -1), COALESCE(k.det_idx, -1), COALESCE(k.value, ''))).v AS value
         FROM t JOIN kv_writes k ON k.written_at <= t.refresh_at AND k.written_at > t.refresh_at - INTERVAL 900 SECOND
         WHERE starts_with(k.key, 'detection:') GROUP BY t.refresh_at, k.key),
s AS (SELECT refresh_at, value IS NULL AS is_null,
             value IS NOT NULL AND COALESCE((CASE WHEN json_valid(value) THEN json_type(value) END) <> 'OBJECT', TRUE) AS bad
      FROM live)
SELECT t.refresh_at, COUNT(s.refresh_at) AS live_keys, COUNT(*) FILTER (is_null) AS null_values,
       COUNT(*) FILTER (bad) AS undecodable, COUNT(*) FILTER (is_null OR bad) AS skipped
FROM t LEFT JOIN s USING (refresh_at) GROUP BY t.refresh_at
"""

DASHBOARD_SUMMARIES_SQL = """
WITH a AS (SELECT MAX(written_at) AS as_of FROM kv_writes),
src AS (SELECT k.* FROM kv_writes k, a
        WHERE k.written_at > a.as_of - INTERVAL 900 SECOND AND starts_with(k.key, 'detection:')),
""" + _LATEST + "," + _PAYLOAD_CTE + "," + _KIN_CTE + """,
v AS (SELECT track_id, x_centre, y_centre, x_delta / 30.0 AS xv FROM kin
      UNION ALL SELECT track_id, x_centre, y_centre, 0.0 FROM payload WHERE track_id IS NULL)
SELECT 'metric' AS section, 'vehicles' AS item, CAST(COUNT(DISTINCT track_id) AS DOUBLE) AS value, NULL AS points FROM v
UNION ALL SELECT 'metric', 'mean_x_velocity', AVG(xv), NULL FROM v
UNION ALL SELECT 'bounds', 'x_lo', MIN(x_centre) - 50, NULL FROM v
UNION ALL SELECT 'bounds', 'x_hi', MAX(x_centre) + 50, NULL FROM v
UNION ALL SELECT 'bounds', 'y_lo', MIN(y_centre) - 50, NULL FROM v
UNION ALL SELECT 'bounds', 'y_hi', MAX(y_centre) + 50, NULL FROM v
UNION ALL SELECT 'class', class_name, COUNT(*), NULL FROM payload WHERE class_name IS NOT NULL GROUP BY class_name
UNION ALL SELECT 'trajectory', CAST(track_id AS VARCHAR), COUNT(*),
                 list({'frame_id': frame_id, 'x_centre': x_centre, 'y_centre': y_centre}
                      ORDER BY frame_id NULLS FIRST, det_idx NULLS FIRST, camera NULLS FIRST, timestamp NULLS FIRST)
          FROM payload WHERE track_id IS NOT NULL GROUP BY track_id
"""
