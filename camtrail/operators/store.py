"""The key-value store of live detections, rebuilt from its write log.

The live consumer writes every flat detection under
``detection:<yyyy-MM-dd HH:mm:ss>:<track_id>`` with a 900-second expiry that
an overwrite renews.  The log (key, value, batch_id, frame_id, det_idx,
written_at) is the source of truth: the store's content at any instant is
the last write of every key that has not expired.  The dashboard reads that
content and derives per-track motion from it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from camtrail.functions.exprs import round_half_even
from camtrail.functions.json_text import is_one_object, parse_framed
from camtrail.functions.sequence import Order, int_bucket, lag_name, sequence
from camtrail.schemas import DETECTION_KEY_PREFIX, KV_PAYLOAD, KV_TS_FORMAT

TTL_SEC = 900
# The dashboard recomputes this often.
REFRESH_SEC = 10
# The dashboard keeps this many rows after sorting by track (its "tail").
DASHBOARD_TAIL = 1000
# Size of the dashboard's colour palette.
PALETTE_SIZE = 10

# Track ids ranked in one task.
RANKED_TOGETHER = 65_536


def _last_write() -> Column:
    """Greatest (written_at, batch_id, frame_id, det_idx), nulls lowest, with the value."""
    return F.max(F.struct("written_at", "batch_id", "frame_id", "det_idx", "value"))


def kv_latest(writes: DataFrame) -> DataFrame:
    """The last write of every key and the number of writes of the key.

    A hash aggregate on the key with map-side combine: a hot key costs one
    partial row per task.
    """
    return (writes.groupBy("key").agg(_last_write().alias("_w"), F.count(F.lit(1)).alias("writes"))
            .select("key", "_w.value", "_w.batch_id", "_w.frame_id", "_w.det_idx", "_w.written_at", "writes"))


def default_as_of(writes: DataFrame) -> Column:
    """The greatest written_at, as a scalar subquery evaluated with the plan."""
    return writes.select(F.max("written_at")).scalar()


def as_of_column(writes: DataFrame, as_of) -> Column:
    if as_of is None:
        return default_as_of(writes)
    return F.lit(as_of).cast("timestamp") if not isinstance(as_of, Column) else as_of


def kv_ttl_view(writes: DataFrame, as_of=None, ttl_sec: int = TTL_SEC) -> DataFrame:
    """Store content at ``as_of``: last write per key, kept while younger than ``ttl_sec``.

    A key is live exactly when it has a write in that time, so older writes are
    left out before the aggregate.
    """
    at = as_of_column(writes, as_of)
    ttl = F.make_dt_interval(secs=F.lit(ttl_sec))
    latest = kv_latest(writes.filter((F.col("written_at") <= at) & (F.col("written_at") > at - ttl)))
    return (latest
            .select("key", "value", "det_idx", "written_at", (F.col("written_at") + ttl).alias("expires_at")))


def decode_payload(df: DataFrame) -> DataFrame:
    """Add the flat detection members of ``value`` and ``payload_ok``.

    ``payload_ok`` is false when the value is null or not exactly one JSON object.
    """
    p = F.get(F.col("_p")["value"], F.lit(0))
    members = {f.name: p[f.name] for f in KV_PAYLOAD.fields}
    members["timestamp"] = F.try_to_timestamp(p["timestamp"], F.lit(KV_TS_FORMAT))
    return (df.withColumn("_p", parse_framed(F.col("value"), KV_PAYLOAD))
            .withColumn("payload_ok", is_one_object(F.col("_p")))
            .withColumns(members).drop("_p"))


PAYLOAD_COLUMNS = ["key", "timestamp", "frame_id", "vehicles", "elapsed_time_sec", "camera", "x_min",
                   "y_min", "x_max", "y_max", "track_id", "confiance", "class_name", "date", "period",
                   "x_centre", "y_centre", "det_idx"]


def live_detection_rows(latest: DataFrame) -> DataFrame:
    """Detection keys of a store view with their decoded payload and ``payload_ok``."""
    det = latest.filter(F.col("key").startswith(DETECTION_KEY_PREFIX))
    return decode_payload(det.drop("frame_id").withColumnRenamed("det_idx", "_log_det_idx")) \
        .withColumn("det_idx", F.col("_log_det_idx")).drop("_log_det_idx")


def kv_payload(writes: DataFrame) -> DataFrame:
    """Live detection keys decoded into flat columns; undecodable values are left out."""
    rows = live_detection_rows(kv_latest(writes))
    return rows.filter(F.col("payload_ok")).select(*PAYLOAD_COLUMNS)


def _next_refresh(micros: Column, every_sec: int) -> Column:
    """The first refresh instant not before a time, both in microseconds since 1970."""
    return micros + F.pmod(-micros, F.lit(every_sec * 1_000_000))


def kv_payload_skipped(writes: DataFrame, every_sec: int = REFRESH_SEC, ttl_sec: int = TTL_SEC) -> DataFrame:
    """Live detection keys per dashboard refresh, and those left out for a null or undecodable value.

    Writes are first reduced to the last one of every key and refresh.  It
    stands from that refresh until the key's next one or its expiry, so each
    counts +1 where it starts and -1 where it ends, and a running sum gives the
    keys live at every refresh.  No key is expanded refresh by refresh.
    """
    ttl = F.lit(ttl_sec * 1_000_000)
    written = F.unix_micros("written_at")
    det = writes.filter(F.col("key").startswith(DETECTION_KEY_PREFIX) & F.col("written_at").isNotNull())
    last = (det.groupBy("key", _next_refresh(written, every_sec).alias("_from")).agg(_last_write().alias("_w"))
            .select("key", "_from", "_w.value", _next_refresh(F.unix_micros("_w.written_at") + ttl, every_sec).alias("_expiry")))
    ok = is_one_object(parse_framed(F.col("value"), KV_PAYLOAD))
    last = last.select("key", "_from", "_expiry", (-F.col("_from")).alias("_desc"),
                       F.col("value").isNull().cast("int").alias("_null"),
                       (F.col("value").isNotNull() & ~ok).cast("int").alias("_bad"))
    hour = F.floor(F.col("_desc") / F.lit(3_600_000_000)).cast("long")
    s = sequence(last, ["key"], Order("_desc"), hour, lag_cols=["_from"])
    until = F.least(F.col(lag_name("_from", 1)), F.col("_expiry"))
    change = F.explode(F.array(F.struct(F.col("_from").alias("at"), F.lit(1).alias("by")),
                               F.struct(until.alias("at"), F.lit(-1).alias("by"))))
    changes = (s.select(change.alias("_c"), "_null", "_bad").groupBy(F.col("_c.at").alias("_change"))
               .agg(F.sum("_c.by").alias("_live"), F.sum(F.col("_c.by") * F.col("_null")).alias("_nulls"),
                    F.sum(F.col("_c.by") * F.col("_bad")).alias("_bads")))
    ends = writes.agg(_next_refresh(F.min(written), every_sec).alias("_lo"),
                      _next_refresh(F.max(written) + ttl, every_sec).alias("_hi")).filter("_lo IS NOT NULL")
    refreshes = ends.select(F.explode(F.sequence("_lo", "_hi", F.lit(every_sec * 1_000_000))).alias("_at"))
    # One row per refresh of the calendar: the running sums run over that small table.
    so_far = Window.orderBy("_at").rowsBetween(Window.unboundedPreceding, 0)

    def running(c):
        return F.sum(F.coalesce(F.col(c), F.lit(0))).over(so_far).cast("long")

    return (refreshes.join(changes, F.col("_at") == F.col("_change"), "left")
            .select(F.timestamp_micros("_at").alias("refresh_at"), running("_live").alias("live_keys"),
                    running("_nulls").alias("null_values"), running("_bads").alias("undecodable"))
            .withColumn("skipped", F.col("null_values") + F.col("undecodable")))


def kv_key_collisions(writes: DataFrame) -> DataFrame:
    """Detection keys written by several cameras, with the camera whose write won."""
    det = writes.filter(F.col("key").startswith(DETECTION_KEY_PREFIX))
    cam = F.from_json("value", "camera string")["camera"]
    with_cam = det.withColumn("_cam", cam)
    per_key = (with_cam.filter(F.col("_cam").isNotNull())
               .groupBy("key").agg(F.count_distinct("_cam").alias("cameras"), F.count(F.lit(1)).alias("writes"))
               .filter(F.col("cameras") >= 2))
    winner = (with_cam.groupBy("key").agg(F.max(F.struct("written_at", "batch_id", "frame_id", "det_idx", "value",
                                                         "_cam")).alias("_w"))
              .select(F.col("key").alias("_key"), F.col("_w._cam").alias("winner_camera")))
    return (per_key.join(winner, per_key["key"] == winner["_key"], "left")
            .select("key", "cameras", "writes", "winner_camera"))


def kv_batch_replays(writes: DataFrame) -> DataFrame:
    """Micro-batches whose detection writes appear more than once in the log."""
    det = writes.filter(F.col("key").startswith(DETECTION_KEY_PREFIX))
    per_write = (det.groupBy("batch_id", "key", "value", "frame_id", "det_idx")
                 .agg(F.count(F.lit(1)).alias("_n"), F.min("written_at").alias("_first"),
                      F.max("written_at").alias("_last")))
    per_batch = per_write.groupBy("batch_id").agg(
        F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_writes"),
        F.min("_first").alias("first_written_at"), F.max("_last").alias("last_written_at"))
    return (per_batch.filter(F.col("rows") > F.col("distinct_writes"))
            .select("batch_id", F.col("rows").cast("long").alias("rows"), "distinct_writes",
                    "first_written_at", "last_written_at",
                    (F.col("rows") / F.col("distinct_writes")).cast("double").alias("copies")))


def _ceil_minute(ts: Column) -> Column:
    trunc = F.date_trunc("minute", ts)
    return F.when(trunc == ts, ts).otherwise(trunc + F.expr("INTERVAL 1 MINUTE"))


def kv_live_keys_timeline(writes: DataFrame, ttl_sec: int = TTL_SEC) -> DataFrame:
    """Live detection keys and writes of the last minute at every whole minute.

    A write at t keeps its key live at the minute instants m with
    t <= m < t + ttl, which start at t rounded up to the minute (c).  Per key
    the write minutes are reduced to distinct values; each c then covers the
    instants from c up to the earlier of the key's next write minute and
    c + ttl, so the ranges of one key never overlap and the live count at m is
    a running sum of +1 / -1 events per minute.  The next write minute comes
    from the bucketed sequence helper in descending time, so no key is ever
    expanded minute by minute.
    """
    det = writes.filter(F.col("key").startswith(DETECTION_KEY_PREFIX)).select("key", "written_at")
    ttl = F.make_dt_interval(secs=F.lit(ttl_sec))
    per_min = det.select("key", _ceil_minute(F.col("written_at")).alias("_c"))
    writes_per = per_min.groupBy("_c").agg(F.count(F.lit(1)).alias("writes"))
    minutes = per_min.distinct().withColumn("_desc", -F.unix_seconds("_c"))
    s = sequence(minutes, ["key"], Order("_desc"), F.floor(F.col("_desc") / 3600).cast("long"), lag_cols=["_c"])
    nxt = F.col(lag_name("_c", 1))
    end = F.when(nxt.isNotNull(), F.least(nxt, F.col("_c") + ttl)).otherwise(F.col("_c") + ttl)
    events = s.select(F.col("_c").alias("_m"), F.lit(1).alias("_d")).unionByName(
        s.select(end.alias("_m"), F.lit(-1).alias("_d")))
    deltas = events.groupBy("_m").agg(F.sum("_d").alias("_d"))
    bounds = det.agg(F.date_trunc("minute", F.min("written_at")).alias("_lo"),
                     (F.date_trunc("minute", F.max("written_at")) + F.expr("INTERVAL 1 MINUTE")).alias("_hi"))
    spine = bounds.filter(F.col("_lo").isNotNull()).select(
        F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 MINUTE"))).alias("minute"))
    # Events before the first instant still count toward it: fold them into the first minute.
    lo = bounds.select(F.col("_lo")).scalar()
    deltas = deltas.withColumn("_m", F.greatest(F.col("_m"), lo)).groupBy("_m").agg(F.sum("_d").alias("_d"))
    # One row per minute of the calendar: the running sum runs over that small table.
    running = F.sum(F.coalesce(F.col("_d"), F.lit(0))).over(
        Window.orderBy("minute").rowsBetween(Window.unboundedPreceding, 0))
    out = (spine.join(deltas, spine["minute"] == deltas["_m"], "left")
           .select("minute", running.cast("long").alias("live_keys")))
    return (out.join(writes_per, out["minute"] == writes_per["_c"], "left")
            .select("minute", "live_keys", F.coalesce("writes", F.lit(0)).cast("long").alias("writes")))


def _kv_track_order() -> Order:
    return Order("frame_id", "det_idx", "camera", "timestamp", "key")


def kv_track_kinematics(payload: DataFrame, by_camera: bool = False) -> DataFrame:
    """Displacement and velocity per track id (cameras not separated, as the dashboard does).

    Sorted by (frame_id, det_idx, camera, timestamp) inside a track; the
    sequence is bucketed by frame id.  Frame ids restart with every producer
    run, so a range of frame ids would gather the first frames of every run
    into one bucket; one bucket per frame id spreads a hot track id over as
    many tasks as it has distinct frame ids.  ``by_camera`` makes a track
    (camera, track_id) instead.
    """
    rows = payload.filter(F.col("track_id").isNotNull())
    keys = ["camera", "track_id"] if by_camera else ["track_id"]
    s = sequence(rows, keys, _kv_track_order(), int_bucket("frame_id", 1),
                 lag_cols=["x_centre", "y_centre"])
    dx = F.coalesce(F.col("x_centre") - F.col(lag_name("x_centre", 1)), F.lit(0.0))
    dy = F.coalesce(F.col("y_centre") - F.col(lag_name("y_centre", 1)), F.lit(0.0))
    return (s.select("key", "track_id", "frame_id", "det_idx", "camera", "timestamp", "x_centre", "y_centre",
                     "confiance", "class_name", dx.alias("x_delta"), dy.alias("y_delta"))
            .withColumns({"x_velocity": F.col("x_delta") / F.lit(30.0),
                          "y_velocity": F.col("y_delta") / F.lit(30.0)}))


def dashboard_metrics(kin: DataFrame) -> DataFrame:
    """Distinct tracks and mean signed horizontal velocity over the given rows."""
    return (kin.agg(F.count_distinct("track_id").alias("vehicles"),
                    F.avg("x_velocity").alias("mean_x_velocity"),
                    F.count(F.lit(1)).alias("rows"))
            .select("vehicles", "mean_x_velocity", round_half_even("mean_x_velocity").alias("mean_x_velocity_2dp"),
                    "rows"))


def track_index(payload: DataFrame) -> DataFrame:
    """Distinct track ids with their rank and palette colour index.

    Ranks are counted within ranges of ids; only one row per range passes through a single task.
    """
    per = payload.filter(F.col("track_id").isNotNull()).groupBy("track_id").agg(F.count(F.lit(1)).alias("rows"))
    ranked = sequence(per, [], Order("track_id"), int_bucket("track_id", RANKED_TOGETHER))
    idx = F.col("_pos").cast("int")
    return ranked.select("track_id", idx.alias("idx"), F.pmod(idx, F.lit(PALETTE_SIZE)).cast("int").alias("color_index"), "rows")


def scatter_points(payload: DataFrame) -> DataFrame:
    """The dashboard's scatter of live detections: centre, track and confidence."""
    return payload.select("x_centre", "y_centre", "track_id", "confiance")


def recent_by_time(payload: DataFrame, n: int = DASHBOARD_TAIL) -> DataFrame:
    """The ``n`` newest live detections by frame time (a top-n, no full sort)."""
    order = [F.col(c).desc_nulls_last() for c in ("timestamp", "frame_id", "det_idx", "camera", "key")]
    return (payload.filter(F.col("timestamp").isNotNull()).orderBy(*order).limit(n)
            .select("key", "timestamp", "frame_id", "det_idx", "camera", "track_id", "x_centre", "y_centre",
                    "confiance", "class_name"))


def dashboard_live_rows(writes: DataFrame, as_of=None, ttl_sec: int = TTL_SEC) -> DataFrame:
    """Decoded detection rows of the store as it stood at ``as_of``."""
    live = kv_ttl_view(writes.filter(F.col("key").startswith(DETECTION_KEY_PREFIX)), as_of_column(writes, as_of), ttl_sec)
    return live_detection_rows(live).filter(F.col("payload_ok")).select(*PAYLOAD_COLUMNS)


def dashboard_tail(kin: DataFrame, n: int = DASHBOARD_TAIL) -> DataFrame:
    """The last ``n`` rows in (track_id, frame_id, det_idx, camera, timestamp) order, rounded for display."""
    order = [F.col(c).desc_nulls_last() for c in ("track_id", "frame_id", "det_idx", "camera", "timestamp")]
    tail = kin.orderBy(*order).limit(n)
    return tail.select(
        "track_id", round_half_even("x_centre").alias("x_centre"), round_half_even("y_centre").alias("y_centre"),
        "frame_id", round_half_even("x_velocity").alias("x_velocity"),
        round_half_even("y_velocity").alias("y_velocity"), round_half_even("confiance").alias("confiance"),
        "det_idx", "camera", "timestamp")


def dashboard_refresh(writes: DataFrame, as_of=None, n: int = DASHBOARD_TAIL) -> DataFrame:
    """Display table of the dashboard: the rounded tail of per-track motion of live rows."""
    kin = kv_track_kinematics(dashboard_live_rows(writes, as_of))
    return dashboard_tail(kin, n)


def dashboard_summaries(writes: DataFrame, as_of=None, margin: float = 50.0) -> DataFrame:
    """The dashboard's side tables over all live detections, one row per (section, item).

    ``metric``: distinct tracks and mean horizontal velocity; ``class``:
    detections per class; ``bounds``: centres widened by ``margin`` pixels;
    ``trajectory``: detections per track, with its ``points`` in frame order.
    Detections without a track have velocity 0.  Without live detections the
    metric and bounds items remain.
    """
    live = dashboard_live_rows(writes, as_of)
    velocity = (kv_track_kinematics(live).select("track_id", "x_centre", "y_centre", "x_velocity")
                .unionByName(live.filter("track_id IS NULL")
                             .select("track_id", "x_centre", "y_centre", F.lit(0.0).alias("x_velocity"))))
    m = F.lit(float(margin))
    totals = {("metric", "vehicles"): F.count_distinct("track_id").cast("double"),
              ("metric", "mean_x_velocity"): F.avg("x_velocity"),
              ("bounds", "x_lo"): F.min("x_centre") - m, ("bounds", "x_hi"): F.max("x_centre") + m,
              ("bounds", "y_lo"): F.min("y_centre") - m, ("bounds", "y_hi"): F.max("y_centre") + m}
    items = F.array(*[F.struct(F.lit(section).alias("section"), F.lit(item).alias("item"), F.col(item).alias("value"))
                      for section, item in totals])
    no_points = F.lit(None).cast("array<struct<frame_id:int,x_centre:double,y_centre:double>>").alias("points")
    fixed = (velocity.agg(*[value.alias(item) for (_, item), value in totals.items()])
             .select(F.inline(items)).select("*", no_points))
    rows = F.count(F.lit(1)).cast("double").alias("value")
    classes = (live.filter("class_name IS NOT NULL").groupBy(F.col("class_name").alias("item")).agg(rows)
               .select(F.lit("class").alias("section"), "item", "value", no_points))
    point = F.struct("frame_id", "det_idx", "camera", "timestamp", "x_centre", "y_centre")
    tracks = (live.filter("track_id IS NOT NULL").groupBy("track_id")
              .agg(rows, F.sort_array(F.collect_list(point)).alias("_points"))
              .select(F.lit("trajectory").alias("section"), F.col("track_id").cast("string").alias("item"), "value",
                      F.transform("_points", lambda p: F.struct(p["frame_id"].alias("frame_id"), p["x_centre"].alias("x_centre"),
                                                                p["y_centre"].alias("y_centre"))).alias("points")))
    return fixed.unionByName(classes).unionByName(tracks)
