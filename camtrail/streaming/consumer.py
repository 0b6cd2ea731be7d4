"""The live consumer: frame records in, flat detections out to several sinks.

Two layouts are offered:

* :func:`start_ingest` runs one query per sink (console, headerless CSV
  folder), each with its own checkpoint; the CSV folder uses Spark's file
  sink, whose commit log makes restarts neither lose nor repeat rows.
* :func:`start_consumer` reads the topic once per micro-batch and feeds the
  console, a CSV folder and the key-value store from that one decoded,
  persisted batch.  Every sink writes under the micro-batch id with
  overwrite, so a batch replayed after a failure replaces its own output.

Any sink error fails the micro-batch, which stops the query; starting again
with the same checkpoint replays the failed batch.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from camtrail.operators.decode import decode_messages, flatten_boxes, flatten_detections
from camtrail.schemas import DETECTION_KEY_PREFIX, FLAT_COLUMNS, FLAT_DETECTION, KV_KEY_TS_FORMAT
from camtrail.session import ensure_utc

log = logging.getLogger(__name__)

CSV_TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# The same options write and read, so that blanks, empty texts, quotes and line breaks come back unchanged.
CSV_OPTIONS = {"header": "false", "timestampFormat": CSV_TS_FORMAT, "nullValue": "\\N", "lineSep": "\n",
               "escape": '"', "multiLine": "true", "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false"}
OUTPUT_COLUMNS = FLAT_COLUMNS + ["det_idx"]
ARRIVAL = ["kafka_ts", "kafka_partition", "kafka_offset"]
TTL_SEC = 900
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
LEAST_STATE_PARTITIONS = 8


def csv_rows(rows: DataFrame) -> DataFrame:
    """``rows`` as written with ``CSV_OPTIONS``: a text that looks like the null marker gets another backslash."""
    return rows.withColumns({c: F.regexp_replace(c, r"^(\\+N)$", r"\\$1") for c, kind in rows.dtypes if kind == "string"})


def rows_of_csv(rows: DataFrame) -> DataFrame:
    """The inverse of ``csv_rows``."""
    return rows.withColumns({c: F.regexp_replace(c, r"^\\(\\+N)$", "$1") for c, kind in rows.dtypes if kind == "string"})


def apply_trigger(writer, trigger: dict | None):
    """``{"processingTime": "5 seconds"}`` (the live default) or ``{"availableNow": True}``."""
    trigger = trigger or {"processingTime": "5 seconds"}
    return writer.trigger(**trigger)


def start_with_state(spark: SparkSession, writer, trigger: dict | None) -> StreamingQuery:
    """Start a query that keeps state, with one partition of the state per core.

    Each micro-batch writes files for every partition of the state, however few rows
    changed, so partitions meant for large shuffles mostly wait for the disk.  The
    number stays in the checkpoint; cores can still be joining, hence ``LEAST_STATE_PARTITIONS``.
    """
    usual = spark.conf.get(SHUFFLE_PARTITIONS)
    cores = max(spark.sparkContext.defaultParallelism, LEAST_STATE_PARTITIONS)
    spark.conf.set(SHUFFLE_PARTITIONS, str(min(int(usual), cores)))  # a query takes the settings along when it starts
    try:
        return apply_trigger(writer, trigger).start()
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, usual)


def run_folder(path: str, spark: SparkSession, batch_id: int) -> str:
    """Folder of a micro-batch: its own for every checkpoint, the same when the batch is repeated.

    Batch numbers start again at 0 with a new checkpoint; the query id is kept in
    the checkpoint and tells the runs apart.
    """
    run = spark.sparkContext.getLocalProperty("sql.streaming.queryId") or "none"
    return f"{path}/run={run}/batch_id={batch_id}"


def stream_detections(raw: DataFrame, date: str = "2025-05-24", period: str = "period1",
                      keep: list[str] | None = None) -> DataFrame:
    """Decode and flatten a stream (or batch) of raw records into tracked detections."""
    return flatten_detections(decode_messages(raw), date, period, keep)


def start_ingest(spark: SparkSession, raw: DataFrame, csv_path: str, checkpoint: str,
                 trigger: dict | None = None, date: str = "2025-05-24", period: str = "period1",
                 console: bool = True) -> list[StreamingQuery]:
    """Append flat detections to a headerless CSV folder and print them, one query per sink."""
    ensure_utc(spark)
    # Records read and undecodable records per micro-batch, reported in the
    # query progress (``lastProgress["observedMetrics"]["ingest"]``).
    decoded = decode_messages(raw).observe(
        "ingest", F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("corrupt"), F.lit(1))).alias("corrupt"))
    flat = flatten_detections(decoded, date, period).select(*OUTPUT_COLUMNS)
    queries = []
    csv = (csv_rows(flat).writeStream.format("csv").options(**CSV_OPTIONS).outputMode("append")
           .option("checkpointLocation", f"{checkpoint}/csv").option("path", csv_path))
    queries.append(apply_trigger(csv, trigger).start())
    if console:
        con = (flat.writeStream.format("console").option("truncate", "false").outputMode("append")
               .option("checkpointLocation", f"{checkpoint}/console"))
        queries.append(apply_trigger(con, trigger).start())
    return queries


def read_detection_csv(spark: SparkSession, path: str, with_det_idx: bool = False) -> DataFrame:
    """Read a headerless CSV folder of flat detections with the explicit flat schema.

    The whole folder is read (sub-folders included); the first line of every
    file is data.
    """
    ensure_utc(spark)
    schema = FLAT_DETECTION
    if with_det_idx:
        from pyspark.sql import types as T
        schema = T.StructType(FLAT_DETECTION.fields + [T.StructField("det_idx", T.IntegerType())])
    return rows_of_csv(spark.read.schema(schema).options(**CSV_OPTIONS).option("recursiveFileLookup", "true")
                       .option("mode", "PERMISSIVE").csv(path))


def kv_rows(flat: DataFrame, include_camera: bool = False) -> DataFrame:
    """Key and JSON value of each flat detection; rows without a frame time get no key.

    By default the key omits the camera, so tracks of two cameras in one
    second share it and the later write hides the other; ``include_camera``
    adds the camera (``detection:<camera>:<time>:<track>``) to keep both.
    The value holds the flat columns, null members left out, with the frame
    time written 'yyyy-MM-ddTHH:mm:ss.000Z'.
    """
    parts = [F.lit(DETECTION_KEY_PREFIX)]
    if include_camera:
        parts += [F.col("camera"), F.lit(":")]
    key = F.concat(*parts, F.date_format("timestamp", KV_KEY_TS_FORMAT), F.lit(":"),
                   F.col("track_id").cast("string"))
    payload = F.struct(*[F.date_format("timestamp", "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'").alias("timestamp")
                         if c == "timestamp" else F.col(c) for c in FLAT_COLUMNS])
    return (flat.filter(F.col("timestamp").isNotNull())
            .select(key.alias("key"), F.to_json(payload).alias("value"), "frame_id", "det_idx", *ARRIVAL))


def last_per_key(rows: DataFrame) -> DataFrame:
    """One write per key: the one from the latest record (kafka_ts, offset), then box position."""
    w = F.max(F.struct("kafka_ts", "kafka_offset", "det_idx", "kafka_partition", "frame_id", "value"))
    return (rows.groupBy("key").agg(w.alias("_w"))
            .select("key", "_w.value", "_w.frame_id", "_w.det_idx", "_w.kafka_ts", "_w.kafka_offset",
                    "_w.kafka_partition"))


class LogStore:
    """Key-value store kept as an append-only Parquet log of writes.

    Each micro-batch writes its deduplicated upserts under
    ``run=<query>/batch_id=<id>`` (overwrite, so a replayed batch is idempotent).  :meth:`view` gives the
    current content: the winning write of every key not yet expired.
    """

    def __init__(self, path: str, ttl_sec: int = TTL_SEC):
        self.path = path.rstrip("/")
        self.ttl_sec = ttl_sec

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        out = last_per_key(rows).withColumn("written_at", F.current_timestamp())
        out.write.mode("overwrite").parquet(run_folder(self.path, rows.sparkSession, batch_id))

    def log(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.path)

    def view(self, spark: SparkSession, as_of=None) -> DataFrame:
        log_df = self.log(spark)
        w = F.max(F.struct("kafka_ts", "kafka_offset", "det_idx", "batch_id", "kafka_partition", "frame_id",
                           "value", "written_at"))
        latest = (log_df.groupBy("key").agg(w.alias("_w"))
                  .select("key", "_w.value", "_w.frame_id", "_w.det_idx", "_w.written_at"))
        if as_of is not None:
            ttl = F.make_dt_interval(secs=F.lit(self.ttl_sec))
            latest = latest.filter(F.col("written_at") > F.lit(as_of).cast("timestamp") - ttl)
        return latest


def connection_lost(error: Exception) -> bool:
    """Whether an error of a store client means that later writes would fail too.

    Clients often have connection and time-out errors of their own, so names count.
    """
    return any(c.__name__.endswith(("ConnectionError", "TimeoutError")) for c in type(error).__mro__)


class ClientStore:
    """Key-value store behind a client with ``set(key, value, ex=ttl)`` (such as Redis).

    ``client_factory`` is called once per partition on the executors.  A
    failed single write is logged and counted; a failure to connect or a lost
    connection raises and fails the micro-batch.
    """

    def __init__(self, spark: SparkSession, client_factory, ttl_sec: int = TTL_SEC):
        self.client_factory = client_factory
        self.ttl_sec = ttl_sec
        self.failed_writes = spark.sparkContext.accumulator(0)

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        factory, ttl, failed = self.client_factory, self.ttl_sec, self.failed_writes

        def write_partition(it):
            client = factory()
            try:
                for r in it:
                    try:
                        client.set(r["key"], r["value"], ex=ttl)
                    except Exception as e:
                        if connection_lost(e):
                            raise
                        # One bad row must not stop the partition: count it and go on.
                        failed.add(1)
                        logging.getLogger(__name__).warning("write of %s failed: %s", r["key"], e)
            finally:
                if hasattr(client, "close"):
                    client.close()

        last_per_key(rows).select("key", "value").foreachPartition(write_partition)


class ConsumerBatch:
    """The ``foreachBatch`` function of the fan-out consumer."""

    def __init__(self, csv_path: str, store, progress_path: str | None, date: str, period: str,
                 console: bool = True):
        self.csv_path = csv_path.rstrip("/")
        self.store = store
        self.progress_path = progress_path
        self.date, self.period, self.console = date, period, console

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        boxes = flatten_boxes(decode_messages(batch), self.date, self.period, keep=[*ARRIVAL, "corrupt"]).persist()
        try:
            first = F.coalesce("det_idx", F.lit(0)) == 0  # one such row per record
            stats = boxes.agg(F.count_if(first).alias("records"), F.count_if(first & F.col("corrupt")).alias("corrupt"),
                              F.count("track_id").alias("rows")).first()
            rows = stats["rows"]
            if self.progress_path:
                spark = batch.sparkSession
                (spark.createDataFrame([(int(batch_id), int(stats["records"]), int(stats["corrupt"]), int(rows),
                                         rows == 0)],
                                       "batch_id long, records long, corrupt long, rows_written long, "
                                       "skipped_empty boolean")
                 .withColumn("processed_at", F.current_timestamp()).coalesce(1)
                 .write.mode("overwrite").parquet(run_folder(self.progress_path, spark, batch_id)))
            if rows == 0:
                return
            flat = boxes.filter(F.col("track_id").isNotNull())
            out = flat.select(*OUTPUT_COLUMNS)
            if self.console:
                out.show(20, truncate=False)
            (csv_rows(out).write.mode("overwrite").options(**CSV_OPTIONS)
             .csv(run_folder(self.csv_path, batch.sparkSession, batch_id)))
            if self.store is not None:
                self.store.upsert(kv_rows(flat), batch_id)
        finally:
            boxes.unpersist()


def start_consumer(spark: SparkSession, raw: DataFrame, csv_path: str, store, checkpoint: str,
                   trigger: dict | None = None, date: str = "2025-05-24", period: str = "period1",
                   progress_path: str | None = None, console: bool = True) -> StreamingQuery:
    """One read of the topic per micro-batch feeding console, CSV folder and store."""
    ensure_utc(spark)
    fn = ConsumerBatch(csv_path, store, progress_path, date, period, console)
    writer = raw.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
    return apply_trigger(writer, trigger).start()


def start_kv_upsert(spark: SparkSession, raw: DataFrame, store, checkpoint: str, trigger: dict | None = None,
                    date: str = "2025-05-24", period: str = "period1") -> StreamingQuery:
    """Upsert each micro-batch of flat detections into the key-value store; empty batches skipped."""
    ensure_utc(spark)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        flat = stream_detections(batch, date, period, keep=ARRIVAL)
        rows = kv_rows(flat).persist()
        try:
            if rows.isEmpty():
                return
            store.upsert(rows, batch_id)
        finally:
            rows.unpersist()

    writer = raw.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
    return apply_trigger(writer, trigger).start()


def start_lake_sink(spark: SparkSession, raw: DataFrame, lake_path: str, checkpoint: str,
                    trigger: dict | None = None, date: str = "2025-05-24", period: str = "period1") -> StreamingQuery:
    """Append flat detections to a Parquet lake partitioned by date and camera, exactly once.

    Spark's file sink records committed files per micro-batch in the lake's
    metadata log, so replays after a restart never duplicate rows; readers of
    the folder only see committed files.
    """
    ensure_utc(spark)
    flat = stream_detections(raw, date, period, keep=["kafka_partition", "kafka_offset"])
    writer = (flat.select(*OUTPUT_COLUMNS, "kafka_partition", "kafka_offset").writeStream.format("parquet")
              .partitionBy("date", "camera").option("checkpointLocation", checkpoint).option("path", lake_path)
              .outputMode("append"))
    return apply_trigger(writer, trigger).start()


def read_lake(spark: SparkSession, lake_path: str) -> DataFrame:
    """The lake's rows; dates are text there, though readers take the folder names for dates."""
    return spark.read.parquet(lake_path).withColumn("date", F.col("date").cast("string"))


def run_until_any_stops(queries: list[StreamingQuery]) -> None:
    """Block until any query terminates; an error in one stops the others and is raised."""
    try:
        while all(q.isActive for q in queries):
            queries[0].awaitTermination(1)
    finally:
        for q in queries:
            if q.isActive:
                q.stop()
    for q in queries:
        if q.exception() is not None:
            raise RuntimeError(f"streaming query {q.name or q.id} failed: {q.exception()}")
