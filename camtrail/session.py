"""Spark session defaults and shared-folder helpers."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock for the one-second frame times,
# adaptive execution for skewed camera keys and small shuffles.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Constraint propagation grows with every aliased expression; on the wide
    # decoded-JSON plans it spends seconds in the optimizer and only adds
    # inferred filters that the explicit ones already cover.
    "spark.sql.constraintPropagation.enabled": "false",
}


def sizing_conf(input_bytes: int, target_partition_bytes: int = 128 << 20,
                max_partition_bytes: int = 256 << 20, max_partitions: int = 32768) -> dict:
    """Shuffle and scan sizes for an input of ``input_bytes``.

    Shuffle partitions start at one per ``target_partition_bytes`` of input
    (at least 200, at most ``max_partitions`` so the map-by-reduce block
    count stays manageable; beyond that reducers grow and spill to disk);
    adaptive execution then coalesces small ones and splits skewed ones
    toward the advisory size.  Scans split files at ``max_partition_bytes``.
    """
    partitions = min(max_partitions, max(200, -(-int(input_bytes) // target_partition_bytes)))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * target_partition_bytes),
        "spark.sql.files.maxPartitionBytes": str(max_partition_bytes),
    }


def build_session(app_name: str = "camtrail", master: str | None = None,
                  conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with camtrail's defaults.

    On a cluster leave ``master`` unset so spark-submit decides; set
    ``spark.checkpoint.dir`` to a shared folder there.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    ensure_utc(spark)
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Frame times are UTC wall clock; pin the session zone before any parse.

    Also turns constraint propagation off (see ``DEFAULT_CONF``), which the
    wide decoded-JSON plans need to optimise in milliseconds.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.constraintPropagation.enabled", "false")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints, lineage cuts and staged tables all go below it so
    that a lost executor never takes state with it.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            root = None
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")
