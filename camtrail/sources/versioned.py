"""Tables replaced as a whole: versioned folders with readiness markers.

A writer puts each new version in its own folder ``v=<n>`` and, once the
folder is complete, adds a marker file ``_v=<n>.ready`` (written under a
temporary name and renamed, through Hadoop's FileSystem API so local disk,
HDFS and object stores work alike).  Readers take the highest marked
version, so they see either the previous or the new complete version, never
a half-written one.  Nothing is ever deleted: old versions stay readable and
can be expired by the storage's own retention.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def publish(df: DataFrame, root: str, version: int) -> str:
    """Write ``df`` as version ``version`` under ``root`` and mark it complete.

    Writing a version again (a replayed micro-batch, a retried step)
    replaces only that version's own folder.
    """
    spark = df.sparkSession
    root = root.rstrip("/")
    folder = f"{root}/v={version:012d}"
    df.write.mode("overwrite").parquet(folder)
    fs, tmp = _fs(spark, f"{root}/_v={version:012d}.ready.tmp")
    out = fs.create(tmp, True)
    out.write(bytearray(folder.encode("utf-8")))
    out.close()
    _, final = _fs(spark, f"{root}/_v={version:012d}.ready")
    if not fs.exists(final):
        fs.rename(tmp, final)
    return folder


def current_version(spark: SparkSession, root: str) -> int:
    """Highest complete version under ``root``, or -1 when none."""
    fs, p = _fs(spark, root.rstrip("/"))
    if not fs.exists(p):
        return -1
    best = -1
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith("_v=") and name.endswith(".ready"):
            best = max(best, int(name[3:-6]))
    return best


def current(spark: SparkSession, root: str) -> str | None:
    """Path of the current version, or None when nothing was published."""
    v = current_version(spark, root)
    return None if v < 0 else f"{root.rstrip('/')}/v={v:012d}"


def publish_next(df: DataFrame, root: str) -> str:
    """Publish ``df`` after all versions there are, whichever run wrote them."""
    return publish(df, root, current_version(df.sparkSession, root) + 1)


def read_current(spark: SparkSession, root: str) -> DataFrame | None:
    path = current(spark, root)
    return spark.read.parquet(path) if path else None
