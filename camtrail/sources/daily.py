"""Tables that a daily job replaces together: all tables of a day change in one step.

A run writes its tables to a folder of its own, ``runs/<run>/<table>``, each
partitioned by ``date``.  It then takes effect day by day, by creating the empty file
``days/date=<date>/<number>-<run>``; the highest number counts.  Until that
moment readers see the day's earlier tables, and a failed run changes none.  A
day that a run left without rows is empty afterwards.  Earlier runs stay on
disk until the storage's own retention expires them.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from functools import reduce
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from camtrail.sources.versioned import _fs


def new_run() -> str:
    return uuid.uuid4().hex


def table_folder(root: str, run: str, table: str) -> str:
    return f"{root.rstrip('/')}/runs/{run}/{table}"


def _names(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    return [f.getPath().getName() for f in fs.listStatus(p)] if fs.exists(p) else []


def committed(spark: SparkSession, root: str, dates: list[str] | None = None) -> dict[str, str]:
    """The run that counts for each day, of all days or the given ones."""
    days = [n for n in _names(spark, f"{root.rstrip('/')}/days") if n.startswith("date=")]
    runs = {}
    for day in days:
        date = unquote(day[5:])
        if dates is None or date in dates:
            runs[date] = max(_names(spark, f"{root.rstrip('/')}/days/{day}")).split("-", 1)[1]
    return runs


def commit(spark: SparkSession, root: str, run: str, dates: list[str]) -> None:
    """Make the run's tables those of the given days."""
    for date in dates:
        day = f"{root.rstrip('/')}/days/date={quote(date, safe='')}"
        number = max((int(n.split("-", 1)[0]) for n in _names(spark, day)), default=0) + 1
        fs, entry = _fs(spark, f"{day}/{number:012d}-{run}")
        fs.create(entry, False).close()


def read_days(spark: SparkSession, root: str, table: str, schema: T.StructType | str,
              dates: list[str] | None = None) -> DataFrame:
    """Rows of a table as last committed, of all days or the given ones."""
    by_run = defaultdict(list)
    for date, run in committed(spark, root, dates).items():
        by_run[run].append(date)
    parts = [spark.read.schema(schema).parquet(table_folder(root, run, table)).filter(F.col("date").isin(days))
             for run, days in by_run.items()]
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], schema)
