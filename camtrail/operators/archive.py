"""Long-term archive of tracks: short polylines that stay within a few pixels of every detection.

A point may be left out where the road user was close to the place that a
straight, even move between the kept points around it gives for its frame.
Points are first added where a line strays furthest, until all lines are close
enough; then those that proved needless are taken out again.  Both steps treat
all tracks of a batch together, as flat arrays.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from camtrail.operators.kinematics import TRACK_KEYS
from camtrail.operators.passes import passes
from camtrail.sources import daily

cloudpickle.register_pickle_by_value(sys.modules[__name__])

TABLE = "trajectories"
COLUMNS = ("camera string, track_id int, first_timestamp timestamp, first_frame_id int, last_timestamp timestamp, "
           "n_points bigint, points array<struct<timestamp:timestamp,frame_id:int,x_centre:double,y_centre:double>>")


def _strays(frame: np.ndarray, place: np.ndarray, kept: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distance of every point from the line between the kept points around it, its line, and each line's greatest distance."""
    ends = np.flatnonzero(kept)
    line = np.cumsum(kept) - 1
    left, right = ends[line], ends[np.minimum(line + 1, len(ends) - 1)]
    with np.errstate(divide="ignore", invalid="ignore"):
        share = (frame - frame[left]) / (frame[right] - frame[left])
        off = np.hypot(*(place - place[:, left] - (place[:, right] - place[:, left]) * share))
    off[np.isnan(off)] = np.inf  # no line passes through a point without a place
    off[kept] = 0
    return off, line, np.maximum.reduceat(off, ends)


def needed_points(frame: np.ndarray, place: np.ndarray, first: np.ndarray, max_error: float) -> np.ndarray:
    """Which points to keep of tracks that lie one behind the other, each beginning at an index in ``first``."""
    fixed = np.zeros(len(frame), bool)
    fixed[first] = fixed[np.append(first[1:], len(frame)) - 1] = True
    kept = fixed.copy()
    while True:
        off, line, furthest = _strays(frame, place, kept)
        far = np.flatnonzero((off > max_error) & (off == furthest[line]))
        if not len(far):
            break
        kept[far[np.unique(line[far], return_index=True)[1]]] = True
    idle, turn = 0, 0
    while idle < 2:  # every other point at a time, so that no two neighbours go together
        inner = kept & ~fixed
        tried = inner & (np.cumsum(inner) % 2 == turn)
        _, line, furthest = _strays(frame, place, kept & ~tried)
        needless = tried & (furthest[line] <= max_error)
        kept &= ~needless
        idle, turn = (0 if needless.any() else idle + 1), 1 - turn
    return kept


def _shortened(max_error: float):
    def shorten(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            points = batch["points"]
            lengths = pc.list_value_length(points).to_numpy()
            first = np.cumsum(lengths) - lengths
            rows = points.flatten()
            values = dict(zip([f.name for f in rows.type], rows.flatten()))
            place = np.stack([values[c].to_numpy(zero_copy_only=False) for c in ("x_centre", "y_centre")])
            kept = needed_points(values["frame_id"].to_numpy().astype(float), place, first, max_error)
            offsets = np.append(0, np.cumsum(np.add.reduceat(kept, first, dtype=np.int32))).astype(np.int32)
            short = pa.ListArray.from_arrays(pa.array(offsets), rows.filter(pa.array(kept)))
            yield pa.RecordBatch.from_arrays([short if c == "points" else batch[c] for c in batch.schema.names],
                                             names=batch.schema.names)
    return shorten


def short_trajectories(detections: DataFrame, cameras: DataFrame, max_error: float = 3.0) -> DataFrame:
    """One row per pass with the points to keep; ``n_points`` counts all it had.

    A frame counts once in a pass.  Cameras missing from ``cameras`` are left
    out.  No inner point could be left out alone without straying more than
    ``max_error`` pixels from a detection.
    """
    in_view = detections.join(cameras.select("camera"), "camera", "left_semi").filter("y_min IS NOT NULL AND y_max IS NOT NULL")
    rows = passes(in_view.select(*TRACK_KEYS, "timestamp", "frame_id", "det_idx", "ingested_at", "x_min", "x_max", "y_min",
                                 "y_max"), tie_break=["y_centre"])
    point = F.struct("at", "timestamp", "frame_id", "x_centre", "y_centre")
    ways = rows.groupBy(*TRACK_KEYS, "pass").agg(F.sort_array(F.collect_list(point)).alias("rows"))
    once = F.filter("rows", lambda p, i: (i == 0) | (p["frame_id"] != F.get("rows", i - 1)["frame_id"]))
    points = F.transform(once, lambda p: p.dropFields("at"))
    ways = ways.select(*TRACK_KEYS, points.alias("points")).select(
        *TRACK_KEYS, F.get("points", F.lit(0))["timestamp"].alias("first_timestamp"),
        F.get("points", F.lit(0))["frame_id"].alias("first_frame_id"),
        F.element_at("points", -1)["timestamp"].alias("last_timestamp"), F.size("points").cast("long").alias("n_points"), "points")
    return ways.mapInArrow(_shortened(float(max_error)), COLUMNS)


def archive_days(spark: SparkSession, trajectories: DataFrame, root: str, dates: list[str] | None = None) -> DataFrame:
    """Replace the archive of the given dates (default: every date) and return it.

    A track belongs to the date on which it began, in UTC.
    """
    dated = trajectories.withColumn("date", F.date_format("first_timestamp", "yyyy-MM-dd"))
    run = daily.new_run()
    folder = daily.table_folder(root, run, TABLE)
    (dated if dates is None else dated.filter(F.col("date").isin(dates))).write.partitionBy("date").parquet(folder)
    if dates is None:
        written = spark.read.schema(f"{COLUMNS}, date string").parquet(folder).select("date").distinct()
        dates = sorted({r["date"] for r in written.toLocalIterator()} | set(daily.committed(spark, root)))  # one row per day
    daily.commit(spark, root, run, dates)
    return archived(spark, root, dates)


def archived(spark: SparkSession, root: str, dates: list[str] | None = None) -> DataFrame:
    """The archive as last committed."""
    return daily.read_days(spark, root, TABLE, f"{COLUMNS}, date string", dates)
