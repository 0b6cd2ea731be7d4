"""Object tracking: boxes of successive frames joined into objects, through crowds and missed frames.

Every object carries a constant-velocity Kalman filter that predicts where it is
next.  The boxes of a frame are shared out among the objects so that the summed
overlap with the predicted boxes is greatest, which is an assignment problem.

Frames depend on the ones before them, so they are worked off in order, but all
cameras and runs of a task side by side: rows come sorted by frame number, and
one step predicts, compares and updates the objects of all of them as arrays.
Only live objects are kept, whatever the length of a run.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from camtrail.functions.sequence import Order, hour_bucket, lag_name, sequence

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BOX = ["x_min", "y_min", "x_max", "y_max"]
FRAME = ["camera", "timestamp", "frame_id"]
RUN_GAP_SEC = 60
MAX_MISSED = 6      # frames after which an object is given up
MIN_IOU = 0.3
FIRST_SPEED_VARIANCE = 100.0

RESULT = ("camera string, timestamp timestamp, frame_id int, det_idx int, track_id int, object_timestamp timestamp, "
          "object_frame_id int, object_det_idx int, iou double")


def clean_boxes(detections: DataFrame) -> DataFrame:
    """One row per box position of a frame; of conflicting rows the first to arrive, then the one with the least values."""
    known = [*FRAME, "det_idx", *BOX]
    rows = detections.dropna(subset=known).filter("x_max > x_min AND y_max > y_min")
    first = F.min(F.struct("ingested_at", "track_id", *BOX)).alias("b")
    return rows.groupBy(*FRAME, "det_idx").agg(first).select(*FRAME, "det_idx", "b.track_id", *[f"b.{c}" for c in BOX])


def stretches(boxes: DataFrame) -> DataFrame:
    """Boxes with the ``run`` of their camera, and the ``stretch`` that can be tracked without looking at any other.

    A run ends where the frame number does not grow or a minute passes.  Within a run no
    object outlives ``MAX_MISSED`` frames without boxes, so a stretch ends there too.
    """
    rows = sequence(boxes, ["camera"], Order("timestamp", "frame_id", "det_idx"), hour_bucket("timestamp"),
                    lag_cols=["timestamp", "frame_id"])
    before, frame = F.col(lag_name("timestamp", 1)), F.col(lag_name("frame_id", 1))
    same_frame = (F.col("timestamp") == before) & (F.col("frame_id") == frame)
    new_run = before.isNull() | ~same_frame & (
        (F.col("frame_id") <= frame) | (F.unix_micros("timestamp") - F.unix_micros(before) > RUN_GAP_SEC * 1_000_000))
    rows = rows.select(*boxes.columns, F.col("_pos").alias("at"), new_run.cast("int").alias("run"),
                       (new_run | (F.col("frame_id") - frame > MAX_MISSED)).cast("int").alias("stretch"))
    numbered = sequence(rows, ["camera"], Order("at"), hour_bucket("timestamp"), sum_cols=["run", "stretch"])
    return numbered.select(*boxes.columns, F.col("_cum_run").alias("run"), F.col("_cum_stretch").alias("stretch"))


def best_assignment(gain: np.ndarray) -> np.ndarray:
    """Column for each row (-1: none) so that the sum of the gains is greatest; gains of 0 are no pairs.

    The Hungarian method: rows are placed one by one along the cheapest
    alternating path, with prices that keep every placed pair tight.
    """
    n, m = gain.shape
    cost = np.hstack([-gain, np.zeros((n, n))])  # a row may also take a column of its own, which gains nothing
    row_price, column_price = np.zeros(n), np.zeros(m + n)
    owner = np.full(m + n, -1)
    for row in range(n):
        least, came_from = np.full(m + n, np.inf), np.full(m + n, -1)
        done, current, at = np.zeros(m + n, bool), row, -1
        while current >= 0:
            reduced = cost[current] - row_price[current] - column_price
            better = ~done & (reduced < least)
            least[better], came_from[better] = reduced[better], at
            at = int(np.where(done, np.inf, least).argmin())
            step = least[at]
            row_price[row] += step
            row_price[owner[done]] += step
            column_price[done] -= step
            least[~done] -= step
            done[at] = True
            current = owner[at]
        while at >= 0:
            owner[at] = row if came_from[at] < 0 else owner[came_from[at]]
            at = came_from[at]
    found = np.full(n, -1)
    for column in np.flatnonzero(owner[:m] >= 0):
        if gain[owner[column], column] > 0:
            found[owner[column]] = column
    return found


def overlap(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Intersection over union of boxes (four rows: x_min, y_min, x_max, y_max), column by column."""
    width = np.minimum(a[2], b[2]) - np.maximum(a[0], b[0])
    height = np.minimum(a[3], b[3]) - np.maximum(a[1], b[1])
    shared = np.maximum(width, 0) * np.maximum(height, 0)
    return shared / ((a[2] - a[0]) * (a[3] - a[1]) + (b[2] - b[0]) * (b[3] - b[1]) - shared)


class Objects:
    """The live objects of all stretches of a task, sorted by stretch.

    ``value`` and ``speed`` have a row each for centre x, centre y, area and width / height.  Their
    filters differ only in what they measure, so one covariance serves all four.
    """

    def __init__(self):
        self.stretch = np.zeros(0, np.int64)
        self.frame = 0                         # up to which values are predicted
        self.seen = np.zeros(0, np.int64)      # frame of the last box
        self.first = np.zeros((3, 0), np.int64)  # time, frame and position of the first box
        self.value, self.speed = np.zeros((4, 0)), np.zeros((4, 0))
        self.variance = np.zeros((3, 0))       # of the value, of value and speed together, of the speed

    def keep(self, which: np.ndarray) -> None:
        for name in ("stretch", "seen", "first", "value", "speed", "variance"):
            setattr(self, name, getattr(self, name)[..., which])

    def predict(self, frame: int) -> None:
        """Move on to a frame and give up the objects not seen for too long."""
        self.keep(frame - self.seen <= MAX_MISSED)
        for _ in range(min(frame - self.frame, MAX_MISSED) if len(self.stretch) else 0):
            self.value += self.speed
            value, both, speed = self.variance
            self.variance = np.stack([value + 2 * both + speed, both + speed, speed + 1])
        self.frame = frame

    def boxes(self) -> np.ndarray:
        x, y, area, ratio = self.value
        sized = (area > 0) & (ratio > 0)
        width = np.sqrt(np.where(sized, area * ratio, np.nan))
        height = np.where(sized, area, np.nan) / width
        return np.stack([x - width / 2, y - height / 2, x + width / 2, y + height / 2])

    def add(self, stretch: np.ndarray, first: np.ndarray, measured: np.ndarray) -> None:
        n = len(stretch)
        self.stretch = np.append(self.stretch, stretch)
        self.seen = np.append(self.seen, np.full(n, self.frame))
        self.first = np.hstack([self.first, first])
        self.value, self.speed = np.hstack([self.value, measured]), np.hstack([self.speed, np.zeros((4, n))])
        fresh = np.repeat([[1.0], [0.0], [FIRST_SPEED_VARIANCE]], n, axis=1)
        self.variance = np.hstack([self.variance, fresh])
        self.keep(np.argsort(self.stretch, kind="stable"))

    def update(self, which: np.ndarray, measured: np.ndarray) -> None:
        value, both, speed = self.variance[:, which]
        missed = measured - self.value[:, which]
        self.value[:, which] += missed * value / (value + 1)
        self.speed[:, which] += missed * both / (value + 1)
        self.variance[:, which] = np.stack([value / (value + 1), both / (value + 1), speed - both * both / (value + 1)])
        self.seen[which] = self.frame

    def assign(self, stretch: np.ndarray, boxes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Object of each box of this frame (-1: none) and its overlap with the predicted box."""
        low, high = (np.searchsorted(self.stretch, stretch, side) for side in ("left", "right"))
        size = high - low
        box = np.repeat(np.arange(len(stretch)), size)
        which = np.arange(size.sum()) + np.repeat(low - (np.cumsum(size) - size), size)
        with np.errstate(invalid="ignore"):
            iou = overlap(boxes[:, box], self.boxes()[:, which])
            near = iou >= MIN_IOU
        box, which, iou = box[near], which[near], iou[near]
        taken, share = np.full(len(stretch), -1), np.full(len(stretch), np.nan)
        # Where a box and an object have only each other there is nothing to decide.
        clear = (np.bincount(box, minlength=1)[box] == 1) & (np.bincount(which, minlength=1)[which] == 1)
        taken[box[clear]], share[box[clear]] = which[clear], iou[clear]
        box, which, iou = box[~clear], which[~clear], iou[~clear]
        for group in np.split(np.arange(len(box)), np.flatnonzero(np.diff(stretch[box])) + 1) if len(box) else []:
            rows, row = np.unique(box[group], return_inverse=True)
            columns, column = np.unique(which[group], return_inverse=True)
            gain = np.zeros((len(rows), len(columns)))
            gain[row, column] = iou[group]
            best = best_assignment(gain)
            placed = np.flatnonzero(best >= 0)
            taken[rows[placed]], share[rows[placed]] = columns[best[placed]], gain[placed, best[placed]]
        return taken, share


def _track(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    objects, codes, rest = Objects(), {}, None
    for batch in chain(batches, [None]):  # after the last batch, its last frame
        table = rest if batch is None else pa.Table.from_batches([batch]) if rest is None else pa.concat_tables(
            [rest, pa.Table.from_batches([batch])])
        if table is None or not len(table):
            continue
        frames = table["frame_id"].to_numpy()
        whole = len(table) if batch is None else int(np.searchsorted(frames, frames[-1]))  # the last frame may go on
        rest = table.slice(whole)
        if whole:
            yield from _track_frames(objects, codes, table.slice(0, whole)).to_batches()


def _track_frames(objects: Objects, codes: dict, rows: pa.Table) -> pa.Table:
    """Objects of the boxes of whole frames, in order; ``codes`` numbers the stretches met so far."""
    keys = zip(rows["camera"].to_pylist(), rows["stretch"].to_pylist())
    stretch = np.array([codes.setdefault(k, len(codes)) for k in keys], np.int64)
    at = np.stack([rows["timestamp"].cast(pa.int64()).to_numpy(), rows["frame_id"].to_numpy(), rows["det_idx"].to_numpy()])
    boxes = np.stack([rows[c].to_numpy().astype(np.float64) for c in BOX])
    width, height = boxes[2] - boxes[0], boxes[3] - boxes[1]
    measured = np.stack([(boxes[0] + boxes[2]) / 2, (boxes[1] + boxes[3]) / 2, width * height, width / height])
    first, share = np.zeros_like(at), np.full(len(stretch), np.nan)
    edges = np.flatnonzero(np.diff(at[1], prepend=at[1][0] - 1, append=at[1][-1] + 1))
    for low, high in zip(edges[:-1], edges[1:]):
        here = slice(low, high)
        objects.predict(int(at[1][low]))
        taken, share[here] = objects.assign(stretch[here], boxes[:, here])
        old = taken >= 0
        first[:, here] = np.where(old, objects.first[:, taken] if len(objects.stretch) else at[:, here], at[:, here])
        objects.update(taken[old], measured[:, here][:, old])
        objects.add(stretch[here][~old], at[:, here][:, ~old], measured[:, here][:, ~old])
    found = pa.table({"object_timestamp": pa.array(first[0]).cast(rows["timestamp"].type),
                      "object_frame_id": pa.array(first[1].astype(np.int32)), "object_det_idx": pa.array(first[2].astype(np.int32)),
                      "iou": pa.array(share, mask=np.isnan(share))})
    kept = rows.select([*FRAME, "det_idx", "track_id"])
    return pa.table({**{c: kept[c] for c in kept.column_names}, **{c: found[c] for c in found.column_names}})


def object_tracking(detections: DataFrame) -> DataFrame:
    """Every box with the object it belongs to, named by the object's first box, and its overlap with the prediction.

    ``iou`` is null for an object's first box; ``track_id`` is the tracker's own.
    """
    rows = stretches(clean_boxes(detections))
    order = ["frame_id", "camera", "stretch", "det_idx"]
    dealt = rows.repartition("camera", "stretch").sortWithinPartitions(*order)
    return dealt.select(*FRAME, "stretch", "det_idx", "track_id", *BOX).mapInArrow(_track, RESULT)
