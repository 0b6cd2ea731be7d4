"""Object tracking against a plain tracker that tries every way to share out a frame's boxes."""

import datetime as dt
import itertools
import random

import numpy as np
import pytest

from camtrail.operators import tracking
from camtrail.plans import lake
from row_compare import data_root

START = dt.datetime(2025, 5, 24)
SCHEMA = ("camera string, timestamp timestamp, frame_id int, det_idx int, track_id int, ingested_at timestamp, "
          "x_min float, y_min float, x_max float, y_max float")


def _iou(a, b):
    w, h = min(a[2], b[2]) - max(a[0], b[0]), min(a[3], b[3]) - max(a[1], b[1])
    shared = max(w, 0) * max(h, 0)
    return shared / ((a[2] - a[0]) * (a[3] - a[1]) + (b[2] - b[0]) * (b[3] - b[1]) - shared)


class Plain:
    """One object with a full Kalman filter for each of its four values."""

    def __init__(self, name, frame, z):
        self.name, self.frame, self.seen = name, frame, frame
        self.filters = [(np.array([v, 0.0]), np.diag([1.0, 100.0])) for v in z]

    def box_at(self, frame):
        move = np.array([[1.0, 1.0], [0.0, 1.0]])
        while self.frame < frame:
            self.filters = [(move @ s, move @ p @ move.T + np.diag([0.0, 1.0])) for s, p in self.filters]
            self.frame += 1
        x, y, area, ratio = (s[0] for s, _ in self.filters)
        if area <= 0 or ratio <= 0:
            return None
        w = (area * ratio) ** 0.5
        return x - w / 2, y - area / w / 2, x + w / 2, y + area / w / 2

    def meet(self, z):
        done = []
        for (s, p), v in zip(self.filters, z):
            gain = p[:, 0] / (p[0, 0] + 1)
            done.append((s + gain * (v - s[0]), p - np.outer(gain, p[0])))
        self.filters, self.seen = done, self.frame


def _plain_tracker(frames):
    """``frames``: (time, frame number, boxes) of one camera in order."""
    objects, found, last = [], {}, None
    for at, frame, boxes in frames:
        if last is None or frame <= last[1] or (at - last[0]).total_seconds() > 60:
            objects = []
        last = at, frame
        objects = [o for o in objects if frame - o.seen <= 6]
        predicted = [o.box_at(frame) for o in objects]
        iou = [[_iou(b, p) if p else 0.0 for p in predicted] for b in boxes]
        places = list(range(len(objects))) + [None] * len(boxes)
        best = max(set(itertools.permutations(places, len(boxes))), key=lambda way: sum(
            -9 if o is not None and iou[i][o] < 0.3 else iou[i][o] if o is not None else 0 for i, o in enumerate(way)))
        for i, (b, o) in enumerate(zip(boxes, best)):
            w, h = b[2] - b[0], b[3] - b[1]
            z = (b[0] + b[2]) / 2, (b[1] + b[3]) / 2, w * h, w / h
            if o is None:
                objects.append(Plain((at, frame, i), frame, z))
                found[at, frame, i] = (at, frame, i), None
            else:
                objects[o].meet(z)
                found[at, frame, i] = objects[o].name, round(iou[i][o], 6)
    return found


def test_equals_a_plain_tracker_that_tries_all_assignments(spark):
    rng = random.Random(8)
    rows, wanted = [], {}
    for camera in ("C1", "C2", "C3"):
        frames, at, number = [], START, -1
        movers = [[rng.uniform(0, 60), rng.uniform(0, 30), rng.uniform(-4, 4)] for _ in range(3)]
        for _ in range(120):
            number += rng.choice([1, 1, 1, 2, 4, 9])
            at += dt.timedelta(seconds=rng.choice([0, 1, 70 if rng.random() < 0.05 else 1]))
            if rng.random() < 0.03:
                number, at = 0, at + dt.timedelta(seconds=1)
            for m in movers:
                m[0] += m[2]
            boxes = [tuple(float(np.float32(v)) for v in (x, y, x + 20 + rng.random(), y + 12 + rng.random()))
                     for x, y, _ in movers if rng.random() < 0.8]
            if boxes:
                frames.append((at, number, boxes))
                rows += [(camera, at, number, i, 7, at, *b) for i, b in enumerate(boxes)]
        wanted |= {(camera, *k): v for k, v in _plain_tracker(frames).items()}
    rows += rows[:5] + [(None, *rows[0][1:]), ("C1", START, 1, 9, 1, START, 5.0, 5.0, 4.0, 9.0), ("C1", None, *rows[0][2:])]
    rows += [(*r[:5], START + dt.timedelta(days=9), 0.0, 0.0, 1.0, 1.0) for r in rows[:3]]  # arrived later, so it does not count
    found = tracking.object_tracking(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(wanted)
    got = {(r.camera, r.timestamp, r.frame_id, r.det_idx): ((r.object_timestamp, r.object_frame_id, r.object_det_idx),
                                                            None if r.iou is None else round(r.iou, 6)) for r in found}
    assert got == wanted


def test_best_assignment_equals_all_permutations():
    rng = np.random.default_rng(1)
    for n, m in [(1, 1), (2, 3), (3, 2), (4, 4), (5, 3)] * 30:
        gain = np.where(rng.random((n, m)) < 0.6, rng.random((n, m)), 0)
        chosen = tracking.best_assignment(gain)
        used = [c for c in chosen if c >= 0]
        assert len(set(used)) == len(used)
        padded = np.hstack([gain, np.zeros((n, n))])
        best = max(padded[range(n), list(p)].sum() for p in itertools.permutations(range(m + n), n)) if m + n < 8 else None
        assert best is None or abs(gain[chosen >= 0, chosen[chosen >= 0]].sum() - best) < 1e-9


@pytest.mark.parametrize("missed, objects", [(5, 1), (6, 2)])
def test_track_lasts_through_missed_frames(spark, missed, objects):
    frames = [f for f in range(40) if not 20 <= f < 20 + missed]
    rows = [("C1", START, f, 0, 1, START, 6.0 * f, 10.0, 6.0 * f + 20, 20.0) for f in frames]
    found = tracking.object_tracking(spark.createDataFrame(rows, SCHEMA)).select("object_frame_id").distinct()
    assert found.count() == objects


def test_tracks_of_the_lake_follow_the_tracker(spark):
    found = lake.object_tracking(spark, f"{data_root()}/sf0.001")
    assert found.groupBy("camera", "timestamp", "frame_id", "det_idx").count().filter("count > 1").count() == 0
    assert found.filter("iou IS NOT NULL").count() > found.count() / 2
    assert tracking.object_tracking(spark.createDataFrame([], SCHEMA)).count() == 0
