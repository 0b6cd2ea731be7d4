"""Near misses against a comparison of all pairs of tracks, piece by piece."""

import datetime as dt
import itertools
import math
from collections import defaultdict

import numpy as np
import pytest

from camtrail.operators.near_misses import near_misses
from camtrail.sources import tables as t
from row_compare import data_root

SCHEMA = ("camera string, timestamp timestamp, frame_id int, det_idx int, track_id int, ingested_at timestamp, "
          "x_min float, y_min float, x_max float, y_max float")
START = dt.datetime(2025, 5, 24)


def _runs(rows):
    """Tracks by (camera, start of the run): frames and places in order."""
    boxes = {}
    for r in rows:
        box = r.x_min, r.y_min, r.x_max, r.y_max
        if None in (r.camera, r.timestamp, r.frame_id, r.det_idx, *box) or not (r.x_max > r.x_min and r.y_max > r.y_min):
            continue
        key = r.camera, r.timestamp, r.frame_id, r.det_idx
        boxes[key] = min(boxes.get(key, (dt.datetime.max,)), (r.ingested_at, r.track_id, *box))
    runs, last = defaultdict(lambda: defaultdict(dict)), None
    for (camera, at, frame, _), (_, track, *box) in sorted(boxes.items()):
        if last is None or last[0] != camera or (last[1:3] != (at, frame) and (
                frame <= last[2] or (at - last[1]).total_seconds() > 60)):
            start = at
        last = camera, at, frame
        x, y = (float(np.float32(box[i]) + np.float32(box[i + 2])) / 2 for i in (0, 1))
        runs[camera, start][track].setdefault(frame, (x, y))
    return runs


def _plain(rows, limit):
    found = {}
    for (camera, start), tracks in _runs(rows).items():
        for a, b in itertools.combinations(sorted(tracks), 2):
            low, high = max(min(tracks[a]), min(tracks[b])), min(max(tracks[a]), max(tracks[b]))
            if low > high:
                continue

            def apart(frame):
                (xa, ya), (xb, yb) = ([np.interp(frame, list(p), [v[i] for v in p.values()]) for i in (0, 1)]
                                      for p in (tracks[a], tracks[b]))
                return np.array([xa - xb, ya - yb])

            steps = sorted({f for f in (*tracks[a], *tracks[b]) if low <= f <= high})
            best = (round(math.hypot(*apart(low)), 9), low)
            for f, g in zip(steps, steps[1:]):
                at, move = apart(f), (apart(g) - apart(f)) / (g - f)
                speed = move @ move
                wait = min(max(-(at @ move) / speed, 0), g - f) if speed > 1e-18 else 0
                best = min(best, (round(math.hypot(*(at + move * wait)), 9), f + wait))
            if best[0] <= limit:
                found[camera, start, a, b] = best[1], best[0], math.hypot(*apart(max(best[1] - 10, low))) - best[0]
    return found


def _found(df):
    return {(r.camera, r.run_start, r.track_a, r.track_b): (r.moment, r.distance, r.closing) for r in df.collect()}


def _same(got, wanted):
    assert got.keys() == wanted.keys()
    for key, values in wanted.items():
        assert got[key] == pytest.approx(values, abs=1e-5), key


@pytest.mark.parametrize("folder, limit", [("sf0.01", 20.0), ("odd", 20.0), ("odd", 90.0)])
def test_equals_comparison_of_all_pairs(spark, folder, limit):
    rows = t.detections(spark, f"{data_root()}/{folder}")
    wanted = _plain(rows.collect(), limit)
    assert len(wanted) > 5
    _same(_found(near_misses(rows, limit)), wanted)


def test_meetings_between_boxes_and_at_single_moments(spark):
    def box(track, frame, x, y=100.0, camera="C1"):
        return camera, START, frame, track, track, START, x - 5, y - 5, x + 5, y + 5

    rows = [box(1, 0, 0.0), box(1, 40, 400.0),       # crosses track 2 unseen, at frame 20
            box(2, 0, 200.0, 300.0), box(2, 40, 200.0, -100.0),
            box(3, 40, 410.0), box(4, 41, 410.0),    # in view with track 1 at one moment, and never
            box(5, 0, 0.0, camera="C2"), box(6, 0, 0.0, camera="C3"), box(None, 0, 0.0)]
    got = _found(near_misses(spark.createDataFrame(rows + rows[:3], SCHEMA)))
    _same(got, {("C1", START, 1, 2): (20, 0, 10 * math.hypot(10, 10)), ("C1", START, 1, 3): (40, 10, 0)})
    assert near_misses(spark.createDataFrame([], SCHEMA)).count() == 0
