"""The archive of short trajectories against the detections it stands for."""

import datetime as dt
import math
from collections import defaultdict

import numpy as np
import pytest

from camtrail.operators import archive
from camtrail.plans import lake
from camtrail.sources import tables as t
from row_compare import data_root


def _passes(rows, cameras):
    """Passes by (camera, track, first time, first frame): (time, frame, x, y) in order, a frame once."""
    tracks, found = defaultdict(set), {}
    for r in rows:
        if None not in (r.timestamp, r.frame_id, r.x_min, r.x_max, r.y_min, r.y_max) and r.camera in cameras:
            x, y = (float(np.float32(a) + np.float32(b)) / 2 for a, b in ((r.x_min, r.x_max), (r.y_min, r.y_max)))
            tracks[r.camera, r.track_id].add((r.timestamp, r.frame_id, r.det_idx, r.ingested_at, x, y))
    for key, seen in tracks.items():
        last = None
        for at, frame, _, _, x, y in sorted(seen):
            if last is None or (at - last[0]).total_seconds() > 60 or frame < last[1]:
                points = found[(*key, at, frame)] = []
            if not points or points[-1][1] != frame:
                points.append((at, frame, x, y))
            last = at, frame
    return found


def _strays(points, a, b):
    """Greatest distance of the points between two kept ones from the line between them."""
    (_, f, *p), (_, g, *q) = points[a], points[b]
    return max((math.dist(r, [u + (v - u) * (h - f) / (g - f) for u, v in zip(p, q)]) for _, h, *r in points[a + 1:b]), default=0)


@pytest.mark.parametrize("folder, max_error", [("sf0.01", 3.0), ("odd", 3.0), ("odd", 0.5)])
def test_polylines_stay_near_and_have_no_needless_point(spark, folder, max_error):
    d = f"{data_root()}/{folder}"
    wanted = _passes(t.detections(spark, d).collect(), {r.camera for r in t.cameras(spark, d).collect()})
    found = lake.trajectory_archive(spark, d, max_error).collect()
    assert len(found) == len(wanted) > 50
    for r in found:
        points = wanted[r.camera, r.track_id, r.first_timestamp, r.first_frame_id]
        kept = [points.index(tuple(p)) for p in r.points]
        assert r.n_points == len(points) and r.last_timestamp == points[-1][0]
        assert kept == sorted(set(kept)) and kept[0] == 0 and kept[-1] == len(points) - 1
        assert all(_strays(points, a, b) <= max_error + 1e-9 for a, b in zip(kept, kept[1:]))
        assert all(_strays(points, a, b) > max_error - 1e-9 for a, b in zip(kept, kept[2:]))
    assert sum(len(r.points) for r in found) < sum(r.n_points for r in found)


def test_points_of_neighbouring_tracks_do_not_mix():
    rng = np.random.default_rng(3)
    lengths = [1, 2, 3, 1, 500, 40, 1]
    first = np.cumsum(lengths) - lengths
    frame = np.concatenate([np.cumsum(rng.integers(1, 4, n)) for n in lengths]).astype(float)
    place = np.cumsum(rng.normal(0, 2, (2, len(frame))), axis=1)
    kept = archive.needed_points(frame, place, first, 3.0)
    for start, n in zip(first, lengths):
        points = [(None, *p) for p in zip(frame[start:start + n], *place[:, start:start + n])]
        at = np.flatnonzero(kept[start:start + n])
        assert at[0] == 0 and at[-1] == n - 1
        assert all(_strays(points, a, b) <= 3 for a, b in zip(at, at[1:]))
        assert all(_strays(points, a, b) > 3 for a, b in zip(at, at[2:]))
    place[0, 20] = np.nan  # made up: a detection without a place stays as it is
    assert archive.needed_points(frame, place, first, 3.0)[20]


def test_rerun_replaces_a_date(spark, tmp_path):
    d, root = f"{data_root()}/odd", str(tmp_path / "archive")
    lake.trajectory_archive(spark, d, root=root)
    before = {(r.date, r.camera) for r in archive.archived(spark, root).collect()}
    date, camera = next(k for k in sorted(before) if sum(k[0] == other for other, _ in before) > 1)
    rows = t.detections(spark, d)
    fewer = archive.short_trajectories(rows.filter(rows.camera != camera), t.cameras(spark, d))
    again = archive.archive_days(spark, fewer, root, [date]).collect()
    assert {r.first_timestamp.date() for r in again} == {dt.date.fromisoformat(date)}
    after = {(r.date, r.camera) for r in archive.archived(spark, root).collect()}
    assert after == before - {(date, camera)} and len({other for other, _ in after}) > 1


def test_empty_table_gives_an_empty_archive(spark, tmp_path):
    d = f"{data_root()}/odd"
    short = archive.short_trajectories(t.detections(spark, d).limit(0), t.cameras(spark, d))
    assert archive.archive_days(spark, short, str(tmp_path / "archive")).count() == 0
