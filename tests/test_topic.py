"""Topic jobs against a brute-force decoder written with Python's json module.

The raw values include NaN track ids, truncated texts, wrongly typed members
and impossible timestamps; the brute-force decoder below states the decoding
rules record by record.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from camtrail.plans import topic
from row_compare import assert_same_rows, data_root, spark_rows, _norm

TS = re.compile(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}")
I32 = 2 ** 31


def _int(v):
    return v if isinstance(v, int) and not isinstance(v, bool) and -I32 <= v < I32 else None


def _float(v):
    if isinstance(v, bool) or not isinstance(v, (int, float)):
        return None
    return float(np.float32(v))


def _ts(v):
    if not isinstance(v, str) or not TS.fullmatch(v):
        return None
    try:
        return dt.datetime.strptime(v, "%Y-%m-%dT%H:%M:%S")
    except ValueError:
        return None


def _text(v):
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v)


def decode(value):
    """(corrupt, timestamp, vehicles, frame_id, elapsed, camera, detections) of one raw value."""
    if value is None:
        return (True,) + (None,) * 6
    try:
        obj = json.loads(value)
    except ValueError:
        return (True,) + (None,) * 6
    if not isinstance(obj, dict):
        return (True,) + (None,) * 6
    dets = obj.get("detections")
    if isinstance(dets, list):
        out = []
        for d in dets:
            d = d if isinstance(d, dict) else {}
            out.append(tuple(_float(d.get(k)) for k in ("x_min", "y_min", "x_max", "y_max", "track_id", "conf"))
                       + (_text(d.get("class_name")) if isinstance(d.get("class_name"), str) else None,))
        dets = out
    else:
        dets = None
    return (False, _ts(obj.get("timestamp")), _int(obj.get("vehicles")), _int(obj.get("frame_id")),
            _float(obj.get("elapsed_time_sec")), _text(obj.get("source_id")), dets)


def raw_rows(folder):
    t = pq.read_table(f"{data_root()}/{folder}/frame_messages.parquet").to_pylist()
    return t


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_decode_frames(spark, folder):
    want = []
    for r in raw_rows(folder):
        c, ts, veh, fid, el, cam, dets = decode(r["value"])
        want.append(tuple(_norm(x) for x in (r["kafka_partition"], r["kafka_offset"], r["kafka_ts"], c, ts, veh,
                                             fid, el, cam, dets, None if dets is None else len(dets))))
    got = spark_rows(topic.decode_frames(spark, f"{data_root()}/{folder}"))
    assert_same_rows(got, want)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_detections_flat(spark, folder):
    want = []
    for r in raw_rows(folder):
        c, ts, veh, fid, el, cam, dets = decode(r["value"])
        for i, d in enumerate(dets or []):
            tid = d[4]
            if tid is None or math.isnan(tid) or not (-I32 <= math.trunc(tid) < I32):
                continue
            xc = None if d[0] is None or d[2] is None else float(np.float32(d[0]) + np.float32(d[2])) / 2.0
            yc = None if d[1] is None or d[3] is None else float(np.float32(d[1]) + np.float32(d[3])) / 2.0
            want.append(tuple(_norm(x) for x in (ts, fid, veh, el, cam, d[0], d[1], d[2], d[3], math.trunc(tid),
                                                 d[5], d[6], "2025-05-24", "period1", xc, yc, i)))
    got = spark_rows(topic.detections_flat(spark, f"{data_root()}/{folder}"))
    assert_same_rows(got, want)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_camera_stream_stats(spark, folder):
    first = {}
    for r in raw_rows(folder):
        if r["value"] is None:
            continue
        k = (r["kafka_ts"], r["kafka_partition"], r["kafka_offset"])
        if r["value"] not in first or k < first[r["value"]]:
            first[r["value"]] = k
    acc = defaultdict(lambda: [0, 0, 0, 0, [], 0])
    for v in first:
        c, ts, veh, fid, el, cam, dets = decode(v)
        if c or cam is None:
            continue
        a = acc[cam]
        a[0] += 1
        a[1] += 1 if dets is not None and len(dets) == 0 else 0
        a[2] += len(dets or [])
        a[3] += sum(1 for d in dets or [] if d[4] is None or math.isnan(d[4]))
        if ts is not None:
            a[4].append(ts)
        a[5] += 1 if ts is None else 0
    want = [tuple(_norm(x) for x in (cam, a[0], a[1], a[2], a[3], a[2] - a[3], min(a[4], default=None),
                                     max(a[4], default=None), a[5])) for cam, a in acc.items()]
    got = spark_rows(topic.camera_stream_stats(spark, f"{data_root()}/{folder}"))
    assert_same_rows(got, want)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stream_silences(spark, folder):
    times = defaultdict(set)
    for r in raw_rows(folder):
        c, ts, *_rest = decode(r["value"])
        cam = _rest[3]
        if not c and cam is not None and ts is not None:
            times[cam].add(ts)
    want = []
    for cam, ts in times.items():
        s = sorted(ts)
        for a, b in zip(s, s[1:]):
            if (b - a).total_seconds() > 60:
                want.append(tuple(_norm(x) for x in (cam, a, b, int((b - a).total_seconds()))))
    got = spark_rows(topic.stream_silences(spark, f"{data_root()}/{folder}"))
    assert_same_rows(got, want)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_vehicle_count_check(spark, folder):
    seen, want = set(), []
    for r in raw_rows(folder):
        k = (r["kafka_partition"], r["kafka_offset"])
        if k in seen:
            continue
        seen.add(k)
        c, ts, veh, fid, el, cam, dets = decode(r["value"])
        if c or dets is None:
            continue
        tracked = len({d[4] for d in dets if d[4] is not None and not math.isnan(d[4])})
        if veh is None or veh != tracked:
            want.append(tuple(_norm(x) for x in (k[0], k[1], cam, fid, veh, tracked, len(dets))))
    got = spark_rows(topic.vehicle_count_check(spark, f"{data_root()}/{folder}"))
    assert_same_rows(got, want)


def _distinct_first(folder):
    first = {}
    for r in raw_rows(folder):
        if r["value"] is None:
            continue
        k = (r["kafka_ts"], r["kafka_partition"], r["kafka_offset"])
        if r["value"] not in first or k < first[r["value"]]:
            first[r["value"]] = k
    return first


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_corrupt_messages(spark, folder):
    want = []
    for r in raw_rows(folder):
        c, ts, veh, fid, el, cam, dets = decode(r["value"])
        reason = ("null_value" if r["value"] is None else "bad_json" if c else "no_detections" if dets is None
                  else "bad_timestamp" if ts is None else "no_camera" if cam is None else None)
        if reason:
            want.append(tuple(_norm(x) for x in (r["kafka_partition"], r["kafka_offset"], r["kafka_ts"], reason,
                                                 r["value"])))
    assert_same_rows(spark_rows(topic.corrupt_messages(spark, f"{data_root()}/{folder}")), want)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_late_messages(spark, folder):
    seen, acc = set(), defaultdict(list)
    for r in raw_rows(folder):
        k = (r["kafka_partition"], r["kafka_offset"])
        if k in seen:
            continue
        seen.add(k)
        c, ts, veh, fid, el, cam, dets = decode(r["value"])
        if cam is None or ts is None:
            continue
        acc[cam].append((r["kafka_ts"] - ts).total_seconds())
    want = [tuple(_norm(x) for x in (cam, len(v), sum(1 for x in v if x > 60), max(v),
                                     sum(1 for x in v if x > 60) / len(v))) for cam, v in acc.items()]
    assert_same_rows(spark_rows(topic.late_messages(spark, f"{data_root()}/{folder}")), want)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_frame_rate_check(spark, folder):
    fps = {r["camera"]: r["fps"] for r in pq.read_table(f"{data_root()}/{folder}/cameras.parquet").to_pylist()}
    acc = defaultdict(int)
    for v in _distinct_first(folder):
        c, ts, veh, fid, el, cam, dets = decode(v)
        if not c and cam is not None and ts is not None:
            acc[(cam, ts.replace(second=0))] += 1
    want = []
    for (cam, m), n in acc.items():
        e = fps.get(cam)
        want.append(tuple(_norm(x) for x in (cam, m, n, n / 60.0, e, None if e is None else n / 60.0 / e)))
    assert_same_rows(spark_rows(topic.frame_rate_check(spark, f"{data_root()}/{folder}")), want)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_presence_gaps(spark, folder):
    listed = {r["camera"] for r in pq.read_table(f"{data_root()}/{folder}/cameras.parquet").to_pylist()}
    minutes = defaultdict(set)
    for r in raw_rows(folder):
        c, ts, veh, fid, el, cam, dets = decode(r["value"])
        if not c and cam in listed and ts is not None:
            minutes[cam].add(ts.replace(second=0))
    want = []
    for cam, ms in minutes.items():
        lo, hi = min(ms), max(ms)
        gap, prev_missing, m = 0, False, lo
        while m <= hi:
            missing = m not in ms
            if missing and not prev_missing:
                gap += 1
            if missing:
                want.append(tuple(_norm(x) for x in (cam, m, gap)))
            prev_missing = missing
            m += dt.timedelta(minutes=1)
    assert_same_rows(spark_rows(topic.presence_gaps(spark, f"{data_root()}/{folder}")), want)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_producer_runs(spark, folder):
    recs = defaultdict(list)
    for v, (kts, kp, ko) in _distinct_first(folder).items():
        c, ts, veh, fid, el, cam, dets = decode(v)
        if not c and cam is not None and ts is not None and fid is not None:
            recs[cam].append((ts, fid, kts, ko, kp))
    want = []
    for cam, rs in recs.items():
        rs.sort()
        runs, prev = [], None
        for r in rs:
            if prev is None or r[1] < prev:
                runs.append([])
            runs[-1].append(r)
            prev = r[1]
        for i, run in enumerate(runs, 1):
            fids = [r[1] for r in run]
            want.append(tuple(_norm(x) for x in (cam, i, min(r[0] for r in run), max(r[0] for r in run), min(fids),
                                                 max(fids), len(run), max(fids) - min(fids) + 1 - len(set(fids)))))
    assert_same_rows(spark_rows(topic.producer_runs(spark, f"{data_root()}/{folder}")), want)
