"""The bucketed sequence helper equals a plain per-key window, across bucket edges.

Buckets here are tiny (a few rows) so that lags, positions, running sums and
sliding windows constantly cross bucket edges and use the carried rows.
"""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from camtrail.functions.sequence import Order, int_bucket, lag_name, sequence


def _rows(n=400, seed=3):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        key = rnd.choice(["a", "b", None])
        k2 = rnd.choice([1, 2])
        out.append((key, k2, i * 3 + rnd.randint(0, 2), rnd.choice([None, float(rnd.randint(0, 9))]),
                    rnd.randint(0, 1)))
    return out


def test_lags_positions_sums_and_windows_match_plain_window(spark):
    df = spark.createDataFrame(_rows(), "k string, k2 int, t long, v double, f int")
    keys = ["k", "k2"]
    order = Order("t")
    s = sequence(df, keys, order, int_bucket("t", 7), lag_cols=["v", "t"], depth=3,
                 window_cols=["t", "v"], window_len=4, sum_cols=["f"])
    w = Window.partitionBy(*keys).orderBy("t")
    ref = df.select(*df.columns,
                    (F.row_number().over(w) - 1).alias("pos"),
                    *[F.lag("v", j).over(w).alias(f"lv{j}") for j in (1, 2, 3)],
                    F.lag("t", 1).over(w).alias("lt1"),
                    F.sum("f").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("cum"),
                    F.collect_list(F.struct("t", "v")).over(w.rowsBetween(-3, 0)).alias("win"))
    got = {r["t"]: r for r in s.collect()}
    want = {r["t"]: r for r in ref.collect()}
    assert got.keys() == want.keys()
    for t, r in want.items():
        g = got[t]
        assert g["_pos"] == r["pos"]
        assert g[lag_name("t", 1)] == r["lt1"]
        for j in (1, 2, 3):
            assert g[lag_name("v", j)] == r[f"lv{j}"], (t, j)
        assert g["_cum_f"] == r["cum"]
        assert [tuple(x) for x in g["_window"]] == [tuple(x) for x in r["win"]]


def test_empty_input(spark):
    df = spark.createDataFrame([], "k string, t long, v double")
    s = sequence(df, ["k"], Order("t"), int_bucket("t", 5), lag_cols=["v"])
    assert s.count() == 0


def test_one_row_lookback_matches_plain_window(spark):
    df = spark.createDataFrame(_rows(500, seed=11), "k string, k2 int, t long, v double, f int")
    s = sequence(df, ["k", "k2"], Order("t"), int_bucket("t", 5), lag_cols=["v"], sum_cols=["f"])
    w = Window.partitionBy("k", "k2").orderBy("t")
    ref = df.select("t", (F.row_number().over(w) - 1).alias("pos"), F.lag("v").over(w).alias("lv"),
                    F.sum("f").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("cum"))
    got = {r["t"]: r for r in s.collect()}
    for r in ref.collect():
        g = got[r["t"]]
        assert (g["_pos"], g[lag_name("v", 1)], g["_cum_f"]) == (r["pos"], r["lv"], r["cum"])


def test_nulls_last_order_key_matches_window(spark):
    rows = [("a", None, 1.0), ("a", 3, 2.0), ("a", 1, 3.0), ("a", None, 4.0), ("a", 2, 5.0)]
    df = spark.createDataFrame(rows, "k string, t long, v double")
    s = sequence(df, ["k"], Order(("t", "nulls_last"), "v"), int_bucket("t", 1, nulls_last=True), lag_cols=["v"])
    got = sorted((r["_pos"], r["v"], r[lag_name("v", 1)]) for r in s.collect())
    assert got == [(0, 3.0, None), (1, 5.0, 3.0), (2, 2.0, 5.0), (3, 1.0, 2.0), (4, 4.0, 1.0)]
