"""Ordered per-key sequences that stay exact when one key is huge.

Track and camera sequences need "the previous row" or "the last n rows" in a
total order.  A plain ``Window.partitionBy(key)`` puts a whole key in one
task, and one camera (or a track id reused across producer runs) can hold a
large share of all rows.  Here the window is partitioned by ``(key, bucket)``,
where ``bucket`` is a coarse, order-preserving slice of the sort key (such as
the hour of the frame time), and a small per-bucket table carries across
bucket edges:

* the last ``depth`` rows of all earlier buckets of the key, so lags up to
  ``depth`` and sliding windows of up to ``depth + 1`` rows are exact;
* the number of earlier rows, giving each row's 0-based position in its key;
* running sums of chosen columns over earlier buckets.

The per-bucket table has one row per (key, bucket) holding arrays of at most
``depth`` rows, and is joined back on (key, bucket).  Every window is
evaluated in one pass before that join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NULL_LAST = 2 ** 62
NULL_FIRST = -(2 ** 62)


def hour_bucket(ts_col: str, nulls_last: bool = True) -> Column:
    """Hour number of a timestamp; null sorts after (or before) every hour."""
    sentinel = F.lit(NULL_LAST if nulls_last else NULL_FIRST).cast("long")
    return F.coalesce(F.floor(F.unix_seconds(F.col(ts_col)) / 3600).cast("long"), sentinel)


def int_bucket(c: str, width: int, nulls_last: bool = False) -> Column:
    """``c div width``; null sorts before (or after) every bucket."""
    sentinel = F.lit(NULL_LAST if nulls_last else NULL_FIRST).cast("long")
    return F.coalesce(F.floor(F.col(c) / width).cast("long"), sentinel)


def lag_name(c: str, j: int) -> str:
    return f"_lag{j}_{c}"


class Order:
    """A total order over named columns, each ascending with nulls first or last.

    Items are column names (nulls first) or ``(name, "nulls_last")``.  The
    same order is available as window sort columns and as a struct whose
    natural ordering is identical, for use in ``max``/``min`` aggregates.
    """

    def __init__(self, *items):
        self.items = [(i, False) if isinstance(i, str) else (i[0], i[1] == "nulls_last") for i in items]

    def sort_cols(self) -> list[Column]:
        return [F.col(c).asc_nulls_last() if last else F.col(c).asc_nulls_first() for c, last in self.items]

    def key(self) -> Column:
        fields = []
        for i, (c, last) in enumerate(self.items):
            if last:
                fields.append(F.col(c).isNull().alias(f"n{i}"))
            fields.append(F.col(c).alias(f"v{i}"))
        return F.struct(*fields)

    def names(self) -> list[str]:
        return [c for c, _ in self.items]


KEY = "_seq_key"
BUCKET = "_bucket"


def sequence(df: DataFrame, keys: list[str], order: Order, bucket: Column, *,
             lag_cols: list[str] = (), depth: int = 1, window_cols: list[str] = (),
             window_len: int = 0, sum_cols: list[str] = ()) -> DataFrame:
    """Number each key's rows in ``order`` and add exact lags, windows and positions.

    ``bucket`` must be non-decreasing along ``order`` within a key.  Adds:

    * ``_pos``: 0-based position of the row in its key;
    * ``_lag{j}_{c}`` for ``c`` in ``lag_cols`` and ``j`` in 1..depth: the value
      ``j`` rows earlier, null when there is no such row;
    * ``_window``: when ``window_len`` > 0, the structs of ``window_cols`` of the
      last ``window_len`` rows up to this one, oldest first (shorter at the
      start of a key);
    * ``_cum_{c}`` for ``c`` in ``sum_cols``: the running sum of ``c`` over the
      key's rows up to and including this one.

    The key columns are packed into one struct column (struct equality treats
    nulls as equal), which is both the window partitioning and the join key of
    the per-bucket table, so the join back reuses the window's shuffle.  With
    one row of look-back the per-bucket table comes from partial aggregates of
    the input (a count and the greatest order struct), a shuffle of one row
    per (key, bucket) and task.
    """
    lag_cols, window_cols, sum_cols = list(lag_cols), list(window_cols), list(sum_cols)
    if window_len:
        depth = max(depth, window_len - 1)
    carry_cols = list(dict.fromkeys(lag_cols + window_cols))
    keyed = df.withColumns({KEY: F.struct(*[F.col(k) for k in keys]) if keys else F.lit(0), BUCKET: bucket})
    w = Window.partitionBy(KEY, BUCKET).orderBy(*order.sort_cols())
    w_all = Window.partitionBy(KEY, BUCKET)
    fast = depth == 1 and not window_len
    cols = {"_rn": F.row_number().over(w)}
    if not fast:
        cols["_cnt"] = F.count(F.lit(1)).over(w_all)
        for c in sum_cols:
            cols[f"_bsum_{c}"] = F.sum(F.col(c)).over(w_all)
    for c in lag_cols:
        for j in range(1, depth + 1):
            cols[lag_name(c, j)] = F.lag(F.col(c), j).over(w)
    for c in sum_cols:
        cols[f"_run_{c}"] = F.sum(F.col(c)).over(w.rowsBetween(Window.unboundedPreceding, 0))
    if window_len:
        cols["_win_in"] = F.collect_list(F.struct(*[F.col(c) for c in window_cols])).over(
            w.rowsBetween(-(window_len - 1), 0))
    data = keyed.withColumns(cols)

    def carried(s):
        return F.struct(*[s[c].alias(c) for c in carry_cols])

    if fast:
        aggs = [F.count(F.lit(1)).alias("_n"), *[F.sum(c).alias(f"_bsum_{c}") for c in sum_cols]]
        if carry_cols:
            aggs.append(F.max(F.struct(order.key().alias("_o"), *[F.col(c) for c in carry_cols])).alias("_last"))
        per_bucket = keyed.groupBy(KEY, BUCKET).agg(*aggs)
        tail = F.array(carried(F.col("_last"))) if carry_cols else None
    else:
        row = F.struct(F.col("_rn"), *[F.col(c) for c in carry_cols])
        per_bucket = (data.filter(F.col("_rn") > F.col("_cnt") - depth).groupBy(KEY, BUCKET)
                      .agg(F.first("_cnt").alias("_n"), F.sort_array(F.collect_list(row)).alias("_tail"),
                           *[F.first(f"_bsum_{c}").alias(f"_bsum_{c}") for c in sum_cols]))
        tail = F.transform(F.col("_tail"), carried) if carry_cols else None

    wb = Window.partitionBy(KEY).orderBy(BUCKET)
    before = wb.rowsBetween(Window.unboundedPreceding, -1)
    per_cols = {"_start": F.coalesce(F.sum("_n").over(before), F.lit(0)).cast("long"),
                **{f"_before_{c}": F.coalesce(F.sum(f"_bsum_{c}").over(before), F.lit(0)) for c in sum_cols}}
    if carry_cols:
        per_cols["_tails"] = F.flatten(F.collect_list(tail).over(wb.rowsBetween(-depth, -1)))
    per_bucket = per_bucket.withColumns(per_cols)
    keep_cols = [KEY, BUCKET, "_start", *[f"_before_{c}" for c in sum_cols]]
    if carry_cols:
        keep = F.slice(F.col("_tails"), F.greatest(F.size("_tails") - depth + 1, F.lit(1)), depth)
        elem_type = per_bucket.schema["_tails"].dataType.elementType
        pad = F.array_repeat(F.lit(None).cast(elem_type), F.lit(depth) - F.size(keep))
        per_bucket = per_bucket.withColumn("_carry", F.concat(pad, keep))
        keep_cols.append("_carry")
    out = data.join(per_bucket.select(*keep_cols), [KEY, BUCKET], "left")

    fixes = {"_pos": F.col("_start") + F.col("_rn") - 1}
    for c in lag_cols:
        for j in range(1, depth + 1):
            # Row rn of the bucket reads carried entry depth - j + rn when rn <= j.
            from_carry = F.element_at(F.col("_carry"), F.lit(depth - j) + F.col("_rn"))[c]
            fixes[lag_name(c, j)] = F.when(F.col("_rn") > j, F.col(lag_name(c, j))).otherwise(from_carry)
    if window_len:
        need = F.greatest(F.lit(window_len) - F.col("_rn"), F.lit(0))
        head = F.filter(F.slice(F.col("_carry"), F.lit(depth + 1) - need, need), lambda s: s.isNotNull())
        head = F.transform(head, lambda s: F.struct(*[s[c].alias(c) for c in window_cols]))
        fixes["_window"] = F.when(need > 0, F.concat(head, F.col("_win_in"))).otherwise(F.col("_win_in"))
    for c in sum_cols:
        fixes[f"_cum_{c}"] = F.col(f"_before_{c}") + F.coalesce(F.col(f"_run_{c}"), F.lit(0))
    out = out.withColumns(fixes)
    drop = [KEY, BUCKET, "_start", "_carry", "_cnt", "_win_in",
            *[f"_before_{c}" for c in sum_cols], *[f"_run_{c}" for c in sum_cols], *[f"_bsum_{c}" for c in sum_cols]]
    return out.drop(*[c for c in drop if c in out.columns])
