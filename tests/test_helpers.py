"""Session sizing and the size-checked broadcast."""

from __future__ import annotations

from camtrail.functions.joins import bounded_broadcast
from camtrail.session import sizing_conf


def test_sizing_scales_and_caps():
    small = sizing_conf(10 ** 9)
    assert small["spark.sql.shuffle.partitions"] == "200"
    huge = sizing_conf(100 * 2 ** 40)
    assert huge["spark.sql.shuffle.partitions"] == "32768"
    mid = sizing_conf(1000 * 128 * 2 ** 20)
    assert mid["spark.sql.shuffle.partitions"] == "1000"


def test_broadcast_only_below_the_bound(spark):
    small = spark.range(10)
    big = spark.range(1000)
    left = spark.range(5).withColumnRenamed("id", "k")
    plan_small = left.join(bounded_broadcast(small, 100), left["k"] == small["id"])._jdf.queryExecution().toString()
    plan_big = left.join(bounded_broadcast(big, 100), left["k"] == big["id"])._jdf.queryExecution().toString()
    assert "broadcast" in plan_small.lower()
    assert "ResolvedHint (strategy=broadcast)" not in plan_big
