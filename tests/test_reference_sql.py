"""Every job that has reference SQL returns the same rows as DuckDB over the same tables.

Run on the 0.01 scale tables and on the small copy with nulls, repeated rows
and repeated keys.
"""

from __future__ import annotations

import pytest

from camtrail.plans import job, reference_sql
from row_compare import assert_same_rows, data_root, duck, duck_rows, spark_rows

CASES = sorted(reference_sql())


@pytest.fixture(scope="module")
def duck_by_dir():
    cache = {}

    def get(d):
        if d not in cache:
            cache[d] = duck(d)
        return cache[d]
    return get


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_matches_reference_sql(spark, duck_by_dir, name, folder):
    d = f"{data_root()}/{folder}"
    df = job(name)(spark, d)
    got = spark_rows(df)
    want = duck_rows(duck_by_dir(d), reference_sql()[name], df.columns)
    assert_same_rows(got, want)
