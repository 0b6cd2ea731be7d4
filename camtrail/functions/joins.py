"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension broadcast on a hint; beyond it the planner picks the join.
MAX_BROADCAST_ROWS = 100_000


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` with a broadcast hint when it has at most ``max_rows`` rows.

    The size is checked (a count of at most ``max_rows + 1`` rows) before
    the hint; a larger table is joined the ordinary way (sort-merge, or a
    broadcast chosen by adaptive execution from its measured size).
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df
