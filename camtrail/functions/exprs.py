"""Column expressions shared by the operators.

All are built-in Catalyst expressions, so they stay inside whole-stage
codegen; none needs Python at run time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def centre(lo, hi) -> Column:
    """Box centre: the sum in FLOAT (as the producer computes it), halved in DOUBLE."""
    return (col(lo) + col(hi)) / F.lit(2.0)


def round_half_even(c, digits: int = 2) -> Column:
    """Round half to even at ``digits`` decimals, like numpy/pandas ``round``.

    ``F.round`` rounds half up and ``F.bround`` works on the decimal value,
    both differ from the float rounding the dashboard shows; ``rint`` of the
    scaled double matches it.
    """
    scale = float(10 ** digits)
    return F.rint(col(c).cast("double") * F.lit(scale)) / F.lit(scale)


def valid_number(c) -> Column:
    """True when the value is neither null nor NaN."""
    return col(c).isNotNull() & ~F.isnan(col(c))


def clean_mean(c) -> Column:
    """Mean over values that are neither null nor NaN (null when none)."""
    return F.avg(F.when(valid_number(c), col(c).cast("double")))


def to_int_track(c) -> Column:
    """Tracker ids arrive as floats: truncate toward zero; NaN or out of range is null."""
    return F.expr(f"try_cast({c} as int)") if isinstance(c, str) else c.try_cast("int")


def seconds_between(later, earlier) -> Column:
    """Difference of two timestamps in seconds as DOUBLE (microsecond exact)."""
    return (F.unix_micros(col(later)) - F.unix_micros(col(earlier))).cast("double") / F.lit(1e6)
