"""Arithmetic rules shared by every feature.

Spark's ANSI division raises on a zero divisor and ``try_divide`` returns null,
which would drop the most extreme bars.  Features instead follow the usual
floating-point convention: a non-zero numerator over zero is a signed infinity,
and only 0/0 is undefined (null).  NaN never survives: it is turned into null on
input so that comparisons such as ``NaN > 0.7`` (true in Spark) cannot flag rows.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")


def nan_to_null(c: Column) -> Column:
    """The value, with NaN replaced by null."""
    return F.when(~F.isnan(c), c)


def is_finite(c: Column) -> Column:
    """True for a non-null, non-NaN, non-infinite value; false otherwise (never null)."""
    return F.coalesce(F.abs(c) < F.lit(INF), F.lit(False))


def finite_or_null(c: Column) -> Column:
    """The value when it is finite, else null."""
    return F.when(is_finite(c), c)


def ratio(a: Column, b: Column) -> Column:
    """``a / b``; ``±inf`` for a non-zero ``a`` over zero; null for 0/0 or a null side."""
    return F.when(b != 0, F.try_divide(a, b)).when((b == 0) & (a != 0), F.signum(a) * F.lit(INF))


def relative_change(current: Column, previous: Column) -> Column:
    """``current / previous - 1`` under the :func:`ratio` rule."""
    return ratio(current, previous) - F.lit(1.0)


def defined(c: Column) -> Column:
    """True when a statistic is usable as a threshold: not null and not NaN."""
    return c.isNotNull() & ~F.isnan(c)


def strictly_above(x: Column, threshold: Column) -> Column:
    """``x > threshold``, false when either side is null or NaN."""
    return F.coalesce(defined(threshold) & defined(x) & (x > threshold), F.lit(False))


def strictly_below(x: Column, threshold: Column) -> Column:
    """``x < threshold``, false when either side is null or NaN."""
    return F.coalesce(defined(threshold) & defined(x) & (x < threshold), F.lit(False))
