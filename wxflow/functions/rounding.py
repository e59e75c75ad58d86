"""Exact rounding expressions.

Two different rules are needed, and neither is Spark's ``round`` or ``bround``:

- Ingested measurements are rounded to 2 places the way Python's ``round`` does
  it: on the exact binary value of the double, with only true ties going to
  the even neighbour (2.675 is stored just below 2.675 and gives 2.67; 0.125 is
  a true tie and gives 0.12).
- Metric means are rounded half away from zero on the exact decimal mean of
  2-place values, which integer arithmetic on hundredths decides exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Veltkamp splitting constant 2**27 + 1: splits a double into two halves of at
# most 26 significant bits, so that products with 100 are exact.
_SPLITTER = 134217729.0
# From 2**46 on, a double's spacing exceeds 0.01 and rounding to 2 places
# returns the value itself; the guard also keeps the split free of overflow.
_IDENTITY_FROM = 2.0**46


def round_half_even_2dp(x: Column) -> Column:
    """Round a double to 2 places exactly as Python's ``round(x, 2)``.

    ``p = x * 100`` is rounded, so its error ``e`` is recovered exactly with
    Dekker's two-product (hi/lo split of ``x``; 100 needs no split). Only when
    ``p`` lands exactly on a half does the sign of ``e`` decide the direction;
    otherwise ``rint`` (half to even) on ``p`` is already right. The result is
    the double nearest to the chosen multiple of 0.01. NULL stays NULL.
    """
    p = x * 100.0
    c = x * _SPLITTER
    hi = c - (c - x)
    lo = x - hi
    err = (hi * 100.0 - p) + lo * 100.0
    on_half = (p - F.floor(p)) == 0.5
    cents = F.when(on_half & (err != 0.0), p + F.signum(err) * 0.5).otherwise(F.rint(p))
    return F.when(F.abs(x) >= _IDENTITY_FROM, x).otherwise(cents / 100.0)


def cents(x: Column) -> Column:
    """A 2-place double as a whole number of hundredths (BIGINT)."""
    return F.round(x * 100.0).cast("bigint")


def half_away_mean_2dp(sum_cents: str, n: str) -> Column:
    """Mean of 2-place values from their sum in hundredths and their count.

    Rounds ``sum_cents / n`` hundredths half away from zero with integer
    division, so no intermediate rounding can move a tie, then returns it as a
    double. Arguments are column names; NULL when ``n`` is 0 or NULL.
    """
    return F.expr(
        f"CASE WHEN {n} > 0 THEN "
        f"CAST(sign({sum_cents}) * ((2 * abs({sum_cents}) + {n}) div (2 * {n})) AS DOUBLE) / 1e2 "
        f"END"
    )


def round_half_away_2dp(x: Column) -> Column:
    """Round a double half away from zero to 2 places, as a numeric rounding would.

    Spark's ``round`` on a double works on its shortest decimal text, which is
    what a database's double-to-numeric cast keeps for values such as the
    difference of two 2-place readings.
    """
    return F.round(x, 2)
