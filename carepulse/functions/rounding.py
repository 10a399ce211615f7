"""Rounding rules.

Two families are needed and must not be mixed:

* ``half_even_scaled`` reproduces rounding of a double the way array libraries
  do it: scale, round half to even with ``rint``, unscale.
* ``ratio_half_even`` / ``ratio_half_up`` round an exact integer ratio
  ``num / den`` to a whole number with integer arithmetic only, so the result
  never depends on floating-point error or on how rows were partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def half_even_scaled(x: Column, digits: int = 1) -> Column:
    """``rint(x * 10**digits) / 10**digits`` on doubles (ties to even on the scaled double)."""
    scale = float(10 ** digits)
    return F.rint(x.cast("double") * F.lit(scale)) / F.lit(scale)


def _ratio_parts(num: Column, den: Column) -> tuple[Column, Column, Column]:
    num = num.cast("long")
    den = den.cast("long")
    rem = F.pmod(num, den)
    quo = F.call_function("div", num - rem, den)
    return quo, rem, den


def ratio_half_even(num: Column, den: Column) -> Column:
    """Whole-number ``num / den`` rounded half to even; null when ``den`` is 0 or null."""
    quo, rem, den_l = _ratio_parts(num, den)
    twice = rem * 2
    up = (twice > den_l) | ((twice == den_l) & (F.pmod(quo, F.lit(2)) == 1))
    return F.when(den_l.isNull() | (den_l == 0), F.lit(None).cast("long")).otherwise(
        F.when(up, quo + 1).otherwise(quo)
    )


def ratio_half_up(num: Column, den: Column) -> Column:
    """Whole-number ``num / den`` rounded half away from zero; null when ``den`` is 0 or null."""
    num_l = num.cast("long")
    den_l = den.cast("long")
    sign = F.when((num_l < 0) != (den_l < 0), F.lit(-1)).otherwise(F.lit(1))
    a = F.abs(num_l)
    b = F.abs(den_l)
    rem = F.pmod(a, b)
    quo = F.call_function("div", a - rem, b)
    rounded = F.when(rem * 2 >= b, quo + 1).otherwise(quo)
    return F.when(den_l.isNull() | (den_l == 0), F.lit(None).cast("long")).otherwise(sign * rounded)


def exact_double_round(x: Column, digits: int = 1) -> Column:
    """Round a double to ``digits`` decimals as its exact binary value rounds, ties to even.

    ``format_number`` formats the exact value of the double with HALF_EVEN, which
    is how printf-style formatting of a double behaves.
    """
    text = F.regexp_replace(F.format_number(x.cast("double"), digits), ",", "")
    return text.cast("double")
