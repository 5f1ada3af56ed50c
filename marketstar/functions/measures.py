"""Exact money measures and ratios.

Money is ``decimal(10,2)`` per line and ``decimal(20,2)`` in totals.  Means and percentages
are computed in integer units and rounded half away from zero in one step, so a mean of
many lines is never rounded twice (Spark's decimal ``avg`` first rounds to six places).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TOTAL = "decimal(20,2)"
SHARE = "decimal(10,2)"
WIDE = "decimal(38,0)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_amount(price="price", freight="freight_value") -> Column:
    """Amount of one order line: price plus freight, NULL when freight is NULL."""
    return (_col(price) + _col(freight)).cast("decimal(10,2)")


def revenue(amount="total_amount") -> Column:
    """Sum of the non-NULL amounts (NULL when there are none)."""
    return F.sum(_col(amount)).cast(TOTAL)


def lines() -> Column:
    """Number of fact lines, NULL amounts included."""
    return F.count(F.lit(1))


def _units(x: Column) -> Column:
    # Money has two decimals and counts none; scaling both sides by 100 keeps every
    # ratio unchanged and turns all operands into whole numbers.
    return (x.cast("decimal(38,2)") * F.lit(100)).cast(WIDE)


def _floor_div(num: Column, den: Column) -> Column:
    """Exact floor division of non-negative whole decimals."""
    return ((num - num % den) / den).cast(WIDE)


def half_up_ratio(numerator, denominator, factor: int = 1, places: int = 2,
                  result_type: str = TOTAL) -> Column:
    """``round(numerator * factor / denominator, places)``, half away from zero, exactly.

    NULL when either side is NULL or the denominator is 0.
    """
    a = _units(_col(numerator))
    b = _units(_col(denominator))
    scale = 10 ** places * factor
    num = (F.abs(a) * F.lit(2 * scale)).cast(WIDE) + F.abs(b)
    den = F.nullif(F.abs(b) * F.lit(2), F.lit(0)).cast(WIDE)
    q = _floor_div(num, den)
    signed = F.when((a < 0) != (b < 0), -q).otherwise(q)
    return (signed / F.lit(10 ** places)).cast(result_type)


def mean(sum_col, count_col) -> Column:
    """Mean rounded half up to cents."""
    return half_up_ratio(sum_col, count_col, factor=1, places=2, result_type=TOTAL)


def pct(part, whole) -> Column:
    """``part * 100 / whole`` rounded half away from zero to two places."""
    return half_up_ratio(part, whole, factor=100, places=2, result_type=SHARE)


def non_null_amount_count(amount="total_amount") -> Column:
    return F.count(_col(amount))
