"""Exact arithmetic for money, shares and means.

Report figures are rounded to a fixed number of places *half away from zero
from the exact value*.  Spark's decimal division keeps only six fractional
digits, so ``round(a / b, 2)`` can round twice and be off by one unit in the
last place.  ``rounded_ratio`` instead works on the integers behind the
decimals: it takes the integer quotient and remainder and rounds by comparing
twice the remainder with the divisor, which is exact for any size of data.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT = "decimal(38,0)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unscaled(c, scale: int) -> Column:
    """The integer behind a decimal of the given scale (cents for scale 2)."""
    return (_col(c) * F.lit(10 ** scale)).cast(_INT)


def rounded_ratio(num, den, scale: int, out: str | None = None) -> Column:
    """``num / den`` rounded half away from zero to ``scale`` places, exactly.

    ``num`` and ``den`` must be integral (decimal(38,0) or integer columns).
    Null or zero ``den`` gives null.  The result is ``decimal(38, scale)``
    unless ``out`` names another type.
    """
    n = _col(num).cast(_INT)
    d = _col(den).cast(_INT)
    a = F.abs(n) * F.lit(10 ** scale)
    b = F.abs(d)
    q = (a - F.pmod(a, b)) / b  # exact: a - (a mod b) is a multiple of b
    r = F.pmod(a, b)
    up = F.when(r * 2 >= b, F.lit(1)).otherwise(F.lit(0))
    sign = F.signum(n) * F.signum(d)
    units = (q.cast(_INT) + up) * sign.cast(_INT)
    value = (units.cast(_INT) / F.lit(10 ** scale)).cast(f"decimal(38,{scale})")
    value = F.when(b.isNull() | (b == 0), F.lit(None)).otherwise(value)
    return value.cast(out) if out else value


def percent(part, total, scale: int = 2, out: str = "decimal(5,2)", part_scale: int = 2) -> Column:
    """``100 * part / total`` rounded exactly; null when total is null or zero.

    ``part`` and ``total`` are decimals of scale ``part_scale`` (or integers
    with ``part_scale=0``).
    """
    p = unscaled(part, part_scale) * F.lit(100)
    t = unscaled(total, part_scale)
    return rounded_ratio(p, t, scale, out)


def mean(total, count, scale: int, value_scale: int = 2, out: str | None = None) -> Column:
    """Exact mean ``total / count`` rounded to ``scale`` places.

    ``total`` is a decimal of scale ``value_scale`` (0 for integer sums).
    """
    num = unscaled(total, value_scale)
    den = _col(count).cast(_INT) * F.lit(10 ** value_scale)
    return rounded_ratio(num, den, scale, out)
