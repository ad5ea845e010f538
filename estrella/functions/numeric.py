"""Exact rounding and share texts.

Reports round half away from zero to a fixed number of places. Rounding a
floating-point mean can land on the wrong side of a tie, so the helpers here
round exact ratios of integers with integer arithmetic on ``decimal(38,0)``.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def round_ratio(num: Column, den: Column, places: int = 2,
                result_type: str = "decimal(20,2)") -> Column:
    """``num / den`` rounded half away from zero to ``places``; NULL when ``den`` is 0 or NULL.

    ``num`` and ``den`` are integer columns. With ``m = |num| * 10^places``,
    the rounded magnitude in units of ``10^-places`` is
    ``(2m + |den|) div (2|den|)``; the sign is restored afterwards.
    """
    n = num.cast(_WIDE)
    d = den.cast(_WIDE)
    scale = F.lit(10 ** places).cast(_WIDE)
    m = F.abs(n) * scale
    units = F.call_function("div", m * 2 + F.abs(d), F.abs(d) * 2)
    signed = F.when((n < 0) != (d < 0), -units).otherwise(units)
    value = signed.cast(_WIDE) * F.lit(Decimal(1).scaleb(-places))
    return F.when(d.isNotNull() & (d != 0) & n.isNotNull(), value.cast(result_type))


def share_text(part: Column, whole: Column) -> Column:
    """Percent share written with exactly two decimals and a percent sign, e.g. ``12.50%``."""
    return F.concat(round_ratio(part * 100, whole, 2, "decimal(38,2)").cast("string"), F.lit("%"))


def percent(part: Column, whole: Column, result_type: str = "decimal(20,2)") -> Column:
    """``part / whole * 100`` rounded half away from zero to two places."""
    return round_ratio(part * 100, whole, 2, result_type)


def round_half_away(value: Column, places: int = 2, result_type: str = "decimal(20,2)") -> Column:
    """Round an exactly representable value (an integer, or a half or quarter) half away from zero.

    Interpolated medians and quartiles of whole numbers are multiples of 1/4, so
    they convert to decimal without loss before rounding.
    """
    return F.round(value.cast("decimal(38,6)"), places).cast(result_type)
