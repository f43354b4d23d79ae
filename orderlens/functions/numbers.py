"""Exact arithmetic for the report: half-up rounding on decimals, floor division, money units."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio_half_up(num: Column, den: Column, scale: int = 1, places: int = 2) -> Column:
    """``scale * num / den`` rounded half up to ``places`` decimals, as a double; 0 when den is 0.

    ``num`` has at most two decimals and ``den`` is a whole number from 0 up. Both are taken in hundredths,
    and half of the divisor is added before an integer division, so no digit of the quotient is lost. A
    negative quotient rounds like its opposite.
    """
    hundredths = F.abs(num.cast("decimal(26,2)") * 100).cast("decimal(28,0)")
    twice = (hundredths * F.lit(2 * scale * 10**places).cast("decimal(9,0)")).cast("decimal(37,0)")
    divisor = den.cast("decimal(20,0)") * 100
    steps = F.call_function("div", twice + divisor, divisor * 2)
    return (
        F.when(den.isNull(), F.lit(None).cast("double"))
        .when(den == 0, F.lit(0.0))
        .otherwise(F.when(num < 0, -steps).otherwise(steps) / float(10**places))
    )


def to_major_units(amount: Column, minor_units: int = 100) -> Column:
    """Minor units to currency units, keeping the fraction."""
    return (amount / F.lit(minor_units)).cast("double")


def floor_div(value: Column, divisor: int) -> Column:
    """Integer floor division (rounds toward minus infinity, unlike truncating ``div``)."""
    multiple = value - F.pmod(value, F.lit(divisor))
    return (multiple.cast("decimal(38,0)") / F.lit(divisor)).cast("bigint")


def whole_minutes(seconds: Column) -> Column:
    """Whole minutes in a number of seconds, rounded down: 119 gives 1."""
    return floor_div(seconds, 60)
