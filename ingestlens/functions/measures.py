"""Ratios as the dashboards show them: four decimals, rounded half up."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EXACT = "decimal(20,0)"


def ratio4(num: Column, den: Column) -> Column:
    """``num / den`` rounded half up (away from zero) to four places, as DOUBLE.

    The quotient is taken on decimals so that ties round exactly; a zero or
    NULL denominator gives NULL.
    """
    q = F.try_divide(num.cast(_EXACT), den.cast(_EXACT))
    return F.round(q, 4).cast("double")


def change_ratio(current: Column, previous: Column) -> Column:
    """Period-over-period change ``(current - previous) / current``.

    A missing previous value counts as 0; when the current value is 0 or
    missing the change is reported as -1, as the dashboards expect.
    """
    prev = F.coalesce(previous, F.lit(0))
    return (F.when(current.isNull() | (current == 0), F.lit(-1.0))
            .otherwise(ratio4(current - prev, current)))
