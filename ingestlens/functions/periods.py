"""Reporting periods: grains, period keys and the time ranges behind them.

Keys are the strings the dashboards use:

=========  ======================  =========================================
grain      key                     example
=========  ======================  =========================================
day        ``yyyy-MM-dd``          ``2026-05-13``
mon        ``yyyy-MM``             ``2026-05``
week       calendar year + ISO     ``202620``; unpadded, so ``20251`` names
           week, unpadded          both 2025-01-01..05 and 2025-12-29..31
hour       ``yyyy-MM-dd HH``       ``2026-05-13 19``
iso_week   ISO week-year + 2-digit ``202601`` for 2025-12-30
           ISO week
=========  ======================  =========================================

Grouping happens on fixed-width parts (a date, an hour, a year and a week
number), which keeps the hash aggregation in generated code; the key string is
only formatted on the aggregated rows.  Every expression works on
``TIMESTAMP_NTZ`` values and is independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GRAINS = ("day", "mon", "week", "hour")


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def grain_parts(grain: str, t: str | Column) -> list[Column]:
    """Fixed-width columns that identify the period of ``t`` at ``grain``."""
    t = _c(t)
    if grain == "day":
        return [F.to_date(t).alias("_d")]
    if grain == "hour":
        return [F.to_date(t).alias("_d"), F.hour(t).alias("_h")]
    if grain == "mon":
        return [F.year(t).alias("_y"), F.month(t).alias("_m")]
    if grain == "week":
        return [F.year(t).alias("_y"), F.weekofyear(t).alias("_w")]
    if grain == "iso_week":
        return [F.extract(F.lit("YEAROFWEEK"), F.to_date(t)).alias("_y"),
                F.weekofyear(t).alias("_w")]
    raise ValueError(f"unknown grain {grain!r}")


def key_from_parts(grain: str) -> Column:
    """Format the period key from the columns made by :func:`grain_parts`."""
    if grain == "day":
        return F.col("_d").cast("string")
    if grain == "hour":
        return F.concat(F.col("_d").cast("string"), F.lit(" "), F.lpad(F.col("_h").cast("string"), 2, "0"))
    if grain == "mon":
        return F.format_string("%04d-%02d", F.col("_y"), F.col("_m"))
    if grain == "week":
        return F.concat(F.col("_y").cast("string"), F.col("_w").cast("string"))
    if grain == "iso_week":
        return F.format_string("%04d%02d", F.col("_y"), F.col("_w"))
    raise ValueError(f"unknown grain {grain!r}")


def period_key(grain: str, t: str | Column) -> Column:
    """Period key of ``t`` as a string, computed row by row."""
    t = _c(t)
    if grain == "day":
        return F.to_date(t).cast("string")
    if grain == "hour":
        return F.substring(t.cast("string"), 1, 13)
    if grain == "mon":
        return F.substring(F.to_date(t).cast("string"), 1, 7)
    if grain == "week":
        return F.concat(F.year(t).cast("string"), F.weekofyear(t).cast("string"))
    if grain == "year":
        return F.year(t).cast("string")
    raise ValueError(f"unknown grain {grain!r}")


def keys_from_hour(d: str | Column, h: str | Column) -> dict[str, Column]:
    """All four period keys of an hour given as a date and an hour number."""
    d, h = _c(d), _c(h)
    day = d.cast("string")
    return {
        "day": day,
        "mon": F.substring(day, 1, 7),
        "week": F.concat(F.year(d).cast("string"), F.weekofyear(d).cast("string")),
        "hour": F.concat(day, F.lit(" "), F.lpad(h.cast("string"), 2, "0")),
    }


def key_bounds(time_type: str | Column, key: str | Column) -> tuple[Column, Column]:
    """Half-open ``[start, end)`` timestamp range that covers a period key.

    For week keys the range covers every date whose key it is: weeks 1, 52 and
    53 may fall at either end of the calendar year, so they cover the whole
    year.  Keys that do not parse give NULL bounds.  The bounds are only used
    to push a range filter into the scan; membership itself is decided by
    comparing keys.
    """
    tt, k = _c(time_type), _c(key)
    # Parsed without the session time zone: dates, then whole hours added.
    day_date = F.try_to_date(F.substring(k, 1, 10), "yyyy-MM-dd")
    day = day_date.cast("timestamp_ntz")
    mon = F.try_to_date(F.concat(F.substring(k, 1, 7), F.lit("-01")), "yyyy-MM-dd").cast("timestamp_ntz")
    hour_of_day = F.substring(k, 12, 2).try_cast("int")
    hour = day + F.make_dt_interval(F.lit(0), hour_of_day, F.lit(0), F.lit(0))
    wy = F.substring(k, 1, 4).try_cast("int")
    ww = F.substring(k, 5, 3).try_cast("int")
    jan1 = F.make_timestamp_ntz(wy, F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    jan4 = F.make_date(wy, F.lit(1), F.lit(4))
    monday1 = F.date_sub(jan4, (F.dayofweek(jan4) + 5) % 7)
    week_start = F.date_add(monday1, (ww - 1) * 7).cast("timestamp_ntz")
    whole_year = (ww == 1) | (ww >= 52)
    start = (F.when(tt == "day", day).when(tt == "mon", mon).when(tt == "hour", hour)
             .when(tt == "week", F.when(whole_year, jan1).otherwise(week_start)))
    end = (F.when(tt == "day", day + F.expr("INTERVAL 1 DAY"))
           .when(tt == "mon", mon + F.expr("INTERVAL 1 MONTH"))
           .when(tt == "hour", hour + F.expr("INTERVAL 1 HOUR"))
           .when(tt == "week", F.when(whole_year, jan1 + F.expr("INTERVAL 1 YEAR"))
                 .otherwise(week_start + F.expr("INTERVAL 7 DAYS"))))
    return start, end

