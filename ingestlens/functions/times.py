"""Zone-independent literals for report times and dates."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def ntz(value: datetime | str) -> Column:
    """A ``TIMESTAMP_NTZ`` literal; never shifted by the session time zone."""
    text = value.isoformat(sep=" ") if isinstance(value, datetime) else value
    return F.lit(text).cast("timestamp_ntz")


def day_lit(value: date | datetime | str) -> Column:
    """A ``DATE`` literal."""
    if isinstance(value, datetime):
        value = value.date()
    text = value.isoformat() if isinstance(value, date) else value
    return F.lit(text).cast("date")


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in seconds (DOUBLE, microsecond fraction), wall clock.

    Computed from the day-time interval of the two ``TIMESTAMP_NTZ`` values,
    so a daylight-saving gap of the session time zone cannot distort it.
    """
    return (end - start).cast("interval second").cast("decimal(24,6)").cast("double")


def parse_wall_clock(text: Column) -> Column:
    """Parse exactly ``yyyy-MM-dd HH:mm:ss`` into ``TIMESTAMP_NTZ``; NULL if invalid."""
    def part(pos: int, n: int) -> Column:
        return F.substring(text, pos, n).try_cast("int")

    well_formed = text.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:[0-5]\d$")
    stamp = F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), part(18, 2))
    return F.when(well_formed, stamp)


# Month partition column of the warehouse task snapshot (``yyyy-MM`` of the
# last status update).
MONTH_PARTITION = "update_month"


def in_range(df, time_col: str, *ranges: tuple[datetime, datetime]):
    """Rows of ``df`` with ``start <= time_col < end`` for one of the ``ranges``.

    The bounds are literals Parquet pushes into the scan.  When ``df`` is the
    month-partitioned task snapshot, the matching months are also selected on
    the partition column, so whole months outside the range are never listed.
    """
    t, month = F.col(time_col), F.col(MONTH_PARTITION)
    found = F.lit(False)
    for start, end in ranges:
        cond = (t >= ntz(start)) & (t < ntz(end))
        if time_col == "status_update_time" and MONTH_PARTITION in df.columns:
            last = end - timedelta(microseconds=1)
            cond = cond & (month >= F.lit(start.strftime("%Y-%m"))) & (month <= F.lit(last.strftime("%Y-%m")))
        found = found | cond
    return df.where(found)
