"""Customer growth: new and cumulative registrations per customer segment.

A segment is the tuple (cif_type, cif_type_name, account_flag, active_flag,
area_code).  Values are compared exactly; unless stated otherwise a NULL is a
segment value of its own.  Registrations are first reduced to one row per
(segment, registration day) with its count; every report works on that
reduction, whose size is bounded by segments times days, not by customers.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ingestlens.functions.times import day_lit, ntz
from ingestlens.session import bounded_broadcast

SEGMENT = ["cif_type", "cif_type_name", "account_flag", "active_flag", "area_code"]
REG = "reg_time"


def daily_registrations(regs: DataFrame, drop_null_segments: bool = False) -> DataFrame:
    """``(*SEGMENT, d, n)``: registration rows per segment and day (NULL days dropped)."""
    rows = regs.where(F.col(REG).isNotNull())
    if drop_null_segments:
        for c in SEGMENT:
            rows = rows.where(F.col(c).isNotNull())
    return rows.groupBy(*SEGMENT, F.col(REG).alias("d")).agg(F.count(F.lit(1)).alias("n"))


def _period_key(grain: str, d) -> F.Column:
    d = F.col(d) if isinstance(d, str) else d
    if grain == "day":
        return F.format_string("%04d%02d%02d", F.year(d), F.month(d), F.dayofmonth(d))
    if grain == "mon":
        return F.format_string("%04d%02d", F.year(d), F.month(d))
    if grain == "year":
        return F.format_string("%04d", F.year(d))
    raise ValueError(f"unknown grain {grain!r}")


def new_customers(regs: DataFrame, grain: str) -> DataFrame:
    """New registrations per segment per day (``tj_day 'yyyyMMdd'``), month
    (``tj_mon 'yyyyMM'``) or year (``tj_year 'yyyy'``), future dates kept."""
    name = {"day": "tj_day", "mon": "tj_mon", "year": "tj_year"}[grain]
    parts = {"day": [F.col(REG).alias("_d")],
             "mon": [F.year(REG).alias("_y"), F.month(REG).alias("_m")],
             "year": [F.year(REG).alias("_y")]}[grain]
    agg = (regs.where(F.col(REG).isNotNull()).groupBy(*SEGMENT, *parts)
           .agg(F.count(F.lit(1)).alias("cnt")))
    key = {"day": _period_key("day", "_d"),
           "mon": F.format_string("%04d%02d", F.col("_y"), F.col("_m")),
           "year": F.format_string("%04d", F.col("_y"))}[grain]
    return agg.select(*SEGMENT, key.alias(name), F.col("cnt").cast("bigint").alias("cnt"))


def cumulative_customers(regs: DataFrame, day: date) -> DataFrame:
    """Registrations up to and including ``day`` per segment, as ``sum_cnt``."""
    return (regs.where(F.col(REG) <= day_lit(day)).groupBy(*SEGMENT)
            .agg(F.count(F.lit(1)).cast("bigint").alias("sum_cnt")))


def growth_series(regs: DataFrame) -> DataFrame:
    """Per segment and month, new registrations and the running total.

    Months run from each segment's first to its last registration month,
    months without registrations included with ``cnt`` 0.  The running total is
    a window partitioned by segment over at most one row per month.
    """
    monthly = (regs.where(F.col(REG).isNotNull())
               .groupBy(*SEGMENT, F.trunc(REG, "month").alias("m"))
               .agg(F.count(F.lit(1)).alias("c")))
    spans = (monthly.groupBy(*SEGMENT).agg(F.min("m").alias("lo"), F.max("m").alias("hi"))
             .select(*SEGMENT, F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("m")))
    s, mo = spans.alias("s"), monthly.alias("mo")
    on = [F.col(f"s.{c}").eqNullSafe(F.col(f"mo.{c}")) for c in SEGMENT] + [F.col("s.m") == F.col("mo.m")]
    filled = s.join(mo, on, "left").select(
        *[F.col(f"s.{c}").alias(c) for c in SEGMENT], F.col("s.m").alias("m"),
        F.coalesce(F.col("mo.c"), F.lit(0)).alias("cnt"))
    running = Window.partitionBy(*SEGMENT).orderBy("m").rowsBetween(Window.unboundedPreceding, 0)
    return filled.select(*SEGMENT, F.date_format("m", "yyyyMM").alias("tj_mon"),
                         F.col("cnt").cast("bigint").alias("cnt"),
                         F.sum("cnt").over(running).cast("bigint").alias("sum_cnt"))


def segment_cube(regs: DataFrame) -> DataFrame:
    """Row counts for every subset of (cif_type, area_code, active_flag).

    Rows are first counted per full combination; the cube (grouping sets over
    all subsets) then runs on those counts, so the eightfold expansion touches
    one row per combination instead of every registration.  ``g_*`` is 1 where
    the dimension is rolled up, 0 where it is grouped (and may be a real NULL).
    """
    dims = ["cif_type", "area_code", "active_flag"]
    base = regs.groupBy(*dims).agg(F.count(F.lit(1)).alias("c"))
    cube = base.cube(*dims).agg(
        F.sum("c").cast("bigint").alias("cnt"),
        *[F.grouping(d).cast("int").alias(f"g_{d}") for d in dims])
    return cube.select(*dims, *[f"g_{d}" for d in dims], "cnt")


def pending_days(day_ledger: DataFrame, pending_status: str = "none") -> DataFrame:
    """Distinct days with a ledger row whose status is exactly ``pending_status``."""
    return day_ledger.where(F.col("status") == pending_status).select("f_day").distinct()


def growth_for_days(regs: DataFrame, days: DataFrame, generated_at: datetime) -> DataFrame:
    """New and cumulative customers per segment for each day in ``days``.

    For day D and grain day/mon/year: ``cnt`` = registrations on D, in D's
    whole month or in D's whole year (also after D); ``sum_cnt`` =
    registrations on or before D.  Segments with a NULL column and rows with a
    NULL day are left out; only rows with ``cnt > 0`` and ``sum_cnt > 0`` are
    kept.  Columns ``(f_day, grain, tj, *SEGMENT, cnt, sum_cnt, generated_at)``.

    Plan: registrations are reduced to segment-day counts, which join the
    report days on equal day, month or year keys.  The yearly counts name every
    pair of report day and segment that can be reported; these pairs take their
    place among the segment's days as rows without registrations, so one running
    total per segment answers them all and no row is compared with every day.
    """
    daily = daily_registrations(regs, drop_null_segments=True)
    days = bounded_broadcast(days.select("f_day").distinct())

    def by(grain: str, parts) -> DataFrame:
        agg = daily.groupBy(*SEGMENT, *[p.alias(f"_{i}") for i, p in enumerate(parts(F.col("d")))]) \
                   .agg(F.sum("n").alias("cnt"))
        cond = [agg[f"_{i}"] == p for i, p in enumerate(parts(days["f_day"]))]
        return (agg.join(days, cond, "inner")
                .select("f_day", F.lit(grain).alias("grain"),
                        _period_key(grain, days["f_day"]).alias("tj"), *SEGMENT, "cnt"))

    yearly = by("year", lambda d: [F.year(d)])
    asked = yearly.select(*SEGMENT, F.col("f_day").alias("d"), F.lit(0).cast("bigint").alias("n"), F.lit(True).alias("asked"))
    upto = Window.partitionBy(*SEGMENT).orderBy("d").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    sums = (daily.select(*SEGMENT, "d", "n", F.lit(False).alias("asked")).unionByName(asked)
            .withColumn("sum_cnt", F.sum("n").over(upto)).where("asked")
            .select(F.col("d").alias("f_day"), *SEGMENT, "sum_cnt"))
    counts = by("day", lambda d: [d]).unionByName(by("mon", lambda d: [F.year(d), F.month(d)])).unionByName(yearly)
    out = counts.join(sums, ["f_day", *SEGMENT], "inner")
    return out.where((F.col("cnt") > 0) & (F.col("sum_cnt") > 0)).select(
        "f_day", "grain", "tj", *SEGMENT, F.col("cnt").cast("bigint").alias("cnt"),
        F.col("sum_cnt").cast("bigint").alias("sum_cnt"), ntz(generated_at).alias("generated_at"))


# The same results stated in DuckDB SQL, for the tests.

_SEG = ", ".join(SEGMENT)

NEW_CUSTOMERS_BY_DAY_SQL = f"""
SELECT {_SEG}, strftime(reg_time, '%Y%m%d') AS tj_day, CAST(count(*) AS BIGINT) AS cnt
FROM registrations WHERE reg_time IS NOT NULL GROUP BY ALL
"""

NEW_CUSTOMERS_BY_MONTH_SQL = f"""
SELECT {_SEG}, strftime(reg_time, '%Y%m') AS tj_mon, CAST(count(*) AS BIGINT) AS cnt
FROM registrations WHERE reg_time IS NOT NULL GROUP BY ALL
"""

NEW_CUSTOMERS_BY_YEAR_SQL = f"""
SELECT {_SEG}, strftime(reg_time, '%Y') AS tj_year, CAST(count(*) AS BIGINT) AS cnt
FROM registrations WHERE reg_time IS NOT NULL GROUP BY ALL
"""


def cumulative_customers_sql(day: date) -> str:
    return f"""
SELECT {_SEG}, CAST(count(*) AS BIGINT) AS sum_cnt
FROM registrations WHERE reg_time <= DATE '{day.isoformat()}' GROUP BY ALL
"""


CUSTOMER_GROWTH_SERIES_SQL = f"""
WITH m AS (
  SELECT {_SEG}, date_trunc('month', reg_time)::DATE AS m, count(*) AS c
  FROM registrations WHERE reg_time IS NOT NULL GROUP BY ALL),
b AS (SELECT {_SEG}, min(m) AS lo, max(m) AS hi FROM m GROUP BY ALL),
s AS (SELECT {_SEG}, unnest(generate_series(lo, hi, INTERVAL 1 MONTH))::DATE AS m FROM b),
f AS (
  SELECT s.*, coalesce(m.c, 0) AS cnt FROM s LEFT JOIN m
  ON s.m = m.m AND {' AND '.join(f's.{c} IS NOT DISTINCT FROM m.{c}' for c in SEGMENT)})
SELECT {_SEG}, strftime(m, '%Y%m') AS tj_mon, CAST(cnt AS BIGINT) AS cnt,
       CAST(sum(cnt) OVER (PARTITION BY {_SEG} ORDER BY m) AS BIGINT) AS sum_cnt
FROM f
"""

CUSTOMER_SEGMENT_CUBE_SQL = """
SELECT cif_type, area_code, active_flag,
       CAST(grouping(cif_type) AS INT) AS g_cif_type, CAST(grouping(area_code) AS INT) AS g_area_code,
       CAST(grouping(active_flag) AS INT) AS g_active_flag, CAST(count(*) AS BIGINT) AS cnt
FROM registrations GROUP BY CUBE (cif_type, area_code, active_flag)
"""


def customer_growth_sql(generated_at: datetime) -> str:
    seg_nn = " AND ".join(f"{c} IS NOT NULL" for c in SEGMENT)
    g = generated_at.isoformat(sep=" ")
    return f"""
WITH p AS (SELECT DISTINCT f_day FROM day_ledger WHERE status = 'none'),
r AS (SELECT * FROM registrations WHERE reg_time IS NOT NULL AND {seg_nn}),
c AS (
  SELECT p.f_day, 'day' AS grain, strftime(p.f_day, '%Y%m%d') AS tj, {_SEG}, count(*) AS cnt
  FROM p JOIN r ON r.reg_time = p.f_day GROUP BY ALL
  UNION ALL
  SELECT p.f_day, 'mon', strftime(p.f_day, '%Y%m'), {_SEG}, count(*)
  FROM p JOIN r ON date_trunc('month', r.reg_time) = date_trunc('month', p.f_day) GROUP BY ALL
  UNION ALL
  SELECT p.f_day, 'year', strftime(p.f_day, '%Y'), {_SEG}, count(*)
  FROM p JOIN r ON year(r.reg_time) = year(p.f_day) GROUP BY ALL),
s AS (SELECT p.f_day, {_SEG}, count(*) AS sum_cnt FROM p JOIN r ON r.reg_time <= p.f_day GROUP BY ALL)
SELECT c.f_day, c.grain, c.tj, {', '.join('c.' + x for x in SEGMENT)},
       CAST(c.cnt AS BIGINT) AS cnt, CAST(s.sum_cnt AS BIGINT) AS sum_cnt,
       TIMESTAMP '{g}' AS generated_at
FROM c JOIN s ON c.f_day = s.f_day AND {' AND '.join(f'c.{x} = s.{x}' for x in SEGMENT)}
WHERE c.cnt > 0 AND s.sum_cnt > 0
"""
