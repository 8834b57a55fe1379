"""Ingested-volume series: current-period series, full history rollups and
change against earlier periods.

Every series starts from one scan of ``tasks`` reduced to a daily aggregate
(partial aggregation on the map side, a shuffle of at most one row per day per
partition).  All further work - rolling days into months and years, gap
filling, moving windows, prior-period lookups - runs on that daily series,
whose size is bounded by the calendar span rather than the data volume.
Lookups across days are equi-joins on shifted keys instead of unpartitioned
window functions, so no step funnels the series into a single task.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ingestlens.functions.measures import change_ratio, ratio4
from ingestlens.functions.times import day_lit, ntz

T = "status_update_time"
SIZE = "task_in_size"


def daily_volume(tasks: DataFrame, null_size_as_zero: bool = False) -> DataFrame:
    """``(d DATE, volume, task_rows)`` per date of the last status update.

    ``volume`` is the sum of sizes with NULL skipped (NULL when all are NULL),
    or with NULL read as 0 when ``null_size_as_zero``.
    """
    size = F.coalesce(F.col(SIZE), F.lit(0)) if null_size_as_zero else F.col(SIZE)
    return (tasks.where(F.col(T).isNotNull())
            .groupBy(F.to_date(T).alias("d"))
            .agg(F.sum(size).alias("volume"), F.count(F.lit(1)).alias("task_rows")))


# --- full-history views -------------------------------------------------------

def history_rollup(tasks: DataFrame) -> DataFrame:
    """Volume and task rows for every day, month and year with rows.

    Returns ``(dt_type, dt, in_data_total, task_rows)`` with ``dt_type`` one of
    ``day`` (``yyyy-MM-dd``), ``mon`` (``yyyy-MM``) and ``year`` (``yyyy``).
    """
    day = daily_volume(tasks)
    ds = F.col("d").cast("string")
    levels = F.array(
        F.struct(F.lit("day").alias("dt_type"), ds.alias("dt")),
        F.struct(F.lit("mon").alias("dt_type"), F.substring(ds, 1, 7).alias("dt")),
        F.struct(F.lit("year").alias("dt_type"), F.substring(ds, 1, 4).alias("dt")))
    return (day.select(F.explode(levels).alias("p"), "volume", "task_rows")
            .groupBy("p.dt_type", "p.dt")
            .agg(F.sum("volume").alias("in_data_total"), F.sum("task_rows").alias("task_rows")))


def _date_span(day: DataFrame) -> DataFrame:
    """Every date from the first to the last date of a daily series (column ``d``)."""
    bounds = day.agg(F.min("d").alias("lo"), F.max("d").alias("hi"))
    return bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("d"))


def month_over_month(tasks: DataFrame) -> DataFrame:
    """``(dt 'yyyy-MM', volume, prev_volume, ratio)`` for every month in the span.

    Months without rows have volume 0; the month before the first counts 0.
    ``ratio`` is ``(volume - prev_volume) / volume`` to four places, -1 when
    the volume is 0.  The previous month is found by an equi-join on the
    shifted month, not by an ordered window.
    """
    monthly = (tasks.where(F.col(T).isNotNull())
               .groupBy(F.trunc(F.to_date(T), "month").alias("m"))
               .agg(F.sum(SIZE).alias("v")))
    bounds = monthly.agg(F.min("m").alias("lo"), F.max("m").alias("hi"))
    months = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("m"))
    filled = (months.join(monthly, "m", "left")
              .select("m", F.coalesce("v", F.lit(0)).cast("bigint").alias("volume")))
    prev = filled.select(F.add_months("m", 1).alias("m"), F.col("volume").alias("prev_volume"))
    out = filled.join(prev, "m", "left")
    return out.select(
        F.date_format("m", "yyyy-MM").alias("dt"),
        "volume",
        F.coalesce("prev_volume", F.lit(0)).cast("bigint").alias("prev_volume"),
        change_ratio(F.col("volume"), F.col("prev_volume")).alias("ratio"))


def moving_average(tasks: DataFrame, days: int = 7) -> DataFrame:
    """Daily volume (NULL sizes as 0) and its trailing ``days``-day calendar average.

    Each day's volume is sent to the ``days`` dates whose window contains it and
    summed there; days without rows contribute nothing, i.e. count as 0.
    """
    day = daily_volume(tasks, null_size_as_zero=True)
    spread = (day.select(F.explode(F.sequence(F.col("d"), F.date_add("d", days - 1))).alias("d"),
                         F.col("volume").alias("v"))
              .groupBy("d").agg(F.sum("v").alias("window_sum")))
    return (day.join(spread, "d", "inner")
            .select(F.col("d").alias("dt"), F.col("volume").cast("bigint").alias("volume"),
                    (F.col("window_sum") / F.lit(float(days))).alias("avg7")))


def cumulative_by_day(tasks: DataFrame) -> DataFrame:
    """Running volume (NULL sizes as 0) and running task rows over all dates.

    Running sums are taken within each year (one window partition per year)
    and offset by the totals of all earlier years, a series of a few rows.
    """
    day = daily_volume(tasks, null_size_as_zero=True).withColumn("y", F.year("d"))
    within = Window.partitionBy("y").orderBy("d").rowsBetween(Window.unboundedPreceding, 0)
    ran = day.select("d", "y", "volume",
                     F.sum("volume").over(within).alias("cv"),
                     F.sum("task_rows").over(within).alias("cr"))
    yearly = day.groupBy("y").agg(F.sum("volume").alias("yv"), F.sum("task_rows").alias("yr"))
    before = Window.orderBy("y").rowsBetween(Window.unboundedPreceding, -1)
    offsets = yearly.select("y", F.coalesce(F.sum("yv").over(before), F.lit(0)).alias("ov"),
                            F.coalesce(F.sum("yr").over(before), F.lit(0)).alias("orr"))
    return (ran.join(offsets, "y")
            .select(F.col("d").alias("dt"), F.col("volume").cast("bigint").alias("day_volume"),
                    (F.col("cv") + F.col("ov")).cast("bigint").alias("cum_volume"),
                    (F.col("cr") + F.col("orr")).cast("bigint").alias("cum_rows")))


def anomaly_days(tasks: DataFrame, lookback: int = 28, threshold: float = 3.0) -> DataFrame:
    """Days whose task-row count departs from the previous ``lookback`` days.

    Daily counts cover every date of the span (0 where no rows).  For a date
    with ``lookback`` earlier dates in the span, mean and population standard
    deviation of those counts are computed from exact integer sums (each count
    is sent to the ``lookback`` following dates); days with sd > 0 and
    ``|z| > threshold`` are returned as ``(dt, task_rows, mean28, sd28, z)``.
    """
    day = daily_volume(tasks).select("d", "task_rows")
    filled = (_date_span(day).join(day, "d", "left")
              .select("d", F.coalesce("task_rows", F.lit(0)).alias("c")))
    ahead = (filled.select(F.explode(F.sequence(F.date_add("d", 1), F.date_add("d", lookback))).alias("d"),
                           F.col("c"))
             .groupBy("d").agg(F.count(F.lit(1)).alias("n"), F.sum("c").alias("s"),
                               F.sum(F.col("c").cast("decimal(19,0)") * F.col("c")).alias("ss")))
    n = float(lookback)
    stats = (filled.join(ahead.where(F.col("n") == lookback), "d", "inner")
             .select("d", "c", (F.col("s") / n).alias("mean28"),
                     F.sqrt((F.col("ss") * lookback - F.col("s").cast("decimal(19,0)") * F.col("s")).cast("double")
                            / (n * n)).alias("sd28")))
    z = (F.col("c") - F.col("mean28")) / F.col("sd28")
    return (stats.where(F.col("sd28") > 0).withColumn("z", z)
            .where(F.abs(F.col("z")) > threshold)
            .select(F.col("d").alias("dt"), F.col("c").cast("bigint").alias("task_rows"),
                    "mean28", "sd28", "z"))


# --- current-period series -----------------------------------------------------

def _iso_week_start(day) -> datetime:
    monday = day - timedelta(days=day.isoweekday() - 1)
    return datetime.combine(monday, datetime.min.time())


def volume_series(tasks: DataFrame, as_of: datetime, lookback_days: int = 7,
                  week_scope: str = "any_year") -> DataFrame:
    """The nine volume series of the dashboard as of ``as_of``.

    ``(dt_type, dt, in_data_total)``: ``mon_day``/``mon_total`` for the month of
    ``as_of``, ``year_day``/``year_mon``/``year_total`` for its year,
    ``fast_week_day``/``fast_week_total`` from ``as_of``'s date minus
    ``lookback_days`` onwards, and ``week_day``/``week_total`` for dates whose
    ISO week number equals ``as_of``'s in any year (``week_scope='any_year'``,
    the dashboard's rule) or only in ``as_of``'s own ISO week
    (``week_scope='iso'``, a range the scan can prune on).  Current periods have
    no upper cutoff.  Days without rows are absent; a series without rows has
    no total row.  All nine come from one scan and one daily aggregate.
    """
    if week_scope not in ("any_year", "iso"):
        raise ValueError(f"unknown week_scope {week_scope!r}")
    today = as_of.date()
    year, month = today.year, today.month
    week = today.isocalendar()[1]
    week_lo = _iso_week_start(today)
    week_hi = week_lo + timedelta(days=7)
    trail_from = today - timedelta(days=lookback_days)
    t = F.col(T)
    in_week_rows = ((t >= ntz(week_lo)) & (t < ntz(week_hi))) if week_scope == "iso" else (F.weekofyear(t) == week)
    keep = (t.isNotNull()
            & (((t >= ntz(datetime(year, 1, 1))) & (t < ntz(datetime(year + 1, 1, 1))))
               | (t >= ntz(datetime.combine(trail_from, datetime.min.time())))
               | in_week_rows))
    day = (tasks.where(keep).groupBy(F.to_date(t).alias("d")).agg(F.sum(SIZE).alias("v")))
    ds = F.col("d").cast("string")
    in_month = (F.year("d") == year) & (F.month("d") == month)
    in_year = F.year("d") == year
    in_trail = F.col("d") >= day_lit(trail_from)
    if week_scope == "iso":
        in_week = (F.col("d") >= day_lit(week_lo)) & (F.col("d") < day_lit(week_hi))
    else:
        in_week = F.weekofyear("d") == week

    def tag(cond, dt_type, dt):
        return F.when(cond, F.struct(F.lit(dt_type).alias("dt_type"), dt.alias("dt")))

    tags = F.array(
        tag(in_month, "mon_day", ds), tag(in_month, "mon_total", F.substring(ds, 1, 7)),
        tag(in_year, "year_day", ds), tag(in_year, "year_mon", F.substring(ds, 1, 7)),
        tag(in_year, "year_total", F.substring(ds, 1, 4)),
        tag(in_trail, "fast_week_day", ds), tag(in_trail, "fast_week_total", F.lit("fast_week")),
        tag(in_week, "week_day", ds), tag(in_week, "week_total", F.lit("ben_week")))
    return (day.select(F.explode(F.filter(tags, lambda x: x.isNotNull())).alias("p"), "v")
            .groupBy("p.dt_type", "p.dt").agg(F.sum("v").alias("in_data_total")))


def period_change(tasks: DataFrame, as_of: datetime, week_scope: str = "any_year",
                  base: str = "current") -> DataFrame:
    """One row ``(week_ratio, month_ratio)`` of change against the prior period.

    Week: current = rows whose ISO week number equals ``as_of``'s (any year;
    with ``week_scope='iso'`` only ``as_of``'s own ISO week); previous = rows in
    the week of ``as_of - 7 days`` up to that instant.  Month: current =
    ``as_of``'s calendar month; previous = the month of ``as_of - 1 month`` up
    to that instant (clamped to the month end).  The change is divided by the
    current value, -1 when that is 0 or missing (``base='current'``, the
    dashboard's rule), or by the previous value, NULL when that is 0
    (``base='previous'``).  Always exactly one row, from one global aggregate.
    """
    if week_scope not in ("any_year", "iso"):
        raise ValueError(f"unknown week_scope {week_scope!r}")
    if base not in ("current", "previous"):
        raise ValueError(f"unknown base {base!r}")
    t = F.col(T)
    r = ntz(as_of)
    week_cut = r - F.expr("INTERVAL 7 DAYS")
    month_cut = r - F.expr("INTERVAL 1 MONTH")
    cur_month = F.trunc(F.to_date(r), "month")
    prev_month = F.trunc(F.to_date(month_cut), "month")
    if week_scope == "iso":
        lo = _iso_week_start(as_of.date())
        prev_lo = lo - timedelta(days=7)
        in_cur_week = (t >= ntz(lo)) & (t < ntz(lo + timedelta(days=7)))
        in_prev_week = (t >= ntz(prev_lo)) & (t < ntz(lo))
    else:
        in_cur_week = F.weekofyear(t) == F.weekofyear(r)
        in_prev_week = F.weekofyear(t) == F.weekofyear(week_cut)
    size = F.col(SIZE)
    sums = tasks.where(t.isNotNull()).agg(
        F.sum(F.when(in_cur_week, size)).alias("wc"),
        F.sum(F.when(in_prev_week & (t <= week_cut), size)).alias("wp"),
        F.sum(F.when(F.trunc(F.to_date(t), "month") == cur_month, size)).alias("mc"),
        F.sum(F.when((F.trunc(F.to_date(t), "month") == prev_month) & (t <= month_cut), size)).alias("mp"))
    if base == "current":
        week, month = change_ratio(F.col("wc"), F.col("wp")), change_ratio(F.col("mc"), F.col("mp"))
    else:
        def on_previous(cur, prev):
            return ratio4(F.coalesce(cur, F.lit(0)) - F.coalesce(prev, F.lit(0)), prev)
        week, month = on_previous(F.col("wc"), F.col("wp")), on_previous(F.col("mc"), F.col("mp"))
    return sums.select(week.alias("week_ratio"), month.alias("month_ratio"))

# The same results stated in DuckDB SQL (plain multi-step forms), for the tests.

VOLUME_HISTORY_ROLLUP_SQL = """
WITH r AS (SELECT status_update_time AS t, task_in_size AS s FROM tasks WHERE status_update_time IS NOT NULL)
SELECT 'day' AS dt_type, strftime(t, '%Y-%m-%d') AS dt, CAST(sum(s) AS BIGINT) AS in_data_total,
       CAST(count(*) AS BIGINT) AS task_rows FROM r GROUP BY 2
UNION ALL
SELECT 'mon', strftime(t, '%Y-%m'), CAST(sum(s) AS BIGINT), CAST(count(*) AS BIGINT) FROM r GROUP BY 2
UNION ALL
SELECT 'year', strftime(t, '%Y'), CAST(sum(s) AS BIGINT), CAST(count(*) AS BIGINT) FROM r GROUP BY 2
"""

# Half-up rounding of a / b to four places in exact integer arithmetic.
_RATIO4 = ("(sign({a}) * sign({b}) * ((abs({a}::HUGEINT) * 20000 + abs({b}::HUGEINT)) "
           "// (2 * abs({b}::HUGEINT))) / 10000.0)::DOUBLE")

MONTH_OVER_MONTH_VOLUME_SQL = f"""
WITH m AS (
  SELECT date_trunc('month', status_update_time)::DATE AS m, sum(task_in_size) AS v
  FROM tasks WHERE status_update_time IS NOT NULL GROUP BY 1),
span AS (SELECT unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH))::DATE AS m FROM m),
f AS (SELECT span.m, CAST(coalesce(m.v, 0) AS BIGINT) AS volume FROM span LEFT JOIN m USING (m))
SELECT strftime(f.m, '%Y-%m') AS dt, f.volume,
       CAST(coalesce(p.volume, 0) AS BIGINT) AS prev_volume,
       CASE WHEN f.volume = 0 THEN -1.0
            ELSE {_RATIO4.format(a="(f.volume - coalesce(p.volume, 0))", b="f.volume")} END AS ratio
FROM f LEFT JOIN f p ON p.m = f.m - INTERVAL 1 MONTH
"""

VOLUME_MOVING_AVERAGE_SQL = """
WITH d AS (
  SELECT CAST(status_update_time AS DATE) AS dt, CAST(sum(coalesce(task_in_size, 0)) AS BIGINT) AS volume
  FROM tasks WHERE status_update_time IS NOT NULL GROUP BY 1)
SELECT a.dt, a.volume,
       (SELECT sum(b.volume) FROM d b WHERE b.dt BETWEEN a.dt - 6 AND a.dt) / 7.0 AS avg7
FROM d a
"""

CUMULATIVE_VOLUME_BY_DAY_SQL = """
WITH d AS (
  SELECT CAST(status_update_time AS DATE) AS dt, sum(coalesce(task_in_size, 0)) AS v, count(*) AS n
  FROM tasks WHERE status_update_time IS NOT NULL GROUP BY 1)
SELECT dt, CAST(v AS BIGINT) AS day_volume,
       CAST(sum(v) OVER (ORDER BY dt) AS BIGINT) AS cum_volume,
       CAST(sum(n) OVER (ORDER BY dt) AS BIGINT) AS cum_rows
FROM d
"""

VOLUME_ANOMALY_DAYS_SQL = """
WITH d AS (
  SELECT CAST(status_update_time AS DATE) AS dt, count(*) AS n
  FROM tasks WHERE status_update_time IS NOT NULL GROUP BY 1),
span AS (SELECT unnest(generate_series(min(dt), max(dt), INTERVAL 1 DAY))::DATE AS dt FROM d),
f AS (SELECT span.dt, coalesce(d.n, 0) AS c FROM span LEFT JOIN d USING (dt)),
w AS (
  SELECT dt, c,
         count(*) OVER (ORDER BY dt ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS k,
         avg(c) OVER (ORDER BY dt ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS mean28,
         stddev_pop(c) OVER (ORDER BY dt ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS sd28
  FROM f)
SELECT dt, CAST(c AS BIGINT) AS task_rows, mean28, sd28, (c - mean28) / sd28 AS z
FROM w WHERE k = 28 AND sd28 > 0 AND abs((c - mean28) / sd28) > 3
"""


def volume_report_sql(as_of: datetime) -> str:
    r = as_of.isoformat(sep=" ")
    return f"""
WITH r AS (SELECT status_update_time AS t, task_in_size AS s FROM tasks WHERE status_update_time IS NOT NULL),
k AS (SELECT TIMESTAMP '{r}' AS now)
SELECT 'mon_day' AS dt_type, strftime(t, '%Y-%m-%d') AS dt, CAST(sum(s) AS BIGINT) AS in_data_total
  FROM r, k WHERE strftime(t, '%Y-%m') = strftime(now, '%Y-%m') GROUP BY 2
UNION ALL SELECT 'mon_total', strftime(t, '%Y-%m'), CAST(sum(s) AS BIGINT)
  FROM r, k WHERE strftime(t, '%Y-%m') = strftime(now, '%Y-%m') GROUP BY 2
UNION ALL SELECT 'year_day', strftime(t, '%Y-%m-%d'), CAST(sum(s) AS BIGINT)
  FROM r, k WHERE year(t) = year(now) GROUP BY 2
UNION ALL SELECT 'year_mon', strftime(t, '%Y-%m'), CAST(sum(s) AS BIGINT)
  FROM r, k WHERE year(t) = year(now) GROUP BY 2
UNION ALL SELECT 'year_total', strftime(t, '%Y'), CAST(sum(s) AS BIGINT)
  FROM r, k WHERE year(t) = year(now) GROUP BY 2
UNION ALL SELECT 'fast_week_day', strftime(t, '%Y-%m-%d'), CAST(sum(s) AS BIGINT)
  FROM r, k WHERE CAST(t AS DATE) >= CAST(now AS DATE) - 7 GROUP BY 2
UNION ALL SELECT 'fast_week_total', 'fast_week', CAST(sum(s) AS BIGINT)
  FROM r, k WHERE CAST(t AS DATE) >= CAST(now AS DATE) - 7 GROUP BY 2
UNION ALL SELECT 'week_day', strftime(t, '%Y-%m-%d'), CAST(sum(s) AS BIGINT)
  FROM r, k WHERE weekofyear(t) = weekofyear(now) GROUP BY 2
UNION ALL SELECT 'week_total', 'ben_week', CAST(sum(s) AS BIGINT)
  FROM r, k WHERE weekofyear(t) = weekofyear(now) GROUP BY 2
"""


def change_ratio_sql(as_of: datetime) -> str:
    r = as_of.isoformat(sep=" ")
    wc = "(SELECT sum(task_in_size) FROM tasks WHERE weekofyear(status_update_time) = weekofyear(TIMESTAMP '{r}'))"
    wp = ("(SELECT coalesce(sum(task_in_size), 0) FROM tasks WHERE weekofyear(status_update_time) = "
          "weekofyear(TIMESTAMP '{r}' - INTERVAL 7 DAY) AND status_update_time <= TIMESTAMP '{r}' - INTERVAL 7 DAY)")
    mc = ("(SELECT sum(task_in_size) FROM tasks WHERE strftime(status_update_time, '%Y-%m') = "
          "strftime(TIMESTAMP '{r}', '%Y-%m'))")
    mp = ("(SELECT coalesce(sum(task_in_size), 0) FROM tasks WHERE strftime(status_update_time, '%Y-%m') = "
          "strftime(TIMESTAMP '{r}' - INTERVAL 1 MONTH, '%Y-%m') "
          "AND status_update_time <= TIMESTAMP '{r}' - INTERVAL 1 MONTH)")
    wc, wp, mc, mp = (s.format(r=r) for s in (wc, wp, mc, mp))
    return f"""
WITH v AS (SELECT {wc} AS wc, {wp} AS wp, {mc} AS mc, {mp} AS mp)
SELECT CASE WHEN coalesce(wc, 0) = 0 THEN -1.0 ELSE {_RATIO4.format(a='(wc - wp)', b='wc')} END AS week_ratio,
       CASE WHEN coalesce(mc, 0) = 0 THEN -1.0 ELSE {_RATIO4.format(a='(mc - mp)', b='mc')} END AS month_ratio
FROM v
"""
