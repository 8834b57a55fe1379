"""Headline figures: lifetime totals, today's hourly activity and each source
type's share of the year's volume."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ingestlens.functions.measures import ratio4
from ingestlens.functions.times import in_range
from ingestlens.operators.counts import label

T = "status_update_time"
SIZE = "task_in_size"


def lifetime_totals(tasks: DataFrame) -> DataFrame:
    """One row over every task row, NULL times and unknown codes included.

    ``(task_in_total_size, task_cnt, fail_task_cnt, in_ok_task_total)``: sizes
    summed as 64-bit integers with NULL read as 0, rows, rows with status
    ``'3'`` (failed) and rows with status ``'2'`` (completed).  An empty table
    gives zeros.
    """
    status = F.col("task_status")
    agg = tasks.agg(
        F.sum(F.coalesce(F.col(SIZE), F.lit(0))).alias("s"),
        F.count(F.lit(1)).alias("n"),
        F.count_if(status == "3").alias("f"),
        F.count_if(status == "2").alias("ok"))
    return agg.select(
        F.coalesce("s", F.lit(0)).cast("bigint").alias("task_in_total_size"),
        F.col("n").cast("bigint").alias("task_cnt"),
        F.col("f").cast("bigint").alias("fail_task_cnt"),
        F.col("ok").cast("bigint").alias("in_ok_task_total"))


def today_activity(tasks: DataFrame, as_of: datetime) -> DataFrame:
    """Today's figures per hour (``dt_type 'hour'``) and for the day (``'today'``).

    Today is the date of ``as_of``; every row updated on that date counts, also
    after ``as_of``.  Columns ``(dt_type, dt, in_data_total, in_task_total,
    in_ok_task_total, in_fail_task_total)``; hour rows are labelled
    ``yyyy-MM-dd HH:00:00``.  The date range is pushed into the scan, and the
    day row is summed from the hour rows.
    """
    day = as_of.date()
    lo = datetime.combine(day, datetime.min.time())
    t = F.col(T)
    status = F.col("task_status")
    hourly = (in_range(tasks, T, (lo, lo + timedelta(days=1)))
              .groupBy(F.hour(t).alias("h"))
              .agg(F.sum(SIZE).alias("v"), F.count(F.lit(1)).alias("n"),
                   F.count_if(status == "2").alias("ok"), F.count_if(status == "3").alias("f")))
    day_text = day.isoformat()
    hour_label = F.concat(F.lit(day_text + " "), F.lpad(F.col("h").cast("string"), 2, "0"), F.lit(":00:00"))
    levels = F.array(
        F.struct(F.lit("hour").alias("dt_type"), hour_label.alias("dt")),
        F.struct(F.lit("today").alias("dt_type"), F.lit(day_text).alias("dt")))
    return (hourly.select(F.explode(levels).alias("p"), "v", "n", "ok", "f")
            .groupBy("p.dt_type", "p.dt")
            .agg(F.sum("v").alias("in_data_total"),
                 F.sum("n").cast("bigint").alias("in_task_total"),
                 F.sum("ok").cast("bigint").alias("in_ok_task_total"),
                 F.sum("f").cast("bigint").alias("in_fail_task_total")))


def source_volume(tasks: DataFrame, codes: DataFrame, as_of: datetime) -> DataFrame:
    """This year's volume per labelled source type.

    Rows updated in the year of ``as_of`` with a size that is neither NULL nor
    0 (negative sizes kept), summed per ``datasource_type`` and then labelled
    through the dictionary (exact match; a code listed twice gives two rows).
    Returns ``(dt_type 'year', dt 'yyyy', datasource_type,
    datasource_type_name, task_in_size)``.
    """
    year = as_of.year
    agg = (in_range(tasks, T, (datetime(year, 1, 1), datetime(year + 1, 1, 1))).where(F.col(SIZE) != 0)
           .groupBy("datasource_type").agg(F.sum(SIZE).alias("task_in_size")))
    labelled = label(agg, codes, "datasource_type", "datasource_type_name")
    return labelled.select(F.lit("year").alias("dt_type"), F.lit(str(year)).alias("dt"),
                           "datasource_type", "datasource_type_name",
                           F.col("task_in_size").cast("bigint").alias("task_in_size"))


def source_share(tasks: DataFrame, codes: DataFrame, as_of: datetime) -> DataFrame:
    """:func:`source_volume` with the year total and each row's share of it.

    The total is taken over the labelled rows only, so unknown codes are not
    in it.  ``share`` has four decimals, rounded half up.  A zero total (or no
    labelled rows) gives no rows.  The total is a window over the handful of
    labelled rows of the year.
    """
    vol = source_volume(tasks, codes, as_of)
    total = F.sum("task_in_size").over(Window.partitionBy("dt_type", "dt"))
    out = vol.withColumn("total_task_in_size", total.cast("bigint"))
    return (out.where(F.col("total_task_in_size") != 0)
            .withColumn("share", ratio4(F.col("task_in_size"), F.col("total_task_in_size"))))


# The same results stated in DuckDB SQL, for the tests.

LIFETIME_TOTALS_SQL = """
SELECT CAST(coalesce(sum(coalesce(task_in_size, 0)), 0) AS BIGINT) AS task_in_total_size,
       CAST(count(*) AS BIGINT) AS task_cnt,
       CAST(count(*) FILTER (WHERE task_status = '3') AS BIGINT) AS fail_task_cnt,
       CAST(count(*) FILTER (WHERE task_status = '2') AS BIGINT) AS in_ok_task_total
FROM tasks
"""


def today_report_sql(as_of: datetime) -> str:
    d = as_of.date().isoformat()
    return f"""
WITH r AS (SELECT * FROM tasks WHERE CAST(status_update_time AS DATE) = DATE '{d}'),
h AS (
  SELECT 'hour' AS dt_type, strftime(status_update_time, '%Y-%m-%d %H') || ':00:00' AS dt,
         CAST(sum(task_in_size) AS BIGINT) AS in_data_total, CAST(count(*) AS BIGINT) AS in_task_total,
         CAST(count(*) FILTER (WHERE task_status = '2') AS BIGINT) AS in_ok_task_total,
         CAST(count(*) FILTER (WHERE task_status = '3') AS BIGINT) AS in_fail_task_total
  FROM r GROUP BY 2)
SELECT * FROM h
UNION ALL
SELECT 'today', '{d}', CAST(sum(in_data_total) AS BIGINT), CAST(sum(in_task_total) AS BIGINT),
       CAST(sum(in_ok_task_total) AS BIGINT), CAST(sum(in_fail_task_total) AS BIGINT)
FROM h HAVING count(*) > 0
"""


def source_share_sql(as_of: datetime) -> str:
    y = as_of.year
    return f"""
WITH s AS (
  SELECT 'year' AS dt_type, '{y}' AS dt, t.datasource_type, d.dic_name AS datasource_type_name,
         CAST(sum(t.task_in_size) AS BIGINT) AS task_in_size
  FROM tasks t JOIN dict_codes d ON t.datasource_type = d.dic_code
  WHERE year(t.status_update_time) = {y} AND t.task_in_size <> 0
  GROUP BY 3, 4),
tot AS (SELECT sum(task_in_size) AS total FROM s)
SELECT s.*, CAST(tot.total AS BIGINT) AS total_task_in_size,
       (sign(task_in_size) * sign(total) * ((abs(task_in_size::HUGEINT) * 20000 + abs(total::HUGEINT))
        // (2 * abs(total::HUGEINT))) / 10000.0)::DOUBLE AS share
FROM s, tot WHERE tot.total <> 0
"""
