"""Per-source activity: task frequency, failure rates, monthly volume, top
sources, idle sources, load by weekday and hour, run-time distribution and
error-message patterns.

Task rows are aggregated per source (or per source and period) before any
join with the data-source table, which is small and broadcast after a size
check.  A source that holds a large share of all rows is therefore folded by
the map-side partial aggregation and never lands whole in one task.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ingestlens.functions.percentiles import nearest_rank
from ingestlens.functions.periods import grain_parts, key_from_parts
from ingestlens.functions.times import ntz, seconds_between
from ingestlens.session import bounded_broadcast

T = "status_update_time"


def key_frequency(df: DataFrame, key: str, descending: bool = True) -> DataFrame:
    """``(key, cnt)``: rows per key value, ordered by count (ties by key)."""
    order = F.desc("cnt") if descending else F.asc("cnt")
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("cnt")).orderBy(order, F.asc(key))


def task_frequency(tasks: DataFrame) -> DataFrame:
    """``(source_id, cnt)`` ordered by count descending, then source id."""
    return key_frequency(tasks, "source_id")


def failure_rate_by_day(tasks: DataFrame) -> DataFrame:
    """Daily failure rate of finished task rows per source.

    ``(source_id, dt, task_rows, finished, failed, fail_rate)`` with finished
    = status ``'2'`` or ``'3'``, failed = ``'3'``; the rate is NULL when no row
    finished.
    """
    s = F.col("task_status")
    agg = (tasks.where(F.col(T).isNotNull())
           .groupBy("source_id", F.to_date(T).alias("dt"))
           .agg(F.count(F.lit(1)).alias("task_rows"),
                F.count_if(s.isin("2", "3")).alias("finished"),
                F.count_if(s == "3").alias("failed")))
    return agg.select("source_id", "dt", "task_rows", "finished", "failed",
                      F.try_divide(F.col("failed").cast("double"), F.col("finished")).alias("fail_rate"))


def failure_rate_by_schedule_week(tasks: DataFrame) -> DataFrame:
    """Weekly failure rate of finished task rows per schedule type as stored.

    Weeks are ISO week-year plus two-digit ISO week (``202601``), so keys are
    unique and sort in time.  Returns ``(week, task_schedule_type, finished,
    failed, fail_rate)``; the rate is NULL when no row finished.
    """
    s = F.col("task_status")
    agg = (tasks.where(F.col(T).isNotNull() & s.isin("2", "3"))
           .groupBy(*grain_parts("iso_week", T), "task_schedule_type")
           .agg(F.count(F.lit(1)).alias("finished"), F.count_if(s == "3").alias("failed")))
    return agg.select(key_from_parts("iso_week").alias("week"), "task_schedule_type", "finished", "failed",
                      F.try_divide(F.col("failed").cast("double"), F.col("finished")).alias("fail_rate"))


def volume_by_source_month(tasks: DataFrame, sources: DataFrame) -> DataFrame:
    """Monthly rows, failed rows and volume per named source."""
    agg = (tasks.where(F.col(T).isNotNull())
           .groupBy("source_id", F.year(T).alias("_y"), F.month(T).alias("_m"))
           .agg(F.count(F.lit(1)).alias("task_rows"),
                F.count_if(F.col("task_status") == "3").alias("failed_rows"),
                F.sum("task_in_size").alias("volume")))
    names = bounded_broadcast(sources.select("source_id", "source_name"))
    return (agg.join(names, "source_id", "inner")
            .select("source_id", "source_name", F.format_string("%04d-%02d", "_y", "_m").alias("dt"),
                    "task_rows", "failed_rows", "volume"))


def top_sources_by_month(tasks: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` sources with the largest volume (NULL sizes as 0) each month.

    Ranking is a window partitioned by month over one row per source.
    """
    agg = (tasks.where(F.col(T).isNotNull())
           .groupBy(F.year(T).alias("_y"), F.month(T).alias("_m"), "source_id")
           .agg(F.sum(F.coalesce(F.col("task_in_size"), F.lit(0))).alias("volume")))
    w = Window.partitionBy("_y", "_m").orderBy(F.desc("volume"), F.asc("source_id"))
    ranked = agg.withColumn("source_rank", F.row_number().over(w)).where(F.col("source_rank") <= k)
    return ranked.select(F.format_string("%04d-%02d", "_y", "_m").alias("dt"), "source_rank",
                         "source_id", F.col("volume").cast("bigint").alias("volume"))


def idle_sources(sources: DataFrame, tasks: DataFrame, as_of: datetime, days: int = 30) -> DataFrame:
    """Enabled sources without a task row updated in ``[as_of - days, as_of]``.

    ``(source_id, source_name, last_update)``, the last update at or before
    ``as_of`` (NULL if none).
    """
    t = F.col(T)
    r = ntz(as_of)
    lo = ntz(as_of - timedelta(days=days))
    activity = (tasks.where(t <= r).groupBy("source_id")
                .agg(F.max(T).alias("last_update"),
                     F.count_if(t >= lo).alias("recent")))
    enabled = sources.where(F.col("enabled")).select("source_id", "source_name")
    joined = enabled.join(activity, "source_id", "left")
    return (joined.where(F.coalesce(F.col("recent"), F.lit(0)) == 0)
            .select("source_id", "source_name", "last_update"))


def hourly_heatmap(tasks: DataFrame) -> DataFrame:
    """Task creations and failures by ISO weekday (1 = Monday) and hour."""
    c = F.col("task_create_time")
    return (tasks.where(c.isNotNull())
            .groupBy(((F.dayofweek(c) + 5) % 7 + 1).alias("weekday"), F.hour(c).alias("hour"))
            .agg(F.count(F.lit(1)).alias("task_rows"),
                 F.count_if(F.col("task_status") == "3").alias("failed_rows")))


def duration_percentiles(tasks: DataFrame) -> DataFrame:
    """Queue wait and run time of completed tasks per schedule type, exact.

    wait = start - create and run = update - start, in seconds.  Returns
    ``(task_schedule_type, n, wait_p50, run_p50, run_p95, run_max)`` with
    nearest-rank percentiles (the value at position ``ceil(p * n)``), found by
    counting rather than by collecting a group's values.
    """
    c, s, u = F.col("task_create_time"), F.col("task_start_time"), F.col(T)
    done = tasks.where((F.col("task_status") == "2") & c.isNotNull() & s.isNotNull() & u.isNotNull())

    d = done.select("task_schedule_type", seconds_between(c, s).alias("wait"), seconds_between(s, u).alias("run"))
    # Both measures are counted together, keyed by measure.
    stacked = d.select("task_schedule_type", F.explode(F.array(
        F.struct(F.lit("wait").alias("m"), F.col("wait").alias("v")),
        F.struct(F.lit("run").alias("m"), F.col("run").alias("v")))).alias("x")).select(
        "task_schedule_type", F.col("x.m").alias("_m"), F.col("x.v").alias("_v"))
    ranks = nearest_rank(stacked, ["task_schedule_type", "_m"], "_v", {"p50": 0.5, "p95": 0.95})
    key = ["task_schedule_type"]
    per_type = ranks.groupBy(*key).agg(
        F.max(F.when(F.col("_m") == "wait", F.col("p50"))).alias("wait_p50"),
        F.max(F.when(F.col("_m") == "run", F.col("p50"))).alias("run_p50"),
        F.max(F.when(F.col("_m") == "run", F.col("p95"))).alias("run_p95"))
    stats = d.groupBy(*key).agg(F.count(F.lit(1)).alias("n"), F.max("run").alias("run_max"))
    out = stats.join(per_type, [stats[k].eqNullSafe(per_type[k]) for k in key], "inner").drop(per_type[key[0]])
    return out.select("task_schedule_type", "n", "wait_p50", "run_p50", "run_p95", "run_max")


def failure_reasons(tasks: DataFrame) -> DataFrame:
    """Failed task rows grouped by the first line of their message, digits masked.

    ``(pattern, row_count, tasks)``: every maximal run of ASCII digits becomes
    one ``#``; nothing else changes.
    """
    msg = F.col("task_msg")
    first_line = F.substring_index(msg, "\n", 1)
    pattern = F.regexp_replace(first_line, "[0-9]+", "#")
    failed = tasks.where((F.col("task_status") == "3") & msg.isNotNull())
    per_task = failed.groupBy(pattern.alias("pattern"), "task_id").agg(F.count(F.lit(1)).alias("n"))
    return per_task.groupBy("pattern").agg(F.sum("n").cast("bigint").alias("row_count"),
                                           F.count(F.lit(1)).cast("bigint").alias("tasks"))


def size_threshold(tasks: DataFrame, predicate: str = "task_in_size > 100") -> DataFrame:
    """Rows selected by a SQL predicate string; all columns unchanged."""
    return tasks.where(predicate)


def join_sources(sources: DataFrame, tasks: DataFrame) -> DataFrame:
    """Every task row with its data source (inner equi-join on ``source_id``).

    The source's own ``datasource_type`` is returned, not the task's.  The
    source table is broadcast after a size check, so a source that holds a
    large share of the task rows does not skew a shuffle.
    """
    src = bounded_broadcast(sources.select("source_id", "source_name", "datasource_type"))
    return (tasks.select("task_id", "source_id", "task_status")
            .join(src, "source_id", "inner")
            .select("task_id", "source_id", "task_status", "source_name", "datasource_type"))


# The same results stated in DuckDB SQL, for the tests.

SOURCE_TASK_FREQUENCY_SQL = """
SELECT source_id, CAST(count(*) AS BIGINT) AS cnt FROM tasks GROUP BY 1 ORDER BY cnt DESC, source_id
"""

FAILURE_RATE_BY_SOURCE_DAY_SQL = """
SELECT source_id, CAST(status_update_time AS DATE) AS dt, CAST(count(*) AS BIGINT) AS task_rows,
       CAST(count(*) FILTER (WHERE task_status IN ('2', '3')) AS BIGINT) AS finished,
       CAST(count(*) FILTER (WHERE task_status = '3') AS BIGINT) AS failed,
       CASE WHEN count(*) FILTER (WHERE task_status IN ('2', '3')) = 0 THEN NULL
            ELSE count(*) FILTER (WHERE task_status = '3')::DOUBLE
                 / count(*) FILTER (WHERE task_status IN ('2', '3')) END AS fail_rate
FROM tasks WHERE status_update_time IS NOT NULL GROUP BY 1, 2
"""

FAILURE_RATE_BY_SCHEDULE_TYPE_WEEK_SQL = """
SELECT CAST(isoyear(status_update_time) AS VARCHAR) || lpad(CAST(weekofyear(status_update_time) AS VARCHAR), 2, '0')
         AS week, task_schedule_type,
       CAST(count(*) AS BIGINT) AS finished,
       CAST(count(*) FILTER (WHERE task_status = '3') AS BIGINT) AS failed,
       count(*) FILTER (WHERE task_status = '3')::DOUBLE / count(*) AS fail_rate
FROM tasks WHERE status_update_time IS NOT NULL AND task_status IN ('2', '3') GROUP BY 1, 2
"""

VOLUME_BY_SOURCE_MONTH_SQL = """
SELECT t.source_id, s.source_name, strftime(t.status_update_time, '%Y-%m') AS dt,
       CAST(count(*) AS BIGINT) AS task_rows,
       CAST(count(*) FILTER (WHERE t.task_status = '3') AS BIGINT) AS failed_rows,
       CAST(sum(t.task_in_size) AS BIGINT) AS volume
FROM tasks t JOIN datasources s ON t.source_id = s.source_id
WHERE t.status_update_time IS NOT NULL GROUP BY 1, 2, 3
"""

TOP_SOURCES_BY_MONTH_SQL = """
WITH v AS (
  SELECT strftime(status_update_time, '%Y-%m') AS dt, source_id, sum(coalesce(task_in_size, 0)) AS volume
  FROM tasks WHERE status_update_time IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY dt ORDER BY volume DESC, source_id) AS source_rank FROM v)
SELECT dt, CAST(source_rank AS INT) AS source_rank, source_id, CAST(volume AS BIGINT) AS volume
FROM r WHERE source_rank <= 5
"""


def idle_sources_sql(as_of: datetime) -> str:
    r = as_of.isoformat(sep=" ")
    return f"""
SELECT s.source_id, s.source_name,
       (SELECT max(status_update_time) FROM tasks t WHERE t.source_id = s.source_id
          AND t.status_update_time <= TIMESTAMP '{r}') AS last_update
FROM datasources s WHERE s.enabled AND NOT EXISTS (
  SELECT 1 FROM tasks t WHERE t.source_id = s.source_id
    AND t.status_update_time BETWEEN TIMESTAMP '{r}' - INTERVAL 30 DAY AND TIMESTAMP '{r}')
"""


HOURLY_HEATMAP_SQL = """
SELECT CAST(isodow(task_create_time) AS INT) AS weekday, CAST(hour(task_create_time) AS INT) AS hour,
       CAST(count(*) AS BIGINT) AS task_rows,
       CAST(count(*) FILTER (WHERE task_status = '3') AS BIGINT) AS failed_rows
FROM tasks WHERE task_create_time IS NOT NULL GROUP BY 1, 2
"""

TASK_DURATION_PERCENTILES_SQL = """
WITH d AS (
  SELECT task_schedule_type,
         epoch_us(task_start_time - task_create_time) / 1e6 AS wait,
         epoch_us(status_update_time - task_start_time) / 1e6 AS run
  FROM tasks WHERE task_status = '2' AND task_create_time IS NOT NULL AND task_start_time IS NOT NULL
    AND status_update_time IS NOT NULL),
r AS (
  SELECT *, row_number() OVER (PARTITION BY task_schedule_type ORDER BY wait) AS rw,
         row_number() OVER (PARTITION BY task_schedule_type ORDER BY run) AS rr,
         count(*) OVER (PARTITION BY task_schedule_type) AS n
  FROM d)
SELECT task_schedule_type, CAST(max(n) AS BIGINT) AS n,
       max(wait) FILTER (WHERE rw = ceil(0.5::DECIMAL(6, 4) * n)) AS wait_p50,
       max(run) FILTER (WHERE rr = ceil(0.5::DECIMAL(6, 4) * n)) AS run_p50,
       max(run) FILTER (WHERE rr = ceil(0.95::DECIMAL(6, 4) * n)) AS run_p95,
       max(run) AS run_max
FROM r GROUP BY 1
"""

FAILURE_REASONS_SQL = """
WITH f AS (
  SELECT task_id, regexp_replace(split_part(task_msg, chr(10), 1), '[0-9]+', '#', 'g') AS pattern
  FROM tasks WHERE task_status = '3' AND task_msg IS NOT NULL)
SELECT pattern, CAST(count(*) AS BIGINT) AS row_count, CAST(count(DISTINCT task_id) AS BIGINT) AS tasks
FROM f GROUP BY 1
"""

SIZE_THRESHOLD_FILTER_SQL = "SELECT * FROM tasks WHERE task_in_size > 100"

CROSS_SOURCE_JOIN_SQL = """
SELECT t.task_id, t.source_id, t.task_status, s.source_name, s.datasource_type
FROM tasks t JOIN datasources s ON t.source_id = s.source_id
"""
