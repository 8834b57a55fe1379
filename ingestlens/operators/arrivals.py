"""When task versions arrived: load delays, the change feed and late rows.

A version is a distinct (task_id, status_update_time) of the task table; it
arrives with the first snapshot load that brought it.  Copies of a version and
repeated arrival records therefore change nothing.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ingestlens.functions.percentiles import nearest_rank
from ingestlens.functions.times import ntz, seconds_between

T = "status_update_time"
VERSION = ["task_id", T]


def first_loads(arrivals: DataFrame) -> DataFrame:
    """``(task_id, status_update_time, load_time)``: the first load of every version."""
    return arrivals.where(F.col(T).isNotNull()).groupBy(*VERSION).agg(F.min("load_time").alias("load_time"))


def distinct_versions(tasks: DataFrame, columns: list[str]) -> DataFrame:
    """The key and ``columns`` of every version, once however often it was copied."""
    return (tasks.where(F.col(T).isNotNull()).groupBy(*VERSION)
            .agg(F.first(F.struct(*columns)).alias("_v")).select(*VERSION, "_v.*"))


def arrived_versions(tasks: DataFrame, arrivals: DataFrame, columns: list[str]) -> DataFrame:
    """Versions with a known arrival: their key, ``columns`` and ``load_time``."""
    return distinct_versions(tasks, columns).join(first_loads(arrivals), VERSION)


def arrival_lag(tasks: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Delay between status update and arrival per data source and day, in seconds.

    ``(source_id, dt, versions, lag_p50, lag_p95, lag_max)`` with nearest-rank
    percentiles.  Versions dated after their arrival have a negative delay.
    """
    lags = (arrived_versions(tasks, arrivals, ["source_id"])
            .select("source_id", F.to_date(T).alias("dt"), seconds_between(F.col(T), F.col("load_time")).alias("lag")))
    keys = ["source_id", "dt"]
    totals = lags.groupBy(*keys).agg(F.count(F.lit(1)).alias("versions"), F.max("lag").alias("lag_max"))
    ranks = nearest_rank(lags, keys, "lag", {"lag_p50": 0.5, "lag_p95": 0.95})
    return totals.join(ranks, keys).select(*keys, "versions", "lag_p50", "lag_p95", "lag_max")


def _current_changes(tasks: DataFrame, arrivals: DataFrame) -> DataFrame:
    """``task_id, load_time, _new, _old`` wherever a load changed a task's current version.

    Each load first keeps only its newest version of a task; a row results when
    that is newer than everything that arrived before.  The window thus holds
    at most one row per load, however many versions a task has.
    """
    version = F.struct(F.col(T).alias("t"), F.col("task_status").alias("s"))
    per_load = (arrived_versions(tasks, arrivals, ["task_status"])
                .groupBy("task_id", "load_time").agg(F.max(version).alias("_new")))
    earlier = Window.partitionBy("task_id").orderBy("load_time").rowsBetween(Window.unboundedPreceding, -1)
    return (per_load.withColumn("_old", F.max("_new").over(earlier))
            .where(F.col("_old").isNull() | (F.col("_new.t") > F.col("_old.t"))))


def change_feed(tasks: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Every change of a task's current version, load by load.

    ``(task_id, load_time, change, status_update_time, task_status,
    previous_status)``.
    """
    return _current_changes(tasks, arrivals).select(
        "task_id", "load_time", F.when(F.col("_old").isNull(), "insert").otherwise("update").alias("change"),
        F.col("_new.t").alias(T), F.col("_new.s").alias("task_status"), F.col("_old.s").alias("previous_status"))


def count_corrections(tasks: DataFrame, arrivals: DataFrame) -> DataFrame:
    """What every load changes in the daily status counts of all tasks.

    ``(load_time, dt, task_status, delta, cn)``.  A task counts on the date of
    its newest arrived version, under that version's status.  A load that
    brings a newer one takes the task away from its old place and adds it to
    the new one, so only places that a load touches are counted; ``cn`` is the
    running sum of their changes.
    """
    place = lambda version, n: F.struct(F.to_date(f"{version}.t").alias("dt"), F.col(f"{version}.s").alias("task_status"), F.lit(n).alias("n"))
    moves = _current_changes(tasks, arrivals).select("load_time", F.explode(F.array(place("_new", 1), place("_old", -1))).alias("p"))
    deltas = (moves.where("p.dt IS NOT NULL").groupBy("load_time", "p.dt", "p.task_status")
              .agg(F.sum("p.n").alias("delta")).where("delta <> 0"))
    so_far = Window.partitionBy("dt", "task_status").orderBy("load_time").rowsBetween(Window.unboundedPreceding, 0)
    return deltas.withColumn("cn", F.sum("delta").over(so_far))


def missed_versions(tasks: DataFrame, arrivals: DataFrame) -> DataFrame:
    """The newest version of every task of which no load brought that version.

    ``(task_id, problem, status_update_time, task_status, delivered_time,
    delivered_status)``; the problem is ``missing`` if no version of the task
    arrived at all, else ``outdated``, with the newest version that did.
    """
    version, arrived = F.struct(F.col(T).alias("t"), F.col("task_status").alias("s")), F.col("_arrived").isNotNull()
    brought = arrivals.select(*VERSION).distinct().withColumn("_arrived", F.lit(True))
    newest = (distinct_versions(tasks, ["task_status"]).join(brought, VERSION, "left").groupBy("task_id")
              .agg(F.max(version).alias("_new"), F.max(F.when(arrived, version)).alias("_old")))
    return (newest.where(F.col("_old").isNull() | (F.col("_new.t") > F.col("_old.t")))
            .select("task_id", F.when(F.col("_old").isNull(), "missing").otherwise("outdated").alias("problem"),
                    F.col("_new.t").alias(T), F.col("_new.s").alias("task_status"),
                    F.col("_old.t").alias("delivered_time"), F.col("_old.s").alias("delivered_status")))


def late_rows(tasks: DataFrame, arrivals: DataFrame, published_at: datetime) -> DataFrame:
    """Task rows, repeats included, whose version first arrived after ``published_at``."""
    late = first_loads(arrivals).where(F.col("load_time") > ntz(published_at)).select(*VERSION)
    return tasks.join(late, VERSION, "left_semi")


def arrived_counts(tasks: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Versions per report, day, code and load: ``(report, sta_time, code, load_time, cn)``.

    Report ``status`` counts status codes by day of the last update, ``type``
    schedule-type codes by day of creation.  What a launch could see at any
    moment is a sum over the loads before it, so one scan serves all launches.
    """
    versions = arrived_versions(tasks, arrivals, ["task_status", "task_schedule_type", "task_create_time"])
    entry = F.explode(F.array(
        F.struct(F.lit("status").alias("report"), F.to_date(T).alias("day"), F.col("task_status").alias("code")),
        F.struct(F.lit("type").alias("report"), F.to_date("task_create_time").alias("day"),
                 F.col("task_schedule_type").alias("code"))))
    return (versions.select(entry.alias("e"), "load_time").where("e.day IS NOT NULL AND e.code IS NOT NULL")
            .groupBy("e.report", F.col("e.day").cast("string").alias("sta_time"), "e.code", "load_time")
            .agg(F.count(F.lit(1)).alias("cn")))


# The same results stated in DuckDB SQL, for the tests.

_ARRIVED = """
WITH a AS (SELECT task_id, status_update_time, min(load_time) AS load_time FROM task_arrivals GROUP BY 1, 2),
v AS (SELECT DISTINCT t.task_id, t.status_update_time, t.source_id, t.task_status, t.task_schedule_type,
             t.task_create_time, a.load_time
      FROM tasks t JOIN a ON t.task_id = a.task_id AND t.status_update_time = a.status_update_time)
"""

ARRIVAL_LAG_SQL = _ARRIVED + """,
l AS (SELECT source_id, CAST(status_update_time AS DATE) AS dt,
             epoch_us(load_time - status_update_time) / 1000000.0 AS lag FROM v)
SELECT source_id, dt, count(*) AS versions, quantile_disc(lag, 0.5) AS lag_p50, quantile_disc(lag, 0.95) AS lag_p95,
       max(lag) AS lag_max
FROM l GROUP BY 1, 2
"""

CHANGE_FEED_SQL = _ARRIVED + """,
n AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY task_id, load_time ORDER BY status_update_time DESC) = 1),
m AS (SELECT *, max(status_update_time) OVER w AS before, arg_max(task_status, status_update_time) OVER w AS old
      FROM (SELECT task_id, load_time, status_update_time, coalesce(task_status, '~null') AS task_status FROM n)
      WINDOW w AS (PARTITION BY task_id ORDER BY load_time ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT task_id, load_time, CASE WHEN before IS NULL THEN 'insert' ELSE 'update' END AS change, status_update_time,
       nullif(task_status, '~null') AS task_status, nullif(old, '~null') AS previous_status
FROM m WHERE before IS NULL OR status_update_time > before
"""


COUNT_CORRECTIONS_SQL = _ARRIVED + """,
k AS (SELECT task_id, load_time, max(status_update_time) AS t, arg_max(coalesce(task_status, '~null'), status_update_time) AS s
      FROM v GROUP BY 1, 2),
c AS (SELECT task_id, load_time, max(t) OVER w AS t, arg_max(s, t) OVER w AS s, lead(load_time) OVER (PARTITION BY task_id ORDER BY load_time) AS gone
      FROM k WINDOW w AS (PARTITION BY task_id ORDER BY load_time ROWS UNBOUNDED PRECEDING)),
m AS (SELECT load_time, CAST(t AS DATE) AS dt, s, 1 AS n FROM c UNION ALL SELECT gone, CAST(t AS DATE), s, -1 FROM c WHERE gone IS NOT NULL),
d AS (SELECT load_time, dt, s, sum(n) AS delta FROM m GROUP BY 1, 2, 3)
SELECT load_time, dt, nullif(s, '~null') AS task_status, CAST(delta AS BIGINT) AS delta,
       CAST(sum(delta) OVER (PARTITION BY dt, s ORDER BY load_time) AS BIGINT) AS cn
FROM d WHERE delta <> 0
"""


MISSED_VERSIONS_SQL = """
WITH v AS (SELECT DISTINCT task_id, status_update_time AS t, task_status AS s FROM tasks WHERE status_update_time IS NOT NULL),
d AS (SELECT v.* FROM v SEMI JOIN task_arrivals a ON v.task_id = a.task_id AND v.t = a.status_update_time),
n AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY task_id ORDER BY t DESC) = 1),
l AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY task_id ORDER BY t DESC) = 1)
SELECT n.task_id, CASE WHEN l.t IS NULL THEN 'missing' ELSE 'outdated' END AS problem, n.t AS status_update_time, n.s AS task_status,
       l.t AS delivered_time, l.s AS delivered_status
FROM n LEFT JOIN l ON n.task_id = l.task_id WHERE l.t IS NULL OR n.t > l.t
"""


def late_periods_sql(published_at: datetime) -> str:
    return f"""
WITH a AS (SELECT task_id, status_update_time, min(load_time) AS load_time FROM task_arrivals GROUP BY 1, 2),
t AS (SELECT t.status_update_time AS s, t.task_status,
             coalesce(a.load_time > TIMESTAMP '{published_at.isoformat(sep=" ")}', false) AS late
      FROM tasks t LEFT JOIN a ON t.task_id = a.task_id AND t.status_update_time = a.status_update_time
      WHERE t.status_update_time IS NOT NULL),
k AS (SELECT 'day' AS time_type, strftime(s, '%Y-%m-%d') AS sta_time, * FROM t
      UNION ALL SELECT 'mon', strftime(s, '%Y-%m'), * FROM t
      UNION ALL SELECT 'week', CAST(year(s) AS VARCHAR) || CAST(weekofyear(s) AS VARCHAR), * FROM t
      UNION ALL SELECT 'hour', strftime(s, '%Y-%m-%d %H'), * FROM t),
f AS (SELECT time_type, statis_time FROM period_ledger GROUP BY 1, 2
      HAVING count(*) FILTER (WHERE status = 'none') = 0),
p AS (SELECT DISTINCT k.time_type, k.sta_time FROM k
      JOIN f ON k.time_type = f.time_type AND k.sta_time = f.statis_time WHERE k.late)
SELECT k.time_type, k.sta_time, k.task_status, d.dic_name, count(*) AS cn,
       count(*) FILTER (WHERE k.late) AS late_cn
FROM k JOIN p ON k.time_type = p.time_type AND k.sta_time = p.sta_time JOIN dict_codes d ON k.task_status = d.dic_code
GROUP BY 1, 2, 3, 4
"""


def daily_launches_sql(first: datetime, last: datetime) -> str:
    return _ARRIVED + f""",
d AS (SELECT DISTINCT statis_time AS sta_time FROM period_ledger WHERE time_type = 'day' AND status = 'none'),
launches AS (SELECT unnest(generate_series(TIMESTAMP '{first.isoformat(sep=" ")}',
                                           TIMESTAMP '{last.isoformat(sep=" ")}', INTERVAL 1 DAY)) AS launch_time),
r AS (SELECT d.sta_time, min(launch_time) AS launch_time FROM d JOIN launches
      ON d.sta_time < strftime(launch_time, '%Y-%m-%d') GROUP BY 1),
c AS (SELECT 'status' AS report, strftime(status_update_time, '%Y-%m-%d') AS sta_time, task_status AS code, load_time FROM v
      UNION ALL SELECT 'type', strftime(task_create_time, '%Y-%m-%d'), task_schedule_type, load_time FROM v)
SELECT c.report, c.sta_time, c.code, x.dic_name, r.launch_time, count(*) AS cn
FROM c JOIN r ON c.sta_time = r.sta_time AND c.load_time <= r.launch_time JOIN dict_codes x ON c.code = x.dic_code
GROUP BY 1, 2, 3, 4, 5
"""
