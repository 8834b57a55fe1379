"""How the tasks ran: incidents of each data source and tasks at work per hour.

Both views count every task once, by its current version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ingestlens.functions.times import seconds_between
from ingestlens.operators.current_state import T, TASK_CURRENT_STATE_SQL, current_state

HOUR_US = 3_600_000_000


def failure_incidents(tasks: DataFrame, min_failed: int = 3) -> DataFrame:
    """Unbroken runs of at least ``min_failed`` failed tasks per data source.

    ``(source_id, first_task_id, started, last_failure, failed, recovered,
    outage_hours)``.  The tasks of a source that share the number of completed
    tasks before them are one run of failures and the completed task that ends
    it, so runs are found by an aggregation.  That number is the completed
    tasks of earlier hours plus those earlier within the hour: no window holds
    more than one hour of a source, or one row per hour.
    """
    finished = (current_state(tasks.select("task_id", "source_id", "task_status", T))
                .where(F.col("task_status").isin("2", "3") & F.col(T).isNotNull())
                .select("task_id", "source_id", F.col(T).alias("t"), (F.col("task_status") == "2").alias("ok"),
                        F.to_date(T).alias("_d"), F.hour(T).alias("_h")))
    done = F.col("ok").cast("bigint")
    per_hour = finished.groupBy("source_id", "_d", "_h").agg(F.sum(done).alias("_n"))
    hours = Window.partitionBy("source_id").orderBy("_d", "_h").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_hour.select("source_id", "_d", "_h", F.coalesce(F.sum("_n").over(hours), F.lit(0)).alias("_off"))
    within = (Window.partitionBy("source_id", "_d", "_h").orderBy("t", "task_id")
              .rowsBetween(Window.unboundedPreceding, -1))
    runs = (finished.withColumn("_in", F.coalesce(F.sum(done).over(within), F.lit(0)))
            .join(offsets, ["source_id", "_d", "_h"])
            .groupBy("source_id", (F.col("_off") + F.col("_in")).alias("_run"))
            .agg(F.min(F.when(~F.col("ok"), F.struct("t", "task_id"))).alias("_first"),
                 F.max(F.when(~F.col("ok"), F.col("t"))).alias("last_failure"),
                 F.count(F.when(~F.col("ok"), 1)).alias("failed"),
                 F.max(F.when(F.col("ok"), F.col("t"))).alias("recovered")))
    return (runs.where(F.col("failed") >= min_failed)
            .select("source_id", F.col("_first.task_id").alias("first_task_id"), F.col("_first.t").alias("started"),
                    "last_failure", "failed", "recovered",
                    (seconds_between(F.col("_first.t"), F.col("recovered")) / 3600.0).alias("outage_hours")))


def failed_syncs(tasks: DataFrame) -> DataFrame:
    """Sync jobs whose last run failed and was never made good.

    ``(source_id, task_name, last_task_id, last_success, failures,
    failed_since, task_msg)``.  A sync job is a source and task name; its runs
    are the finished tasks, by time and id.  The last run and the last success
    are found by one aggregation; only failures of jobs that are still broken
    are then counted after that success.
    """
    runs = (current_state(tasks.select("task_id", "source_id", "task_name", "task_status", "task_msg", T))
            .where(F.col("task_status").isin("2", "3") & F.col("task_name").isNotNull() & F.col(T).isNotNull())
            .select("source_id", "task_name", F.struct(F.col(T).alias("t"), F.col("task_id").alias("id")).alias("run"),
                    (F.col("task_status") == "3").alias("failed"), "task_msg"))
    job = ["source_id", "task_name"]
    broken = (runs.groupBy(*job).agg(F.max(F.struct("run", "failed", "task_msg")).alias("last"),
                                     F.max(F.when(~F.col("failed"), F.col("run"))).alias("good")).where("last.failed"))
    since = (runs.where("failed").select(*job, "run").join(broken.select(*job, "good"), job)
             .where(F.col("good").isNull() | (F.col("run") > F.col("good")))
             .groupBy(*job).agg(F.count(F.lit(1)).alias("failures"), F.min("run.t").alias("failed_since")))
    return broken.join(since, job).select(*job, F.col("last.run.id").alias("last_task_id"), F.col("good.t").alias("last_success"),
                                          "failures", "failed_since", F.col("last.task_msg").alias("task_msg"))


def _moment(t: str) -> F.Column:
    """A wall-clock time as hours since 1970 and microseconds into the hour."""
    hours = F.datediff(F.to_date(t), F.lit("1970-01-01").cast("date")).cast("bigint") * 24 + F.hour(t)
    within = F.minute(t).cast("bigint") * 60_000_000 + (F.extract(F.lit("SECOND"), F.col(t)) * 1_000_000).cast("bigint")
    return F.struct(hours.alias("h"), within.cast("bigint").alias("us"))


def concurrent_tasks(tasks: DataFrame) -> DataFrame:
    """Tasks running at the same time in each clock hour.

    ``(sta_time, running_tasks, peak_tasks, busy_seconds)``.  Every start adds
    one running task and every end removes one.  Running sums inside an hour
    and, over one row per hour, between the hours give the level at any moment,
    so a task is never expanded into the hours it spans.
    """
    start, end = F.col("task_start_time"), F.col(T)
    ran = (current_state(tasks.select("task_id", "task_status", "task_start_time", T))
           .where(F.col("task_status").isin("2", "3") & (start < end)))
    steps = ran.select(F.explode(F.array(
        F.struct(_moment("task_start_time").alias("m"), F.lit(1).alias("up"), F.lit(0).alias("down")),
        F.struct(_moment(T).alias("m"), F.lit(0).alias("up"), F.lit(1).alias("down")))).alias("e"))
    moments = (steps.groupBy(F.col("e.m.h").alias("h"), F.col("e.m.us").alias("us"))
               .agg(F.sum("e.up").alias("up"), F.sum("e.down").alias("down")))
    net = F.col("up") - F.col("down")
    in_hour = Window.partitionBy("h").orderBy("us").rowsBetween(Window.unboundedPreceding, 0)
    hours = (moments.withColumn("level", F.sum(net).over(in_hour)).groupBy("h")
             .agg(F.sum("up").alias("up"), F.sum(net).alias("net"), F.max("level").alias("top"),
                  F.min("us").alias("first"), F.sum(F.when(F.col("us") == 0, F.col("down")).otherwise(0)).alias("gone"),
                  F.sum(net * (F.lit(HOUR_US) - F.col("us"))).alias("busy")))
    # One row per hour from here on, a short series, so unpartitioned windows are fine.
    series = Window.orderBy("h")
    before = F.coalesce(F.sum("net").over(series.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    levels = hours.select("*", before.alias("base"), F.lead("h").over(series).alias("next"))
    # At the start of an hour without a step at that very moment, the earlier level still holds.
    top = F.when(F.col("first") > 0, F.greatest("top", F.lit(0))).otherwise(F.col("top"))
    active = levels.select("h", (F.col("base") - F.col("gone") + F.col("up")).alias("running"),
                           (F.col("base") + top).alias("peak"),
                           (F.col("base") * F.lit(HOUR_US) + F.col("busy")).alias("busy"))
    after = F.col("base") + F.col("net")
    quiet = (levels.where((after > 0) & (F.col("next") > F.col("h") + 1))
             .select(F.explode(F.sequence(F.col("h") + 1, F.col("next") - 1)).alias("h"), after.alias("running"),
                     after.alias("peak"), (after * F.lit(HOUR_US)).alias("busy")))
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("h") / 24).cast("int")).cast("string")
    return (active.unionByName(quiet).where(F.col("running") > 0)
            .select(F.concat(day, F.lit(" "), F.lpad(F.pmod("h", F.lit(24)).cast("string"), 2, "0")).alias("sta_time"),
                    F.col("running").alias("running_tasks"), F.col("peak").alias("peak_tasks"),
                    (F.col("busy") / 1e6).alias("busy_seconds")))


# The same results stated in DuckDB SQL, for the tests.

FAILURE_INCIDENTS_SQL = f"""
WITH c AS ({TASK_CURRENT_STATE_SQL}),
f AS (SELECT source_id, task_id, status_update_time AS t, task_status AS s,
             count(*) FILTER (WHERE task_status = '2') OVER (PARTITION BY source_id
               ORDER BY status_update_time, task_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
             - (task_status = '2')::INT AS run
      FROM c WHERE task_status IN ('2', '3') AND status_update_time IS NOT NULL),
g AS (SELECT source_id, run, min(t) FILTER (WHERE s = '3') AS started, max(t) FILTER (WHERE s = '3') AS last_failure,
             count(*) FILTER (WHERE s = '3') AS failed, max(t) FILTER (WHERE s = '2') AS recovered,
             first(task_id ORDER BY t, task_id) FILTER (WHERE s = '3') AS first_task_id FROM f GROUP BY 1, 2)
SELECT source_id, first_task_id, started, last_failure, failed, recovered,
       epoch_us(recovered - started) / 3600000000.0 AS outage_hours FROM g WHERE failed >= 3
"""

FAILED_SYNCS_SQL = f"""
WITH c AS (SELECT * FROM ({TASK_CURRENT_STATE_SQL})
           WHERE task_status IN ('2', '3') AND task_name IS NOT NULL AND status_update_time IS NOT NULL),
r AS (SELECT *, row_number() OVER w AS n, count(*) OVER (PARTITION BY source_id, task_name) AS all_runs FROM c
      WINDOW w AS (PARTITION BY source_id, task_name ORDER BY status_update_time, task_id)),
g AS (SELECT source_id, task_name, max(n) FILTER (WHERE task_status = '2') AS good, max(status_update_time) FILTER (WHERE task_status = '2')
      AS last_success FROM r GROUP BY 1, 2),
l AS (SELECT * FROM r WHERE n = all_runs AND task_status = '3')
SELECT l.source_id, l.task_name, l.task_id AS last_task_id, g.last_success, count(*) AS failures,
       min(r.status_update_time) AS failed_since, l.task_msg
FROM l JOIN g ON l.source_id = g.source_id AND l.task_name = g.task_name
JOIN r ON l.source_id = r.source_id AND l.task_name = r.task_name AND r.n > coalesce(g.good, 0)
GROUP BY 1, 2, 3, 4, 7
"""

CONCURRENT_TASKS_SQL = f"""
WITH c AS ({TASK_CURRENT_STATE_SQL}),
r AS (SELECT task_id, task_start_time AS s, status_update_time AS e FROM c
      WHERE task_status IN ('2', '3') AND task_start_time < status_update_time),
x AS (SELECT *, unnest(generate_series(date_trunc('hour', s), e, INTERVAL 1 HOUR)) AS h FROM r),
o AS (SELECT h, greatest(s, h) AS s, least(e, h + INTERVAL 1 HOUR) AS e FROM x WHERE h < e),
d AS (SELECT h, t, sum(n) AS n FROM (SELECT h, s AS t, 1 AS n FROM o UNION ALL SELECT h, e, -1 FROM o) GROUP BY 1, 2),
p AS (SELECT h, max(l) AS peak FROM (SELECT h, sum(n) OVER (PARTITION BY h ORDER BY t) AS l FROM d) GROUP BY 1)
SELECT strftime(o.h, '%Y-%m-%d %H') AS sta_time, count(*) AS running_tasks, CAST(any_value(p.peak) AS BIGINT) AS peak_tasks,
       sum(epoch_us(o.e - o.s)) / 1000000.0 AS busy_seconds
FROM o JOIN p ON o.h = p.h GROUP BY 1
"""
