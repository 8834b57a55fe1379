"""What held when: validity of task versions, look-ups at any moment, and the
task update nearest to an event.

Histories are cut by month or by a few hours before they are sorted, and only
the last or first version of each part is carried over to its neighbours.  No
task and no data source is ever gathered into one sorted group.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ingestlens.functions.times import day_lit, seconds_between
from ingestlens.operators.arrivals import T, distinct_versions
from ingestlens.operators.text import LOG_EVENTS_SQL
from ingestlens.session import bounded_broadcast, cut_lineage

HELD = ["source_id", "task_status"]


def _month(t: str) -> Column:
    """Months since year 0."""
    return F.year(t) * 12 + F.month(t) - 1


def task_history(tasks: DataFrame) -> DataFrame:
    """Every version of a task with the time for which it held.

    ``(task_id, source_id, task_status, valid_from, valid_until)``; a version
    holds until the task's next one, the newest has no end.
    """
    versions = (tasks.where(F.col(T).isNotNull()).withColumn("_m", _month(T)).repartition("task_id", "_m")
                .groupBy("task_id", "_m", T).agg(F.first(F.struct(*HELD)).alias("_v")))
    in_month, months = Window.partitionBy("task_id", "_m").orderBy(T), Window.partitionBy("task_id").orderBy("_m")
    later = versions.groupBy("task_id", "_m").agg(F.min(T).alias("_first")).select(
        "task_id", "_m", F.lead("_first").over(months).alias("_later"))
    return (versions.withColumn("_next", F.lead(T).over(in_month)).join(later, ["task_id", "_m"])
            .select("task_id", "_v.*", F.col(T).alias("valid_from"), F.coalesce("_next", "_later").alias("valid_until")))


def state_at(history: DataFrame, asked: DataFrame) -> DataFrame:
    """``task_id, moment, source_id, task_status`` for every row of ``asked`` (``task_id,
    moment``), NULL where the task had no version yet."""
    version = F.struct("valid_from", *HELD)
    rows = (history.select("task_id", F.col("valid_from").alias("moment"), version.alias("_v"), F.lit(False).alias("_asked"))
            .unionByName(asked.select("task_id", "moment", F.lit(True).alias("_asked")), allowMissingColumns=True)
            .withColumn("_m", _month("moment")))
    in_month = Window.partitionBy("task_id", "_m").orderBy("moment", "_asked").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("task_id").orderBy("_m").rowsBetween(Window.unboundedPreceding, -1)
    carried = rows.groupBy("task_id", "_m").agg(F.max("_v").alias("_last")).select(
        F.col("task_id").alias("_id"), F.col("_m").alias("_month"), F.last("_last", ignorenulls=True).over(earlier).alias("_carried"))
    held = F.coalesce("_here", "_carried")
    return (rows.withColumn("_here", F.last("_v", ignorenulls=True).over(in_month)).where("_asked")
            .join(carried, F.col("task_id").eqNullSafe(F.col("_id")) & F.col("_m").eqNullSafe(F.col("_month")), "left")
            .select("task_id", "moment", *[held[c].alias(c) for c in HELD]))


def status_at_month_ends(history: DataFrame, first: date, last: date) -> DataFrame:
    """Tasks per data source and status at the end of every month from ``first`` to ``last``.

    ``(month, source_id, task_status, tasks)``.  A version adds a task in the
    month in which it begins to hold and takes it away in the month in which it
    ends; sums of these steps give the level of every month, so a task that
    stays as it is isn't counted month by month.
    """
    low, high = (day.year * 12 + day.month - 1 for day in (first, last))
    step = lambda t, n: F.struct(F.when(F.col(t).isNotNull(), F.greatest(_month(t), F.lit(low))).alias("m"), F.lit(n).alias("n"))
    steps = (history.select(*HELD, F.explode(F.array(step("valid_from", 1), step("valid_until", -1))).alias("s"))
             .where(F.col("s.m") <= high).groupBy(*HELD, "s.m").agg(F.sum("s.n").alias("n")))
    in_order = Window.partitionBy(*HELD).orderBy("m")
    levels = steps.select(*HELD, "m", F.sum("n").over(in_order.rowsBetween(Window.unboundedPreceding, 0)).alias("tasks"),
                          F.coalesce(F.lead("m").over(in_order), F.lit(high + 1)).alias("_next"))
    month = F.format_string("%04d-%02d", F.floor(F.col("m") / 12), F.col("m") % 12 + 1)
    return (levels.where("tasks > 0").withColumn("m", F.explode(F.sequence(F.col("m"), F.col("_next") - 1)))
            .select(month.alias("month"), *HELD, "tasks"))


def _small_letters(column: str) -> Column:
    return F.translate(column, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def nearest_updates(events: DataFrame, tasks: DataFrame, sources: DataFrame, hours: int = 6) -> DataFrame:
    """Each log event with the update of its data source that is nearest in time.

    ``(event_time, level, source_name, logged_task_id, task_id, task_status,
    status_update_time, gap_seconds)``, the last four NULL if no update lies
    within ``hours``.  Of equally near updates the earlier counts, then the
    smallest task id.  Time is cut into parts as long as the reach: an event
    sees its own part, the last update of the part before and the first of the
    part after.  Sources are matched by name, ignoring the case of A-Z.

    Events see few parts of few sources, unless they are very many.  Then the
    other task rows are dropped before any is shuffled.
    """
    def part(t: str) -> Column:
        return F.floor((F.datediff(F.to_date(t), day_lit("1970-01-01")) * 24 + F.hour(t)) / hours)

    events = cut_lineage(events.select("event_time", "level", "source_name", "task_id"))  # lines are parsed once
    asked = events.select(_small_letters("source_name").alias("_name"), part("event_time").alias("_part"),
                          F.col("event_time").alias("_t"), F.lit(True).alias("_asked"),
                          F.struct("event_time", "level", "source_name", F.col("task_id").alias("logged_task_id")).alias("_event"))
    cells = asked.select("_name", F.explode(F.sequence(F.col("_part") - 1, F.col("_part") + 1)).alias("_part")).distinct()
    named = bounded_broadcast(sources.select("source_id", _small_letters("source_name").alias("_name")).distinct())
    few = bounded_broadcast(cells)

    def seen(rows: DataFrame) -> DataFrame:
        return rows.join(named, "source_id").withColumn("_part", part(T)).join(few, ["_name", "_part"], "left_semi")

    if few is not cells:
        tasks = seen(tasks).select(*tasks.columns)
    updates = (seen(distinct_versions(tasks, HELD)).groupBy("_name", "_part", F.col(T).alias("_t"))
               .agg(F.min(F.struct("task_id", "task_status")).alias("_w"))
               .select("_name", "_part", "_t", F.struct(F.col("_t").alias("t"), "_w.task_id", "_w.task_status").alias("_v")))
    ends = (updates.groupBy("_name", "_part").agg(F.min("_v").alias("first"), F.max("_v").alias("last"))
            .select("_name", F.explode(F.array(F.struct((F.col("_part") - 1).alias("p"), F.col("first").alias("v")),
                                               F.struct((F.col("_part") + 1).alias("p"), F.col("last").alias("v")))).alias("e"))
            .select("_name", F.col("e.p").alias("_part"), F.col("e.v.t").alias("_t"), F.col("e.v").alias("_v")))
    rows = updates.unionByName(ends).withColumn("_asked", F.lit(False)).unionByName(asked, allowMissingColumns=True)
    order = Window.partitionBy("_name", "_part").orderBy("_t", "_asked")
    near = (rows.withColumn("_before", F.last("_v", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("_after", F.first("_v", ignorenulls=True).over(order.rowsBetween(0, Window.unboundedFollowing)))
            .where("_asked"))
    back, ahead = seconds_between(F.col("_before.t"), F.col("_t")), seconds_between(F.col("_t"), F.col("_after.t"))
    best = F.when(back <= F.coalesce(ahead, back), F.col("_before")).otherwise(F.coalesce("_after", "_before"))
    reach = F.when(F.least(back, ahead) <= hours * 3600, best)
    return (near.select("_event.*", reach.alias("_v"))
            .select("event_time", "level", "source_name", "logged_task_id", "_v.task_id", "_v.task_status", F.col("_v.t").alias(T),
                    seconds_between(F.col("event_time"), F.col("_v.t")).alias("gap_seconds")))


# The same results stated in DuckDB SQL, for the tests.

def month_ends_sql(first: date, last: date) -> str:
    return f"""
WITH v AS (SELECT DISTINCT task_id, status_update_time AS t, source_id, task_status FROM tasks WHERE status_update_time IS NOT NULL),
m AS (SELECT CAST(unnest(generate_series(DATE '{first}', DATE '{last}', INTERVAL 1 MONTH)) AS DATE) AS d),
h AS (SELECT m.d, v.* FROM v JOIN m ON v.t < m.d + INTERVAL 1 MONTH
      QUALIFY row_number() OVER (PARTITION BY m.d, v.task_id ORDER BY v.t DESC) = 1)
SELECT strftime(d, '%Y-%m') AS month, source_id, task_status, count(*) AS tasks FROM h GROUP BY 1, 2, 3
"""


NEAREST_UPDATES_SQL = f"""
WITH e AS (SELECT row_number() OVER () AS n, * FROM ({LOG_EVENTS_SQL})),
v AS (SELECT DISTINCT t.task_id, t.task_status, t.status_update_time AS t, lower(s.source_name) AS name
      FROM tasks t JOIN datasources s ON t.source_id = s.source_id WHERE t.status_update_time IS NOT NULL),
c AS (SELECT e.n, v.* FROM e JOIN v ON e.source_name = v.name
      AND v.t BETWEEN e.event_time - INTERVAL 6 HOUR AND e.event_time + INTERVAL 6 HOUR
      QUALIFY row_number() OVER (PARTITION BY e.n ORDER BY abs(epoch_us(v.t - e.event_time)), v.t, v.task_id) = 1)
SELECT e.event_time, e.level, e.source_name, e.task_id AS logged_task_id, c.task_id, c.task_status, c.t AS status_update_time,
       epoch_us(c.t - e.event_time) / 1000000.0 AS gap_seconds
FROM e LEFT JOIN c ON e.n = c.n
"""
