"""Current state of each task, from snapshot rows that hold several versions.

A task may appear as earlier versions (an older status update) and as exact
copies.  The current row is the version with the greatest
``status_update_time``, a NULL time counting as older than any time; rows
equal in (task_id, status_update_time) are copies, so the choice is unique.

The reduction is an aggregation, not a window: ``max`` over a struct that leads
with the ordering key is combined map-side, so a task id with very many rows
is folded inside each partition before the shuffle instead of landing whole
in one task.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ingestlens.functions.times import ntz, seconds_between
from ingestlens.operators.counts import label
from ingestlens.sources.tables import TASK_COLUMNS

T = "status_update_time"


def _version_key(df: DataFrame, columns: list[str]) -> F.Column:
    rest = [c for c in columns if c not in ("task_id", T)]
    return F.struct(F.col(T).isNotNull().alias("_has_time"), F.col(T).alias(T),
                    *[F.col(c) for c in rest])


def current_state(tasks: DataFrame) -> DataFrame:
    """One row per ``task_id``: its latest version, all columns unchanged."""
    cols = tasks.columns
    latest = (tasks.groupBy("task_id")
              .agg(F.max(_version_key(tasks, cols)).alias("_v")))
    return latest.select(*[F.col("task_id") if c == "task_id" else F.col(f"_v.{c}").alias(c)
                           for c in cols])


def merge_latest(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch of task rows into a current-state table by ``task_id``.

    A task missing from ``target`` is inserted with its latest batch version;
    a present one is replaced when that version is newer (greater time, or the
    stored time is NULL and the new one is not).  Equal versions keep the
    stored row, so merging the same batch again changes nothing.  Because the
    rule is "keep the greatest version", the merge is the current state of the
    union, computed with one map-side-combined aggregation.
    """
    cols = target.columns
    both = target.select(*cols).unionByName(batch.select(*cols))
    return current_state(both)


def stuck_tasks(tasks: DataFrame, as_of: datetime, hours: float = 6.0) -> DataFrame:
    """Tasks whose current state is queued or running for at least ``hours``.

    Returns ``(task_id, source_id, task_status, status_update_time,
    stale_hours)``, ``stale_hours`` being the time from the last update to
    ``as_of`` in hours.
    """
    cur = current_state(tasks.select("task_id", "source_id", "task_status", T))
    cutoff = ntz(as_of - timedelta(hours=hours))
    # Difference of two wall-clock times, free of any session time zone.
    stale = seconds_between(F.col(T), ntz(as_of))
    return (cur.where(F.col("task_status").isin("0", "1") & F.col(T).isNotNull() & (F.col(T) <= cutoff))
            .select("task_id", "source_id", "task_status", T,
                    (stale / F.lit(3600.0)).alias("stale_hours")))


def current_status_by_day(tasks: DataFrame, codes: DataFrame) -> DataFrame:
    """Status label counts per day over one current row per task."""
    cur = current_state(tasks.select("task_id", "task_status", T))
    agg = (cur.where(F.col(T).isNotNull())
           .groupBy(F.to_date(T).alias("sta_time"), "task_status")
           .agg(F.count(F.lit(1)).alias("cn")))
    return label(agg, codes, "task_status").select("sta_time", "task_status", "dic_name", "cn")


def status_transitions(tasks: DataFrame) -> DataFrame:
    """Counts of consecutive status pairs across each task's versions.

    Versions are the distinct (task_id, time) rows with a time, in time order;
    each consecutive pair is a transition, also between equal statuses.  Pairs
    are found within each month of a task, then between the last version of a
    month and the first of the task's next one, so a task with very many
    versions is never gathered into one window.
    """
    month = (F.year(T) * 12 + F.month(T)).alias("_m")
    versions = (tasks.where(F.col(T).isNotNull()).select("task_id", month, T, "task_status")
                .repartition("task_id", "_m").groupBy("task_id", "_m", T)
                .agg(F.first("task_status").alias("s")))
    in_month = Window.partitionBy("task_id", "_m").orderBy(T)
    months = Window.partitionBy("task_id").orderBy("_m")
    version = F.struct(F.col(T), F.col("s"))
    inner = versions.select(F.lag(F.struct("s")).over(in_month).alias("_from"), F.struct("s").alias("_to"))
    edges = (versions.groupBy("task_id", "_m").agg(F.min(version).alias("_first"), F.max(version).alias("_last"))
             .select(F.lag(F.struct(F.col("_last.s").alias("s"))).over(months).alias("_from"),
                     F.struct(F.col("_first.s").alias("s")).alias("_to")))
    return (inner.unionByName(edges).where(F.col("_from").isNotNull())
            .groupBy(F.col("_from.s").alias("from_status"), F.col("_to.s").alias("to_status"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("cnt")))


# The same results stated in DuckDB SQL, for the tests.

_COLS = ", ".join(TASK_COLUMNS)

TASK_CURRENT_STATE_SQL = f"""
SELECT DISTINCT {_COLS} FROM (
  SELECT *, rank() OVER (PARTITION BY task_id ORDER BY status_update_time DESC NULLS LAST) AS rk
  FROM tasks) WHERE rk = 1
"""


def stuck_tasks_sql(as_of: datetime) -> str:
    r = as_of.isoformat(sep=" ")
    return f"""
WITH c AS ({TASK_CURRENT_STATE_SQL})
SELECT task_id, source_id, task_status, status_update_time,
       epoch_us(TIMESTAMP '{r}' - status_update_time) / 3600000000.0 AS stale_hours
FROM c WHERE task_status IN ('0', '1') AND status_update_time IS NOT NULL
  AND status_update_time <= TIMESTAMP '{r}' - INTERVAL 6 HOUR
"""


CURRENT_STATUS_BY_DAY_SQL = f"""
WITH c AS ({TASK_CURRENT_STATE_SQL})
SELECT CAST(c.status_update_time AS DATE) AS sta_time, c.task_status, d.dic_name, CAST(count(*) AS BIGINT) AS cn
FROM c JOIN dict_codes d ON c.task_status = d.dic_code
WHERE c.status_update_time IS NOT NULL GROUP BY 1, 2, 3
"""

STATUS_TRANSITIONS_SQL = """
WITH v AS (SELECT DISTINCT task_id, status_update_time, task_status FROM tasks WHERE status_update_time IS NOT NULL),
p AS (SELECT lag(task_status) OVER w AS from_status, task_status AS to_status, row_number() OVER w AS rn
      FROM v WINDOW w AS (PARTITION BY task_id ORDER BY status_update_time))
SELECT from_status, to_status, CAST(count(*) AS BIGINT) AS cnt FROM p WHERE rn > 1 GROUP BY 1, 2
"""


def task_state_upsert_sql(split: datetime) -> str:
    s = split.isoformat(sep=" ")
    return f"""
WITH target AS (
  SELECT DISTINCT {_COLS} FROM (
    SELECT *, rank() OVER (PARTITION BY task_id ORDER BY status_update_time DESC NULLS LAST) AS rk
    FROM tasks WHERE status_update_time < TIMESTAMP '{s}') WHERE rk = 1),
batch AS (
  SELECT DISTINCT {_COLS} FROM (
    SELECT *, rank() OVER (PARTITION BY task_id ORDER BY status_update_time DESC NULLS LAST) AS rk
    FROM tasks WHERE status_update_time IS NULL OR status_update_time >= TIMESTAMP '{s}') WHERE rk = 1)
SELECT b.* FROM batch b LEFT JOIN target t USING (task_id)
WHERE t.task_id IS NULL OR t.status_update_time IS NULL
   OR (b.status_update_time IS NOT NULL AND b.status_update_time > t.status_update_time)
UNION ALL
SELECT t.* FROM target t LEFT JOIN batch b USING (task_id)
WHERE b.task_id IS NOT NULL AND NOT (t.status_update_time IS NULL
   OR (b.status_update_time IS NOT NULL AND b.status_update_time > t.status_update_time))
UNION ALL
SELECT t.* FROM target t WHERE task_id NOT IN (SELECT task_id FROM batch)
"""
