"""Alerts for tasks that wait or run without any update, kept right by a stream.

A queued or running version whose task has no later version within the
patience is stuck.  The stream keeps the versions of every task as state.
When one arrives, the alerts of its task are set anew, each with the moment at
which its time runs out, also when that moment is still to come.  An alert is
raised when that moment passes, by the clock alone: no further row and no
running stream is needed.  A version that comes in time, or late, takes back
the alerts that it disproves or says when the task moved on.

The same versions give the same alerts in any order, and a replayed batch
writes the same rows.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ingestlens.functions.times import ntz
from ingestlens.operators.current_state import T
from ingestlens.plans.publish import Warehouse
from ingestlens.session import cut_lineage
from ingestlens.streaming.tasks_stream import StreamRun

OPEN_STATUSES = ["0", "1"]


def schedule_alerts(versions: DataFrame, hours: float = 6.0) -> DataFrame:
    """The alerts of every task from its set of ``versions`` (structs ``t, task_status, source_id``).

    ``(task_id, since, source_id, task_status, alert_time, resolved_time)``; a
    task that is never stuck has one row without times.  Tasks that were never
    open give no row.
    """
    patience = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(hours * 3600).cast("decimal(18,6)"))
    order = versions.where(F.exists("versions", lambda v: v["task_status"].isin(OPEN_STATUSES))).select(
        "task_id", F.array_sort("versions").alias("v"))
    with_next = F.transform("v", lambda v, i: F.struct(v["t"].alias("since"), v["source_id"].alias("source_id"),
                                                       v["task_status"].alias("task_status"), (v["t"] + patience).alias("alert_time"),
                                                       F.get("v", i + 1)["t"].alias("resolved_time")))
    stuck = F.filter(with_next, lambda a: a["task_status"].isin(OPEN_STATUSES)
                     & (a["resolved_time"].isNull() | (a["resolved_time"] >= a["alert_time"])))
    return order.select("task_id", F.explode_outer(stuck).alias("a")).select("task_id", "a.*")


def stuck_task_alerts(wh: Warehouse, rows: DataFrame, run: StreamRun, hours: float = 6.0, table: str = "stream_stuck_alerts",
                      wait: bool = True) -> StreamingQuery:
    """Keep the alerts of all tasks, raised and to come, in ``table``; see :func:`raised_alerts`."""
    versions = (rows.where(F.col(T).isNotNull()).groupBy("task_id")
                .agg(F.collect_set(F.struct(F.col(T).alias("t"), "task_status", "source_id")).alias("versions")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        found = cut_lineage(schedule_alerts(batch, hours))  # the state is updated once, however often the rows are read
        wh.upsert_by_key(found, table, "task_id", lambda stored, new: stored.join(
            new.select("task_id").distinct(), "task_id", "left_anti").unionByName(new.where(F.col("since").isNotNull())))

    query = run.start(versions.writeStream.outputMode("update").foreachBatch(publish))
    if wait:
        query.awaitTermination()
    return query


def raised_alerts(wh: Warehouse, now: datetime, table: str = "stream_stuck_alerts") -> DataFrame:
    """The alerts whose time has run out at ``now``."""
    return wh.read(table).drop("_bucket").where(F.col("alert_time") <= ntz(now))


# The same result stated in DuckDB SQL, for the tests.

def stuck_alerts_sql(as_of: datetime) -> str:
    return f"""
WITH v AS (SELECT DISTINCT task_id, status_update_time AS since, source_id, task_status FROM tasks WHERE status_update_time IS NOT NULL),
n AS (SELECT *, lead(since) OVER (PARTITION BY task_id ORDER BY since) AS resolved_time FROM v)
SELECT task_id, since, source_id, task_status, since + INTERVAL 6 HOUR AS alert_time, resolved_time FROM n
WHERE task_status IN ('0', '1') AND (resolved_time IS NULL OR resolved_time >= since + INTERVAL 6 HOUR)
  AND since + INTERVAL 6 HOUR <= TIMESTAMP '{as_of.isoformat(sep=" ")}'
"""
