"""The ledger of reporting periods and the counts of pending periods.

A ledger row ``(time_type, statis_time, status, info)`` names a period of one
grain; status ``'none'`` means the period still has to be reported.  Ledger
updates return a new DataFrame with the same rows in the same multiplicity;
writing it and replacing the stored ledger is left to
:mod:`ingestlens.plans.publish`.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestlens.functions.periods import GRAINS, key_bounds, keys_from_hour
from ingestlens.functions.times import in_range
from ingestlens.operators.counts import label
from ingestlens.session import bounded_broadcast

PENDING = "none"
DONE = "successfull"
KEY = ["time_type", "statis_time"]


def periods_frame(spark: SparkSession, periods: list[tuple[str, str]]) -> DataFrame:
    """A small DataFrame of ``(time_type, statis_time)`` pairs."""
    return spark.createDataFrame(periods, "time_type string, statis_time string")


def pending_periods(ledger: DataFrame, grains: tuple[str, ...] = GRAINS,
                    pending_status: str = PENDING) -> DataFrame:
    """Distinct periods of ``grains`` with some row whose status is exactly pending."""
    return (ledger.where((F.col("status") == pending_status) & F.col("time_type").isin(*grains))
            .select(*KEY).distinct())


def finished_periods(ledger: DataFrame, grains: tuple[str, ...] = GRAINS,
                     pending_status: str = PENDING) -> DataFrame:
    """Periods of ``grains`` that have ledger rows, none of them pending."""
    pending = F.coalesce(F.col("status") == pending_status, F.lit(False)).cast("int")
    return (ledger.where(F.col("time_type").isin(*grains)).groupBy(*KEY).agg(F.max(pending).alias("_p"))
            .where("_p = 0").select(*KEY))


def next_pending(ledger: DataFrame, pending_status: str = PENDING) -> DataFrame:
    """Per time_type, the smallest pending ``statis_time`` compared as text."""
    return (ledger.where(F.col("status") == pending_status)
            .groupBy("time_type").agg(F.min("statis_time").alias("statis_time")))


def oldest_pending(ledger: DataFrame, grains: tuple[str, ...] = GRAINS,
                   pending_status: str = PENDING) -> DataFrame:
    """The period one launch of a report reports: the oldest pending per grain."""
    return next_pending(ledger.where(F.col("time_type").isin(*grains)), pending_status)


def _mark(ledger: DataFrame, periods: DataFrame, status: F.Column | None, info: str) -> DataFrame:
    hits = bounded_broadcast(periods.select(*KEY).distinct().withColumn("_hit", F.lit(True)))
    joined = ledger.join(hits, KEY, "left")
    hit = F.col("_hit").isNotNull()
    new_status = F.col("status") if status is None else F.when(hit, status).otherwise(F.col("status"))
    return joined.select("time_type", "statis_time", new_status.alias("status"),
                         F.when(hit, F.lit(info)).otherwise(F.col("info")).alias("info"))


def note(ledger: DataFrame, periods: DataFrame, info: str) -> DataFrame:
    """Set ``info`` on the rows of ``periods``; their status stays as it is."""
    return _mark(ledger, periods, None, info)


def complete(ledger: DataFrame, periods: DataFrame, info: str = "done",
             done_status: str = DONE) -> DataFrame:
    """Mark the rows of ``periods`` done with ``info``; other rows unchanged."""
    return _mark(ledger, periods, F.lit(done_status), info)


def reopen(ledger: DataFrame, periods: DataFrame, info: str) -> DataFrame:
    """Set the rows of ``periods`` back to pending, with ``info`` as the reason."""
    return _mark(ledger, periods, F.lit(PENDING), info)


def conflicts(ledger: DataFrame, pending_status: str = PENDING) -> DataFrame:
    """Periods whose ledger rows disagree on their status.

    ``(time_type, statis_time, ledger_rows, statuses, pending)``: the number of
    rows of the period, its distinct statuses sorted and joined with ``,``, and
    whether one of them is pending (so the reports will pick the period up
    again).  Only periods with more than one distinct status are returned.
    """
    per_status = ledger.groupBy(*KEY, "status").agg(F.count(F.lit(1)).alias("_n"))
    per_period = per_status.groupBy(*KEY).agg(
        F.sum("_n").cast("bigint").alias("ledger_rows"),
        F.count(F.lit(1)).alias("_k"),
        F.array_sort(F.collect_list("status")).alias("_s"),
        F.max((F.col("status") == pending_status).cast("int")).alias("_p"))
    return (per_period.where(F.col("_k") > 1)
            .select(*KEY, "ledger_rows", F.concat_ws(",", "_s").alias("statuses"),
                    (F.col("_p") == 1).alias("pending")))


def _hourly(facts: DataFrame, time_col: str, code_col: str) -> DataFrame:
    t = F.col(time_col)
    return (facts.where(t.isNotNull())
            .groupBy(F.to_date(t).alias("_d"), F.hour(t).alias("_h"), F.col(code_col))
            .agg(F.count(F.lit(1)).alias("cn")))


def _expand_grains(hourly: DataFrame, code_col: str | None) -> DataFrame:
    keys = keys_from_hour("_d", "_h")
    periods = F.array(*[F.struct(F.lit(g).alias("time_type"), keys[g].alias("statis_time")) for g in GRAINS])
    cols = [code_col] if code_col else []
    return (hourly.select(F.explode(periods).alias("p"), *cols, "cn")
            .groupBy("p.time_type", "p.statis_time", *cols).agg(F.sum("cn").alias("cn")))


def time_ranges(periods: DataFrame, most: int = 16) -> list[tuple[datetime, datetime]]:
    """Separate ``[start, end)`` ranges that cover a set of periods.

    They become a range filter that the scan pushes into the Parquet reader, so
    an old pending hour does not make a report read everything since.  Beyond
    ``most`` ranges those closest together are joined, which only reads more.
    The bounds are as many as the ledger's periods, a list the calendar limits.
    """
    start, end = key_bounds("time_type", "statis_time")
    bounds = periods.select(start.alias("s"), end.alias("e")).where("s IS NOT NULL AND e IS NOT NULL").distinct()
    merged: list[tuple[datetime, datetime]] = []
    for s, e in sorted(tuple(r) for r in bounds.collect()):
        if merged and s <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(e, merged[-1][1]))
        else:
            merged.append((s, e))
    gaps = sorted(range(1, len(merged)), key=lambda i: merged[i][0] - merged[i - 1][1], reverse=True)
    cuts = [0, *sorted(gaps[:most - 1]), len(merged)]
    return [(merged[a][0], merged[b - 1][1]) for a, b in zip(cuts, cuts[1:]) if a < b]


def period_rows(facts: DataFrame, time_col: str, code_col: str) -> DataFrame:
    """Rows per period of every grain and code: ``(time_type, statis_time, <code_col>, cn)``."""
    return _expand_grains(_hourly(facts, time_col, code_col), code_col)


def pending_counts(facts: DataFrame, codes: DataFrame, periods: DataFrame,
                   time_col: str, code_col: str) -> DataFrame:
    """Labelled counts for exactly the given periods, any mix of grains.

    Returns ``(time_type, sta_time, <code_col>, dic_name, cn)``.  The scan is
    limited to the periods' time ranges; rows are counted per hour and
    code, each hour is expanded to its day, month, week and hour keys, and the
    keys are semi-joined to the periods (broadcast after a size check) before
    labelling.  Any number of pending periods costs one scan.
    """
    per_period = period_rows(in_range(facts, time_col, *time_ranges(periods)), time_col, code_col)
    wanted = bounded_broadcast(periods.select(*KEY).distinct())
    kept = per_period.join(wanted, KEY, "left_semi")
    return (label(kept, codes, code_col)
            .select("time_type", F.col("statis_time").alias("sta_time"), code_col, "dic_name", "cn"))


def missing_periods(tasks: DataFrame, ledger: DataFrame, start: datetime, end: datetime,
                    time_col: str = "status_update_time") -> DataFrame:
    """Periods that have task rows in ``[start, end)`` but no ledger row at all.

    ``(time_type, statis_time, task_rows)``; ledger rows match whatever their
    status.
    """
    t = F.col(time_col)
    rows = in_range(tasks, time_col, (start, end))
    hourly = rows.groupBy(F.to_date(t).alias("_d"), F.hour(t).alias("_h")).agg(F.count(F.lit(1)).alias("cn"))
    per_period = _expand_grains(hourly, None)
    known = ledger.select(*KEY).distinct()
    return (per_period.join(known, KEY, "left_anti")
            .select("time_type", "statis_time", F.col("cn").cast("bigint").alias("task_rows")))


# The same results stated in DuckDB SQL, for the tests.

LEDGER_CONFLICTS_SQL = """
SELECT time_type, statis_time, CAST(count(*) AS BIGINT) AS ledger_rows,
       array_to_string(list_sort(list(DISTINCT status)), ',') AS statuses,
       bool_or(status = 'none') AS pending
FROM period_ledger GROUP BY 1, 2 HAVING count(DISTINCT status) > 1
"""

NEXT_PENDING_PERIOD_SQL = """
SELECT time_type, min(statis_time) AS statis_time FROM period_ledger WHERE status = 'none' GROUP BY 1
"""

_TASK_KEYS = """
  SELECT 'day' AS time_type, strftime({t}, '%Y-%m-%d') AS statis_time, * FROM tasks WHERE {t} IS NOT NULL
  UNION ALL SELECT 'mon', strftime({t}, '%Y-%m'), * FROM tasks WHERE {t} IS NOT NULL
  UNION ALL SELECT 'hour', strftime({t}, '%Y-%m-%d %H'), * FROM tasks WHERE {t} IS NOT NULL
  UNION ALL SELECT 'week', CAST(year({t}) AS VARCHAR) || CAST(weekofyear({t}) AS VARCHAR), * FROM tasks
  WHERE {t} IS NOT NULL"""


def _pending_counts_sql(periods_sql: str, time_col: str, code_col: str) -> str:
    keyed = _TASK_KEYS.format(t=time_col)
    return f"""
WITH p AS ({periods_sql}),
k AS ({keyed})
SELECT k.time_type, k.statis_time AS sta_time, k.{code_col}, d.dic_name, CAST(count(*) AS BIGINT) AS cn
FROM k JOIN p ON k.time_type = p.time_type AND k.statis_time = p.statis_time
JOIN dict_codes d ON k.{code_col} = d.dic_code
GROUP BY 1, 2, 3, 4
"""


_PENDING = ("SELECT DISTINCT time_type, statis_time FROM period_ledger "
            "WHERE status = 'none' AND time_type IN ('day', 'mon', 'week', 'hour')")
_OLDEST = ("SELECT time_type, min(statis_time) AS statis_time FROM period_ledger "
           "WHERE status = 'none' AND time_type IN ('day', 'mon', 'week', 'hour') GROUP BY 1")

STATUS_REPORT_SQL = _pending_counts_sql(_PENDING, "status_update_time", "task_status")
TYPE_REPORT_SQL = _pending_counts_sql(_PENDING, "task_create_time", "task_schedule_type")
OLDEST_PENDING_COUNTS_SQL = _pending_counts_sql(_OLDEST, "status_update_time", "task_status")


def ledger_update_sql(periods: list[tuple[str, str]], status: str | None, info: str) -> str:
    values = ", ".join(f"('{a}', '{b}')" for a, b in periods)
    new_status = ("l.status" if status is None else
                  f"CASE WHEN p.time_type IS NOT NULL THEN '{status}' ELSE l.status END")
    return f"""
WITH p AS (SELECT DISTINCT * FROM (VALUES {values}) AS v(time_type, statis_time))
SELECT l.time_type, l.statis_time, {new_status} AS status,
       CASE WHEN p.time_type IS NOT NULL THEN '{info}' ELSE l.info END AS info
FROM period_ledger l LEFT JOIN p ON l.time_type = p.time_type AND l.statis_time = p.statis_time
"""


def missing_periods_sql(start: datetime, end: datetime) -> str:
    s, e = start.isoformat(sep=" "), end.isoformat(sep=" ")
    keyed = _TASK_KEYS.format(t="status_update_time")
    return f"""
WITH k AS ({keyed})
SELECT k.time_type, k.statis_time, CAST(count(*) AS BIGINT) AS task_rows FROM k
WHERE status_update_time >= TIMESTAMP '{s}' AND status_update_time < TIMESTAMP '{e}'
  AND NOT EXISTS (SELECT 1 FROM period_ledger l WHERE l.time_type = k.time_type AND l.statis_time = k.statis_time)
GROUP BY 1, 2
"""
