"""Labelled period counts: task rows per code label per hour, day, week or month.

The dashboards count task rows per status (by last status update) and per
schedule type (by creation or start time).  A code is labelled through the
shared dictionary with an exact equality join, so NULL and unlisted codes drop
out and a code listed under two labels yields a row for each label.

Plan shape: one scan that reads only the time and code columns, a partial
(map-side) hash aggregation on fixed-width period parts, one small shuffle,
and the dictionary join applied to the aggregated rows, where it is cheap.
Counting before labelling is exact because every label of a code receives
the code's whole count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ingestlens.functions.periods import grain_parts, key_from_parts
from ingestlens.session import bounded_broadcast


def label(agg: DataFrame, codes: DataFrame, code_col: str,
          label_col: str = "dic_name") -> DataFrame:
    """Inner-join aggregated rows to the label dictionary on ``code_col``.

    The dictionary is not deduplicated: a code listed twice gives two rows.
    """
    dictionary = codes.select(F.col("dic_code"), F.col("dic_name").alias(label_col))
    joined = agg.join(bounded_broadcast(dictionary), agg[code_col] == F.col("dic_code"), "inner")
    return joined.drop("dic_code")


def period_counts(facts: DataFrame, codes: DataFrame, time_col: str, code_col: str,
                  grain: str, date_key: bool = False) -> DataFrame:
    """Rows per (period, code, label) over every period present.

    Returns ``(sta_time, <code_col>, dic_name, cn)``.  ``sta_time`` is the
    period key string of :mod:`ingestlens.functions.periods`; with
    ``date_key=True`` a day grain is returned as a DATE instead.  Rows with a
    NULL time are not counted.
    """
    t = F.col(time_col)
    agg = (facts.where(t.isNotNull())
           .groupBy(*grain_parts(grain, t), F.col(code_col))
           .agg(F.count(F.lit(1)).alias("cn")))
    key = F.col("_d") if (grain == "day" and date_key) else key_from_parts(grain)
    keyed = agg.select(key.alias("sta_time"), F.col(code_col), F.col("cn"))
    return label(keyed, codes, code_col).select("sta_time", code_col, "dic_name", "cn")


def status_counts(tasks: DataFrame, codes: DataFrame, grain: str) -> DataFrame:
    """Task rows per status label by the period of their last status update."""
    return period_counts(tasks, codes, "status_update_time", "task_status", grain,
                         date_key=(grain == "day"))


def type_counts(tasks: DataFrame, codes: DataFrame, grain: str,
                time_col: str = "task_create_time") -> DataFrame:
    """Task rows per schedule-type label by creation (or start) period."""
    return period_counts(tasks, codes, time_col, "task_schedule_type", grain,
                         date_key=(grain == "day"))


def source_type_counts(tasks: DataFrame, codes: DataFrame, grain: str) -> DataFrame:
    """Task rows per source-type label by the period of their last status update."""
    return period_counts(tasks, codes, "status_update_time", "datasource_type", grain,
                         date_key=(grain == "day"))


def _counts_sql(time_col: str, code_col: str, key_sql: str) -> str:
    key = key_sql.format(t=f"t.{time_col}")
    return (
        f"SELECT {key} AS sta_time, t.{code_col} AS {code_col}, d.dic_name, "
        f"CAST(count(*) AS BIGINT) AS cn\n"
        f"FROM tasks t JOIN dict_codes d ON t.{code_col} = d.dic_code\n"
        f"WHERE t.{time_col} IS NOT NULL\n"
        f"GROUP BY 1, 2, 3")


# The same counts stated in DuckDB SQL for the tests: join first, then group, written
# independently of the aggregate-then-label plan above.
_DAY_DATE = "CAST({t} AS DATE)"
_MON = "strftime({t}, '%Y-%m')"
_HOUR = "strftime({t}, '%Y-%m-%d %H')"
_WEEK = "CAST(year({t}) AS VARCHAR) || CAST(weekofyear({t}) AS VARCHAR)"
_ISO_WEEK = "CAST(isoyear({t}) AS VARCHAR) || lpad(CAST(weekofyear({t}) AS VARCHAR), 2, '0')"

STATUS_BY_DAY_SQL = _counts_sql("status_update_time", "task_status", _DAY_DATE)
STATUS_BY_MONTH_SQL = _counts_sql("status_update_time", "task_status", _MON)
STATUS_BY_WEEK_SQL = _counts_sql("status_update_time", "task_status", _WEEK)
STATUS_BY_HOUR_SQL = _counts_sql("status_update_time", "task_status", _HOUR)
STATUS_BY_ISO_WEEK_SQL = _counts_sql("status_update_time", "task_status", _ISO_WEEK)
TYPE_BY_DAY_SQL = _counts_sql("task_create_time", "task_schedule_type", _DAY_DATE)
TYPE_BY_MONTH_SQL = _counts_sql("task_create_time", "task_schedule_type", _MON)
TYPE_BY_WEEK_SQL = _counts_sql("task_create_time", "task_schedule_type", _WEEK)
TYPE_BY_HOUR_SQL = _counts_sql("task_create_time", "task_schedule_type", _HOUR)
TYPE_STARTED_BY_DAY_SQL = _counts_sql("task_start_time", "task_schedule_type", _DAY_DATE)
TYPE_STARTED_BY_MONTH_SQL = _counts_sql("task_start_time", "task_schedule_type", _MON)
TYPE_STARTED_BY_WEEK_SQL = _counts_sql("task_start_time", "task_schedule_type", _WEEK)
TYPE_STARTED_BY_HOUR_SQL = _counts_sql("task_start_time", "task_schedule_type", _HOUR)
SOURCE_TYPE_BY_MONTH_SQL = _counts_sql("status_update_time", "datasource_type", _MON)
