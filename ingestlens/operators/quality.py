"""Data-quality views of the raw task table: dirty-case counts, dictionary
coverage and row-level validation with a quarantine reason.

Dictionary checks run on the distinct code combinations (a small aggregate of
the task table), or as broadcast joins against the few dictionary codes, so
the task table is scanned once and never shuffled for them.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ingestlens.functions.times import ntz
from ingestlens.session import bounded_broadcast

T = "status_update_time"
CODE_COLUMNS = ["task_status", "task_schedule_type", "datasource_type"]

CHECKS = ["rows", "exact_repeats", "repeated_task_id", "null_task_status",
          "null_status_update_time", "null_task_in_size", "negative_task_in_size",
          "zero_task_in_size", "unknown_task_status", "unknown_schedule_type",
          "unknown_datasource_type", "future_update"]


def _code_set(codes: DataFrame) -> DataFrame:
    return bounded_broadcast(codes.select(F.col("dic_code")).distinct())


def _mark_known(df: DataFrame, codes: DataFrame, col: str, flag: str) -> DataFrame:
    known = _code_set(codes).select(F.col("dic_code").alias(f"_{flag}_code"), F.lit(True).alias(flag))
    return (df.join(known, df[col] == known[f"_{flag}_code"], "left")
            .drop(f"_{flag}_code").fillna(False, subset=[flag]))


def quality_summary(tasks: DataFrame, codes: DataFrame, future_after: datetime) -> DataFrame:
    """Twelve ``(check_name, row_count)`` rows, always all of them.

    ``exact_repeats`` is rows minus distinct rows.  Rows that agree on
    (task_id, status_update_time) are copies of each other, so distinct rows
    are counted on that pair where the time is set and on whole rows where it
    is NULL; ``repeated_task_id`` is rows minus distinct task ids.
    """
    t = F.col(T)
    size = F.col("task_in_size")
    by_codes = tasks.groupBy(*CODE_COLUMNS).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(t.isNull()).alias("null_status_update_time"),
        F.count_if(size.isNull()).alias("null_task_in_size"),
        F.count_if(size < 0).alias("negative_task_in_size"),
        F.count_if(size == 0).alias("zero_task_in_size"),
        F.count_if(t > ntz(future_after)).alias("future_update"))
    marked = by_codes
    for col, flag in zip(CODE_COLUMNS, ["k_status", "k_schedule", "k_source"]):
        marked = _mark_known(marked, codes, col, flag)
    simple = marked.agg(
        F.sum("rows").alias("rows"),
        F.sum(F.when(F.col("task_status").isNull(), F.col("rows"))).alias("null_task_status"),
        *[F.sum(c).alias(c) for c in ["null_status_update_time", "null_task_in_size",
                                      "negative_task_in_size", "zero_task_in_size", "future_update"]],
        F.sum(F.when(F.col("task_status").isNotNull() & ~F.col("k_status"), F.col("rows")))
        .alias("unknown_task_status"),
        F.sum(F.when(F.col("task_schedule_type").isNotNull() & ~F.col("k_schedule"), F.col("rows")))
        .alias("unknown_schedule_type"),
        F.sum(F.when(F.col("datasource_type").isNotNull() & ~F.col("k_source"), F.col("rows")))
        .alias("unknown_datasource_type"))
    # Distinct versions: (task_id, time) pairs where the time is set, whole rows otherwise.
    timed = tasks.where(t.isNotNull()).groupBy("task_id", T).agg(F.count(F.lit(1)).alias("_n"))
    per_task = timed.groupBy("task_id").agg(F.count(F.lit(1)).alias("versions"))
    untimed = tasks.where(t.isNull()).distinct().groupBy("task_id").agg(F.count(F.lit(1)).alias("versions"))
    ids = (per_task.unionByName(untimed).groupBy("task_id").agg(F.sum("versions").alias("versions"))
           .agg(F.count(F.lit(1)).alias("distinct_ids"), F.sum("versions").alias("distinct_rows")))

    def entries(df: DataFrame, values: dict[str, F.Column]) -> DataFrame:
        items = [F.struct(F.lit(k).alias("check_name"), v.cast("bigint").alias("v")) for k, v in values.items()]
        return df.select(F.explode(F.array(*items)).alias("e")).select("e.check_name", "e.v")

    # The repeat checks are "rows minus distinct": both terms are added as
    # signed entries and summed, so no join between the aggregates is needed.
    plus = entries(simple, {name: F.col("rows") if name in ("exact_repeats", "repeated_task_id")
                            else F.col(name) for name in CHECKS})
    minus = entries(ids, {"exact_repeats": -F.col("distinct_rows"),
                          "repeated_task_id": -F.col("distinct_ids")})
    return (plus.unionByName(minus).groupBy("check_name")
            .agg(F.coalesce(F.sum("v"), F.lit(0)).cast("bigint").alias("row_count")))

def dictionary_coverage(tasks: DataFrame, codes: DataFrame) -> DataFrame:
    """Code values in the three code columns that the dictionary lacks.

    ``(column_name, code, row_count)``; a code listed under any label counts
    as covered.  Counting runs per distinct code combination before the
    values are unpivoted and anti-joined against the dictionary.
    """
    combos = tasks.groupBy(*CODE_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    pairs = combos.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("code"))
                            for c in CODE_COLUMNS])).alias("p"), "n")
    used = (pairs.where(F.col("p.code").isNotNull())
            .groupBy("p.column_name", "p.code").agg(F.sum("n").cast("bigint").alias("row_count")))
    known = _code_set(codes)
    return used.join(known, used["code"] == known["dic_code"], "left_anti")


def validate_tasks(tasks: DataFrame, codes: DataFrame, future_after: datetime) -> DataFrame:
    """Every task row with ``reason``, the first rule it fails (NULL if none).

    Rules in order: ``missing_update_time``, ``future_update``,
    ``unknown_status`` (not a digit-only dictionary code), ``unknown_schedule_type``
    (not a code starting with ``S``), ``unknown_source_type`` (not a code
    starting with ``D``), ``negative_size`` and ``time_order`` (start before
    creation or update before start).  Code matching is exact.  The three code
    sets are broadcast after a size check; the task rows are not shuffled.
    All task columns are kept so the caller can split clean and quarantined
    rows.
    """
    def kind(pred, name):
        return bounded_broadcast(codes.where(pred).select(F.col("dic_code").alias(f"_{name}"))
                                 .distinct().withColumn(f"_ok_{name}", F.lit(True)))

    status_codes = kind(F.col("dic_code").rlike("^[0-9]+$"), "st")
    schedule_codes = kind(F.col("dic_code").startswith("S"), "sc")
    source_codes = kind(F.col("dic_code").startswith("D"), "so")
    df = tasks
    for col, known, name in [("task_status", status_codes, "st"),
                             ("task_schedule_type", schedule_codes, "sc"),
                             ("datasource_type", source_codes, "so")]:
        df = df.join(known, df[col] == known[f"_{name}"], "left").drop(f"_{name}")
    t, start, create = F.col(T), F.col("task_start_time"), F.col("task_create_time")
    reason = (F.when(t.isNull(), "missing_update_time")
              .when(t > ntz(future_after), "future_update")
              .when(F.col("_ok_st").isNull(), "unknown_status")
              .when(F.col("_ok_sc").isNull(), "unknown_schedule_type")
              .when(F.col("_ok_so").isNull(), "unknown_source_type")
              .when(F.col("task_in_size") < 0, "negative_size")
              .when((start < create) | (t < start), "time_order"))
    return df.withColumn("reason", reason).drop("_ok_st", "_ok_sc", "_ok_so")


# The same results stated in DuckDB SQL, for the tests.

def quality_summary_sql(future_after: datetime) -> str:
    f = future_after.isoformat(sep=" ")
    return f"""
WITH k AS (SELECT DISTINCT dic_code FROM dict_codes),
v AS (SELECT
  (SELECT count(*) FROM tasks) AS rows,
  (SELECT count(*) FROM tasks) - (SELECT count(*) FROM (SELECT DISTINCT * FROM tasks)) AS exact_repeats,
  (SELECT count(*) FROM tasks) - (SELECT count(DISTINCT task_id) FROM tasks) AS repeated_task_id,
  (SELECT count(*) FROM tasks WHERE task_status IS NULL) AS null_task_status,
  (SELECT count(*) FROM tasks WHERE status_update_time IS NULL) AS null_status_update_time,
  (SELECT count(*) FROM tasks WHERE task_in_size IS NULL) AS null_task_in_size,
  (SELECT count(*) FROM tasks WHERE task_in_size < 0) AS negative_task_in_size,
  (SELECT count(*) FROM tasks WHERE task_in_size = 0) AS zero_task_in_size,
  (SELECT count(*) FROM tasks WHERE task_status IS NOT NULL AND task_status NOT IN (SELECT dic_code FROM k)) AS unknown_task_status,
  (SELECT count(*) FROM tasks WHERE task_schedule_type IS NOT NULL AND task_schedule_type NOT IN (SELECT dic_code FROM k)) AS unknown_schedule_type,
  (SELECT count(*) FROM tasks WHERE datasource_type IS NOT NULL AND datasource_type NOT IN (SELECT dic_code FROM k)) AS unknown_datasource_type,
  (SELECT count(*) FROM tasks WHERE status_update_time > TIMESTAMP '{f}') AS future_update)
SELECT check_name, CAST(row_count AS BIGINT) AS row_count FROM v
UNPIVOT (row_count FOR check_name IN (rows, exact_repeats, repeated_task_id, null_task_status,
  null_status_update_time, null_task_in_size, negative_task_in_size, zero_task_in_size,
  unknown_task_status, unknown_schedule_type, unknown_datasource_type, future_update))
"""


DICTIONARY_COVERAGE_SQL = """
WITH u AS (
  SELECT 'task_status' AS column_name, task_status AS code FROM tasks
  UNION ALL SELECT 'task_schedule_type', task_schedule_type FROM tasks
  UNION ALL SELECT 'datasource_type', datasource_type FROM tasks)
SELECT column_name, code, CAST(count(*) AS BIGINT) AS row_count FROM u
WHERE code IS NOT NULL AND code NOT IN (SELECT dic_code FROM dict_codes)
GROUP BY 1, 2
"""


def validation_sql(future_after: datetime) -> str:
    f = future_after.isoformat(sep=" ")
    return f"""
SELECT task_id, status_update_time, CASE
  WHEN status_update_time IS NULL THEN 'missing_update_time'
  WHEN status_update_time > TIMESTAMP '{f}' THEN 'future_update'
  WHEN task_status IS NULL OR task_status NOT IN
       (SELECT dic_code FROM dict_codes WHERE regexp_full_match(dic_code, '[0-9]+')) THEN 'unknown_status'
  WHEN task_schedule_type IS NULL OR task_schedule_type NOT IN
       (SELECT dic_code FROM dict_codes WHERE starts_with(dic_code, 'S')) THEN 'unknown_schedule_type'
  WHEN datasource_type IS NULL OR datasource_type NOT IN
       (SELECT dic_code FROM dict_codes WHERE starts_with(dic_code, 'D')) THEN 'unknown_source_type'
  WHEN task_in_size < 0 THEN 'negative_size'
  WHEN task_start_time < task_create_time OR status_update_time < task_start_time THEN 'time_order'
  END AS reason
FROM tasks
"""
