"""Loading and maintaining warehouse copies of the task table."""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ingestlens.operators import current_state, quality, text
from ingestlens.operators.arrivals import missed_versions
from ingestlens.plans.publish import Warehouse
from ingestlens.session import cut_lineage
from ingestlens.sources.tables import TASKS, TASK_COLUMNS, check_schema


# The same result stated in DuckDB SQL, for the tests: a snapshot holds every source row with every column as stored.
SNAPSHOT_SQL = "SELECT * FROM tasks"


class RowCountMismatch(RuntimeError):
    """The written table does not hold as many rows as the source."""


def load_snapshot(wh: Warehouse, source: DataFrame, table: str = "tasks_snapshot",
                  buckets: int | None = None, by_month: bool = True) -> DataFrame:
    """Replace ``table`` with a copy of ``source`` under the declared task schema.

    The schema is checked before anything is written, so a source with a
    missing or retyped column leaves the old snapshot in place.  After the
    write, the table's row count must equal the source's.

    Layout: partitioned by ``update_month`` (``yyyy-MM`` of the last status
    update) so that period reports prune whole months.  With ``buckets`` it
    is also bucketed and sorted by ``task_id``, so that per-task reductions
    (current state, versions) read co-located rows without a shuffle; choose as
    many as the table has gigabytes.  Returns the eleven declared columns.
    """
    checked = check_schema(source, TASKS)
    counted = Observation()
    out = checked.observe(counted, F.count(F.lit(1)).alias("rows"))  # counted while it is copied
    writer_cols: list[str] = []
    if by_month:
        out = out.withColumn("update_month", F.date_format(F.to_date("status_update_time"), "yyyy-MM"))
        writer_cols = ["update_month"]
    # Written and counted under a new name first; the old snapshot stays
    # readable until the new one is complete, then the names are swapped.
    candidate = f"{table}_next_{uuid.uuid4().hex[:12]}"
    if buckets:
        # One task per bucket: each writes one file per month it holds.
        out = out.repartition(buckets, "task_id")
    elif by_month:
        out = out.hint("rebalance", "update_month")  # files as large as Spark advises, few per month
    folder = wh.new_folder(table)
    writer = out.write.format("parquet").option("path", folder)
    if writer_cols:
        writer = writer.partitionBy(*writer_cols)
    if buckets:
        writer = writer.bucketBy(buckets, "task_id").sortBy("task_id")
    try:
        writer.saveAsTable(wh.name(candidate))
        written, expected = wh.read(candidate).count(), counted.get["rows"]
        if written != expected:
            raise RowCountMismatch(f"{table}: wrote {written} rows, source has {expected}")
    except Exception:
        wh.drop(candidate)
        wh.retire(folder)
        raise
    # The old snapshot keeps a name until the new one has taken its place.
    old = f"{table}_old_{uuid.uuid4().hex[:12]}"
    replaced = wh.location(table) if wh.exists(table) else None
    if replaced:
        wh.spark.sql(f"ALTER TABLE {wh.name(table)} RENAME TO {wh.name(old)}")
    wh.spark.sql(f"ALTER TABLE {wh.name(candidate)} RENAME TO {wh.name(table)}")
    if replaced:
        wh.drop(old)
        wh.retire(replaced)
    wh.spark.catalog.refreshTable(wh.name(table))
    return wh.read(table).select(*TASK_COLUMNS)


def _merge_latest(old: DataFrame, new: DataFrame) -> DataFrame:
    return current_state.merge_latest(old, new)


def upsert_current_state(wh: Warehouse, batch: DataFrame, table: str = "task_current_state",
                         buckets: int = 32) -> DataFrame:
    """Merge a batch of task rows into the current-state table by ``task_id``.

    Only the hash buckets of ``task_id`` touched by the batch are rewritten;
    a newer version (greater update time, or a stored NULL time) replaces the
    stored row.  Merging the same batch again changes nothing.
    """
    wh.upsert_by_key(batch.select(*TASK_COLUMNS), table, "task_id", _merge_latest, buckets)
    return wh.read(table).select(*TASK_COLUMNS)


def state_upsert_run(wh: Warehouse, tasks: DataFrame, split: datetime,
                     table: str = "task_current_state") -> DataFrame:
    """Build the current state of rows before ``split``, then merge the rest in.

    ``table`` must not exist yet: it is created from the rows before the split.
    """
    if wh.exists(table):
        raise ValueError(f"{table} already exists")
    t = F.col("status_update_time")
    before = tasks.where(t < F.lit(split.isoformat(sep=" ")).cast("timestamp_ntz"))
    after = tasks.where(t.isNull() | (t >= F.lit(split.isoformat(sep=" ")).cast("timestamp_ntz")))
    upsert_current_state(wh, current_state.current_state(before), table)
    return upsert_current_state(wh, after, table)


def send_count_corrections(wh: Warehouse, corrections: DataFrame, log_table: str = "status_count_corrections",
                           counts_table: str = "daily_status_counts") -> DataFrame:
    """Record the corrections of new loads and apply them to the stored daily counts.

    Loads recorded before are left out, and a count is only replaced by that of
    a later load, so sending a load again changes nothing.  Returns all
    corrections recorded so far.
    """
    recorded = wh.append_new(corrections, log_table, ["load_time"])
    place, latest = ["dt", "task_status"], F.max(F.struct("load_time", "cn"))

    def newest(rows: DataFrame) -> DataFrame:
        others = [c for c in rows.columns if c not in (*place, "load_time", "cn")]
        return rows.groupBy(*place, *others).agg(latest.alias("_v")).select(*place, *others, "_v.*")

    wh.upsert_by_key(newest(corrections.select(*place, "load_time", "cn")), counts_table, place,
                     lambda stored, new: newest(stored.unionByName(new)))
    return recorded


def redeliver_missed(wh: Warehouse, tasks: DataFrame, arrivals: DataFrame, table: str = "redelivered_versions") -> DataFrame:
    """Deliver the newest version of every task that downstream systems miss or hold outdated.

    What ``table`` holds counts as delivered, so a repeated run finds nothing
    new.  Returns the versions that this run delivered.
    """
    if wh.exists(table):
        arrivals = arrivals.select("task_id", "status_update_time").unionByName(wh.read(table).select("task_id", "status_update_time"))
    missed = cut_lineage(missed_versions(tasks, arrivals))
    wh.append_new(missed, table, ["task_id", "status_update_time"])
    return missed


def validate_and_split(wh: Warehouse, tasks: DataFrame, codes: DataFrame, future_after: datetime,
                       clean_table: str = "tasks_clean", quarantine_table: str = "tasks_quarantine") -> DataFrame:
    """Write rows passing every rule to ``clean_table``, the others with their reason
    to ``quarantine_table``; returns ``(task_id, status_update_time, reason)``."""
    checked = quality.validate_tasks(tasks, codes, future_after)
    clean = wh.replace_all(checked.where(F.col("reason").isNull()).select(*TASK_COLUMNS), clean_table)
    bad = wh.replace_all(checked.where(F.col("reason").isNotNull()).select(*TASK_COLUMNS, "reason"), quarantine_table)
    return (clean.withColumn("reason", F.lit(None).cast("string")).unionByName(bad)
            .select("task_id", "status_update_time", "reason"))


def load_log_events(wh: Warehouse, lines: DataFrame, events_table: str = "log_events",
                    quarantine_table: str = "log_lines_unread") -> DataFrame:
    """Write the events of a scheduler log to ``events_table`` and every other
    line, unchanged, to ``quarantine_table``; returns the events."""
    parsed = text.log_events(lines)
    wh.replace_all(parsed.where(F.col("event").isNull()).drop("event"), quarantine_table)
    return wh.replace_all(parsed.where(F.col("event").isNotNull()).select("event.*"), events_table)
