"""Streaming views of the task table, maintained while snapshot files arrive.

Task rows arrive as Parquet files in a landing folder.  Every job is a
Structured Streaming query with its own checkpoint, so a restart continues
after the last committed micro-batch.  Aggregations run in update mode
without a watermark: state is one small row per key (an hour and status, a
day, a source and hour), and no row is ever dropped for arriving late.  Each
micro-batch publishes the full current values of the keys it changed into a
warehouse table through :meth:`Warehouse.upsert_by_key`, which rewrites only
the touched key buckets; replaying a batch writes the same values again, so
the tables stay exact after a failure.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ingestlens.functions.periods import period_key
from ingestlens.operators.counts import label
from ingestlens.operators.current_state import TASK_CURRENT_STATE_SQL, merge_latest
from ingestlens.plans import loads
from ingestlens.plans.publish import Warehouse, replace_by_keys
from ingestlens.session import checkpoint_root
from ingestlens.sources.tables import TASKS, TASK_COLUMNS

T = "status_update_time"


def task_stream(spark: SparkSession, folder: str, pattern: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Task rows from the Parquet files of ``folder`` (optionally matching ``pattern``)."""
    reader = spark.readStream.schema(TASKS)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def stream_location(spark: SparkSession, name: str, fresh: bool = True) -> str:
    """Checkpoint folder of stream ``name`` under the shared checkpoint folder.

    ``fresh=False`` gives the same folder every time, so a restarted
    application resumes the stream; ``fresh=True`` starts a new one.
    """
    base = f"{checkpoint_root(spark)}/streams/{name}"
    return f"{base}-{uuid.uuid4().hex[:12]}" if fresh else base


@dataclass
class StreamRun:
    """Where a stream keeps its progress, and how it is triggered.

    ``checkpoint`` must stay the same across restarts of the job for the
    stream to resume after its last committed micro-batch.
    """
    checkpoint: str
    available_now: bool = True
    processing_time: str = "1 minute"

    def start(self, writer) -> StreamingQuery:
        writer = writer.option("checkpointLocation", self.checkpoint)
        if self.available_now:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=self.processing_time)
        return writer.start()


def _run(query: StreamingQuery, wait: bool) -> StreamingQuery:
    if wait:
        query.awaitTermination()
    return query


def status_counts_hourly(wh: Warehouse, rows: DataFrame, codes: DataFrame, run: StreamRun,
                         table: str = "stream_status_hourly", wait: bool = True) -> StreamingQuery:
    """Hourly status-label counts, published as batches arrive."""
    counts = (rows.where(F.col(T).isNotNull())
              .groupBy(period_key("hour", T).alias("sta_time"), "task_status")
              .agg(F.count(F.lit(1)).alias("cn")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        labelled = label(batch, codes, "task_status").select("sta_time", "task_status", "dic_name", "cn")
        wh.upsert_by_key(labelled, table, ["sta_time", "task_status"],
                         replace_by_keys(["sta_time", "task_status"]))

    return _run(run.start(counts.writeStream.outputMode("update").foreachBatch(publish)), wait)


def daily_volume(wh: Warehouse, rows: DataFrame, run: StreamRun, table: str = "stream_daily_volume",
                 wait: bool = True) -> StreamingQuery:
    """Running task rows and volume per day of the last status update."""
    daily = (rows.where(F.col(T).isNotNull()).groupBy(F.to_date(T).alias("dt"))
             .agg(F.count(F.lit(1)).alias("task_rows"), F.sum("task_in_size").alias("in_data_total")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        wh.upsert_by_key(batch, table, ["dt"], replace_by_keys(["dt"]), buckets=16)

    return _run(run.start(daily.writeStream.outputMode("update").foreachBatch(publish)), wait)


def failure_alerts(wh: Warehouse, rows: DataFrame, run: StreamRun, threshold: int = 3,
                   table: str = "stream_failure_alerts", wait: bool = True) -> StreamingQuery:
    """One alert per source and hour once ``threshold`` failed rows have arrived;
    later failures update the alert's count."""
    failed = (rows.where((F.col("task_status") == "3") & F.col(T).isNotNull())
              .groupBy("source_id", period_key("hour", T).alias("hour"))
              .agg(F.count(F.lit(1)).alias("failed")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        wh.upsert_by_key(batch.where(F.col("failed") >= threshold), table, ["source_id", "hour"],
                         replace_by_keys(["source_id", "hour"]), buckets=16)

    return _run(run.start(failed.writeStream.outputMode("update").foreachBatch(publish)), wait)


def dedup_rows(rows: DataFrame, out_path: str, run: StreamRun, wait: bool = True) -> StreamingQuery:
    """Append each distinct task row once to a Parquet folder (exactly-once file sink).

    State keeps one key per distinct row, because a copy may arrive at any
    later time; versions that differ in any column are all kept.
    """
    distinct = rows.dropDuplicates(TASK_COLUMNS)
    writer = distinct.writeStream.outputMode("append").format("parquet").option("path", out_path)
    return _run(run.start(writer), wait)


def current_state_upsert(wh: Warehouse, rows: DataFrame, run: StreamRun,
                         table: str = "stream_task_state", wait: bool = True) -> StreamingQuery:
    """Keep the current-state table up to date, batch by batch, by ``task_id``."""
    def publish(batch: DataFrame, batch_id: int) -> None:
        loads.upsert_current_state(wh, batch, table)

    return _run(run.start(rows.writeStream.foreachBatch(publish)), wait)


def live_status_board(wh: Warehouse, rows: DataFrame, run: StreamRun, table: str = "stream_status_board",
                      wait: bool = True) -> StreamingQuery:
    """Tasks per data source and status now, published after every batch.

    The latest version of each task is kept in hash buckets; a batch rewrites
    the buckets it touches and their share of the board, then the board is
    added up from these shares.  Places that no task holds any more vanish, and
    a replayed batch writes the same rows.
    """
    columns = ["task_id", "source_id", "task_status", T]

    def publish(batch: DataFrame, batch_id: int) -> None:
        latest = wh.upsert_by_key(batch.select(*columns), f"{table}_tasks", "task_id", merge_latest)
        shares = latest.groupBy("_bucket", "source_id", "task_status").agg(
            F.count(F.lit(1)).alias("task_count"), F.max(T).alias("last_change"))
        touched = [tuple(r) for r in latest.select("_bucket").distinct().collect()]
        wh.replace_slices(shares, f"{table}_shares", ["_bucket"], touched)
        wh.replace_all(wh.read(f"{table}_shares").groupBy("source_id", "task_status").agg(
            F.sum("task_count").alias("task_count"), F.max("last_change").alias("last_change")), table)

    return _run(run.start(rows.writeStream.foreachBatch(publish)), wait)


# The same result stated in DuckDB SQL, for the tests: once the whole table has arrived, each stream's table
# equals these batch results.

DAILY_VOLUME_SQL = """
SELECT CAST(status_update_time AS DATE) AS dt, CAST(count(*) AS BIGINT) AS task_rows,
       CAST(sum(task_in_size) AS BIGINT) AS in_data_total
FROM tasks WHERE status_update_time IS NOT NULL GROUP BY 1
"""

FAILURE_ALERTS_SQL = """
SELECT source_id, strftime(status_update_time, '%Y-%m-%d %H') AS hour, CAST(count(*) AS BIGINT) AS failed
FROM tasks WHERE task_status = '3' AND status_update_time IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 3
"""

DISTINCT_ROWS_SQL = "SELECT DISTINCT * FROM tasks"

STATUS_BOARD_SQL = f"""
SELECT source_id, task_status, count(*) AS task_count, max(status_update_time) AS last_change
FROM ({TASK_CURRENT_STATE_SQL}) GROUP BY 1, 2
"""
