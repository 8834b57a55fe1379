import os
import uuid

import pytest
from pyspark.sql import functions as F

from ingestlens.operators import counts, current_state
from ingestlens.plans import jobs
from ingestlens.plans.publish import Warehouse
from ingestlens.sources.tables import read_table
from ingestlens.streaming import tasks_stream
from tests.oracle import assert_same

DAILY_SQL = tasks_stream.DAILY_VOLUME_SQL
ALERTS_SQL = tasks_stream.FAILURE_ALERTS_SQL
DEDUP_SQL = tasks_stream.DISTINCT_ROWS_SQL


def test_registered_streams_match_batch_results(spark, odd):
    assert_same(jobs.stream_status_counts_hourly(spark, odd), odd, counts.STATUS_BY_HOUR_SQL)
    assert_same(jobs.stream_daily_volume(spark, odd), odd, DAILY_SQL)
    assert_same(jobs.stream_failure_alerts(spark, odd), odd, ALERTS_SQL)
    assert_same(jobs.stream_dedup_tasks(spark, odd), odd, DEDUP_SQL)
    assert_same(jobs.stream_task_state_upsert(spark, odd), odd, current_state.TASK_CURRENT_STATE_SQL)


def test_streams_read_a_table_of_several_files(spark, odd, scratch):
    folder = os.path.join(scratch, f"split-{uuid.uuid4().hex[:8]}")
    read_table(spark, odd, "tasks").repartition(3).write.parquet(f"{folder}/tasks.parquet")
    read_table(spark, odd, "dict_codes").write.parquet(f"{folder}/dict_codes.parquet")
    assert_same(jobs.stream_daily_volume(spark, folder), odd, DAILY_SQL)
    assert_same(jobs.stream_dedup_tasks(spark, folder), odd, DEDUP_SQL)


def test_rows_that_differ_by_less_than_a_millisecond_are_kept(spark, odd, scratch):
    folder = os.path.join(scratch, f"close-{uuid.uuid4().hex[:8]}")
    one = read_table(spark, odd, "tasks").limit(1).withColumn("status_update_time", F.lit(None).cast("timestamp_ntz"))
    times = [F.lit(f"2026-01-01 00:00:00.000{n}").cast("timestamp_ntz") for n in (100, 200, 200)]
    rows = [one.withColumn("task_create_time", t) for t in times]
    rows[0].union(rows[1]).union(rows[2]).write.parquet(f"{folder}/tasks.parquet")
    assert jobs.stream_dedup_tasks(spark, folder).count() == 2


@pytest.fixture()
def landing(spark, odd, scratch):
    """The task table split into six files that arrive in two rounds."""
    root = os.path.join(scratch, f"landing-{uuid.uuid4().hex[:8]}")
    tasks = read_table(spark, odd, "tasks").withColumn("_part", F.pmod(F.xxhash64("task_name", "task_msg"), F.lit(6)))
    for p in range(6):
        tasks.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{root}/stage/{p}")
    return root


def _arrive(spark, root, parts):
    for p in parts:
        for f in os.listdir(f"{root}/stage/{p}"):
            if f.endswith(".parquet"):
                os.makedirs(f"{root}/in", exist_ok=True)
                os.link(f"{root}/stage/{p}/{f}", f"{root}/in/{p}-{f}")


def test_restart_from_checkpoint_counts_each_row_once(spark, odd, landing):
    wh = Warehouse(spark, f"test_{uuid.uuid4().hex[:10]}")
    codes = read_table(spark, odd, "dict_codes")
    run = tasks_stream.StreamRun(tasks_stream.stream_location(spark, "test_restart"))
    dedup_out = run.checkpoint + "-dedup"
    dedup_run = tasks_stream.StreamRun(run.checkpoint + "-dedup-cp")
    state_run = tasks_stream.StreamRun(run.checkpoint + "-state-cp")
    daily_run = tasks_stream.StreamRun(run.checkpoint + "-daily-cp")
    for round_parts in ([0, 1, 2], [3, 4, 5]):
        _arrive(spark, landing, round_parts)
        rows = lambda: tasks_stream.task_stream(spark, f"{landing}/in", max_files_per_trigger=1)
        tasks_stream.status_counts_hourly(wh, rows(), codes, run)
        tasks_stream.dedup_rows(rows(), dedup_out, dedup_run)
        tasks_stream.current_state_upsert(wh, rows(), state_run)
        tasks_stream.daily_volume(wh, rows(), daily_run)
    # A third start finds nothing new and must not change anything.
    tasks_stream.status_counts_hourly(wh, tasks_stream.task_stream(spark, f"{landing}/in"), codes, run)
    assert_same(wh.read("stream_status_hourly").select("sta_time", "task_status", "dic_name", "cn"),
                odd, counts.STATUS_BY_HOUR_SQL)
    assert_same(spark.read.parquet(dedup_out), odd, DEDUP_SQL)
    assert_same(wh.read("stream_task_state").drop("_bucket"), odd, current_state.TASK_CURRENT_STATE_SQL)
    assert_same(wh.read("stream_daily_volume").select("dt", "task_rows", "in_data_total"), odd, DAILY_SQL)
