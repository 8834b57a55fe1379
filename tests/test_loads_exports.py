import os
import uuid
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from ingestlens.operators import current_state, quality, text
from ingestlens.plans import exports, jobs, loads
from ingestlens.plans.publish import Warehouse
from ingestlens.sources import files
from ingestlens.sources.tables import SchemaMismatch, TASK_COLUMNS, read_table, table_path
from tests.oracle import assert_same, spark_rows

R = datetime(2026, 12, 31, 15, 30)


@pytest.fixture()
def wh(spark):
    return Warehouse(spark, f"test_{uuid.uuid4().hex[:10]}")


def test_snapshot_load_replaces_and_rejects_bad_schema(spark, sf001, wh):
    got = jobs.tasks_snapshot_load(spark, sf001, warehouse=wh)
    assert_same(got.select(*TASK_COLUMNS), sf001, "SELECT * FROM tasks")
    jobs.tasks_snapshot_load(spark, sf001, warehouse=wh)
    assert wh.read("tasks_snapshot").count() == read_table(spark, sf001, "tasks").count()
    bad = spark.read.parquet(table_path(sf001, "tasks")).withColumn("task_in_size", F.col("task_in_size").cast("string"))
    with pytest.raises(SchemaMismatch):
        loads.load_snapshot(wh, bad)
    with pytest.raises(SchemaMismatch):
        loads.load_snapshot(wh, bad.drop("task_msg"))
    assert wh.read("tasks_snapshot").count() == read_table(spark, sf001, "tasks").count()


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_state_upsert_equals_current_state(spark, request, folder, wh):
    data_dir = request.getfixturevalue(folder)
    got = jobs.task_state_upsert(spark, data_dir, warehouse=wh)
    assert_same(got, data_dir, current_state.TASK_CURRENT_STATE_SQL)
    assert_same(got, data_dir, current_state.task_state_upsert_sql(jobs.UPSERT_SPLIT))
    # Replaying the batch changes nothing.
    tasks = read_table(spark, data_dir, "tasks")
    batch = tasks.where("status_update_time IS NULL OR status_update_time >= TIMESTAMP_NTZ'2026-07-01 00:00:00'")
    again = loads.upsert_current_state(wh, batch)
    assert_same(again, data_dir, current_state.TASK_CURRENT_STATE_SQL)


def test_older_version_does_not_replace_newer(spark, wh):
    from ingestlens.sources.tables import TASKS as schema
    row = lambda t, st: (1, "n", 7, st, "S0", "D0", 5, None, None, t, None)
    newer = spark.createDataFrame([row(datetime(2026, 5, 2), "2")], schema)
    older = spark.createDataFrame([row(datetime(2026, 5, 1), "1"), row(None, "0")], schema)
    loads.upsert_current_state(wh, newer)
    got = loads.upsert_current_state(wh, older).collect()
    assert [(r.task_status, r.status_update_time) for r in got] == [("2", datetime(2026, 5, 2))]


def test_validation_split(spark, odd, wh):
    got = jobs.tasks_validation_quarantine(spark, odd, warehouse=wh)
    assert_same(got, odd, quality.validation_sql(datetime(2027, 1, 1)))
    clean, quarantined = wh.read("tasks_clean"), wh.read("tasks_quarantine")
    assert clean.count() == got.where("reason IS NULL").count()
    assert quarantined.count() == got.where("reason IS NOT NULL").count()
    assert set(clean.columns) == set(TASK_COLUMNS)


def test_keyword_index_upsert(spark, odd, wh):
    got = jobs.keyword_index_publish(spark, odd, warehouse=wh)
    assert_same(got, odd, text.keyword_documents_sql(R))
    # A newer build of one brand replaces only that document; the word is made up for the test.
    one = got.limit(1).collect()[0]
    words = spark.createDataFrame([(one.id, "zzz made-up word")], "categoryname string, targetword string")
    later = datetime(2027, 1, 2)
    exports.publish_keyword_index(wh, words, later)
    after = {r["id"]: (r["targetWords"], r["@timestamp"]) for r in wh.read("keyword_index").collect()}
    assert after[one.id] == ("zzz made-up word", later)
    assert len(after) == got.count()


def test_word_count_export_writes_csv(spark, odd, scratch):
    root = os.path.join(scratch, f"wc-{uuid.uuid4().hex[:8]}")
    read_table(spark, odd, "task_logs").write.text(f"{root}/logs")
    counts = exports.word_count_export(spark, f"{root}/logs", f"{root}/out")
    assert_same(counts, odd, text.WORD_COUNT_SQL)
    back = spark.read.schema("word string, cnt long").csv(f"{root}/out")
    assert back.count() == counts.count()
    assert back.agg(F.sum("cnt")).first()[0] == counts.agg(F.sum("cnt")).first()[0]


def test_index_roundtrip_with_match(spark, odd, scratch):
    root = os.path.join(scratch, f"ix-{uuid.uuid4().hex[:8]}")
    docs = text.keyword_documents(read_table(spark, odd, "category_words"), R)
    files.write_index(docs, f"{root}/src", "json", "overwrite")
    brand = docs.orderBy("id").first().id
    copied = exports.copy_index(spark, f"{root}/src", f"{root}/dst", schema=docs.schema, match=("id", brand))
    assert [r.id for r in copied.collect()] == [brand]
    copied = exports.copy_index(spark, f"{root}/src", f"{root}/dst", schema=docs.schema, mode="append")
    assert copied.count() == docs.count() + 1
    copied = exports.copy_index(spark, f"{root}/src", f"{root}/dst", schema=docs.schema, mode="overwrite")
    assert sorted(spark_rows(copied)) == sorted(spark_rows(docs))
    files.upsert_index(spark, docs.where(F.col("id") == brand).withColumn("target_words", F.lit("x")),
                       f"{root}/dst", "id")
    stored = {r.id: r.target_words for r in files.read_index(spark, f"{root}/dst", schema=docs.schema).collect()}
    assert stored[brand] == "x" and len(stored) == docs.count()


def test_cross_source_join(spark, odd):
    from ingestlens.operators.sources_activity import CROSS_SOURCE_JOIN_SQL
    assert_same(jobs.cross_source_join(spark, odd), odd, CROSS_SOURCE_JOIN_SQL)


def test_bucketed_snapshot_needs_no_shuffle_for_current_state(spark, sf0001, wh):
    from tests.test_plans import plan
    snap = jobs.tasks_snapshot_load(spark, sf0001, warehouse=wh)
    text = plan(current_state.current_state(snap))
    assert "Exchange hashpartitioning(task_id" not in text
    assert_same(current_state.current_state(snap), sf0001, current_state.TASK_CURRENT_STATE_SQL)


def test_reports_prune_snapshot_months(spark, sf0001, wh):
    from tests.test_plans import plan
    from ingestlens.operators import headline
    jobs.tasks_snapshot_load(spark, sf0001, warehouse=wh)
    snap = wh.read("tasks_snapshot")
    text = plan(headline.today_activity(snap, R))
    assert "PartitionFilters: [isnotnull(update_month" in text and "2026-12" in text
    assert_same(headline.today_activity(snap, R).select(
        "dt_type", "dt", "in_data_total", "in_task_total", "in_ok_task_total", "in_fail_task_total"),
        sf0001, headline.today_report_sql(R))
