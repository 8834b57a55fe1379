import uuid
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from ingestlens.operators import growth, headline, ledger, volume
from ingestlens.plans import jobs, reports
from ingestlens.plans.publish import Warehouse, _touched_buckets, replace_by_keys
from ingestlens.sources.tables import read_table
from tests.oracle import assert_same, duck_rows, spark_rows

R = datetime(2026, 12, 31, 15, 30)


@pytest.fixture()
def wh(spark):
    return Warehouse(spark, f"test_{uuid.uuid4().hex[:10]}")


def _published(wh, table, code_col):
    rows = []
    for g in ("day", "mon", "week", "hour"):
        name = table.format(grain=g)
        if wh.exists(name):
            rows += [(g, r["sta_time"], r[code_col], r["dic_name"], r["cn"]) for r in wh.read(name).collect()]
    return sorted(rows)


def test_status_report_publishes_and_notes(spark, sf001, wh):
    got = jobs.status_report(spark, sf001, warehouse=wh)
    assert_same(got, sf001, ledger.STATUS_REPORT_SQL)
    first = _published(wh, reports.STATUS_TABLE, "task_status")
    assert first == sorted(tuple(r) for r in spark_rows(got))
    led = wh.read(reports.LEDGER_TABLE)
    assert_same(led, sf001, """
        WITH p AS (SELECT DISTINCT time_type, statis_time FROM period_ledger
                   WHERE status = 'none' AND time_type IN ('day', 'mon', 'week', 'hour'))
        SELECT l.time_type, l.statis_time, l.status,
               CASE WHEN p.time_type IS NULL THEN l.info ELSE 'status counts written' END
        FROM period_ledger l LEFT JOIN p USING (time_type, statis_time)""")
    # A rerun replaces the same slices: the tables do not change.
    jobs.status_report(spark, sf001, warehouse=wh)
    assert _published(wh, reports.STATUS_TABLE, "task_status") == first


def test_type_report_marks_done(spark, sf001, wh):
    got = jobs.type_report(spark, sf001, warehouse=wh)
    assert_same(got, sf001, ledger.TYPE_REPORT_SQL)
    assert _published(wh, reports.TYPE_TABLE, "task_schedule_type") == sorted(tuple(r) for r in spark_rows(got))
    led = wh.read(reports.LEDGER_TABLE)
    assert_same(led, sf001, """
        WITH p AS (SELECT DISTINCT time_type, statis_time FROM period_ledger
                   WHERE status = 'none' AND time_type IN ('day', 'mon', 'week', 'hour'))
        SELECT l.time_type, l.statis_time,
               CASE WHEN p.time_type IS NULL THEN l.status ELSE 'successfull' END,
               CASE WHEN p.time_type IS NULL THEN l.info ELSE 'done' END
        FROM period_ledger l LEFT JOIN p USING (time_type, statis_time)""")


def test_failed_write_leaves_ledger_pending(spark, sf001, wh, monkeypatch):
    def broken(*args, **kwargs):
        raise RuntimeError("target table unavailable")

    monkeypatch.setattr(wh, "replace_slices", broken)
    with pytest.raises(RuntimeError):
        jobs.type_report(spark, sf001, warehouse=wh)
    assert not wh.exists(reports.LEDGER_TABLE)


def test_empty_slice_is_cleared(spark, wh):
    df = spark.createDataFrame([("a", 1, "2026-01-01"), ("b", 2, "2026-01-02")], "k string, n long, sta_time string")
    wh.replace_slices(df, "t", ["sta_time"], [("2026-01-01",), ("2026-01-02",)])
    empty = df.limit(0)
    wh.replace_slices(empty, "t", ["sta_time"], [("2026-01-02",)])
    assert sorted(tuple(r) for r in wh.read("t").collect()) == [("a", 1, "2026-01-01")]
    with pytest.raises(ValueError):
        wh.replace_slices(df, "t", ["sta_time"], [("2026-01-01",)])


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_current_period_reports_publish(spark, request, folder, wh):
    data_dir = request.getfixturevalue(folder)
    assert_same(jobs.volume_report(spark, data_dir, warehouse=wh), data_dir, volume.volume_report_sql(R))
    assert_same(wh.read("volume_series").select("dt_type", "dt", "in_data_total"), data_dir,
                volume.volume_report_sql(R))
    assert_same(jobs.change_ratio_report(spark, data_dir, warehouse=wh), data_dir, volume.change_ratio_sql(R))
    assert_same(jobs.lifetime_totals_report(spark, data_dir, warehouse=wh), data_dir, headline.LIFETIME_TOTALS_SQL)
    assert_same(jobs.today_report(spark, data_dir, warehouse=wh), data_dir, headline.today_report_sql(R))
    assert_same(jobs.source_share_report(spark, data_dir, warehouse=wh), data_dir, headline.source_share_sql(R))
    got = jobs.customer_growth_report(spark, data_dir, warehouse=wh)
    assert_same(got, data_dir, growth.customer_growth_sql(R))
    assert wh.read("day_ledger").where("status = 'none'").count() == 0


def test_today_report_keeps_earlier_days(spark, sf001, wh):
    jobs.today_report(spark, sf001, as_of=datetime(2026, 12, 30, 12, 0), warehouse=wh)
    jobs.today_report(spark, sf001, as_of=R, warehouse=wh)
    jobs.today_report(spark, sf001, as_of=R, warehouse=wh)
    days = {r[0] for r in wh.read("today_activity").select("day").distinct().collect()}
    assert days <= {"2026-12-30", "2026-12-31"} and "2026-12-31" in days
    assert wh.read("today_activity").where("day = '2026-12-31'").count() == \
        jobs.today_report(spark, sf001, as_of=R, warehouse=wh).count()


def test_ledger_jobs(spark, sf001, wh):
    got = jobs.ledger_note(spark, sf001, warehouse=wh)
    assert_same(got, sf001, ledger.ledger_update_sql(jobs.NOTE_PERIODS, None, "status counts written"))
    got = jobs.ledger_complete(spark, sf001, warehouse=wh)
    assert_same(got, sf001, ledger.ledger_update_sql(jobs.COMPLETE_PERIODS, "successfull", "done"))


BACKFILL_SQL = """
WITH p AS (SELECT DISTINCT time_type, statis_time FROM period_ledger
           WHERE status = 'none' AND time_type IN ('day', 'mon', 'week', 'hour'))
SELECT l.time_type, l.statis_time, CASE WHEN p.time_type IS NULL THEN l.status ELSE 'successfull' END
FROM period_ledger l LEFT JOIN p USING (time_type, statis_time)
"""


def test_backfill_resumes_after_stop(spark, sf001, wh, monkeypatch):
    wh.replace_all(read_table(spark, sf001, "period_ledger"), "backfill_ledger")
    tasks, codes = read_table(spark, sf001, "tasks"), read_table(spark, sf001, "dict_codes")

    def stopped(df, table):
        raise RuntimeError("stopped before the ledger was written")
    with monkeypatch.context() as patched, pytest.raises(RuntimeError):
        patched.setattr(wh, "replace_all", stopped)
        reports.backfill(wh, tasks, codes)
    assert wh.read("backfill_ledger").where("status = 'none'").count() > 0
    final = jobs.pending_backfill(spark, sf001, warehouse=wh, resume=True)
    assert_same(final.select("time_type", "statis_time", "status"), sf001, BACKFILL_SQL)
    published = _published(wh, "backfill_" + reports.STATUS_TABLE, "task_status")
    assert published == sorted(tuple(r) for r in duck_rows(sf001, ledger.STATUS_REPORT_SQL))
    published = _published(wh, "backfill_" + reports.TYPE_TABLE, "task_schedule_type")
    assert published == sorted(tuple(r) for r in duck_rows(sf001, ledger.TYPE_REPORT_SQL))


def _failing(df):
    """``df`` with a last column whose computation fails, as a write that breaks off."""
    return df.withColumn("cn", F.when(F.col("cn") > 1, F.raise_error(F.lit("disk full")).cast("int")).otherwise(F.col("cn")))


def test_failed_writes_leave_the_old_rows(spark, wh):
    rows = spark.createDataFrame([("2026-01-01", 1), ("2026-01-02", 1)], "sta_time string, cn int")
    bad = _failing(spark.createDataFrame([("2026-01-02", 2)], "sta_time string, cn int"))
    days = [("2026-01-01",), ("2026-01-02",)]
    wh.replace_slices(rows, "safe_slices", ["sta_time"], days, prefix=4)
    wh.replace_all(rows, "safe_table")
    with pytest.raises(Exception, match="disk full"):
        wh.replace_slices(bad, "safe_slices", ["sta_time"], days[1:], prefix=4)
    with pytest.raises(Exception, match="disk full"):
        wh.replace_all(bad, "safe_table")
    for table in ("safe_slices", "safe_table"):
        assert sorted(map(tuple, wh.read(table).select("sta_time", "cn").collect())) == [("2026-01-01", 1), ("2026-01-02", 1)]
    wh.replace_slices(rows.limit(0), "safe_slices", ["sta_time"], days[1:], prefix=4)
    assert [r.sta_time for r in wh.read("safe_slices").collect()] == ["2026-01-01"]


def test_rows_outside_the_slices_change_nothing(spark, wh):
    rows = spark.createDataFrame([("2026-01-01", 1), ("2026-01-02", 1)], "sta_time string, cn int")
    for prefix in (None, 4):
        table = f"strict_{prefix}"
        wh.replace_slices(rows, table, ["sta_time"], [("2026-01-01",), ("2026-01-02",)], prefix=prefix)
        with pytest.raises(ValueError):
            wh.replace_slices(rows.withColumn("cn", F.lit(5)), table, ["sta_time"], [("2026-01-01",)], prefix=prefix)
        assert {r.cn for r in wh.read(table).collect()} == {1}


def test_upsert_keeps_the_tables_bucket_count(spark, wh):
    old = spark.range(100).select("id", F.lit(1).alias("v"))
    wh.upsert_by_key(old, "keyed", "id", replace_by_keys(["id"]), buckets=4)
    wh.upsert_by_key(old.where("id < 50").withColumn("v", F.lit(2)), "keyed", "id", replace_by_keys(["id"]), buckets=8)
    assert wh.read("keyed").count() == 100 and wh.read("keyed").where("v = 2").count() == 50


def test_an_upsert_computes_a_large_batch_once(spark, wh):
    seen = spark.sparkContext.accumulator(0)

    def counted(parts):
        for part in parts:
            seen.add(len(part))
            yield part

    rows = spark.range(0, 80_000, 1, 8).withColumn("v", F.lit(1)).mapInPandas(counted, "id long, v int")
    for times in (1, 2):  # into a new table, then into a stored one
        wh.upsert_by_key(rows, "counted", "id", lambda old, new: new, buckets=4)
        assert times * 80_000 <= seen.value <= times * 80_000 + 10_000
    assert wh.read("counted").count() == 80_000


def test_touched_buckets_are_found_whatever_comes_first(spark):
    bucket = F.when(F.col("id") < 5000, 1).otherwise(F.col("id") % 7).alias("_bucket")
    assert _touched_buckets(spark.range(0, 6000, 1, 2).select(bucket), 8) == [0, 1, 2, 3, 4, 5, 6]
    assert _touched_buckets(spark.range(0, 3).select(bucket), 8) == [1]
    assert _touched_buckets(spark.range(0).select(bucket), 8) == []


def test_resumed_launch_reports_nothing_new(spark, sf001, wh):
    assert jobs.type_report(spark, sf001, warehouse=wh).count() > 0
    assert jobs.type_report(spark, sf001, warehouse=wh, resume=True).count() == 0


def test_slices_of_any_value_keep_their_rows(spark, scratch):
    database = f"test_{uuid.uuid4().hex[:10]}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{scratch}/a folder {database}'")
    wh = Warehouse(spark, database)
    values = ["a b:c", "50%", "%41", "caf\u00e9 \u624b", "x=1/2", "it's", "plain"]
    df = spark.createDataFrame([(v, i) for i, v in enumerate(values)], "k string, n int")
    for _ in range(2):
        wh.replace_slices(df, "odd_slices", ["k"], [(v,) for v in values])
        assert {(r.k, r.n) for r in wh.read("odd_slices").collect()} == {(v, i) for i, v in enumerate(values)}
    wh.replace_slice(df.where("n = 1").withColumn("n", F.lit(9)), "odd_slices", "k", "50%")
    wh.replace_slice(df.limit(0), "odd_slices", "k", "a b:c")
    assert {(r.k, r.n) for r in wh.read("odd_slices").collect()} == {(v, 9 if i == 1 else i) for i, v in enumerate(values) if i}
