"""Change tables, corrections, histories and alerts: results, reruns and restarts."""

import os
import uuid
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from ingestlens.operators import arrivals, history, workload
from ingestlens.plans import change_table, jobs, loads
from ingestlens.plans.publish import Warehouse
from ingestlens.sources.tables import TASKS, read_table
from ingestlens.streaming import stuck_alerts, tasks_stream
from tests.oracle import assert_same

CASES = {
    "nightly_state_merges": change_table.nightly_merges_sql(jobs.MERGES_FROM),
    "status_count_corrections": arrivals.COUNT_CORRECTIONS_SQL,
    "snapshot_reconciliation": arrivals.MISSED_VERSIONS_SQL,
    "task_status_at_month_end": history.month_ends_sql(*jobs.MONTH_ENDS),
    "log_events_nearest_task": history.NEAREST_UPDATES_SQL,
    "failed_syncs_to_rerun": workload.FAILED_SYNCS_SQL,
    "stream_stuck_task_alerts": stuck_alerts.stuck_alerts_sql(jobs.REPORT_TIME),
}
D = datetime(2026, 5, 1)
H = timedelta(hours=1)


@pytest.fixture()
def wh(spark):
    return Warehouse(spark, f"test_{uuid.uuid4().hex[:10]}")


def _task(task_id, status, at, source=1):
    return (task_id, "made up", source, status, "S0", "D0", 1, None, None, at, None)


def _files(wh, table):
    return {r[0] for r in wh.read(table).select(F.col("_metadata.file_path")).distinct().collect()}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_matches_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    assert_same(getattr(jobs, name)(spark, data_dir), data_dir, CASES[name], abs_tol=1e-6)


def test_a_batch_rewrites_no_file_and_folding_changes_no_row(spark, wh):
    table = change_table.ChangeTable(wh, "state", buckets=4)
    rows = lambda *tasks: spark.createDataFrame(list(tasks), TASKS)
    held = lambda: sorted((r.task_id, r.task_status) for r in table.read().collect())
    table.create(rows(*[_task(i, "1", D) for i in range(20)]))
    base = _files(wh, "state")
    table.add(rows(_task(3, "2", D + H), _task(99, "0", D)), "first")
    table.add(rows(_task(3, "3", D - H), _task(4, "2", D + H)), "second")  # the version of task 3 comes too late
    want = sorted([(i, "2" if i in (3, 4) else "1") for i in range(20)] + [(99, "0")])
    assert held() == want and _files(wh, "state") == base
    changes = _files(wh, "state_changes")
    table.add(rows(_task(5, "2", D + H)), "third")
    assert _files(wh, "state_changes") > changes
    want[5] = (5, "2")
    assert held() == want
    assert sorted(r.task_id for r in table.read(rows(_task(3, "", D), _task(99, "", D), _task(7, "", D))).collect()) == [3, 7, 99]
    table.fold()
    assert held() == want and wh.read("state_changes").count() == 0
    table.add(rows(_task(3, "2", D + H)), "first")  # merged before: nothing happens
    assert wh.read("state_changes").count() == 0
    table.add(rows(_task(3, "5", D + 2 * H)), "fourth")
    assert held() == sorted([*[r for r in want if r[0] != 3], (3, "5")])


def test_nightly_merges_go_on_after_a_stop(spark, sf0001, wh, monkeypatch):
    want = sorted(map(tuple, jobs.nightly_state_merges(spark, sf0001).collect()))
    add, calls = change_table.ChangeTable.add, []

    def stops(self, rows, batch):
        add(self, rows, batch)
        calls.append(batch)
        if len(calls) == 3:
            raise RuntimeError("stopped after the batch, before its account")

    with monkeypatch.context() as m:
        m.setattr(change_table.ChangeTable, "add", stops)
        with pytest.raises(RuntimeError):
            jobs.nightly_state_merges(spark, sf0001, warehouse=wh)
    for _ in range(2):
        assert sorted(map(tuple, jobs.nightly_state_merges(spark, sf0001, warehouse=wh, resume=True).collect())) == want
    tasks = arrivals.arrived_versions(read_table(spark, sf0001, "tasks"), read_table(spark, sf0001, "task_arrivals"), ["task_status"])
    newest = {r[0]: r[1] for r in tasks.groupBy("task_id").agg(F.max("status_update_time")).collect()}
    assert {r.task_id: r.status_update_time for r in change_table.ChangeTable(wh, "task_state").read().collect()} == newest


def test_the_table_is_searched_once_for_all_nights_until_it_is_folded(spark, wh, monkeypatch):
    nights = [D + 24 * H * n for n in range(4)]
    brought = [(_task(1, "1", D), 0), (_task(1, "2", D + 2 * H), 1), (_task(2, None, D), 1), (_task(1, "0", D + H), 2), (_task(2, "0", D + 3 * H), 2),
               (_task(3, "1", D), 2), (_task(3, "2", D + H), 2), (_task(2, None, D + 4 * H), 3)]
    tasks = spark.createDataFrame([*[task for task, _ in brought] * 2, _task(4, "0", None)], TASKS)
    loads_seen = spark.createDataFrame([(task[0], task[9], nights[n]) for task, n in brought] * 2,
                                       "task_id long, status_update_time timestamp_ntz, load_time timestamp_ntz")
    read, searches = change_table.ChangeTable.read, []

    def counted(self, keys=None, *args, **kwargs):
        searches.extend([] if keys is None else [keys])
        return read(self, keys, *args, **kwargs)

    monkeypatch.setattr(change_table.ChangeTable, "read", counted)
    accounts = change_table.merge_nightly(wh, tasks, loads_seen, nights[1], fold_every=2)
    assert sorted(map(tuple, accounts.collect())) == [
        (nights[1].date(), 2, 1, 1, 0, 2, 0), (nights[2].date(), 4, 1, 1, 1, 3, 1), (nights[3].date(), 1, 0, 1, 0, 3, 0)]
    assert len(searches) == 2
    held = change_table.ChangeTable(wh, "task_state").read().collect()
    assert sorted((r.task_id, r.task_status, r.status_update_time) for r in held) == [(1, "2", D + 2 * H), (2, None, D + 4 * H), (3, "2", D + H)]


def test_corrections_add_up_to_a_recount_and_are_sent_once(spark, odd, wh):
    tasks, loaded = read_table(spark, odd, "tasks"), read_table(spark, odd, "task_arrivals")
    everything = arrivals.count_corrections(tasks, loaded)
    early = everything.where("load_time < '2026-06-01'")
    loads.send_count_corrections(wh, early)
    for _ in range(2):
        sent = loads.send_count_corrections(wh, everything)
        assert sent.count() == everything.count()
    newest = F.max(F.struct("status_update_time", "task_status"))
    recount = (arrivals.arrived_versions(tasks, loaded, ["task_status"]).groupBy("task_id").agg(newest.alias("v"))
               .groupBy(F.to_date("v.status_update_time"), "v.task_status").count())
    stored = wh.read("daily_status_counts").where("cn > 0").select("dt", "task_status", "cn")
    assert set(map(tuple, stored.collect())) == set(map(tuple, recount.collect()))


def test_missed_versions_are_delivered_once(spark, sf0001, wh):
    assert jobs.snapshot_reconciliation(spark, sf0001, warehouse=wh).count() > 0
    assert jobs.snapshot_reconciliation(spark, sf0001, warehouse=wh, resume=True).count() == 0


def test_state_at_given_moments(spark):
    rows = [_task(1, "0", D, 4), _task(1, "1", D + 40 * 24 * H, 5), _task(1, None, D + 41 * 24 * H), _task(2, "2", D), _task(2, "2", D)]
    kept = history.task_history(spark.createDataFrame(rows, TASKS))
    assert sorted((r.task_id, r.valid_from, r.valid_until) for r in kept.where("task_id = 1").collect()) == [
        (1, D, D + 40 * 24 * H), (1, D + 40 * 24 * H, D + 41 * 24 * H), (1, D + 41 * 24 * H, None)]
    asked = [(1, D - H, None), (1, D, "0"), (1, D + 39 * 24 * H, "0"), (1, D + 40 * 24 * H, "1"), (1, D + 400 * 24 * H, None), (2, D + H, "2"),
             (2, D + H, "2"), (3, D, None), (1, None, None)]
    found = history.state_at(kept, spark.createDataFrame([a[:2] for a in asked], "task_id long, moment timestamp_ntz")).collect()
    assert sorted(map(str, ((r.task_id, r.moment, r.task_status) for r in found))) == sorted(map(str, asked))


def test_nearest_update_by_hand(spark):
    tasks = spark.createDataFrame([_task(5, "1", D), _task(4, "2", D), _task(6, "3", D + 8 * H), _task(7, "2", D + 8 * H, 2)], TASKS)
    sources = spark.createDataFrame([(1, "Crm_1"), (2, "crm_1"), (3, "empty")], "source_id long, source_name string")
    events = [(D + 4 * H, "crm_1", 4), (D + 4 * H, "crm_1", 4), (D + 5 * H, "crm_1", 6), (D - 6 * H, "crm_1", 4), (D - 7 * H, "crm_1", None),
              (D, "empty", None), (D, "unknown", None), (D + 14 * H, "crm_1", 6)]
    frame = spark.createDataFrame([(t, "INFO", 1, name) for t, name, _ in events], "event_time timestamp_ntz, level string, task_id long, source_name string")
    found = history.nearest_updates(frame, tasks, sources).collect()
    assert sorted(map(str, ((r.event_time, r.source_name, r.task_id) for r in found))) == sorted(map(str, events))
    assert {r.gap_seconds for r in found if r.task_id == 6} == {3 * 3600.0, -6 * 3600.0}


@pytest.mark.parametrize("few", [True, False])
def test_only_task_rows_that_an_event_can_see_are_shuffled(spark, monkeypatch, few):
    if not few:  # as with very many events
        monkeypatch.setattr(history, "bounded_broadcast", lambda rows: rows)
    rows = [_task(i, "1", D + 24 * H * i, i % 2) for i in range(40)] * 2
    tasks = spark.createDataFrame([*rows, _task(50, "1", None, 1), _task(51, None, D + H, 1), _task(52, "1", D, 9)], TASKS)
    sources = spark.createDataFrame([(0, "even"), (1, "odd")], "source_id long, source_name string")
    events = spark.createDataFrame([(D + 2 * H, "INFO", 1, "odd"), (D + 2 * H, None, None, None), (None, "INFO", 1, "odd"), (D, "INFO", 1, "even")],
                                   "event_time timestamp_ntz, level string, task_id long, source_name string")
    taken, distinct_versions = [], history.distinct_versions
    monkeypatch.setattr(history, "distinct_versions", lambda rows, columns: taken.append(rows) or distinct_versions(rows, columns))
    found = history.nearest_updates(events, tasks, sources).collect()
    assert sorted(map(str, ((r.event_time, r.source_name, r.task_id, r.task_status) for r in found))) == sorted(map(str, [
        (D + 2 * H, "odd", 51, None), (D + 2 * H, None, None, None), (None, "odd", None, None), (D, "even", 0, "1")]))
    assert sorted(r.task_id for r in taken[0].collect()) == ([0, 0, 51] if few else sorted(r.task_id for r in tasks.collect()))


def _arrive(spark, folder, rows):
    part = os.path.join(folder, f"part-{uuid.uuid4().hex[:8]}.parquet")
    spark.createDataFrame(rows, TASKS).toPandas().to_parquet(part, coerce_timestamps="us", index=False)


def test_alerts_are_withdrawn_resolved_and_survive_a_restart(spark, wh, tmp_path):
    run = tasks_stream.StreamRun(tasks_stream.stream_location(spark, "test_alerts"))

    def alerts():
        stuck_alerts.stuck_task_alerts(wh, tasks_stream.task_stream(spark, str(tmp_path)), run)
        return raised(D + 24 * H)

    def raised(now):
        return sorted((r.task_id, r.since, r.alert_time, r.resolved_time) for r in stuck_alerts.raised_alerts(wh, now).collect())

    _arrive(spark, str(tmp_path), [_task(1, "0", D), _task(2, "1", D), _task(3, "1", D), _task(4, "1", D + 20 * H), _task(5, "2", D)])
    assert alerts() == [(i, D, D + 6 * H, None) for i in (1, 2, 3)]
    _arrive(spark, str(tmp_path), [_task(1, "2", D + 5 * H), _task(2, "2", D + 9 * H), _task(2, "1", D)])
    want = [(2, D, D + 6 * H, D + 9 * H), (3, D, D + 6 * H, None)]
    assert alerts() == want and alerts() == want
    # Task 4 is still to come: its alert is raised when its time runs out, without another row.
    assert raised(D + 26 * H - timedelta(microseconds=1)) == want
    assert raised(D + 26 * H) == [*want, (4, D + 20 * H, D + 26 * H, None)]


def test_a_change_table_is_not_shuffled_to_find_or_fold_changes(spark, wh, monkeypatch):
    monkeypatch.setattr(change_table, "bounded_broadcast", lambda keys: keys)  # as with very many keys
    table = change_table.ChangeTable(wh, "state", buckets=8)
    table.create(spark.createDataFrame([_task(i, "1", D) for i in range(200)], TASKS))
    changes = spark.createDataFrame([_task(i, "2", D + H) for i in range(150, 250)], TASKS)
    keys = table._keys(changes)
    plan = wh.read("state").join(keys, "task_id", "left_anti")._jdf.queryExecution().executedPlan().toString()
    # One exchange, that of the changed keys: the table is read by its buckets.
    assert plan.count("Exchange hashpartitioning") == 1 and "Bucketed: true" in plan and "SortMergeJoin" not in plan
    table.add(changes, "first")
    table.fold()
    assert sorted((r.task_id, r.task_status) for r in table.read().collect()) == [(i, "2" if i >= 150 else "1") for i in range(250)]
