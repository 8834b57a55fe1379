"""Arrivals, launches, incidents, running tasks, log events and search demand."""

from datetime import datetime, timedelta

import pytest

from ingestlens.operators import arrivals, text, workload
from ingestlens.plans import jobs, loads, reports
from ingestlens.plans.publish import Warehouse
from ingestlens.sources.tables import TASK_ARRIVALS, TASKS
from ingestlens.streaming import tasks_stream
from tests.oracle import assert_same

CASES = {
    "successive_daily_launches": arrivals.daily_launches_sql(*jobs.LAUNCHES),
    "late_period_republish": arrivals.late_periods_sql(jobs.LATE_AFTER),
    "serving_database_publish": reports.serving_publish_sql(),
    "task_change_feed": arrivals.CHANGE_FEED_SQL,
    "log_events_load": text.LOG_EVENTS_SQL,
    "stream_live_status_board": tasks_stream.STATUS_BOARD_SQL,
    "late_arrival_lag": arrivals.ARRIVAL_LAG_SQL,
    "failure_incidents": workload.FAILURE_INCIDENTS_SQL,
    "concurrent_tasks_by_hour": workload.CONCURRENT_TASKS_SQL,
    "unmet_search_demand": text.UNMET_DEMAND_SQL,
}
D = datetime(2026, 5, 1)


def _task(task_id, status, start, end, source=1):
    return (task_id, "made up", source, status, "S0", "D0", 1, None, start, end, None)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_matches_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    assert_same(getattr(jobs, name)(spark, data_dir), data_dir, CASES[name], abs_tol=1e-4)


def test_running_tasks_by_hand(spark):
    h = timedelta(hours=1)
    rows = [_task(1, "2", D + h / 2, D + h), _task(2, "3", D + h, D + 3 * h), _task(3, "2", D + h, D + h * 1.25),
            _task(4, "2", D + 5 * h, D + 5 * h), _task(5, "1", D, D + h)]
    got = sorted(tuple(r) for r in workload.concurrent_tasks(spark.createDataFrame(rows, TASKS)).collect())
    assert got == [("2026-05-01 00", 1, 1, 1800.0), ("2026-05-01 01", 2, 2, 4500.0), ("2026-05-01 02", 1, 1, 3600.0)]


def test_incidents_by_hand(spark):
    at = [D + timedelta(minutes=25 * i) for i in range(10)]
    rows = [_task(i, s, None, at[i]) for i, s in enumerate("3323332333")]
    got = sorted(tuple(r) for r in workload.failure_incidents(spark.createDataFrame(rows, TASKS)).collect())
    assert got == [(1, 3, at[3], at[5], 3, at[6], 1.25), (1, 7, at[7], at[9], 3, None, None)]


def test_feed_by_hand(spark):
    t = [D + timedelta(hours=i) for i in range(6)]
    tasks = spark.createDataFrame([_task(7, s, None, t[i]) for i, s in enumerate("013")] * 2, TASKS)
    loaded = spark.createDataFrame([(7, t[1], t[3]), (7, t[0], t[4]), (7, t[2], t[5]), (7, t[2], t[5])], TASK_ARRIVALS)
    feed = arrivals.change_feed(tasks, loaded)
    want = [(7, t[3], "insert", t[1], "1", None), (7, t[5], "update", t[2], "3", "1")]
    assert sorted(tuple(r) for r in feed.collect()) == want
    wh = Warehouse(spark, "feed_again")
    wh.append_new(feed, "changes", ["task_id", "load_time"])
    assert wh.append_new(feed, "changes", ["task_id", "load_time"]).count() == 2


def test_unreadable_lines_are_kept(spark):
    good = "2026-05-01 00:00:00\tinfo  Task 12 Loaded 3 rows FROM Crm_1 and more "
    bad = ["", "  ", good.replace("05-01", "02-30"), good.replace("00:00:00", "24:00:00"), good.replace("12", "9" * 20),
           good.replace("Loaded", "lo4ded"), good.replace("Crm_1", "crm-1")]
    wh = Warehouse(spark, "log_lines")
    events = loads.load_log_events(wh, spark.createDataFrame([(v,) for v in [good, good, *bad]], "value string"))
    assert [tuple(r) for r in events.collect()] == [(D, "INFO", 12, "loaded", 3, "crm_1")] * 2
    assert sorted(r.value for r in wh.read("log_lines_unread").collect()) == sorted(bad)


def test_a_resumed_launch_has_nothing_to_report(spark, sf0001):
    wh = Warehouse(spark, "launches_again")
    first = jobs.successive_daily_launches(spark, sf0001, warehouse=wh).collect()
    again = jobs.successive_daily_launches(spark, sf0001, warehouse=wh, resume=True).collect()
    assert sorted(map(str, first)) == sorted(map(str, again))


def test_board_resumes_from_its_checkpoint(spark, sf0001):
    wh = Warehouse(spark, "board_again")
    first = jobs.stream_live_status_board(spark, sf0001, warehouse=wh, resume=True).collect()
    again = jobs.stream_live_status_board(spark, sf0001, warehouse=wh, resume=True).collect()
    assert sorted(map(str, first)) == sorted(map(str, again))


def test_republish_continues_after_a_stop(spark, sf0001, monkeypatch):
    wh = Warehouse(spark, "republish_again")
    want = sorted(map(str, jobs.late_period_republish(spark, sf0001, warehouse=Warehouse(spark, "republish")).collect()))
    with monkeypatch.context() as m:
        m.setattr(reports, "publish_period_counts", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            jobs.late_period_republish(spark, sf0001, warehouse=wh)
    got = jobs.late_period_republish(spark, sf0001, warehouse=wh, resume=True).collect()
    assert sorted(map(str, got)) == want
