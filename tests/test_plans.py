"""Plan checks: pruned scans, pushed time ranges, broadcast labels, no Python."""

import contextlib
import io
from datetime import datetime

import pytest

from ingestlens.operators import headline, ledger
from ingestlens.plans import jobs
from ingestlens.sources.tables import read_table

R = datetime(2026, 12, 31, 15, 30)

PURE_JOBS = [
    "status_by_day", "status_by_hour", "status_by_week", "type_by_month", "type_started_by_hour",
    "volume_history_rollup", "month_over_month_volume", "volume_moving_average", "cumulative_volume_by_day",
    "volume_anomaly_days", "new_customers_by_day", "cumulative_customers", "customer_growth_series",
    "customer_segment_cube", "task_current_state", "stuck_tasks", "current_status_by_day",
    "status_transitions", "data_quality_summary", "dictionary_coverage", "next_pending_period",
    "ledger_missing_periods", "source_task_frequency", "failure_rate_by_source_day",
    "volume_by_source_month", "top_sources_by_month", "idle_sources", "hourly_heatmap", "failure_reasons",
    "size_threshold_filter", "log_level_counts", "approx_size_quantiles_by_type",
]


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", PURE_JOBS)
def test_no_python_in_plan(spark, sf0001, name):
    text = plan(getattr(jobs, name)(spark, sf0001))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                   "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert marker not in text


def test_growth_for_pending_days_pairs_nothing(spark, sf0001):
    from ingestlens.operators import growth
    regs, led = read_table(spark, sf0001, "registrations"), read_table(spark, sf0001, "day_ledger")
    text = plan(growth.growth_for_days(regs, growth.pending_days(led), R))
    assert "BroadcastNestedLoopJoin" not in text and "CartesianProduct" not in text


def test_counts_prune_columns_and_broadcast_labels(spark, sf0001):
    text = plan(jobs.status_by_day(spark, sf0001))
    assert "ReadSchema: struct<task_status:string,status_update_time:timestamp_ntz>" in text
    assert "BroadcastHashJoin" in text
    assert "PushedFilters: [IsNotNull(status_update_time), IsNotNull(task_status)]" in text


def test_today_pushes_its_day_into_the_scan(spark, sf0001):
    text = plan(headline.today_activity(read_table(spark, sf0001, "tasks"), R))
    assert "GreaterThanOrEqual(status_update_time,2026-12-31T00:00)" in text
    assert "LessThan(status_update_time,2027-01-01T00:00)" in text


def test_pending_periods_bound_the_scan(spark, sf0001):
    tasks, codes = read_table(spark, sf0001, "tasks"), read_table(spark, sf0001, "dict_codes")
    periods = ledger.periods_frame(spark, [("day", "2026-12-24"), ("hour", "2026-12-25 07")])
    text = plan(ledger.pending_counts(tasks, codes, periods, "status_update_time", "task_status"))
    assert "GreaterThanOrEqual(status_update_time,2026-12-24T00:00)" in text
    assert "LessThan(status_update_time,2026-12-25T08:00)" in text
    # One scan of the task table, however many periods.
    assert text.count("tasks.parquet") == 1
