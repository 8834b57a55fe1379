from datetime import datetime

import pytest

from ingestlens.operators import current_state, ledger, quality, sources_activity, text
from ingestlens.plans import jobs
from ingestlens.sources.tables import read_table
from tests.oracle import assert_same, duck, spark_rows

R = datetime(2026, 12, 31, 15, 30)

CASES = [
    ("task_current_state", current_state.TASK_CURRENT_STATE_SQL),
    ("stuck_tasks", current_state.stuck_tasks_sql(R)),
    ("current_status_by_day", current_state.CURRENT_STATUS_BY_DAY_SQL),
    ("status_transitions", current_state.STATUS_TRANSITIONS_SQL),
    ("data_quality_summary", quality.quality_summary_sql(datetime(2027, 1, 1))),
    ("dictionary_coverage", quality.DICTIONARY_COVERAGE_SQL),
    ("next_pending_period", ledger.NEXT_PENDING_PERIOD_SQL),
    ("ledger_conflicts", ledger.LEDGER_CONFLICTS_SQL),
    ("oldest_pending_counts", ledger.OLDEST_PENDING_COUNTS_SQL),
    ("ledger_missing_periods", ledger.missing_periods_sql(datetime(2025, 1, 1), datetime(2027, 1, 1))),
    ("source_task_frequency", sources_activity.SOURCE_TASK_FREQUENCY_SQL),
    ("failure_rate_by_source_day", sources_activity.FAILURE_RATE_BY_SOURCE_DAY_SQL),
    ("volume_by_source_month", sources_activity.VOLUME_BY_SOURCE_MONTH_SQL),
    ("top_sources_by_month", sources_activity.TOP_SOURCES_BY_MONTH_SQL),
    ("idle_sources", sources_activity.idle_sources_sql(R)),
    ("hourly_heatmap", sources_activity.HOURLY_HEATMAP_SQL),
    ("task_duration_percentiles", sources_activity.TASK_DURATION_PERCENTILES_SQL),
    ("failure_reasons", sources_activity.FAILURE_REASONS_SQL),
    ("size_threshold_filter", sources_activity.SIZE_THRESHOLD_FILTER_SQL),
    ("log_level_counts", text.LOG_LEVEL_COUNTS_SQL),
    ("failure_rate_by_schedule_type_week", sources_activity.FAILURE_RATE_BY_SCHEDULE_TYPE_WEEK_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_oracle(spark, request, folder, name, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(getattr(jobs, name)(spark, data_dir), data_dir, sql, abs_tol=1e-6)


def test_frequency_order_is_part_of_result(spark, sf001):
    got = [tuple(r) for r in jobs.source_task_frequency(spark, sf001).collect()]
    want = duck(sf001).execute(sources_activity.SOURCE_TASK_FREQUENCY_SQL).fetchall()
    assert got == [tuple(r) for r in want]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_text_and_validation(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    words = read_table(spark, data_dir, "category_words")
    logs = read_table(spark, data_dir, "task_logs")
    tasks = read_table(spark, data_dir, "tasks")
    codes = read_table(spark, data_dir, "dict_codes")
    assert_same(text.keyword_documents(words, R), data_dir, text.keyword_documents_sql(R))
    assert_same(text.word_count(logs), data_dir, text.WORD_COUNT_SQL)
    assert_same(quality.validate_tasks(tasks, codes, datetime(2027, 1, 1))
                .select("task_id", "status_update_time", "reason"),
                data_dir, quality.validation_sql(datetime(2027, 1, 1)))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_ledger_updates(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    led = read_table(spark, data_dir, "period_ledger")
    p = [("day", "2026-12-24"), ("day", "2026-12-25")]
    got = ledger.note(led, ledger.periods_frame(spark, p), "status counts written")
    assert_same(got, data_dir, ledger.ledger_update_sql(p, None, "status counts written"))
    q = [("mon", "2026-12"), ("week", "202652")]
    got = ledger.complete(led, ledger.periods_frame(spark, q), "done", "successfull")
    assert_same(got, data_dir, ledger.ledger_update_sql(q, "successfull", "done"))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approximations_within_bounds(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    con = duck(data_dir)
    est = {r[0]: r[1] for r in spark_rows(jobs.approx_distinct_tasks_by_day(spark, data_dir))}
    exact = dict(con.execute("SELECT CAST(status_update_time AS DATE)::VARCHAR, count(DISTINCT task_id) "
                             "FROM tasks WHERE status_update_time IS NOT NULL GROUP BY 1").fetchall())
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    est = {r[0]: r[1] for r in spark_rows(jobs.approx_distinct_customers_by_area(spark, data_dir))}
    exact = dict(con.execute("SELECT area_code, count(DISTINCT cif_id) FROM registrations GROUP BY 1").fetchall())
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    for dtype, n, p50, p90, p99 in jobs.approx_size_quantiles_by_type(spark, data_dir).collect():
        cond = "datasource_type IS NULL" if dtype is None else f"datasource_type = '{dtype}'"
        vals = sorted(v for (v,) in con.execute(
            f"SELECT task_in_size FROM tasks WHERE task_in_size IS NOT NULL AND {cond}").fetchall())
        assert n == len(vals)
        tol = max(1, int(0.01 * n))
        for q, got in [(0.5, p50), (0.9, p90), (0.99, p99)]:
            import math
            k = math.ceil(q * n)
            lo, hi = vals[max(0, k - 1 - tol)], vals[min(n - 1, k - 1 + tol)]
            assert lo <= got <= hi
