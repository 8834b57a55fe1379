from datetime import date, datetime

import pytest

from ingestlens.operators import growth, headline, volume
from ingestlens.plans import jobs
from tests.oracle import assert_same

R = datetime(2026, 12, 31, 15, 30)

CASES = [
    ("volume_history_rollup", volume.VOLUME_HISTORY_ROLLUP_SQL),
    ("month_over_month_volume", volume.MONTH_OVER_MONTH_VOLUME_SQL),
    ("volume_moving_average", volume.VOLUME_MOVING_AVERAGE_SQL),
    ("cumulative_volume_by_day", volume.CUMULATIVE_VOLUME_BY_DAY_SQL),
    ("volume_anomaly_days", volume.VOLUME_ANOMALY_DAYS_SQL),
    ("new_customers_by_day", growth.NEW_CUSTOMERS_BY_DAY_SQL),
    ("new_customers_by_month", growth.NEW_CUSTOMERS_BY_MONTH_SQL),
    ("new_customers_by_year", growth.NEW_CUSTOMERS_BY_YEAR_SQL),
    ("cumulative_customers", growth.cumulative_customers_sql(date(2026, 12, 24))),
    ("customer_growth_series", growth.CUSTOMER_GROWTH_SERIES_SQL),
    ("customer_segment_cube", growth.CUSTOMER_SEGMENT_CUBE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_oracle(spark, request, folder, name, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(getattr(jobs, name)(spark, data_dir), data_dir, sql, abs_tol=1e-6)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_current_period_reports(spark, request, folder):
    from ingestlens.sources.tables import read_table
    data_dir = request.getfixturevalue(folder)
    tasks = read_table(spark, data_dir, "tasks")
    codes = read_table(spark, data_dir, "dict_codes")
    regs = read_table(spark, data_dir, "registrations")
    ledger = read_table(spark, data_dir, "day_ledger")
    assert_same(volume.volume_series(tasks, R), data_dir, volume.volume_report_sql(R))
    assert_same(volume.period_change(tasks, R), data_dir, volume.change_ratio_sql(R))
    assert_same(headline.lifetime_totals(tasks), data_dir, headline.LIFETIME_TOTALS_SQL)
    assert_same(headline.today_activity(tasks, R), data_dir, headline.today_report_sql(R))
    assert_same(headline.source_share(tasks, codes, R), data_dir, headline.source_share_sql(R))
    assert_same(growth.growth_for_days(regs, growth.pending_days(ledger), R), data_dir,
                growth.customer_growth_sql(R))
