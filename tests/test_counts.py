import pytest

from ingestlens.operators import counts
from ingestlens.plans import jobs
from tests.oracle import assert_same

CASES = [
    ("status_by_day", counts.STATUS_BY_DAY_SQL),
    ("status_by_month", counts.STATUS_BY_MONTH_SQL),
    ("status_by_week", counts.STATUS_BY_WEEK_SQL),
    ("status_by_hour", counts.STATUS_BY_HOUR_SQL),
    ("status_by_iso_week", counts.STATUS_BY_ISO_WEEK_SQL),
    ("type_by_day", counts.TYPE_BY_DAY_SQL),
    ("type_by_month", counts.TYPE_BY_MONTH_SQL),
    ("type_by_week", counts.TYPE_BY_WEEK_SQL),
    ("type_by_hour", counts.TYPE_BY_HOUR_SQL),
    ("type_started_by_day", counts.TYPE_STARTED_BY_DAY_SQL),
    ("type_started_by_month", counts.TYPE_STARTED_BY_MONTH_SQL),
    ("type_started_by_week", counts.TYPE_STARTED_BY_WEEK_SQL),
    ("type_started_by_hour", counts.TYPE_STARTED_BY_HOUR_SQL),
    ("source_type_by_month", counts.SOURCE_TYPE_BY_MONTH_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_counts_match_oracle(spark, sf001, name, sql):
    assert_same(getattr(jobs, name)(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name,sql", CASES[:5], ids=[c[0] for c in CASES[:5]])
def test_counts_on_odd_rows(spark, odd, name, sql):
    assert_same(getattr(jobs, name)(spark, odd), odd, sql)
