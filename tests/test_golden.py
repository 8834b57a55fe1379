"""Golden tests on a hand-made task table of fourteen rows.

The rows are made up for the tests: each one sits on an edge of a period,
cutoff or dictionary rule, and the expected figures are worked out by hand.
Report time: Wednesday 2020-05-13 19:30:00, ISO week 20.
"""

from datetime import datetime

import pytest

from ingestlens.operators import counts, headline, volume
from ingestlens.sources.tables import TASKS

AS_OF = datetime(2020, 5, 13, 19, 30)

CODES = [("0", "queued"), ("1", "running"), ("2", "completed"), ("3", "failed"),
         ("S0", "once"), ("S1", "periodic"), ("S2", "continuous"),
         ("D0", "database"), ("D1", "file"), ("D2", "api"), ("D3", "queue")]

# task_id, status, schedule, source type, size, created, started, updated
ROWS = [
    (1, "2", "S0", "D0", 100, "2020-05-13 18:50:00", "2020-05-13 19:00:00", "2020-05-13 19:05:00"),
    (2, "3", "S1", "D1", 50, "2020-05-13 19:01:00", "2020-05-13 19:02:00", "2020-05-13 19:20:00"),
    (3, "2", "S1", "D2", 0, "2020-05-12 23:50:00", "2020-05-13 00:10:00", "2020-05-13 08:00:00"),
    (4, "9", "S9", "D4", 30, "2020-05-13 08:10:00", "2020-05-13 08:20:00", "2020-05-13 08:30:00"),
    (5, "1", "S0", "D0", None, "2020-05-11 00:00:00", "2020-05-11 00:00:00", "2020-05-11 00:00:00"),
    (6, "2", "S0", "D0", 40, "2020-05-06 19:00:00", "2020-05-06 19:00:00", "2020-05-06 19:30:00"),
    (7, "2", "S1", "D1", 20, "2020-05-06 19:00:00", "2020-05-06 19:00:00", "2020-05-06 19:30:01"),
    (8, "2", "S1", "D1", 10, "2020-05-05 23:00:00", "2020-05-05 23:00:00", "2020-05-05 23:59:59"),
    (9, "2", "S0", "D0", 200, "2020-04-13 19:00:00", "2020-04-13 19:00:00", "2020-04-13 19:30:00"),
    (10, "3", "S0", "D1", 70, "2020-04-20 09:00:00", "2020-04-20 09:00:00", "2020-04-20 10:00:00"),
    (11, "2", "S1", "D0", 7, "2019-05-15 11:00:00", "2019-05-15 11:00:00", "2019-05-15 12:00:00"),
    (12, "2", "S1", "D0", 5, "2019-12-30 11:00:00", "2019-12-30 11:00:00", "2019-12-30 12:00:00"),
    (13, "2", "S0", "D0", 3, "2019-01-02 11:00:00", "2019-01-02 11:00:00", "2019-01-02 12:00:00"),
    (14, None, None, None, 1, None, None, None),
]


def _ts(v):
    return datetime.fromisoformat(v) if v else None


@pytest.fixture(scope="module")
def tasks(spark):
    data = [(i, f"task_{i}", 1, st, sc, ds, size, _ts(c), _ts(s), _ts(u), None)
            for i, st, sc, ds, size, c, s, u in ROWS]
    return spark.createDataFrame(data, TASKS)


@pytest.fixture(scope="module")
def codes(spark):
    return spark.createDataFrame(CODES, "dic_code string, dic_name string")


def _labels(df, key, code_col):
    return {r["dic_name"]: r["cn"] for r in df.where(df.sta_time == key).collect()}


def test_status_counts(tasks, codes):
    assert _labels(counts.status_counts(tasks, codes, "mon"), "2020-05", "task_status") == \
        {"running": 1, "completed": 5, "failed": 1}
    assert _labels(counts.status_counts(tasks, codes, "week"), "202020", "task_status") == \
        {"running": 1, "completed": 2, "failed": 1}
    # 2019-12-30 and 2019-01-02 share the key: calendar year plus ISO week 1.
    assert _labels(counts.status_counts(tasks, codes, "week"), "20191", "task_status") == {"completed": 2}
    assert _labels(counts.status_counts(tasks, codes, "hour"), "2020-05-13 19", "task_status") == \
        {"completed": 1, "failed": 1}
    day = counts.status_counts(tasks, codes, "day")
    assert {r.dic_name: r.cn for r in day.where("sta_time = DATE'2020-05-13'").collect()} == \
        {"completed": 2, "failed": 1}


def test_type_counts(tasks, codes):
    created = counts.type_counts(tasks, codes, "day")
    assert {r.dic_name: r.cn for r in created.where("sta_time = DATE'2020-05-13'").collect()} == \
        {"once": 1, "periodic": 1}
    started = counts.type_counts(tasks, codes, "day", time_col="task_start_time")
    assert {r.dic_name: r.cn for r in started.where("sta_time = DATE'2020-05-13'").collect()} == \
        {"once": 1, "periodic": 2}


def test_volume_series(tasks):
    got = {(r.dt_type, r.dt): r.in_data_total for r in volume.volume_series(tasks, AS_OF).collect()}
    assert {k[1]: v for k, v in got.items() if k[0] == "mon_day"} == \
        {"2020-05-05": 10, "2020-05-06": 60, "2020-05-11": None, "2020-05-13": 180}
    assert got[("mon_total", "2020-05")] == 250
    assert {k[1]: v for k, v in got.items() if k[0] == "year_mon"} == {"2020-04": 270, "2020-05": 250}
    assert got[("year_total", "2020")] == 520
    assert {k[1]: v for k, v in got.items() if k[0] == "fast_week_day"} == \
        {"2020-05-06": 60, "2020-05-11": None, "2020-05-13": 180}
    assert got[("fast_week_total", "fast_week")] == 240
    assert {k[1]: v for k, v in got.items() if k[0] == "week_day"} == \
        {"2019-05-15": 7, "2020-05-11": None, "2020-05-13": 180}
    assert got[("week_total", "ben_week")] == 187


def test_period_change(tasks):
    row = volume.period_change(tasks, AS_OF).collect()
    assert len(row) == 1
    assert row[0].week_ratio == pytest.approx(0.7326)
    assert row[0].month_ratio == pytest.approx(0.2)


def test_iso_week_scope_and_previous_base(tasks):
    got = {(r.dt_type, r.dt): r.in_data_total for r in volume.volume_series(tasks, AS_OF, week_scope="iso").collect()}
    assert {k[1]: v for k, v in got.items() if k[0] == "week_day"} == {"2020-05-11": None, "2020-05-13": 180}
    assert got[("week_total", "ben_week")] == 180
    row = volume.period_change(tasks, AS_OF, week_scope="iso").first()
    assert row.week_ratio == pytest.approx(0.7222)
    row = volume.period_change(tasks, AS_OF, base="previous").first()
    assert row.week_ratio == pytest.approx(round((187 - 50) / 50, 4))
    assert row.month_ratio == pytest.approx(round((250 - 200) / 200, 4))


def test_period_change_on_empty_input(tasks):
    row = volume.period_change(tasks.limit(0), AS_OF).collect()
    assert [(r.week_ratio, r.month_ratio) for r in row] == [(-1.0, -1.0)]


def test_headline_figures(tasks, codes):
    assert tuple(headline.lifetime_totals(tasks).first()) == (536, 14, 2, 9)
    assert tuple(headline.lifetime_totals(tasks.limit(0)).first()) == (0, 0, 0, 0)
    today = {(r.dt_type, r.dt): tuple(r)[2:] for r in headline.today_activity(tasks, AS_OF).collect()}
    assert today == {("hour", "2020-05-13 08:00:00"): (30, 2, 1, 0),
                     ("hour", "2020-05-13 19:00:00"): (150, 2, 1, 1),
                     ("today", "2020-05-13"): (180, 4, 2, 1)}
    share = {r.datasource_type_name: (r.task_in_size, r.total_task_in_size, r.share)
             for r in headline.source_share(tasks, codes, AS_OF).collect()}
    assert share == {"database": (340, 490, 0.6939), "file": (150, 490, 0.3061)}


def test_repeated_dictionary_code_gives_a_row_per_label(tasks, codes, spark):
    doubled = codes.unionByName(spark.createDataFrame([("3", "error")], "dic_code string, dic_name string"))
    got = _labels(counts.status_counts(tasks, doubled, "mon"), "2020-05", "task_status")
    assert got == {"running": 1, "completed": 5, "failed": 1, "error": 1}


def test_zero_total_gives_no_share_rows(spark, codes):
    data = [(1, "a", 1, "2", "S0", "D0", 5, None, None, datetime(2020, 2, 1), None),
            (2, "b", 1, "2", "S0", "D0", -5, None, None, datetime(2020, 3, 1), None)]
    cancelling = spark.createDataFrame(data, TASKS)
    assert headline.source_share(cancelling, codes, AS_OF).count() == 0


def test_month_cutoff_on_march_31(spark):
    # 2021-03-31 minus one month clamps to 2021-02-28 15:30.
    data = [(1, "a", 1, "2", "S0", "D0", 10, None, None, datetime(2021, 2, 28, 15, 30), None),
            (2, "b", 1, "2", "S0", "D0", 20, None, None, datetime(2021, 2, 28, 15, 31), None),
            (3, "c", 1, "2", "S0", "D0", 40, None, None, datetime(2021, 3, 2), None)]
    df = spark.createDataFrame(data, TASKS)
    row = volume.period_change(df, datetime(2021, 3, 31, 15, 30)).first()
    assert row.month_ratio == pytest.approx((40 - 10) / 40)


def test_week_key_of_new_years_day(spark, codes):
    data = [(1, "a", 1, "2", "S0", "D0", 1, None, None, datetime(2021, 1, 1, 8), None)]
    df = spark.createDataFrame(data, TASKS)
    assert [r.sta_time for r in counts.status_counts(df, codes, "week").collect()] == ["202153"]
    assert [r.sta_time for r in counts.status_counts(df, codes, "iso_week").collect()] == ["202053"]
