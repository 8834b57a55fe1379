"""Word corrections, volume levels, active syncs and status paths."""

import random
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from ingestlens.operators import corrections, levels
from ingestlens.plans import jobs
from ingestlens.sources.tables import TASKS, read_table


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _corrected(searches):
    """Every word compared with every other."""
    for w, n in searches.items():
        most = 2 if len(w) >= 6 else 1 if len(w) >= 3 else 0
        near = [(_distance(w, c), -m, c) for c, m in searches.items() if m > n and abs(len(c) - len(w)) <= most]
        near = [x for x in near if x[0] <= most]
        if near:
            d, m, c = min(near)
            yield w, n, c, -m, d


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_stored_words_are_corrected_like_by_hand(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    searches = {r.word: r.searches for r in jobs.unmet_search_demand(spark, data_dir).collect()}
    found = set(map(tuple, jobs.search_word_corrections(spark, data_dir).collect()))
    assert found == set(_corrected(searches)) and found


def test_no_close_word_is_missed(spark):
    pick = random.Random(5)
    # Made-up words of all lengths, short and long, with up to three random edits.
    stems = ["".join(pick.choices("abcé手", k=n)) for n in (1, 2, 3, 4, 5, 6, 7, 9, 22, 24, 25, 26, 27, 60)]
    words = set(stems)
    for stem in stems * 12:
        word = list(stem)
        for _ in range(pick.randrange(4)):
            at = pick.randrange(len(word) + 1)
            word[at:at + pick.randrange(2)] = pick.choices("abcé手", k=pick.randrange(2))
        words.add("".join(word))
    searches = {w: pick.randrange(1, 6) for w in words if w}
    rows = [(w.upper() if n % 2 else f" {w} ", "brand") for w, times in searches.items() for n in range(times)] + [(None, "brand"), ("  ", "brand")]
    found = corrections.word_corrections(spark.createDataFrame(rows, "targetword string, categoryname string"))
    want = set(_corrected(searches))
    assert set(map(tuple, found.collect())) == want and any(len(w[0]) > 24 for w in want)


def _cheapest(x, shortest, price):
    """Every division into levels, tried one by one."""
    def divide(begin):
        for end in range(begin + shortest, len(x) + 1):
            own = price + float(((x[begin:end] - x[begin:end].mean()) ** 2).sum())
            if end == len(x):
                yield own, [begin]
            else:
                for cost, more in divide(end):
                    yield own + cost, [begin, *more]
    return min(divide(0), key=lambda found: (round(found[0], 9), len(found[1])))


def test_levels_are_the_cheapest_division():
    rng = np.random.default_rng(3)
    for case in range(40):
        x = np.repeat(rng.normal(0, 3, 4), 5) + rng.normal(0, case % 3, 20)
        price = float(rng.choice([0.1, 1, 5, 20]))
        begins = levels.best_levels(x, 3, price)
        ends = [*begins[1:], 20]
        cost = sum(price + ((x[a:b] - x[a:b].mean()) ** 2).sum() for a, b in zip(begins, ends))
        assert min(np.diff([*begins, 20])) >= 3 and cost == pytest.approx(_cheapest(x, 3, price)[0])
    assert levels.best_levels(np.full(730, 17.3), 28, 0.0) == [0]


def test_a_source_that_grew_and_went_silent(spark):
    first = date(2025, 1, 1)
    # Made-up volumes: 100 a day, then 10,000, then nothing; a second source is mostly idle.
    rows = [(i, "made up", 1, "2", "S0", "D0", 100 if i < 300 else 10_000, None, None, datetime(2025, 1, 1, 5) + timedelta(days=i), None)
            for i in range(600)] + [(i, "made up", 2, "2", "S0", "D0", 5, None, None, datetime(2025, 1, 1) + timedelta(days=i), None) for i in range(364)]
    found = sorted(map(tuple, levels.volume_levels(spark.createDataFrame(rows, TASKS), first, date(2026, 12, 31)).collect()))
    day = lambda n: first + timedelta(days=n)
    assert found == [(1, day(0), day(299), 100.0), (1, day(300), day(599), 10_000.0), (1, day(600), day(729), 0.0)]


def test_levels_cover_all_days(spark, sf001):
    found = jobs.volume_level_shifts(spark, sf001).toPandas().sort_values(["source_id", "level_start"])
    assert len(found) and found.groupby("source_id")["level_start"].min().nunique() == 1
    days = (found["level_end"].map(lambda d: d.toordinal()) - found["level_start"].map(lambda d: d.toordinal()) + 1)
    assert days.min() >= 28 and set(days.groupby(found["source_id"]).sum()) == {730}


def test_estimates_of_any_range_are_close(spark, sf001):
    tasks = read_table(spark, sf001, "tasks").where("task_name IS NOT NULL AND task_start_time IS NOT NULL")
    started = {}
    for day, names in tasks.groupBy(F.to_date("task_start_time")).agg(F.collect_set("task_name")).collect():
        started[day] = set(names)
    found = jobs.approx_active_syncs_by_range(spark, sf001).collect()
    assert {r.dt for r in found} == set(started)
    for r in found:
        for n, estimate in ((1, r.syncs_1d), (7, r.syncs_7d), (28, r.syncs_28d)):
            exact = len(set().union(*(started.get(r.dt - timedelta(days=i), ()) for i in range(n))))
            assert abs(estimate - exact) <= 0.05 * exact
