"""Results stay exact when one key holds a third of all rows.

The rows are made up for the tests; brute-force Python computes the expected
values.
"""

import math
import random
from collections import Counter
from datetime import datetime, timedelta

from ingestlens.functions.percentiles import nearest_rank
from ingestlens.operators import current_state, sources_activity
from ingestlens.sources.tables import TASKS

START = datetime(2026, 1, 1)


def _tasks(spark, n=6000, seed=3):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        hot = i % 3 == 0
        task_id = 1 if hot else 1000 + i // 4
        source = 42 if hot else rng.randint(1, 50)
        status = rng.choice(["0", "1", "2", "3"])
        t = START + timedelta(seconds=i * 37)
        rows.append((task_id, "x", source, status, "S0", "D0", rng.randint(-5, 1000), t - timedelta(minutes=5),
                     t - timedelta(seconds=rng.randint(0, 200)), t, None))
    return rows, spark.createDataFrame(rows, TASKS)


def test_transitions_with_a_hot_task(spark):
    rows, df = _tasks(spark)
    by_task: dict[int, list] = {}
    for r in sorted(rows, key=lambda r: (r[0], r[9])):
        by_task.setdefault(r[0], []).append(r[3])
    want = Counter()
    for statuses in by_task.values():
        want.update(zip(statuses, statuses[1:]))
    got = {(r.from_status, r.to_status): r.cnt for r in current_state.status_transitions(df).collect()}
    assert got == dict(want)


def test_percentiles_with_a_hot_group(spark):
    rows, df = _tasks(spark)
    got = {r.source_id: (r.p50, r.p99) for r in
           nearest_rank(df.select("source_id", "task_in_size"), ["source_id"], "task_in_size",
                        {"p50": 0.5, "p99": 0.99}).collect()}
    groups: dict[int, list] = {}
    for r in rows:
        groups.setdefault(r[2], []).append(r[6])
    for source, values in groups.items():
        values.sort()
        n = len(values)
        assert got[source] == (values[math.ceil(0.5 * n) - 1], values[math.ceil(0.99 * n) - 1])


def test_frequency_and_join_with_a_hot_source(spark):
    rows, df = _tasks(spark)
    freq = [tuple(r) for r in sources_activity.task_frequency(df).collect()]
    want = sorted(Counter(r[2] for r in rows).items(), key=lambda kv: (-kv[1], kv[0]))
    assert freq == want
    sources = spark.createDataFrame([(s, f"src_{s}", "D1") for s in range(1, 43)],
                                    "source_id long, source_name string, datasource_type string")
    joined = sources_activity.join_sources(sources, df)
    assert joined.count() == sum(1 for r in rows if 1 <= r[2] <= 42)
