"""When a data source's daily volume settled at a new level.

Spark sums the volume per source and day.  A source is then one short series,
at most one value for each day of the period, and its best division into levels
is found exactly by dynamic programming.
"""

from __future__ import annotations

import math
from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ingestlens.functions.times import day_lit

T = "status_update_time"


def best_levels(x: np.ndarray, shortest: int, price: float) -> list[int]:
    """Where the levels of ``x`` begin, for the smallest sum of squared distances
    from each level's mean plus ``price`` for every level.

    Each level is at least ``shortest`` long.  Of equally good divisions, one
    with the fewest levels is taken.
    """
    n = len(x)
    x = x - x.mean()
    sums, squares = np.concatenate(([0], np.cumsum(x))), np.concatenate(([0], np.cumsum(x * x)))
    equal = 1e-9 * (1 + squares[-1])  # rounding may not decide
    cost, levels, begin = np.full(n + 1, np.inf), np.zeros(n + 1, np.int64), np.zeros(n + 1, np.int64)
    cost[0] = 0
    for end in range(shortest, n + 1):
        first = np.arange(end - shortest + 1)
        spread = squares[end] - squares[first] - (sums[end] - sums[first]) ** 2 / (end - first)
        total = cost[first] + np.maximum(spread, 0) + price
        if np.isfinite(total.min()):
            good = np.flatnonzero(total <= total.min() + equal)
            begin[end] = good[levels[good].argmin()]
            cost[end], levels[end] = total[begin[end]], levels[begin[end]] + 1
    found, end = [], n
    while end > 0:
        end = int(begin[end])
        found.append(end)
    return found[::-1]


def volume_levels(tasks: DataFrame, first: date, last: date, shortest: int = 28, strictness: float = 3.0) -> DataFrame:
    """``(source_id, level_start, level_end, mean_volume)``, one row per level.

    A source's series holds the summed size of its task rows for every day from
    ``first`` to ``last``, 0 for days without rows and for negative sums, on a
    logarithmic scale.  A new level must save more than its price, which grows
    with ``strictness`` and with how much the series varies from day to day.
    Sources with volume on less than half of the days are left out.
    """
    days = (last - first).days + 1
    day = F.datediff(F.to_date(T), day_lit(first))
    volumes = (tasks.select("source_id", day.alias("day"), "task_in_size").where(F.col("day").between(0, days - 1))
               .groupBy("source_id", "day").agg(F.sum("task_in_size").alias("volume")).where("volume > 0"))
    active = volumes.groupBy("source_id").count().where(F.col("count") >= days / 2)

    def levels(rows: pd.DataFrame) -> pd.DataFrame:
        volume = np.zeros(days)
        volume[rows["day"]] = rows["volume"]
        x = np.log1p(volume)
        price = strictness * math.log(days) * np.mean(np.diff(x) ** 2) / 2
        begins = best_levels(x, shortest, price)
        ends = [*begins[1:], days]
        return pd.DataFrame({"source_id": rows["source_id"].iloc[0], "begin": begins, "end": [e - 1 for e in ends],
                             "mean_volume": [volume[a:b].mean() for a, b in zip(begins, ends)]})

    found = (volumes.join(active, "source_id", "left_semi").groupBy("source_id")
             .applyInPandas(levels, "source_id long, begin int, end int, mean_volume double"))
    return found.select("source_id", F.date_add(day_lit(first), "begin").alias("level_start"),
                        F.date_add(day_lit(first), "end").alias("level_end"), "mean_volume")
