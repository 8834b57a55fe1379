"""Approximate distinct counts and quantiles with mergeable sketches.

Sketches combine map-side, so their cost stays flat however rows spread over
groups, and one pass over the table is enough.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Base-2 logarithm of the sketch's size.
SKETCH_BITS = 16
# Quantile sketch accuracy: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def distinct_estimate(df: DataFrame, keys: list[str], value: str, name: str) -> DataFrame:
    """``(*keys, name)``: about how many distinct non-NULL values each group has.

    One pass with a HyperLogLog sketch per group, exact for small groups and
    within about 1% for large ones.  NULL keys form their own group.
    """
    sketch = F.hll_sketch_agg(value, SKETCH_BITS)
    return df.groupBy(*keys).agg(F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("bigint").alias(name))


def distinct_tasks_by_day(tasks: DataFrame) -> DataFrame:
    """``(dt, distinct_tasks_est)``: distinct task ids updated on each date."""
    t = F.col("status_update_time")
    days = tasks.where(t.isNotNull()).select(F.to_date(t).alias("dt"), "task_id")
    return distinct_estimate(days, ["dt"], "task_id", "distinct_tasks_est")


def size_quantiles_by_type(tasks: DataFrame) -> DataFrame:
    """``(datasource_type, n, p50, p90, p99)`` of sizes, rank error below 0.01% of n."""
    q = F.percentile_approx("task_in_size", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = (tasks.where(F.col("task_in_size").isNotNull()).groupBy("datasource_type")
           .agg(F.count(F.lit(1)).alias("n"), q.alias("q")))
    return agg.select("datasource_type", "n", *[F.col("q")[i].cast("bigint").alias(name)
                                                for i, name in enumerate(["p50", "p90", "p99"])])


def distinct_customers_by_area(regs: DataFrame) -> DataFrame:
    """``(area_code, customers_est)``: distinct customers per area code."""
    return distinct_estimate(regs.select("area_code", "cif_id"), ["area_code"], "cif_id", "customers_est")
