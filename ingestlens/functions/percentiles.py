"""Exact nearest-rank percentiles by counting.

Collecting a group's values into one buffer (as ``percentile`` and
``percentile_disc`` do) breaks when one group holds a large share of the rows.
Here values are first counted per whole unit, which finds the unit that holds
each wanted rank; only the values of those units are then counted one by one.
Both counts are combined before they are shuffled, and no value is sorted
across the cluster or staged.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce
from operator import and_, or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def nearest_rank(df: DataFrame, keys: list[str], value: str, probs: dict[str, float]) -> DataFrame:
    """``(*keys, <name>...)``: for each group the value at rank ``ceil(p * n)``.

    NULL values are ignored; NULL keys form their own group.
    """
    unit = F.floor(value).cast("bigint")
    base = df.where(F.col(value).isNotNull()).select(*keys, F.col(value).alias("_v"), unit.alias("_unit"))
    group = Window.partitionBy(*keys)
    so_far = group.orderBy("_unit").rowsBetween(Window.unboundedPreceding, 0)
    units = (base.groupBy(*keys, "_unit").agg(F.count(F.lit(1)).alias("_n"))
             .select("*", F.sum("_n").over(so_far).alias("_upto"), F.sum("_n").over(group).alias("_all")))
    ranks = {f"_r{i}": F.ceil(F.lit(Decimal(str(p))) * F.col("_all")).cast("bigint") - F.col("_upto") + F.col("_n")
             for i, p in enumerate(probs.values())}  # the wanted rank, counted inside the unit
    wanted = (units.select(*keys, "_unit", *[F.when((r > 0) & (r <= F.col("_n")), r).alias(name)
                                             for name, r in ranks.items()])
              .where(reduce(or_, [F.col(name).isNotNull() for name in ranks])))
    at = wanted.select(*[F.col(c).alias(f"_k{i}") for i, c in enumerate([*keys, "_unit"])], *ranks)
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_k{i}")) for i, c in enumerate([*keys, "_unit"])])
    values = base.join(at, same).groupBy(*keys, "_unit", "_v", *ranks).agg(F.count(F.lit(1)).alias("_n"))
    in_unit = Window.partitionBy(*keys, "_unit").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    placed = values.withColumn("_upto", F.sum("_n").over(in_unit))
    hit = {name: F.when((F.col(r) <= F.col("_upto")) & (F.col(r) > F.col("_upto") - F.col("_n")), F.col("_v"))
           for name, r in zip(probs, ranks)}
    return placed.groupBy(*keys).agg(*[F.max(v).alias(name) for name, v in hit.items()])
