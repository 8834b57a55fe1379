from datetime import datetime

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ingestlens.functions.periods import GRAINS, key_bounds, period_key
from ingestlens.operators import counts, headline
from ingestlens.sources.tables import read_table

R = datetime(2026, 12, 31, 15, 30)

stamps = st.lists(st.datetimes(min_value=datetime(1990, 1, 1), max_value=datetime(2040, 12, 31)),
                  min_size=1, max_size=60)


@settings(max_examples=15, deadline=None)
@given(stamps)
def test_a_period_range_holds_every_time_with_its_key(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t timestamp_ntz")
    for grain in GRAINS:
        keyed = df.select("t", F.lit(grain).alias("g"), period_key(grain, "t").alias("k"))
        lo, hi = key_bounds("g", "k")
        bad = keyed.where(~((F.col("t") >= lo) & (F.col("t") < hi)) | lo.isNull() | hi.isNull())
        assert bad.count() == 0, (grain, bad.collect()[:3])


def test_hours_sum_to_days_and_days_to_months(spark, odd):
    tasks, codes = read_table(spark, odd, "tasks"), read_table(spark, odd, "dict_codes")
    hours = counts.status_counts(tasks, codes, "hour")
    days = counts.status_counts(tasks, codes, "day")
    months = counts.status_counts(tasks, codes, "mon")
    from_hours = (hours.groupBy(F.substring("sta_time", 1, 10).alias("d"), "task_status", "dic_name")
                  .agg(F.sum("cn").alias("cn")))
    as_days = days.select(F.col("sta_time").cast("string").alias("d"), "task_status", "dic_name", "cn")
    assert from_hours.exceptAll(as_days).count() == 0 and as_days.exceptAll(from_hours).count() == 0
    from_days = (as_days.groupBy(F.substring("d", 1, 7).alias("m"), "task_status", "dic_name")
                 .agg(F.sum("cn").alias("cn")))
    as_months = months.select(F.col("sta_time").alias("m"), "task_status", "dic_name", "cn")
    assert from_days.exceptAll(as_months).count() == 0 and as_months.exceptAll(from_days).count() == 0


def test_shares_sum_to_one(spark, sf001):
    tasks, codes = read_table(spark, sf001, "tasks"), read_table(spark, sf001, "dict_codes")
    rows = headline.source_share(tasks, codes, R).collect()
    assert rows
    assert abs(sum(r.share for r in rows) - 1.0) <= 0.00005 * len(rows) + 1e-9
    assert sum(r.task_in_size for r in rows) == rows[0].total_task_in_size
