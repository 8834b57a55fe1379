"""Inputs at the edge of what single operators accept."""

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from ingestlens.operators import approx, text, volume
from ingestlens.sources import files


def test_second_sixty_is_no_valid_time(spark):
    lines = spark.createDataFrame([("2026-12-31 23:59:60 INFO a",), ("2026-12-31 23:59:59 INFO a",)], "value string")
    assert [r[-1] for r in text.log_levels(lines).collect()] == [1]


def test_days_with_very_many_rows_do_not_overflow(spark, monkeypatch):
    counts = [10**9 + n % 3 for n in range(40)] + [5 * 10**9]
    days = [(dt.date(2026, 1, 1) + dt.timedelta(days=n), c) for n, c in enumerate(counts)]
    monkeypatch.setattr(volume, "daily_volume", lambda tasks: spark.createDataFrame(days, "d date, task_rows long"))
    assert [r.task_rows for r in volume.anomaly_days(None).collect()] == [5 * 10**9]


def test_distinct_estimates_of_small_and_large_groups(spark):
    rows = spark.range(60_000).select(F.when(F.col("id") < 500, "small").otherwise("large").alias("k"), (F.col("id") % 50_000).alias("v"))
    found = {r.k: r.n for r in approx.distinct_estimate(rows.union(rows), ["k"], "v", "n").collect()}
    assert found["small"] == 500 and abs(found["large"] - 50_000) < 1_000


def test_misspelt_key_leaves_the_index_alone(spark, scratch):
    index = os.path.join(scratch, f"index-{uuid.uuid4().hex[:8]}")
    docs = spark.createDataFrame([(1, "a")], "id long, words string")
    files.upsert_index(spark, docs, index, "id")
    with pytest.raises(Exception, match="idd"):
        files.upsert_index(spark, spark.createDataFrame([(2, "b")], "id long, words string"), index, "idd")
    assert files.read_index(spark, index, schema=docs.schema).count() == 1
