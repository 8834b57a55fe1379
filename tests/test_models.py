from datetime import datetime

import numpy as np
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Observation
from pyspark.sql import functions as F
from ingestlens.operators.current_state import current_state
from ingestlens.plans import jobs
from ingestlens.sources.tables import read_table


def test_failure_model_beats_chance_on_later_tasks(spark, sf001):
    scored = jobs.task_failure_model(spark, sf001)
    tasks = read_table(spark, sf001, "tasks")
    cur = current_state(tasks).where(F.col("task_status").isin("2", "3"))
    later = cur.where("status_update_time >= TIMESTAMP_NTZ'2026-10-01 00:00:00' "
                      "AND status_update_time < TIMESTAMP_NTZ'2027-01-01 00:00:00'")
    assert scored.count() == later.count()
    joined = scored.join(later.select("task_id", (F.col("task_status") == "3").cast("double").alias("label")),
                         "task_id")
    assert joined.where("fail_probability < 0 OR fail_probability > 1").count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="fail_probability", labelCol="label",
                                        metricName="areaUnderROC").evaluate(joined)
    assert auc >= 0.60


def test_models_work_after_an_observation_in_the_session(spark, sf0001):
    counted = Observation()
    spark.range(5).observe(counted, F.count(F.lit(1)).alias("rows")).collect()
    assert counted.get["rows"] == 5
    found = jobs.task_failure_model(spark, sf0001).collect()
    assert found and all(0 <= r.fail_probability <= 1 for r in found)
    assert jobs.daily_volume_forecast(spark, sf0001).count() == 14
    assert all(r.cluster >= 0 for r in jobs.source_behaviour_clusters(spark, sf0001).collect())
