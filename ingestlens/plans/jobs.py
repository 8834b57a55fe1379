"""Catalogue of ready-made report runs over a folder of operational tables.

Each function takes a SparkSession and the folder that holds the tables as
``<name>.parquet`` and returns the report as a DataFrame.  Report parameters
(report time, periods, thresholds) are keyword arguments whose defaults are the
standard run of each report.
"""

from __future__ import annotations

import uuid
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestlens.operators import (approx, arrivals, corrections, counts, current_state, growth, history, ledger, levels, models,
                                  quality, sources_activity, sync_jobs, text, volume, workload)
from ingestlens.plans import change_table, exports, loads, reports
from ingestlens.plans.publish import Warehouse
from ingestlens.session import cut_lineage
from ingestlens.sources import jdbc
from ingestlens.sources.tables import TASK_COLUMNS, TASKS, read_table, table_path
from ingestlens.streaming import stuck_alerts, tasks_stream

# Report time of the standard runs; every clock-dependent report takes it as
# ``as_of`` so that results are reproducible.
REPORT_TIME = datetime(2026, 12, 31, 15, 30, 0)


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


# --- labelled period counts -------------------------------------------------

def status_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.status_counts(_t(spark, data_dir, "tasks"), _t(spark, data_dir, "dict_codes"), "day")


def status_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.status_counts(_t(spark, data_dir, "tasks"), _t(spark, data_dir, "dict_codes"), "mon")


def status_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.status_counts(_t(spark, data_dir, "tasks"), _t(spark, data_dir, "dict_codes"), "week")


def status_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.status_counts(_t(spark, data_dir, "tasks"), _t(spark, data_dir, "dict_codes"), "hour")


def status_by_iso_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.status_counts(_t(spark, data_dir, "tasks"), _t(spark, data_dir, "dict_codes"), "iso_week")


def type_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.type_counts(_t(spark, data_dir, "tasks"), _t(spark, data_dir, "dict_codes"), "day")


def type_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.type_counts(_t(spark, data_dir, "tasks"), _t(spark, data_dir, "dict_codes"), "mon")


def type_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.type_counts(_t(spark, data_dir, "tasks"), _t(spark, data_dir, "dict_codes"), "week")


def type_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.type_counts(_t(spark, data_dir, "tasks"), _t(spark, data_dir, "dict_codes"), "hour")


def type_started_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.type_counts(_t(spark, data_dir, "tasks"), _t(spark, data_dir, "dict_codes"), "day",
                              time_col="task_start_time")


def type_started_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.type_counts(_t(spark, data_dir, "tasks"), _t(spark, data_dir, "dict_codes"), "mon",
                              time_col="task_start_time")


def type_started_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.type_counts(_t(spark, data_dir, "tasks"), _t(spark, data_dir, "dict_codes"), "week",
                              time_col="task_start_time")


def type_started_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.type_counts(_t(spark, data_dir, "tasks"), _t(spark, data_dir, "dict_codes"), "hour",
                              time_col="task_start_time")


def source_type_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.source_type_counts(_t(spark, data_dir, "tasks"), _t(spark, data_dir, "dict_codes"), "mon")


# --- volume -------------------------------------------------------------------

def volume_history_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return volume.history_rollup(_t(spark, data_dir, "tasks"))


def month_over_month_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return volume.month_over_month(_t(spark, data_dir, "tasks"))


def volume_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    return volume.moving_average(_t(spark, data_dir, "tasks"))


def cumulative_volume_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return volume.cumulative_by_day(_t(spark, data_dir, "tasks"))


def volume_anomaly_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return volume.anomaly_days(_t(spark, data_dir, "tasks"))


# --- customers ----------------------------------------------------------------

GROWTH_DAY = date(2026, 12, 24)


def new_customers_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return growth.new_customers(_t(spark, data_dir, "registrations"), "day")


def new_customers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return growth.new_customers(_t(spark, data_dir, "registrations"), "mon")


def new_customers_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return growth.new_customers(_t(spark, data_dir, "registrations"), "year")


def cumulative_customers(spark: SparkSession, data_dir: str, day: date = GROWTH_DAY) -> DataFrame:
    return growth.cumulative_customers(_t(spark, data_dir, "registrations"), day)


def customer_growth_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return growth.growth_series(_t(spark, data_dir, "registrations"))


def customer_segment_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return growth.segment_cube(_t(spark, data_dir, "registrations"))


# --- current state ------------------------------------------------------------

UPSERT_SPLIT = datetime(2026, 7, 1)


def task_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_state.current_state(_t(spark, data_dir, "tasks"))


def stuck_tasks(spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME) -> DataFrame:
    return current_state.stuck_tasks(_t(spark, data_dir, "tasks"), as_of)


def current_status_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_state.current_status_by_day(_t(spark, data_dir, "tasks"), _t(spark, data_dir, "dict_codes"))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_state.status_transitions(_t(spark, data_dir, "tasks"))


# --- data quality -------------------------------------------------------------

FUTURE_AFTER = datetime(2027, 1, 1)


def data_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.quality_summary(_t(spark, data_dir, "tasks"), _t(spark, data_dir, "dict_codes"), FUTURE_AFTER)


def dictionary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dictionary_coverage(_t(spark, data_dir, "tasks"), _t(spark, data_dir, "dict_codes"))


# --- ledger -------------------------------------------------------------------

LEDGER_WINDOW = (datetime(2025, 1, 1), datetime(2027, 1, 1))


def next_pending_period(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.next_pending(_t(spark, data_dir, "period_ledger"))


def ledger_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.conflicts(_t(spark, data_dir, "period_ledger"))


def oldest_pending_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    led = _t(spark, data_dir, "period_ledger")
    return ledger.pending_counts(_t(spark, data_dir, "tasks"), _t(spark, data_dir, "dict_codes"),
                                 ledger.oldest_pending(led), "status_update_time", "task_status")


def ledger_missing_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.missing_periods(_t(spark, data_dir, "tasks"), _t(spark, data_dir, "period_ledger"),
                                  *LEDGER_WINDOW)


# --- sources ------------------------------------------------------------------

def source_task_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return sources_activity.task_frequency(_t(spark, data_dir, "tasks"))


def failure_rate_by_source_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return sources_activity.failure_rate_by_day(_t(spark, data_dir, "tasks"))


def failure_rate_by_schedule_type_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return sources_activity.failure_rate_by_schedule_week(_t(spark, data_dir, "tasks"))


def volume_by_source_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return sources_activity.volume_by_source_month(_t(spark, data_dir, "tasks"), _t(spark, data_dir, "datasources"))


def top_sources_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return sources_activity.top_sources_by_month(_t(spark, data_dir, "tasks"))


def idle_sources(spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME) -> DataFrame:
    return sources_activity.idle_sources(_t(spark, data_dir, "datasources"), _t(spark, data_dir, "tasks"), as_of)


def hourly_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    return sources_activity.hourly_heatmap(_t(spark, data_dir, "tasks"))


def task_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return sources_activity.duration_percentiles(_t(spark, data_dir, "tasks"))


def failure_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    return sources_activity.failure_reasons(_t(spark, data_dir, "tasks"))


def late_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    return arrivals.arrival_lag(_t(spark, data_dir, "tasks"), _t(spark, data_dir, "task_arrivals"))


def failure_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return workload.failure_incidents(_t(spark, data_dir, "tasks"))


def concurrent_tasks_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return workload.concurrent_tasks(_t(spark, data_dir, "tasks"))


def status_paths_before_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    return sync_jobs.paths_before_outcomes(_t(spark, data_dir, "tasks"))


LEVEL_DAYS = (date(2025, 1, 1), date(2026, 12, 31))


def volume_level_shifts(spark: SparkSession, data_dir: str, days: tuple[date, date] = LEVEL_DAYS) -> DataFrame:
    return levels.volume_levels(_t(spark, data_dir, "tasks"), *days)


def size_threshold_filter(spark: SparkSession, data_dir: str, predicate: str = "task_in_size > 100") -> DataFrame:
    return sources_activity.size_threshold(_t(spark, data_dir, "tasks"), predicate)


# --- text ---------------------------------------------------------------------

def log_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.log_levels(_t(spark, data_dir, "task_logs"))


def unmet_search_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.unmet_demand(_t(spark, data_dir, "category_words"))


def search_word_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    return corrections.word_corrections(_t(spark, data_dir, "category_words"))


# --- approximate --------------------------------------------------------------

def approx_distinct_tasks_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.distinct_tasks_by_day(_t(spark, data_dir, "tasks"))


def approx_size_quantiles_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.size_quantiles_by_type(_t(spark, data_dir, "tasks"))


def approx_distinct_customers_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.distinct_customers_by_area(_t(spark, data_dir, "registrations"))


def approx_active_syncs_by_range(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Keep one sketch per day in a table and answer from these alone."""
    kept = _wh(spark, warehouse).replace_all(sync_jobs.daily_sync_sketches(_t(spark, data_dir, "tasks")), "daily_sync_sketches")
    return sync_jobs.active_syncs(kept)


# --- published reports --------------------------------------------------------
#
# These runs write their results into a Warehouse (by default the session's
# report database, see ``publish.default_database``).  Ledgers are seeded from the data folder,
# the operational copy, so every run reports the periods pending there.

def _wh(spark: SparkSession, warehouse: Warehouse | None) -> Warehouse:
    return warehouse or Warehouse(spark)


def _fresh_wh(spark: SparkSession, warehouse: Warehouse | None) -> Warehouse:
    """A database of its own for runs that build keyed state from scratch."""
    return warehouse or Warehouse(spark, f"ingestlens_run_{uuid.uuid4().hex[:12]}")


def _ledger(wh: Warehouse, data_dir: str, table: str, resume: bool) -> DataFrame:
    """The data folder's ledger, or with ``resume`` the one the last launch left in the warehouse."""
    return wh.read(table) if resume and wh.exists(table) else _t(wh.spark, data_dir, table)


def status_report(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None,
                  resume: bool = False) -> DataFrame:
    wh = _wh(spark, warehouse)
    return reports.status_report(wh, _t(spark, data_dir, "tasks"), _t(spark, data_dir, "dict_codes"),
                                 _ledger(wh, data_dir, reports.LEDGER_TABLE, resume))


def type_report(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None,
                resume: bool = False) -> DataFrame:
    wh = _wh(spark, warehouse)
    return reports.type_report(wh, _t(spark, data_dir, "tasks"), _t(spark, data_dir, "dict_codes"),
                               _ledger(wh, data_dir, reports.LEDGER_TABLE, resume))


def volume_report(spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME,
                  warehouse: Warehouse | None = None) -> DataFrame:
    return reports.volume_report(_wh(spark, warehouse), _t(spark, data_dir, "tasks"), as_of)


def change_ratio_report(spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME,
                        warehouse: Warehouse | None = None) -> DataFrame:
    return reports.change_ratio_report(_wh(spark, warehouse), _t(spark, data_dir, "tasks"), as_of)


def lifetime_totals_report(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    return reports.lifetime_totals_report(_wh(spark, warehouse), _t(spark, data_dir, "tasks"))


def today_report(spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME,
                 warehouse: Warehouse | None = None) -> DataFrame:
    return reports.today_report(_wh(spark, warehouse), _t(spark, data_dir, "tasks"), as_of)


def source_share_report(spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME,
                        warehouse: Warehouse | None = None) -> DataFrame:
    return reports.source_share_report(_wh(spark, warehouse), _t(spark, data_dir, "tasks"),
                                       _t(spark, data_dir, "dict_codes"), as_of)


def customer_growth_report(spark: SparkSession, data_dir: str, generated_at: datetime = REPORT_TIME,
                           warehouse: Warehouse | None = None, resume: bool = False) -> DataFrame:
    wh = _wh(spark, warehouse)
    return reports.customer_growth_report(wh, _t(spark, data_dir, "registrations"),
                                          _ledger(wh, data_dir, reports.DAY_LEDGER_TABLE, resume), generated_at)


NOTE_PERIODS = [("day", "2026-12-24"), ("day", "2026-12-25")]
COMPLETE_PERIODS = [("mon", "2026-12"), ("week", "202652")]


def ledger_note(spark: SparkSession, data_dir: str, periods: list[tuple[str, str]] = NOTE_PERIODS,
                info: str = "status counts written", warehouse: Warehouse | None = None) -> DataFrame:
    led = _t(spark, data_dir, "period_ledger")
    new = ledger.note(led, ledger.periods_frame(spark, periods), info)
    return _wh(spark, warehouse).replace_all(new, reports.LEDGER_TABLE)


def ledger_complete(spark: SparkSession, data_dir: str, periods: list[tuple[str, str]] = COMPLETE_PERIODS,
                    info: str = "done", warehouse: Warehouse | None = None) -> DataFrame:
    led = _t(spark, data_dir, "period_ledger")
    new = ledger.complete(led, ledger.periods_frame(spark, periods), info)
    return _wh(spark, warehouse).replace_all(new, reports.LEDGER_TABLE)


def pending_backfill(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None,
                     resume: bool = False) -> DataFrame:
    """Backfill a copy of the ledger; with ``resume`` an existing copy is continued."""
    wh = _wh(spark, warehouse)
    if not (resume and wh.exists("backfill_ledger")):
        wh.replace_all(_t(spark, data_dir, "period_ledger"), "backfill_ledger")
    return reports.backfill(wh, _t(spark, data_dir, "tasks"), _t(spark, data_dir, "dict_codes"))


def report_run_entry(spark: SparkSession, data_dir: str, grain: str = "day", as_of: datetime = REPORT_TIME,
                     warehouse: Warehouse | None = None) -> DataFrame:
    """One launch for ``grain``: volume, lifetime totals and source share, then the
    status and type reports for that grain's pending periods.

    Returns the published status and type counts of the grain, tagged by report.
    """
    wh = _wh(spark, warehouse)
    tasks, codes = _t(spark, data_dir, "tasks"), _t(spark, data_dir, "dict_codes")
    led = _t(spark, data_dir, "period_ledger")
    reports.volume_report(wh, tasks, as_of)
    reports.lifetime_totals_report(wh, tasks)
    reports.source_share_report(wh, tasks, codes, as_of)
    periods = ledger.pending_periods(led, grains=(grain,))
    status = reports.status_report(wh, tasks, codes, led, periods=periods)
    types = reports.type_report(wh, tasks, codes, wh.read(reports.LEDGER_TABLE), periods=periods)
    return (status.select(F.lit("status").alias("report"), "time_type", "sta_time",
                          F.col("task_status").alias("code"), "dic_name", "cn")
            .unionByName(types.select(F.lit("type").alias("report"), "time_type", "sta_time",
                                      F.col("task_schedule_type").alias("code"), "dic_name", "cn")))


LATE_AFTER = datetime(2026, 12, 20, 1, 0, 0)


def late_period_republish(spark: SparkSession, data_dir: str, published_at: datetime = LATE_AFTER,
                          warehouse: Warehouse | None = None, resume: bool = False) -> DataFrame:
    wh = _wh(spark, warehouse)
    return reports.republish_late_periods(wh, _t(spark, data_dir, "tasks"), _t(spark, data_dir, "task_arrivals"),
                                          _t(spark, data_dir, "dict_codes"),
                                          _ledger(wh, data_dir, reports.LEDGER_TABLE, resume), published_at)


LAUNCHES = (datetime(2026, 12, 21, 1), datetime(2027, 1, 1, 1))


def successive_daily_launches(spark: SparkSession, data_dir: str, first: datetime = LAUNCHES[0],
                              last: datetime = LAUNCHES[1], warehouse: Warehouse | None = None,
                              resume: bool = False) -> DataFrame:
    """A launch every day from ``first`` to ``last``, each continuing from the ledger of the one before."""
    wh = (_wh if resume else _fresh_wh)(spark, warehouse)
    arrived = cut_lineage(arrivals.arrived_counts(_t(spark, data_dir, "tasks"), _t(spark, data_dir, "task_arrivals")))
    led, codes = _ledger(wh, data_dir, reports.LEDGER_TABLE, resume), _t(spark, data_dir, "dict_codes")
    for day in range((last - first).days + 1):
        led = reports.daily_launch(wh, arrived, codes, led, first + timedelta(days=day))
    return wh.read(reports.LAUNCH_TABLE).select("report", "sta_time", "code", "dic_name", "launch_time", "cn")


def serving_database_publish(spark: SparkSession, data_dir: str, jdbc_url: str | None = None,
                             jdbc_properties: dict[str, str] | None = None) -> DataFrame:
    return reports.serving_publish(_t(spark, data_dir, "tasks"), _t(spark, data_dir, "dict_codes"),
                                   _t(spark, data_dir, "period_ledger"), jdbc_url, jdbc_properties)


# --- loads, merges and exports ------------------------------------------------

def tasks_snapshot_load(spark: SparkSession, data_dir: str, jdbc_url: str | None = None,
                        jdbc_properties: dict[str, str] | None = None,
                        warehouse: Warehouse | None = None) -> DataFrame:
    """Copy the task table into the warehouse snapshot ``tasks_snapshot``.

    With ``jdbc_url`` the source is read from the operational database in
    parallel ``task_id`` ranges; otherwise from the data folder.
    """
    if jdbc_url:
        source = jdbc.read_jdbc(spark, jdbc_url, "tasks", jdbc_properties, partition_column="task_id")
    else:
        source = spark.read.parquet(table_path(data_dir, "tasks"))
    return loads.load_snapshot(_wh(spark, warehouse), source)


def task_state_upsert(spark: SparkSession, data_dir: str, split: datetime = UPSERT_SPLIT,
                      warehouse: Warehouse | None = None) -> DataFrame:
    return loads.state_upsert_run(_fresh_wh(spark, warehouse), _t(spark, data_dir, "tasks"), split)


def tasks_validation_quarantine(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    return loads.validate_and_split(_wh(spark, warehouse), _t(spark, data_dir, "tasks"),
                                    _t(spark, data_dir, "dict_codes"), FUTURE_AFTER)


def task_change_feed(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None,
                     resume: bool = False) -> DataFrame:
    """Append every change of a task's current version to a feed table; with ``resume`` to the last run's."""
    feed = arrivals.change_feed(_t(spark, data_dir, "tasks"), _t(spark, data_dir, "task_arrivals"))
    return (_wh if resume else _fresh_wh)(spark, warehouse).append_new(feed, "task_changes", ["task_id", "load_time"])


def status_count_corrections(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None,
                             resume: bool = False) -> DataFrame:
    """Correct the stored daily status counts load by load; with ``resume`` those of the last run."""
    corrections = cut_lineage(arrivals.count_corrections(_t(spark, data_dir, "tasks"), _t(spark, data_dir, "task_arrivals")))
    return loads.send_count_corrections((_wh if resume else _fresh_wh)(spark, warehouse), corrections)


MERGES_FROM = datetime(2026, 12, 20)


def nightly_state_merges(spark: SparkSession, data_dir: str, first: datetime = MERGES_FROM, warehouse: Warehouse | None = None,
                         resume: bool = False) -> DataFrame:
    return change_table.merge_nightly((_wh if resume else _fresh_wh)(spark, warehouse), _t(spark, data_dir, "tasks"),
                                      _t(spark, data_dir, "task_arrivals"), first)


def snapshot_reconciliation(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None, resume: bool = False) -> DataFrame:
    return loads.redeliver_missed((_wh if resume else _fresh_wh)(spark, warehouse), _t(spark, data_dir, "tasks"),
                                  _t(spark, data_dir, "task_arrivals"))


MONTH_ENDS = (date(2025, 1, 1), date(2026, 12, 1))


def task_status_at_month_end(spark: SparkSession, data_dir: str, months: tuple[date, date] = MONTH_ENDS,
                             warehouse: Warehouse | None = None) -> DataFrame:
    """Write the history of all tasks and read the month ends from it."""
    kept = _wh(spark, warehouse).replace_all(history.task_history(_t(spark, data_dir, "tasks")), "task_history")
    return history.status_at_month_ends(kept, *months)


def failed_syncs_to_rerun(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    return _wh(spark, warehouse).replace_all(workload.failed_syncs(_t(spark, data_dir, "tasks")), "syncs_to_rerun")


def log_events_nearest_task(spark: SparkSession, data_dir: str) -> DataFrame:
    events = text.log_events(_t(spark, data_dir, "task_logs")).where("event IS NOT NULL").select("event.*")
    return history.nearest_updates(events, _t(spark, data_dir, "tasks"), _t(spark, data_dir, "datasources"))


def log_events_load(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    return loads.load_log_events(_wh(spark, warehouse), _t(spark, data_dir, "task_logs"))


def keyword_index_publish(spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME,
                          warehouse: Warehouse | None = None) -> DataFrame:
    return exports.publish_keyword_index(_fresh_wh(spark, warehouse), _t(spark, data_dir, "category_words"), as_of)


def cross_source_join(spark: SparkSession, data_dir: str, jdbc_url: str | None = None,
                      jdbc_properties: dict[str, str] | None = None) -> DataFrame:
    """Task rows joined to their data source.

    With ``jdbc_url`` the source table is read from the operational database;
    otherwise its copy in the data folder is used.
    """
    if jdbc_url:
        sources = jdbc.read_jdbc(spark, jdbc_url, "datasources", jdbc_properties, partition_column="source_id")
    else:
        sources = _t(spark, data_dir, "datasources")
    return sources_activity.join_sources(sources, _t(spark, data_dir, "tasks"))


# --- streams ------------------------------------------------------------------
#
# Each run reads the task table of the data folder as a stream and returns the
# table it maintained.  By default it starts from a new checkpoint, into a
# database of its own; with ``resume`` it continues the stream's last run and
# reads only new files.  That needs the tables of that run, so across
# applications a persistent catalog.

def _stream(spark: SparkSession, data_dir: str, name: str, warehouse: Warehouse | None,
            resume: bool) -> tuple[Warehouse, DataFrame, tasks_stream.StreamRun]:
    # A path pattern reads the table whether it is one file or a folder of part files.
    rows = tasks_stream.task_stream(spark, f"{data_dir}/tasks.parque[t]")
    run = tasks_stream.StreamRun(tasks_stream.stream_location(spark, name, fresh=not resume))
    return (_wh if resume else _fresh_wh)(spark, warehouse), rows, run


def stream_status_counts_hourly(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None,
                                resume: bool = False) -> DataFrame:
    wh, rows, run = _stream(spark, data_dir, "status_counts_hourly", warehouse, resume)
    tasks_stream.status_counts_hourly(wh, rows, _t(spark, data_dir, "dict_codes"), run)
    return wh.read("stream_status_hourly").select("sta_time", "task_status", "dic_name", "cn")


def stream_daily_volume(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None,
                        resume: bool = False) -> DataFrame:
    wh, rows, run = _stream(spark, data_dir, "daily_volume", warehouse, resume)
    tasks_stream.daily_volume(wh, rows, run)
    return wh.read("stream_daily_volume").select("dt", "task_rows", "in_data_total")


def stream_failure_alerts(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None,
                          resume: bool = False) -> DataFrame:
    wh, rows, run = _stream(spark, data_dir, "failure_alerts", warehouse, resume)
    tasks_stream.failure_alerts(wh, rows, run)
    return wh.read("stream_failure_alerts").select("source_id", "hour", "failed")


def stream_dedup_tasks(spark: SparkSession, data_dir: str, resume: bool = False) -> DataFrame:
    _, rows, run = _stream(spark, data_dir, "dedup_tasks", None, resume)
    out = run.checkpoint + "-rows"
    tasks_stream.dedup_rows(rows, out, run)
    return spark.read.schema(TASKS).parquet(out)


def stream_task_state_upsert(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None,
                             resume: bool = False) -> DataFrame:
    wh, rows, run = _stream(spark, data_dir, "task_state", warehouse, resume)
    tasks_stream.current_state_upsert(wh, rows, run)
    return wh.read("stream_task_state").select(*TASK_COLUMNS)


def stream_live_status_board(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None,
                             resume: bool = False) -> DataFrame:
    wh, rows, run = _stream(spark, data_dir, "live_status_board", warehouse, resume)
    tasks_stream.live_status_board(wh, rows, run)
    return wh.read("stream_status_board")


def stream_stuck_task_alerts(spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME,
                             warehouse: Warehouse | None = None, resume: bool = False) -> DataFrame:
    wh, rows, run = _stream(spark, data_dir, "stuck_task_alerts", warehouse, resume)
    stuck_alerts.stuck_task_alerts(wh, rows, run)
    return stuck_alerts.raised_alerts(wh, as_of)


# --- learned views ------------------------------------------------------------

MODEL_SPLIT = (datetime(2026, 10, 1), datetime(2027, 1, 1))


def task_failure_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.failure_model(_t(spark, data_dir, "tasks"), *MODEL_SPLIT)


def daily_volume_forecast(spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME) -> DataFrame:
    return models.daily_forecast(_t(spark, data_dir, "tasks"), as_of)


def source_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.source_clusters(_t(spark, data_dir, "tasks"))
