"""Report jobs: compute a report, publish it, then update the ledger.

Each job takes its inputs as DataFrames and a :class:`Warehouse`.  The order
is always the same: compute and materialise the result, write every target
table, and only after all writes succeeded update the ledger.  Any failure
raises before the ledger changes, so the periods stay pending and a rerun
repeats the same work; slice replacement makes that rerun idempotent.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ingestlens.functions.periods import GRAINS
from ingestlens.functions.times import ntz
from ingestlens.operators import arrivals, growth, headline, ledger, volume
from ingestlens.operators.counts import label
from ingestlens.plans.publish import Warehouse
from ingestlens.session import broadcast_known, cut_lineage
from ingestlens.sources.jdbc import replace_slices_jdbc

STATUS_TABLE = "status_counts_{grain}"
TYPE_TABLE = "type_counts_{grain}"
LEDGER_TABLE = "period_ledger"
DAY_LEDGER_TABLE = "day_ledger"
VOLUME_SERIES = ["mon_day", "mon_total", "year_day", "year_mon", "year_total",
                 "fast_week_day", "fast_week_total", "week_day", "week_total"]


def _local(periods: DataFrame) -> DataFrame:
    """The periods being reported, read once: a ledger-sized control list."""
    rows = periods.select(*ledger.KEY).distinct().collect()
    return periods.sparkSession.createDataFrame(rows, "time_type string, statis_time string")


def _periods_by_grain(periods: DataFrame) -> dict[str, list[tuple[str]]]:
    # The periods being reported: a ledger-sized list that names the slices to clear.
    out: dict[str, list[tuple[str]]] = {g: [] for g in GRAINS}
    for row in periods.select(*ledger.KEY).distinct().collect():
        if row.time_type in out:
            out[row.time_type].append((row.statis_time,))
    return out


def publish_period_counts(wh: Warehouse, counts: DataFrame, periods: dict[str, list[tuple[str]]],
                          table: str, code_col: str) -> None:
    """Write each grain's counts to its own table, replacing the periods' slices."""
    for grain in GRAINS:
        rows = (counts.where(F.col("time_type") == grain)
                .select(code_col, "dic_name", "cn", "sta_time"))
        wh.replace_slices(rows, table.format(grain=grain), ["sta_time"], periods[grain], prefix=4)


def status_report(wh: Warehouse, tasks: DataFrame, codes: DataFrame, led: DataFrame,
                  info: str = "status counts written", periods: DataFrame | None = None) -> DataFrame:
    """Status label counts for every pending period (or ``periods``), published
    per grain; the reported ledger rows get ``info`` and stay pending."""
    periods = _local(ledger.pending_periods(led) if periods is None else periods)
    counts = cut_lineage(ledger.pending_counts(tasks, codes, periods, "status_update_time", "task_status"))
    publish_period_counts(wh, counts, _periods_by_grain(periods), STATUS_TABLE, "task_status")
    wh.replace_all(ledger.note(led, periods, info), LEDGER_TABLE)
    return counts


def type_report(wh: Warehouse, tasks: DataFrame, codes: DataFrame, led: DataFrame,
                info: str = "done", done_status: str = ledger.DONE,
                periods: DataFrame | None = None) -> DataFrame:
    """Schedule-type label counts by creation time for every pending period,
    published per grain; then the reported periods are marked done."""
    periods = _local(ledger.pending_periods(led) if periods is None else periods)
    counts = cut_lineage(ledger.pending_counts(tasks, codes, periods, "task_create_time", "task_schedule_type"))
    publish_period_counts(wh, counts, _periods_by_grain(periods), TYPE_TABLE, "task_schedule_type")
    wh.replace_all(ledger.complete(led, periods, info, done_status), LEDGER_TABLE)
    return counts


def volume_report(wh: Warehouse, tasks: DataFrame, as_of: datetime) -> DataFrame:
    """The nine volume series; each ``dt_type`` slice is replaced, empty ones cleared."""
    series = volume.volume_series(tasks, as_of).select("dt", "in_data_total", "dt_type")
    staged = wh.replace_slices(series, "volume_series", ["dt_type"], [(s,) for s in VOLUME_SERIES])
    return staged.select("dt_type", "dt", "in_data_total")


def change_ratio_report(wh: Warehouse, tasks: DataFrame, as_of: datetime) -> DataFrame:
    return wh.replace_all(volume.period_change(tasks, as_of), "change_ratio")


def lifetime_totals_report(wh: Warehouse, tasks: DataFrame) -> DataFrame:
    return wh.replace_all(headline.lifetime_totals(tasks), "lifetime_totals")


def today_report(wh: Warehouse, tasks: DataFrame, as_of: datetime) -> DataFrame:
    """Today's hourly and daily figures; only today's slice is replaced."""
    day = as_of.date().isoformat()
    rows = headline.today_activity(tasks, as_of).withColumn("day", F.lit(day))
    staged = wh.replace_slices(rows, "today_activity", ["day"], [(day,)], prefix=4)
    return staged.drop("day")


def source_share_report(wh: Warehouse, tasks: DataFrame, codes: DataFrame, as_of: datetime) -> DataFrame:
    """This year's per-source-type volume (staging) and shares (result)."""
    year = str(as_of.year)
    share = cut_lineage(headline.source_share(tasks, codes, as_of))
    staging = share.select("dt_type", "datasource_type", "datasource_type_name", "task_in_size", "dt")
    wh.replace_slice(staging, "source_volume", "dt", year)
    result = share.select("dt_type", "datasource_type", "datasource_type_name", "task_in_size",
                          "total_task_in_size", "share", "dt")
    wh.replace_slice(result, "source_share", "dt", year)
    return share


def customer_growth_report(wh: Warehouse, regs: DataFrame, day_ledger: DataFrame,
                           generated_at: datetime, done_status: str = "successful") -> DataFrame:
    """New and cumulative customers for each pending day, by day, month and year.

    Each grain goes to its own table partitioned by the report day, so a
    rerun replaces that day's rows instead of appending.  Afterwards the
    reported days are marked done in the day ledger.
    """
    days = cut_lineage(growth.pending_days(day_ledger))
    reported = [(r.f_day.isoformat(),) for r in days.collect()]
    rows = cut_lineage(growth.growth_for_days(regs, days, generated_at))
    for grain in ("day", "mon", "year"):
        part = (rows.where(F.col("grain") == grain).drop("grain")
                .withColumn("f_day", F.col("f_day").cast("string")))
        cols = [c for c in part.columns if c != "f_day"] + ["f_day"]
        wh.replace_slices(part.select(*cols), f"customer_growth_{grain}", ["f_day"], reported,
                          prefix=4)
    hit = days.withColumn("_hit", F.lit(True))
    new_ledger = (day_ledger.join(broadcast_known(hit, len(reported)), "f_day", "left")
                  .select("f_day", F.when(F.col("_hit"), F.lit(done_status))
                          .otherwise(F.col("status")).alias("status")))
    wh.replace_all(new_ledger, DAY_LEDGER_TABLE)
    return rows


def backfill(wh: Warehouse, tasks: DataFrame, codes: DataFrame, table: str = "backfill_ledger",
             done_status: str = ledger.DONE) -> DataFrame:
    """Report every pending period of the ledger stored in ``table``.

    One pass publishes the status and type counts of all pending periods
    (replacing their slices) and then marks them done.  A stop before the end
    leaves the periods pending, so calling again gives the same final tables.
    """
    led = wh.read(table)
    batch = _local(ledger.pending_periods(led))
    slices = _periods_by_grain(batch)
    if any(slices.values()):
        status = ledger.pending_counts(tasks, codes, batch, "status_update_time", "task_status")
        publish_period_counts(wh, cut_lineage(status), slices, "backfill_" + STATUS_TABLE, "task_status")
        types = ledger.pending_counts(tasks, codes, batch, "task_create_time", "task_schedule_type")
        publish_period_counts(wh, cut_lineage(types), slices, "backfill_" + TYPE_TABLE, "task_schedule_type")
        wh.replace_all(ledger.complete(led, batch, "backfilled", done_status), table)
    return wh.read(table)


REOPENED = "late rows arrived"


def republish_late_periods(wh: Warehouse, tasks: DataFrame, loads: DataFrame, codes: DataFrame, led: DataFrame,
                           published_at: datetime) -> DataFrame:
    """Publish the status counts of finished periods again that got rows after ``published_at``.

    The periods are first set back to pending in the ledger, with a note, and
    marked done after all tables are written.  A rerun after a stop picks up
    the noted periods and gives the same tables.  Returns ``(time_type,
    sta_time, task_status, dic_name, cn, late_cn)``.
    """
    late = cut_lineage(ledger.period_rows(arrivals.late_rows(tasks, loads, published_at),
                                          "status_update_time", "task_status"))
    reopened = led.where((F.col("status") == ledger.PENDING) & (F.col("info") == REOPENED)).select(*ledger.KEY)
    periods = _local(late.join(ledger.finished_periods(led).unionByName(reopened), ledger.KEY, "left_semi"))
    led = wh.replace_all(ledger.reopen(led, periods, REOPENED), LEDGER_TABLE)
    counts = ledger.pending_counts(tasks, codes, periods, "status_update_time", "task_status")
    late = late.select("time_type", F.col("statis_time").alias("sta_time"), "task_status", F.col("cn").alias("late_cn"))
    rows = cut_lineage(counts.join(late, ["time_type", "sta_time", "task_status"], "left")
                       .select(*counts.columns, F.coalesce("late_cn", F.lit(0)).alias("late_cn")))
    publish_period_counts(wh, rows, _periods_by_grain(periods), STATUS_TABLE, "task_status")
    wh.replace_all(ledger.complete(led, periods, "published again"), LEDGER_TABLE)
    return rows


LAUNCH_TABLE = "launch_counts"


def daily_launch(wh: Warehouse, arrived: DataFrame, codes: DataFrame, led: DataFrame, launch_time: datetime,
                 ledger_table: str = LEDGER_TABLE) -> DataFrame:
    """One morning's launch: publish both reports for every day still pending before its date.

    ``arrived`` (see :func:`arrivals.arrived_counts`) is cut at the launch
    time: later arrivals are not in the report.  The days are marked done in
    the ledger only after their rows are written, so a failed launch leaves them
    to the next, and a launch with nothing pending changes nothing.  Returns the
    ledger for the next launch.
    """
    days = _local(ledger.pending_periods(led, ("day",)).where(F.col("statis_time") < launch_time.date().isoformat()))
    slices = _periods_by_grain(days)["day"]
    if not slices and wh.exists(LAUNCH_TABLE):
        return led
    seen = (arrived.where(F.col("load_time") <= ntz(launch_time))
            .join(days.select(F.col("statis_time").alias("sta_time")), "sta_time", "left_semi")
            .groupBy("report", "sta_time", "code").agg(F.sum("cn").alias("cn")))
    rows = (label(seen, codes, "code").withColumn("launch_time", ntz(launch_time))
            .select("report", "sta_time", "code", "dic_name", "launch_time", "cn"))
    wh.replace_slices(rows, LAUNCH_TABLE, ["sta_time"], slices, prefix=4)
    return wh.replace_all(ledger.complete(led, days), ledger_table)


def serving_publish(tasks: DataFrame, codes: DataFrame, led: DataFrame, url: str | None = None,
                    properties: dict[str, str] | None = None) -> DataFrame:
    """Publish the counts of all pending periods to the dashboards' database.

    Its tables are ``status_<grain>`` and ``type_<grain>``.  In each, one
    transaction replaces the pending periods, so readers never see half of
    it.  Without ``url`` nothing is written.  Returns ``(table_name, periods,
    row_count, cn_total)``, one row per table.
    """
    pending = _local(ledger.pending_periods(led))
    slices = _periods_by_grain(pending)
    sources = {"status": ("status_update_time", "task_status"), "type": ("task_create_time", "task_schedule_type")}
    totals = None
    for report, (time_col, code_col) in sources.items():
        counts = ledger.pending_counts(tasks, codes, pending, time_col, code_col)
        if url:
            counts = cut_lineage(counts)
            for grain in GRAINS:
                replace_slices_jdbc(counts.where(F.col("time_type") == grain).drop("time_type"), url,
                                    f"{report}_{grain}", "sta_time", [p for (p,) in slices[grain]], properties)
        part = counts.groupBy(F.concat(F.lit(f"{report}_"), "time_type").alias("table_name")).agg(
            F.count(F.lit(1)).alias("row_count"), F.sum("cn").alias("cn_total"))
        totals = part if totals is None else totals.unionByName(part)
    tables = tasks.sparkSession.createDataFrame(
        [(f"{report}_{grain}", len(slices[grain])) for report in sources for grain in GRAINS],
        "table_name string, periods bigint")
    return (tables.join(totals, "table_name", "left")
            .select("table_name", "periods", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("row_count", "cn_total")]))


def serving_publish_sql() -> str:
    """The same result stated in DuckDB SQL, for the tests."""
    return f"""
WITH c AS (SELECT 'status_' || time_type AS table_name, cn FROM ({ledger.STATUS_REPORT_SQL})
           UNION ALL SELECT 'type_' || time_type, cn FROM ({ledger.TYPE_REPORT_SQL})),
t AS (SELECT r || '_' || g AS table_name, g FROM (SELECT unnest(['status', 'type']) AS r),
             (SELECT unnest(['day', 'mon', 'week', 'hour']) AS g)),
p AS (SELECT time_type AS g, count(DISTINCT statis_time) AS n FROM period_ledger WHERE status = 'none' GROUP BY 1),
s AS (SELECT table_name, count(*) AS n, sum(cn) AS cn FROM c GROUP BY 1)
SELECT t.table_name, coalesce(p.n, 0) AS periods, coalesce(s.n, 0) AS row_count, coalesce(s.cn, 0) AS cn_total
FROM t LEFT JOIN p ON t.g = p.g LEFT JOIN s ON t.table_name = s.table_name
"""
