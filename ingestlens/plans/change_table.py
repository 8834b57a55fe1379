"""A large keyed table that takes small batches without being rewritten.

The table has two parts.  The base holds one row per key in Spark's buckets, so
that it is never shuffled: only changes and their keys move to its buckets.
Changes go to a second table, one partition per batch, and files written
before are never touched.  Readers see both: the newest row of every key.
From time to time the collected changes are folded into the base; that changes
no row that a reader sees, only how fast it is found.

A batch has a name.  Adding a batch of the same name again replaces its own
partition with the same rows, and does nothing once the batch was folded, so a
run that stopped can simply be repeated.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ingestlens.functions.times import ntz
from ingestlens.operators.arrivals import arrived_versions
from ingestlens.operators.current_state import T, merge_latest
from ingestlens.plans.publish import Warehouse
from ingestlens.session import bounded_broadcast, cut_lineage
from ingestlens.sources.tables import TASK_COLUMNS

OPEN_STATUSES = ["0", "1"]


class ChangeTable:
    """Current rows by ``key`` in the tables ``<name>``, ``<name>_changes`` and ``<name>_folded`` of a warehouse.

    ``merge(stored, new)`` returns the row that holds for each key; it must
    give the same whatever the order in which batches come, and however often.
    """

    def __init__(self, wh: Warehouse, name: str, key: str = "task_id", merge=merge_latest, buckets: int = 32) -> None:
        self.wh, self.name, self.key, self.merge = wh, name, key, merge
        # Spark shuffles a table whose buckets are fewer than its shuffle partitions.
        self.buckets = max(buckets, int(wh.spark.conf.get("spark.sql.shuffle.partitions")))
        self.changes, self.folded = f"{name}_changes", f"{name}_folded"
        self._done: list[str] | None = None

    def create(self, rows: DataFrame) -> None:
        """Start the table with the row that holds for each key in ``rows``."""
        if self.wh.exists(self.name):
            raise ValueError(f"{self.name} already exists")
        rows = rows.repartition(self.buckets, self.key)
        self.wh.replace_bucketed(self.merge(rows.limit(0), rows), self.name, self.key, self.buckets)

    def _folded(self) -> list[str]:
        """Names of the batches that the base holds, one row per batch.  A table has one writer at a time."""
        if self._done is None:
            self._done = [r.batch for r in self.wh.read(self.folded).collect()] if self.wh.exists(self.folded) else []
        return self._done

    def _pending(self) -> DataFrame | None:
        """Changes that the base lacks, with the name of their batch."""
        if not self.wh.exists(self.changes):
            return None
        return self.wh.read(self.changes).where(~F.col("batch").isin(self._folded()))

    def _keys(self, rows: DataFrame) -> DataFrame:
        """The keys of ``rows`` for a join with the base, which is neither shuffled nor sorted for it."""
        keys = rows.select(self.key).distinct()
        small = bounded_broadcast(keys)
        return keys.hint("shuffle_hash") if small is keys else small

    def read(self, keys: DataFrame | None = None, but_batches: Iterable[str] = ()) -> DataFrame:
        """The row that holds for every key, or for those in ``keys`` only.

        Only keys with a change go through a merge; all other rows come
        straight from the base.  The changes of ``but_batches`` are left out.
        """
        base, changes, without = self.wh.read(self.name), self._pending(), list(but_batches)
        if changes is not None and without:
            changes = changes.where(~F.col("batch").isin(without))
        if keys is not None:
            keys = self._keys(keys)
            base = base.join(keys, self.key, "left_semi")
            changes = None if changes is None else changes.join(keys, self.key, "left_semi")
        if changes is None:
            return base
        changes = changes.select(*base.columns)
        if keys is not None:
            return self.merge(base, changes)
        changed = self._keys(changes)
        return (base.join(changed, self.key, "left_anti")
                .unionByName(self.merge(base.join(changed, self.key, "left_semi"), changes)))

    def add(self, rows: DataFrame, batch: str) -> None:
        """Merge ``rows`` as the batch of that name; writes these rows only."""
        if batch not in self._folded():
            self.wh.write_partition(rows, self.changes, "batch", batch)

    def fold(self) -> None:
        """Move the collected changes into the base.

        The base is merged first, then the batches are marked as folded, then
        their rows are dropped.  After a stop between these steps readers merge
        rows that the base holds already, which changes nothing.
        """
        changes = self._pending()
        names = [] if changes is None else sorted(r.batch for r in changes.select("batch").distinct().collect())
        if not names:
            return
        self.wh.replace_bucketed(self.read(), self.name, self.key, self.buckets)
        self.wh.append_new(self.wh.spark.createDataFrame([(n,) for n in names], "batch string"), self.folded, ["batch"])
        self._done = None
        for name in names:
            self.wh.drop_partition(self.changes, "batch", name)


# --- nightly merges ---------------------------------------------------------------

MERGES_TABLE = "task_state_merges"


def nightly_versions(tasks: DataFrame, arrivals: DataFrame, first: datetime) -> DataFrame:
    """Every arrived version with the night that brought it: ``batch_date`` and all task columns.

    Everything that arrived before ``first`` has a NULL ``batch_date``.
    """
    night = F.when(F.col("load_time") >= ntz(first), F.to_date("load_time"))
    rest = [c for c in TASK_COLUMNS if c not in ("task_id", T)]
    return arrived_versions(tasks, arrivals, rest).select(night.alias("batch_date"), *TASK_COLUMNS)


def nightly_batches(versions: DataFrame) -> DataFrame:
    """The newest version that each night brought of a task: ``batch_date, versions`` and all task columns.

    ``versions`` counts how many versions of the task arrived that night.
    """
    newest = F.max(F.struct(T, *[c for c in TASK_COLUMNS if c not in ("task_id", T)]))
    return (versions.where("batch_date IS NOT NULL").groupBy("task_id", "batch_date")
            .agg(newest.alias("_v"), F.count(F.lit(1)).alias("versions"))
            .select("batch_date", "versions", "task_id", "_v.*").select("batch_date", "versions", *TASK_COLUMNS))


def _accounts(table: ChangeTable, batches: DataFrame, nights: list[date]) -> dict[date, tuple[int, ...]]:
    """How the table takes the batches of ``nights``, one after the other: versions, inserted, updated,
    ignored and the change in open tasks.

    The table is read once for all these batches.  What a batch meets of a task is the newest version
    in the table and in the batches before it, so a window holds one row per night at most.
    """
    due = batches.where(F.col("batch_date").isin(nights))
    version = F.struct(F.col(T).alias("t"), F.col("task_status").alias("s")).alias("_new")
    stored = table.read(due, but_batches=[night.isoformat() for night in nights]).select("task_id", version)
    before = Window.partitionBy("task_id").orderBy(F.asc_nulls_first("batch_date")).rowsBetween(Window.unboundedPreceding, -1)
    met = (due.select("task_id", version, "batch_date", "versions").unionByName(stored, allowMissingColumns=True)
           .withColumn("_old", F.max("_new").over(before)).where("batch_date IS NOT NULL"))
    new, newer = F.col("_old").isNull(), F.coalesce(F.col("_old.t") < F.col("_new.t"), F.lit(False))

    def is_open(status: str) -> F.Column:
        return F.coalesce(F.col(status).isin(OPEN_STATUSES), F.lit(False)).cast("long")

    opened = F.when(new | newer, is_open("_new.s") - is_open("_old.s")).otherwise(0)
    found = met.groupBy("batch_date").agg(F.sum("versions"), F.count_if(new), F.count_if(newer), F.count_if(~new & ~newer), F.sum(opened))
    return {night: tuple(account) for night, *account in found.collect()}


def merge_nightly(wh: Warehouse, tasks: DataFrame, arrivals: DataFrame, first: datetime, table: str = "task_state",
                  fold_every: int = 7) -> DataFrame:
    """Merge every night's task changes since ``first`` into a current-state table.

    The table starts with what had arrived before ``first``.  Each later date
    of arrival is one batch; every ``fold_every`` batches the changes are folded
    into the base.  Returns the accounts kept in ``task_state_merges``:
    ``(batch_date, versions, inserted, updated, ignored, table_rows, open_tasks)``,
    the last two as they are after the merge.  A repeated run skips the batches
    that have an account and goes on with the others.
    """
    state = ChangeTable(wh, table)
    arrived = cut_lineage(nightly_versions(tasks, arrivals, first), "batch_date")
    batches = cut_lineage(nightly_batches(arrived), "batch_date")
    if not wh.exists(table):
        state.create(arrived.where(F.col("batch_date").isNull()).select(*TASK_COLUMNS))
    done = {r.batch_date: r for r in wh.read(MERGES_TABLE).collect()} if wh.exists(MERGES_TABLE) else {}
    if done:
        last = done[max(done)]
        rows, open_tasks = last.table_rows, last.open_tasks
    else:
        rows, open_tasks = state.read().agg(F.count(F.lit(1)), F.count_if(F.col("task_status").isin(OPEN_STATUSES))).first()
    nights = sorted(r.batch_date for r in batches.select("batch_date").distinct().collect())
    for start in range(0, len(nights), fold_every):
        until_fold = nights[start:start + fold_every]
        due = [night for night in until_fold if night not in done]
        accounts = _accounts(state, batches, due) if due else {}
        for night in due:
            versions, inserted, updated, ignored, opened = accounts[night]
            state.add(batches.where(F.col("batch_date") == F.lit(night)).select(*TASK_COLUMNS), night.isoformat())
            rows, open_tasks = rows + inserted, open_tasks + opened
            account = wh.spark.createDataFrame([(versions, inserted, updated, ignored, rows, open_tasks)], ACCOUNT_SCHEMA)
            wh.write_partition(account, MERGES_TABLE, "batch_date", night)
        if len(until_fold) == fold_every and until_fold[-1] in due:
            state.fold()
    return wh.read(MERGES_TABLE).select("batch_date", "versions", "inserted", "updated", "ignored", "table_rows", "open_tasks")


ACCOUNT_SCHEMA = "versions long, inserted long, updated long, ignored long, table_rows long, open_tasks long"


# The same accounts stated in DuckDB SQL, for the tests.

def nightly_merges_sql(first: datetime) -> str:
    return f"""
WITH a AS (SELECT task_id, status_update_time, min(load_time) AS load_time FROM task_arrivals GROUP BY 1, 2),
v AS (SELECT DISTINCT t.task_id, t.status_update_time AS t, coalesce(t.task_status, '~') AS s,
             CASE WHEN a.load_time >= TIMESTAMP '{first.isoformat(sep=" ")}' THEN CAST(a.load_time AS DATE)
                  ELSE DATE '1900-01-01' END AS d
      FROM tasks t JOIN a ON t.task_id = a.task_id AND t.status_update_time = a.status_update_time),
b AS (SELECT task_id, d, max(t) AS t, arg_max(s, t) AS s, count(*) AS n FROM v GROUP BY 1, 2),
o AS (SELECT *, max(t) OVER w AS old_t, arg_max(s, t) OVER w AS old_s FROM b
      WINDOW w AS (PARTITION BY task_id ORDER BY d ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
m AS (SELECT d, sum(n) AS versions, count(*) FILTER (WHERE old_t IS NULL) AS inserted, count(*) FILTER (WHERE t > old_t) AS updated,
             count(*) FILTER (WHERE t <= old_t) AS ignored,
             count(*) FILTER (WHERE (old_t IS NULL OR t > old_t) AND s IN ('0', '1'))
             - count(*) FILTER (WHERE t > old_t AND old_s IN ('0', '1')) AS opened FROM o GROUP BY 1),
r AS (SELECT *, sum(inserted) OVER (ORDER BY d) AS table_rows, sum(opened) OVER (ORDER BY d) AS open_tasks FROM m)
SELECT d AS batch_date, CAST(versions AS BIGINT) AS versions, inserted, updated, ignored, CAST(table_rows AS BIGINT) AS table_rows,
       CAST(open_tasks AS BIGINT) AS open_tasks
FROM r WHERE d > DATE '1900-01-01'
"""
