"""Publishing report results into warehouse tables safely on reruns.

Tables are named in the session catalog.  No write touches stored rows: new
rows go to a folder of their own, and only when they are complete does the
catalog point the table, or the partitions concerned, at that folder.  A
failed write therefore leaves the old rows in place, a result may be derived
from the very table it replaces, and readers never meet half a table.

The folder of a superseded table is deleted if this run wrote it; others, and
those of single partitions, stay until the storage's own clean-up takes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestlens.session import broadcast_known


def _literal(value) -> str:
    if value is None:
        raise ValueError("a slice value may not be NULL")
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


DEFAULT_DATABASE = "ingestlens_reports"
_OUTSIDE = "rows outside the reported slices"


def default_database(spark: SparkSession) -> str:
    """The report database of this session.

    With a persistent catalog (a Hive metastore) it is ``ingestlens_reports``.
    With Spark's in-memory catalog, which forgets its tables when the
    application ends while their folders stay, the name carries the
    application id, so a later application never meets folders of tables it
    does not know.
    """
    if spark.conf.get("spark.sql.catalogImplementation", "in-memory") == "hive":
        return DEFAULT_DATABASE
    app = "".join(ch if ch.isalnum() else "_" for ch in spark.sparkContext.applicationId)
    return f"{DEFAULT_DATABASE}_{app}"


class Warehouse:
    """Report tables of one catalog database (by default :func:`default_database`)."""

    def __init__(self, spark: SparkSession, database: str | None = None):
        self.spark = spark
        self.database = database or default_database(spark)
        self._made: set[str] = set()
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}`")

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{table}")

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self.name(table))

    def drop(self, table: str) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name(table)}")

    # -- folders --------------------------------------------------------------

    def new_folder(self, table: str) -> str:
        root = self.spark.catalog.getDatabase(self.database).locationUri.rstrip("/")
        folder = f"{root}/{table}-{uuid.uuid4().hex[:12]}"
        self._made.add(folder)
        return folder

    def location(self, table: str, spec: str = "") -> str:
        rows = self.spark.sql(f"DESCRIBE FORMATTED {self.name(table)} {spec}").where("col_name = 'Location'").collect()
        return rows[-1].data_type if rows else ""

    def retire(self, folder: str) -> None:
        """Delete a folder that no table uses any more, if this run made it."""
        for made in [m for m in self._made if m.rsplit("/", 1)[-1] == folder.rstrip("/").rsplit("/", 1)[-1]]:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(made)
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
            self._made.discard(made)

    # -- whole-table writes ---------------------------------------------------

    def replace_all(self, df: DataFrame, table: str) -> DataFrame:
        """Replace every row of ``table`` with ``df``, which may be derived from it;
        returns the rows as written."""
        if self.exists(table):
            df = df.select(*self.read(table).columns)
        folder = self.new_folder(table)
        df.write.parquet(folder)
        if self.exists(table):
            old = self.location(table)
            self.spark.sql(f"ALTER TABLE {self.name(table)} SET LOCATION {_literal(folder)}")
            self.spark.catalog.refreshTable(self.name(table))
            self.retire(old)
        else:
            self._create(df, table, folder)
        return self.read(table)

    def _create(self, df: DataFrame, table: str, folder: str, partition_by: Iterable[str] = (),
                properties: dict[str, int] | None = None) -> None:
        fields = sorted(df.schema.fields, key=lambda f: f.name in partition_by)
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
        keys = ", ".join(f"`{c}`" for c in partition_by)
        known = ", ".join(f"'{k}' = '{v}'" for k, v in (properties or {}).items())
        self.spark.sql(f"CREATE TABLE {self.name(table)} ({columns}) USING parquet"
                       + (f" PARTITIONED BY ({keys})" if keys else "")
                       + (f" TBLPROPERTIES ({known})" if known else "") + f" LOCATION {_literal(folder)}")

    def replace_bucketed(self, df: DataFrame, table: str, key: str, buckets: int) -> None:
        """Replace every row of ``table`` with ``df``, which may be derived from it, in
        Spark's own buckets by ``key``: joins on the key need no shuffle of the table.

        ``buckets`` counts when the table is made and is kept with it.
        """
        exists = self.exists(table)
        if exists:
            stored = self.spark.sql(f"DESCRIBE FORMATTED {self.name(table)}").where("col_name = 'Num Buckets'").first()
            buckets = int(stored.data_type)
        folder, new = self.new_folder(table), f"{table}_{uuid.uuid4().hex[:12]}"
        df.write.format("parquet").bucketBy(buckets, key).option("path", folder).saveAsTable(self.name(new))
        if exists:
            old = self.location(table)
            self.spark.sql(f"ALTER TABLE {self.name(table)} SET LOCATION {_literal(folder)}")
            self.drop(new)  # the table goes, its folder stays
            self.spark.catalog.refreshTable(self.name(table))
            self.retire(old)
        else:
            self.spark.sql(f"ALTER TABLE {self.name(new)} RENAME TO {self.name(table)}")

    # -- slice writes ---------------------------------------------------------

    def replace_slices(self, df: DataFrame, table: str, slice_cols: list[str],
                       slices: Iterable[tuple], prefix: int | None = None) -> DataFrame:
        """Replace the given slices of ``table`` with the rows of ``df``.

        ``slices`` lists the slice values (tuples over ``slice_cols``) being
        reported; each is cleared, also when ``df`` has no row for it, and the
        rows of ``df`` are written into their slices.  Other slices stay as
        they are.  If ``df`` has rows outside ``slices``, nothing changes and
        an error is raised.  Returns the rows as written.

        Without ``prefix`` each slice is its own partition.  With ``prefix`` the
        table is partitioned by the first ``prefix`` characters of the single
        slice column (for period keys, their year) in column ``_part``: the
        touched partitions are written anew with their other slices kept, which
        keeps partitions and files few when slices are many and tiny (hours,
        days).
        """
        wanted = sorted({tuple(s) for s in slices})
        keys = broadcast_known(self.spark.createDataFrame(wanted, df.select(*slice_cols).schema), len(wanted))
        # The write itself finds rows outside the slices and fails before any slice changes.
        checked = F.when(F.col("_reported"), F.col(slice_cols[0])).otherwise(F.raise_error(F.lit(_OUTSIDE)))
        new = (df.join(keys.withColumn("_reported", F.lit(True)), slice_cols, "left").withColumn(slice_cols[0], checked)
               .select(*df.columns))
        parts = slice_cols
        if prefix is not None:
            (col,) = slice_cols
            parts, new = ["_part"], new.withColumn("_part", F.substring(F.col(col), 1, prefix))
        touched = wanted if prefix is None else sorted({(str(s[0])[:prefix],) for s in wanted})
        if prefix is not None and self.exists(table):
            old = self.read(table).where(F.col("_part").isin([p for (p,) in touched])).join(keys, slice_cols, "left_anti")
            new = old.unionByName(new.select(*old.columns))
        try:
            written = self._write_partitions(new, table, parts, touched)
        except PySparkException as error:
            if _OUTSIDE in str(error):
                raise ValueError(_OUTSIDE) from error
            raise
        return written.join(keys, slice_cols, "left_semi").select(*df.columns)

    def _write_partitions(self, df: DataFrame, table: str, parts: list[str], touched: list[tuple] | None,
                          properties: dict[str, int] | None = None) -> DataFrame:
        """Write ``df`` to a new folder, then point the ``touched`` partitions at it (by
        default those with a row); those without a row are dropped."""
        folder = self.new_folder(table)
        df.write.partitionBy(*parts).parquet(folder)
        if not self.exists(table):
            self._create(df, table, self.new_folder(table), parts, properties)
        written = self.spark.read.schema(df.schema).parquet(folder)
        found = self._partition_folders(folder, len(parts))
        for values in found if touched is None else touched:
            spec = "PARTITION (" + ", ".join(f"`{c}` = {_literal(v)}" for c, v in zip(parts, values)) + ")"
            if tuple(map(str, values)) in found:
                self._point(table, spec, found[tuple(map(str, values))])
            else:
                self.spark.sql(f"ALTER TABLE {self.name(table)} DROP IF EXISTS {spec}")
        self.spark.catalog.refreshTable(self.name(table))
        return written

    def _partition_folders(self, folder: str, levels: int) -> dict[tuple[str, ...], str]:
        """The folders of a partitioned write by their partition values, as text."""
        found = {(): self.spark._jvm.org.apache.hadoop.fs.Path(folder)}
        for _ in range(levels):
            below = {}
            for values, path in found.items():
                for entry in path.getFileSystem(self.spark._jsc.hadoopConfiguration()).listStatus(path):
                    _, is_value, value = entry.getPath().getName().partition("=")
                    if is_value:
                        below[(*values, unquote(value))] = entry.getPath()
            found = below
        return {values: path.toString() for values, path in found.items()}

    def replace_slice(self, df: DataFrame, table: str, slice_col: str, value) -> DataFrame:
        """Replace one slice (``slice_col = value``) with ``df``, which may be empty."""
        return self.replace_slices(df, table, [slice_col], [(value,)])

    def write_partition(self, df: DataFrame, table: str, column: str, value) -> None:
        """Make the rows of ``df`` the whole partition ``column = value`` of a table
        partitioned by ``column`` alone; no other file is read or written."""
        folder = self.new_folder(table)
        df.write.parquet(folder)
        if not self.exists(table):
            self._create(df.withColumn(column, F.lit(value)), table, self.new_folder(table), [column])
        self._point(table, f"PARTITION (`{column}` = {_literal(value)})", folder)
        self.spark.catalog.refreshTable(self.name(table))

    def _point(self, table: str, partition: str, folder: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.name(table)} ADD IF NOT EXISTS {partition} LOCATION {_literal(folder)}")
        self.spark.sql(f"ALTER TABLE {self.name(table)} {partition} SET LOCATION {_literal(folder)}")

    def drop_partition(self, table: str, column: str, value) -> None:
        self.spark.sql(f"ALTER TABLE {self.name(table)} DROP IF EXISTS PARTITION (`{column}` = {_literal(value)})")
        self.spark.catalog.refreshTable(self.name(table))

    def append_new(self, df: DataFrame, table: str, key: list[str]) -> DataFrame:
        """Add the rows of ``df`` whose ``key`` the table lacks, as one new partition.

        Stored rows are not rewritten, and appending the same rows again adds
        nothing.  Returns the whole table.
        """
        batch = uuid.uuid4().hex[:12]
        if self.exists(table):
            df = df.join(self.read(table).select(*key), key, "left_anti").select(*df.columns)
        self._write_partitions(df.withColumn("_batch", F.lit(batch)), table, ["_batch"], [(batch,)])
        return self.read(table).select(*df.columns)

    # -- keyed writes ---------------------------------------------------------

    def upsert_by_key(self, df: DataFrame, table: str, key: str | list[str], merge,
                      buckets: int = 32) -> DataFrame:
        """Merge ``df`` into ``table`` keyed by ``key``, rewriting touched buckets only.

        The table is partitioned by ``_bucket = pmod(xxhash64(key...), buckets)``;
        ``buckets`` counts when the table is made and is kept with it.
        ``merge(old_rows, new_rows)`` returns the merged rows of the touched
        buckets; it must keep one row per key (or per key and label).
        Replaying the same ``df`` gives the same table when ``merge`` is
        idempotent.
        """
        keys = [key] if isinstance(key, str) else list(key)
        exists = self.exists(table)
        if exists:  # the table keeps the number it was made with
            stored = self.spark.sql(f"SHOW TBLPROPERTIES {self.name(table)}").where("key = 'buckets'").collect()
            buckets = int(stored[0].value) if stored else buckets
        bucket = F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")
        incoming = df.withColumn("_bucket", bucket)
        touched = _touched_buckets(incoming, buckets) if exists else None  # a new table has no rows to look up
        old = self.read(table).where(F.col("_bucket").isin(touched)) if exists else incoming.limit(0)
        merged = merge(old, incoming)
        return self._write_partitions(merged.hint("rebalance", "_bucket"), table, ["_bucket"],
                                      [(b,) for b in touched] if exists else None, properties={"buckets": buckets})


def _touched_buckets(rows: DataFrame, buckets: int) -> list[int]:
    """The values of ``_bucket`` in ``rows``.

    A large batch has rows in every bucket, and its first rows show that
    already.  All rows are read only if these leave a bucket open.
    """
    some = rows.select("_bucket").limit(50 * buckets).collect()
    found = {r[0] for r in some}
    if len(some) == 50 * buckets and len(found) < buckets:
        found = {r[0] for r in rows.select("_bucket").distinct().collect()}
    return sorted(found)


def replace_by_keys(keys: list[str]):
    """A merge for :meth:`Warehouse.upsert_by_key`: new rows replace all old rows of their key."""
    def merge(old: DataFrame, new: DataFrame) -> DataFrame:
        return old.join(new.select(*keys).distinct(), keys, "left_anti").unionByName(new)
    return merge
