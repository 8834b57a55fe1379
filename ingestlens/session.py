"""Session-level helpers: lineage cuts and bounded broadcasts."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Dimension tables (labels, data sources, pending periods) are broadcast only
# when a count proves them at most this many rows; beyond it Spark's own
# shuffle join is used.
BROADCAST_ROW_LIMIT = 200_000


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by the cluster.

    The folder comes from ``spark.checkpoint.dir`` (or one already set on the
    SparkContext).  The library never invents a machine-local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for checkpoints")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def checkpoint_root(spark: SparkSession) -> str:
    """The configured shared checkpoint folder itself (``spark.checkpoint.dir``).

    Unlike :func:`checkpoint_dir`, which is specific to one application, this
    stays the same across applications: stream checkpoints that must survive
    a restart of the job live under it.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    return configured.rstrip("/") if configured else checkpoint_dir(spark).rstrip("/")


def cut_lineage(df: DataFrame, *partition_by: str) -> DataFrame:
    """Materialise ``df`` as Parquet in the shared checkpoint folder and read it back,
    if asked partitioned by columns that later steps select on.

    Used before a result is written to several places or replaces the table
    it was derived from: later steps read the stored rows, so a lost executor
    does not recompute the plan and a table is never overwritten while it is
    being read.  Unlike ``DataFrame.checkpoint`` this computes the plan once.
    """
    return _stored(df, _new_folder(df.sparkSession), *partition_by)


@contextmanager
def stored_meanwhile(df: DataFrame) -> Iterator[DataFrame]:
    """``df`` stored as by :func:`cut_lineage`, but only until the block ends.

    For large intermediate rows: whatever is derived from them must itself be
    stored within the block.
    """
    folder = _new_folder(df.sparkSession)
    try:
        yield _stored(df, folder)
    finally:
        path = df.sparkSession._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(df.sparkSession._jsc.hadoopConfiguration()).delete(path, True)


def _new_folder(spark: SparkSession) -> str:
    return f"{checkpoint_dir(spark).rstrip('/')}/staged/{uuid.uuid4().hex}"


def _stored(df: DataFrame, folder: str, *partition_by: str) -> DataFrame:
    df.write.partitionBy(*partition_by).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def broadcast_known(df: DataFrame, rows: int, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast when its row count ``rows`` is already known
    (a list built on the driver, a count of partitions or buckets) and small."""
    return F.broadcast(df) if rows <= max_rows else df


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast when a row count proves it small.

    The count runs one cheap job on a dimension table; above the bound the
    DataFrame is returned unchanged and the join falls back to a shuffle join
    (with adaptive skew handling).
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


# Settings a cluster session should carry for these jobs at large scale; the
# library never sets them itself.  Adaptive execution sizes shuffle partitions
# from the data, converts joins to broadcasts when a side proves small at run
# time, and splits skewed join partitions; large input splits keep the number
# of scan tasks manageable on wide tables.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.files.maxPartitionBytes": "512m",
    # Stream state (one key per distinct task row for de-duplication) lives
    # in RocksDB on the executors' disks instead of the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
