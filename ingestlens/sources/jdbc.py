"""JDBC sources and sinks for the operational database.

Reads are parallel: a table is split into ``num_partitions`` ranges of a
numeric column whose bounds are asked from the database first, so each
executor reads one id range instead of one task reading the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_bounds(spark: SparkSession, url: str, table: str, column: str,
                properties: dict[str, str]) -> tuple[int | None, int | None]:
    """``(min, max)`` of ``column``, evaluated by the database."""
    row = (spark.read.format("jdbc").options(url=url, **properties)
           .option("query", f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}")
           .load().first())
    return (row[0], row[1]) if row else (None, None)


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
              partition_column: str | None = None, num_partitions: int = 64,
              fetchsize: int = 10_000) -> DataFrame:
    """Read a table; with ``partition_column`` in parallel id ranges."""
    props = dict(properties or {})
    props.setdefault("fetchsize", str(fetchsize))
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    lo, hi = jdbc_bounds(spark, url, table, partition_column, props)
    if lo is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=int(lo),
                           upperBound=int(hi) + 1, numPartitions=num_partitions, properties=props)


def read_jdbc_query(spark: SparkSession, url: str, sql: str,
                    properties: dict[str, str] | None = None) -> DataFrame:
    """The result of a query evaluated by the database."""
    return spark.read.format("jdbc").options(url=url, **(properties or {})).option("query", sql).load()


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append",
               properties: dict[str, str] | None = None, batchsize: int = 10_000) -> None:
    """Publish ``df``; ``mode='overwrite'`` truncates and keeps the table's DDL."""
    props = dict(properties or {})
    props.setdefault("batchsize", str(batchsize))
    if mode == "overwrite":
        props.setdefault("truncate", "true")
    df.write.jdbc(url, table, mode=mode, properties=props)


def replace_slices_jdbc(df: DataFrame, url: str, table: str, slice_col: str, values: list[str],
                        properties: dict[str, str] | None = None, staging_table: str | None = None) -> None:
    """Replace the rows of some slices (``slice_col`` in ``values``) of a database table.

    Spark's JDBC writer cannot delete, so the executors first write ``df`` in
    parallel to a staging table; then one database transaction deletes the
    slices and copies the staged rows in.  Slices are cleared also when ``df``
    has no row for them, and a failure rolls back, leaving the old rows.
    """
    props = dict(properties or {})
    staging = staging_table or f"{table}_staging"
    write_jdbc(df, url, staging, mode="overwrite", properties=props)
    jvm = df.sparkSession.sparkContext._jvm
    info = jvm.java.util.Properties()
    for k, v in props.items():
        info.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, info)
    try:
        conn.setAutoCommit(False)
        delete = conn.prepareStatement(f"DELETE FROM {table} WHERE {slice_col} = ?")
        for value in values:
            delete.setString(1, str(value))
            delete.addBatch()
        delete.executeBatch()
        cols = ", ".join(df.columns)
        conn.createStatement().executeUpdate(f"INSERT INTO {table} ({cols}) SELECT {cols} FROM {staging}")
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()
