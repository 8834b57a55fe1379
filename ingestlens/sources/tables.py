"""Declared schemas of the operational tables and a reader that enforces them.

Every table is read under its declared schema instead of an inferred one, so
that a column that changes type upstream fails loudly at load time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _TS, _D, _B, _I = (T.StringType(), T.LongType(), T.TimestampNTZType(),
                           T.DateType(), T.BooleanType(), T.IntegerType())


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


TASKS = _schema(
    ("task_id", _L), ("task_name", _S), ("source_id", _L), ("task_status", _S),
    ("task_schedule_type", _S), ("datasource_type", _S), ("task_in_size", _L),
    ("task_create_time", _TS), ("task_start_time", _TS), ("status_update_time", _TS),
    ("task_msg", _S))

TASK_ARRIVALS = _schema(("task_id", _L), ("status_update_time", _TS), ("load_time", _TS))

DATASOURCES = _schema(
    ("source_id", _L), ("source_name", _S), ("datasource_type", _S), ("host", _S),
    ("port", _I), ("owner_team", _S), ("enabled", _B), ("created_time", _TS))

DICT_CODES = _schema(("dic_code", _S), ("dic_name", _S))

PERIOD_LEDGER = _schema(("time_type", _S), ("statis_time", _S), ("status", _S), ("info", _S))

DAY_LEDGER = _schema(("f_day", _D), ("status", _S))

REGISTRATIONS = _schema(
    ("cif_id", _L), ("cif_type", _S), ("cif_type_name", _S), ("account_flag", _S),
    ("active_flag", _S), ("area_code", _S), ("reg_time", _D))

CATEGORY_WORDS = _schema(("categoryname", _S), ("targetword", _S))

TASK_LOGS = _schema(("value", _S))

SCHEMAS: dict[str, T.StructType] = {
    "tasks": TASKS,
    "task_arrivals": TASK_ARRIVALS,
    "datasources": DATASOURCES,
    "dict_codes": DICT_CODES,
    "period_ledger": PERIOD_LEDGER,
    "day_ledger": DAY_LEDGER,
    "registrations": REGISTRATIONS,
    "category_words": CATEGORY_WORDS,
    "task_logs": TASK_LOGS,
}

TASK_COLUMNS = [f.name for f in TASKS.fields]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` as Parquet under its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


class SchemaMismatch(ValueError):
    """A source does not carry the declared columns and types."""


def check_schema(df: DataFrame, expected: T.StructType) -> DataFrame:
    """Return ``df`` projected to ``expected``, or raise :class:`SchemaMismatch`.

    Columns may come in any order and extra columns are dropped; a missing
    column or a different type is an error.  Nullability is not compared.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for f in expected.fields:
        if f.name not in actual:
            problems.append(f"missing column {f.name}")
        elif actual[f.name] != f.dataType:
            problems.append(
                f"column {f.name} is {actual[f.name].simpleString()}, "
                f"expected {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch("; ".join(problems))
    return df.select(*[f.name for f in expected.fields])
