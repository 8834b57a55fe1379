import os
import uuid

from ingestlens import __main__ as cli
from ingestlens.sources import jdbc
from tests.oracle import assert_same
from ingestlens.operators import counts


def test_cli_lists_and_runs_a_job(spark, sf0001, scratch, capsys):
    assert "status_by_month" in cli.catalogue()
    assert cli.main(["--list"]) == 0
    assert "volume_report" in capsys.readouterr().out
    out = os.path.join(scratch, f"cli-{uuid.uuid4().hex[:8]}")
    assert cli.main(["status_by_month", sf0001, "--output", out]) == 0
    assert_same(spark.read.parquet(out), sf0001, counts.STATUS_BY_MONTH_SQL)
    assert cli._value("2026-12-31T15:30:00").hour == 15
    assert cli._value("2026-12-24").day == 24 and cli._value("7") == 7 and cli._value("hour") == "hour"


class _Reader:
    """Stands in for DataFrameReader and records the JDBC calls it receives."""

    def __init__(self):
        self.calls = []

    def jdbc(self, url, table, **kwargs):
        self.calls.append((url, table, kwargs))
        return "frame"


class _Session:
    def __init__(self):
        self.read = _Reader()


def test_jdbc_reads_in_parallel_id_ranges(monkeypatch):
    session = _Session()
    monkeypatch.setattr(jdbc, "jdbc_bounds", lambda *a, **k: (10, 5000))
    # The connection string and table are made up for the test; nothing connects.
    assert jdbc.read_jdbc(session, "jdbc:example://ops", "tasks", {"user": "u"},
                          partition_column="task_id", num_partitions=16) == "frame"
    url, table, kwargs = session.read.calls[0]
    assert (url, table) == ("jdbc:example://ops", "tasks")
    assert kwargs["column"] == "task_id" and kwargs["numPartitions"] == 16
    assert kwargs["lowerBound"] == 10 and kwargs["upperBound"] == 5001
    assert kwargs["properties"]["fetchsize"] == "10000"


def test_jdbc_reads_whole_table_when_empty(monkeypatch):
    session = _Session()
    monkeypatch.setattr(jdbc, "jdbc_bounds", lambda *a, **k: (None, None))
    jdbc.read_jdbc(session, "jdbc:example://ops", "tasks", partition_column="task_id")
    assert "column" not in session.read.calls[0][2]
