"""Nothing may get lost or spoiled silently. All names and rows here are made up."""

import datetime as dt
import os
import time

import pandas as pd
import pytest

from ddlharvest import jobs
from ddlharvest import schemas as S
from ddlharvest.operators import definitions as D
from ddlharvest.operators.history import object_status_history
from ddlharvest.operators.lists import exclusion_drift
from ddlharvest.operators.reports import latest_object_status
from ddlharvest.plans import flows, outputs
from ddlharvest.plans.status import merge_object_status
from ddlharvest.session import work_dir
from tests.conftest import data_root


def history(spark, rows):
    """Rows (object, pass, seconds since 2025-11-02 05:00 UTC, result, process)."""
    start = 1762059600
    values = [(o, p, start + s, r, process) for o, p, s, r, process in rows]
    df = spark.createDataFrame(values, "object string, pass_number int, at bigint, result string, process string")
    return df.selectExpr(
        "'db' AS db", "object", "'x' AS ddl_output", "CAST(NULL AS string) AS error_message", "'table' AS object_type",
        "pass_number", "process", "'' AS catalog", "timestamp_seconds(at) AS timestamp", "result",
    ).select(*S.HISTORY_COLUMNS)


def test_missing_catalog_raises(spark, scratch_dir):
    with pytest.raises(FileNotFoundError):
        jobs.full_inventory(spark, f"{scratch_dir}/mistyped")


def test_status_merge_keeps_writes_of_the_hour_that_clocks_repeat(spark, scratch_dir, monkeypatch):
    # 05:30 and 06:30 UTC are both 01:30 in New York on that day.
    rows = history(spark, [("a", 0, 1800, "Failure", S.EXTRACTION), ("a", 0, 5400, "Success", S.EXTRACTION)])
    with monkeypatch.context() as patch:
        patch.setenv("TZ", "America/New_York")
        time.tzset()
        merged = merge_object_status(rows, f"{scratch_dir}/status").select(*S.STATUS.fieldNames()).collect()
        expected = latest_object_status(rows).select(*S.STATUS.fieldNames()).collect()
    time.tzset()
    assert merged == expected and merged[0].attempts == 2


def test_status_table_keeps_processes_apart(spark, scratch_dir):
    rows = history(spark, [("a", 0, 0, "Success", S.EXTRACTION), ("a", 0, 0, "Failure", "ddl_apply"), ("a", 0, 0, "Failure", "ddl_apply ")])
    for process in (S.EXTRACTION, "ddl_apply", "ddl_apply ", S.EXTRACTION):
        assert merge_object_status(rows, f"{scratch_dir}/status", process).collect() == latest_object_status(rows, process).collect()


class OwnRow:
    """A driver's own row type: cells by position, but neither a tuple nor a list."""

    def __getitem__(self, i):
        return ("text\r", "more")[i]


def test_a_dropped_connection_costs_one_row():
    opened = []

    class Connection:
        def __init__(self):
            opened.append(self)
            self.sent = 0

        def cursor(self):
            return self

        def execute(self, statement):
            self.sent += 1
            if len(opened) == 1 and self.sent >= 3:
                raise OSError("connection dropped")

        def fetchall(self):
            return [OwnRow()]

        def close(self):
            pass

    batch = pd.DataFrame({"object": range(10), "statement": ["SHOW"] * 10})
    out = pd.concat(D.fetch_partition(iter([batch]), Connection))
    assert len(opened) == 2
    assert out["ddl_output"].tolist() == ["text\n"] * 2 + [""] + ["text\n"] * 7


def test_written_lists_keep_every_name(spark, scratch_dir):
    names = ["db.a\t", "db. b", "db.a\nb", 'db."q"', "db.a,b", "db.c"]
    lines = spark.createDataFrame([(n, "table") for n in names], "object string, object_type string")
    back = outputs.write_object_list(lines, f"{scratch_dir}/list")
    assert sorted(r.object for r in back.collect()) == sorted(names)
    read = outputs.read_written_list(spark, f"{scratch_dir}/list")
    assert sorted(r.object for r in read.collect()) == sorted(names)


def test_exports_stay_in_their_folder(spark, scratch_dir):
    with pytest.raises(Exception, match="leads out of the export folder"):
        outputs.export_definitions(history(spark, [("../../../escaped", 0, 0, "Success", S.EXTRACTION)]), f"{scratch_dir}/out")
    assert not os.path.exists(f"{scratch_dir}/../escaped.sql")


def test_rejected_lines_are_stored_without_asking(spark):
    folder = f"{data_root()}/sf0.001"
    began = dt.datetime.now(dt.timezone.utc).timestamp()
    jobs.resolve_exclusions(spark, folder)
    stored = spark.read.parquet(f"{work_dir(spark)}/rejected_lines").where(f"list = 'exclude' AND unix_micros(run_timestamp) >= {int(began * 1e6)}")
    wanted = jobs.rejected_entries(spark, folder).where("list = 'exclude'")
    assert stored.select("line_no").exceptAll(wanted.select("line_no")).isEmpty() and stored.count() == wanted.count()


def test_replies_are_narrowed_to_the_candidates(spark):
    folder = f"{data_root()}/sf0.001"
    replies = spark.read.parquet(f"{folder}/source_replies.parquet")
    some = jobs.full_inventory(spark, folder).orderBy("db", "object", "object_type").limit(7)
    few = D.replies_for(some, replies)
    assert 0 < few.count() < replies.count() / 5
    assert sorted(D.attach_definitions(some, few, 2).collect()) == sorted(D.attach_definitions(some, replies, 2).collect())


def test_status_history(spark):
    ok, bad, p = "Success", "Failure", S.EXTRACTION
    rows = history(spark, [("a", 1, 10, ok, p), ("a", 0, 20, bad, p), ("a", 0, 20, bad, p), ("a", -1, 5, ok, p), ("b", 0, 0, bad, p), ("b", -1, 1, ok, p), ("b", 0, 9, ok, "other")])
    got = {r.object: (r.passes, r.outcomes, r.cleared_at) for r in object_status_history(rows).collect()}
    assert got == {"a": ([0, 1, -1], [bad, ok, ok], [1]), "b": ([0, -1], [bad, ok], [])}


def test_exclusion_drift(spark):
    lines = [(1, "DB.gone", "table"), (2, "db.Here ", "view"), (3, "old.*", None), (4, "db.*", None), (5, "nodot", "table"), (6, "empty.*", " "), (7, "old.x", "udf")]
    lines = spark.createDataFrame(lines, S.OBJECT_LIST_LINES)
    databases = spark.createDataFrame([("db  ",), ("Empty",)], "database_name string")
    objects = spark.createDataFrame([("db", "HERE  "), ("old", "x")], "database_name string, table_name string")
    got = {(r.line_no, r.object, r.missing) for r in exclusion_drift(lines, databases, objects).collect()}
    assert got == {(1, "DB.gone", "object"), (3, "old.*", "database"), (7, "old.x", "database")}


def test_retries_end_only_when_failures_settle():
    assert "max_passes" not in flows.retry_until_stable.__code__.co_varnames
