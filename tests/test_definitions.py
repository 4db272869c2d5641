"""The fetch rule, statements and the live-source fetch, on made-up replies."""

from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ddlharvest import schemas as S
from ddlharvest.operators import definitions as D


def replies(spark, rows):
    # (reply_id, db, object, kind, from_pass, row_no, text, error); made up for the test
    return spark.createDataFrame(rows, S.SOURCE_REPLIES)


def cands(spark, rows):
    return spark.createDataFrame(rows, S.OBJECT_SET)


def fetched(spark, reps, cand_rows, p):
    df = D.attach_definitions(cands(spark, cand_rows), replies(spark, reps), p)
    return {(r.db, r.object, r.object_type): (r.ddl_output, r.error_message) for r in df.collect()}


def test_fetch_rule_cases(spark):
    reps = [
        (1, "d", "ok", "T", -1, 1, "a\rb\r\nc", None),
        (2, "d", "err", "V", -1, None, None, "[E1] denied"),
        (3, "d", "empty", "M", -1, None, None, None),
        (4, "d", "multi", "P", -1, 2, "second", None),
        (5, "d", "multi", "P", -1, 1, "first", None),
        (6, "d", "nullcell", "F", -1, 1, None, None),
        (7, "D ", "Later", "T", -1, None, None, "transient"),
        (8, "d", "later", "T", 2, 1, "fixed", None),
    ]
    cand_rows = [
        ("d", "ok", "table"), ("d", "err", "view"), ("d", "empty", "macro"), ("d", "multi", "procedure"),
        ("d", "nullcell", "udf"), ("d", "later", "table"), ("d", "nothere", "table"), ("d", "ok", "view"),
    ]
    p0 = fetched(spark, reps, cand_rows, 0)
    assert p0[("d", "ok", "table")] == ("a\nb\n\nc", None)
    assert p0[("d", "err", "view")] == ("", "[E1] denied")
    assert p0[("d", "empty", "macro")] == ("", None)
    assert p0[("d", "multi", "procedure")] == ("first", None)
    assert p0[("d", "nullcell", "udf")][0] == "" and p0[("d", "nullcell", "udf")][1] is not None
    assert p0[("d", "later", "table")] == ("", "transient")
    assert p0[("d", "nothere", "table")][1] is not None
    assert p0[("d", "ok", "view")][1] is not None
    p2 = fetched(spark, reps, [("d", "later", "table")], 2)
    assert p2[("d", "later", "table")] == ("fixed", None)


def test_candidates_keep_multiplicity(spark):
    reps = [(1, "d", "t", "T", -1, 1, "x", None)]
    df = D.attach_definitions(cands(spark, [("d", "t", "table")] * 3), replies(spark, reps), 0)
    assert df.count() == 3


def test_newline_law(spark):
    reps = replies(spark, [(1, "d", "t", "T", -1, 1, "a\r\nb\rc\n", None)])
    once = D.normalize_ddl_newlines(reps).first().ddl
    assert once == "a\n\nb\nc\n" and len(once) == len("a\r\nb\rc\n") and "\r" not in once


def test_show_statement_quotes_names(spark):
    rows = D.build_show_statement(
        cands(spark, [("EDW_STAGE", 'A"B', "view"), ("d", "it's.x", "udf")])
    ).collect()
    got = {r.object: r.statement for r in rows}
    assert got['A"B'] == 'SHOW view EDW_STAGE."A""B"'
    assert got["it's.x"] == "SHOW udf d.\"it's.x\""


class CountingConnection:
    """A made-up source: answers SHOW statements from a dict and counts calls."""

    def __init__(self, answers):
        self.answers = answers
        self.calls = 0

    def cursor(self):
        conn = self

        class Cursor:
            rows = []

            def execute(self, statement):
                conn.calls += 1
                value = conn.answers[statement]
                if isinstance(value, Exception):
                    raise value
                self.rows = value

            def fetchall(self):
                return self.rows

            def close(self):
                pass

        return Cursor()

    def close(self):
        pass


class Factory:
    def __init__(self, answers, refuse=False):
        self.answers = answers
        self.refuse = refuse

    def __call__(self):
        if self.refuse:
            raise ConnectionRefusedError("refused")
        return CountingConnection(self.answers)


def test_fetch_partition_sends_one_call_per_row_and_reconnects_after_a_failure():
    answers = {
        'SHOW table d."a"': [("x\ry",), ("ignored",)],
        'SHOW table d."b"': [],
        'SHOW table d."c"': RuntimeError("boom"),
        'SHOW table d."n"': [(None,)],
    }
    made = []

    def connect():
        conn = CountingConnection(answers)
        made.append(conn)
        return conn

    batch = pd.DataFrame({"db": ["d"] * 4, "object": ["a", "b", "c", "n"], "object_type": ["table"] * 4})
    batch["statement"] = [f'SHOW table d."{o}"' for o in batch["object"]]
    out = pd.concat(list(D.fetch_partition(iter([batch]), connect)))
    # One call per row; after the failed statement a new connection takes over.
    assert [conn.calls for conn in made] == [3, 1]
    assert list(out["ddl_output"]) == ["x\ny", "", "", ""]
    errors = list(out["error_message"])
    assert errors[0] is None and errors[1] is None and errors[2] == "boom" and errors[3] is not None


@pytest.mark.parametrize("refuse", [False, True])
def test_fetch_remote_on_spark(spark, refuse):
    rows = [("d", f"o{i}", "table") for i in range(20)]
    answers = {f'SHOW table d."o{i}"': [(f"text {i}",)] for i in range(20)}
    df = D.fetch_remote(cands(spark, rows), Factory(answers, refuse), partitions=3)
    got = df.collect()
    assert len(got) == 20
    if refuse:
        assert all(r.ddl_output == "" and r.error_message.startswith("connection failed") for r in got)
    else:
        assert sorted(r.ddl_output for r in got) == sorted(f"text {i}" for i in range(20))
        assert all(r.error_message is None for r in got)


class LoggingFactory:
    """A made-up source that logs each connection and statement to a file."""

    def __init__(self, log_path):
        self.log_path = log_path

    def __call__(self):
        log_path = self.log_path
        with open(log_path, "a") as fh:
            fh.write("connect\n")

        class Conn:
            def cursor(self):
                class Cur:
                    def execute(self, statement):
                        with open(log_path, "a") as fh:
                            fh.write("execute\n")

                    def fetchall(self):
                        return [("text",)]

                    def close(self):
                        pass

                return Cur()

            def close(self):
                pass

        return Conn()


def test_one_statement_per_row_and_one_connection_per_partition(spark, scratch_dir):
    log = f"{scratch_dir}/calls.log"
    rows = [("d", f"o{i}", "table") for i in range(50)] + [("d", "o0", "table")] * 3
    out = D.fetch_remote(cands(spark, rows), LoggingFactory(log), partitions=4)
    assert out.count() == 53
    with open(log) as fh:
        calls = Counter(line.strip() for line in fh)
    assert calls["execute"] == 53
    assert 1 <= calls["connect"] <= 4


def test_each_connection_asks_for_names_in_order(spark):
    rows = [(f"D{i % 7}", f"{'t' if i % 2 else 'T'}{i:03d}", "table") for i in range(200)]
    out = D.fetch_remote(cands(spark, rows), Factory({}, set()), partitions=3)
    asked = {}
    for r in out.withColumn("part", F.spark_partition_id()).collect():
        asked.setdefault(r.part, []).append((r.db.lower(), r.object.lower()))
    assert len(asked) == 3
    assert all(names == sorted(names) for names in asked.values())
    assert sorted(asked.values()) == sorted(asked.values(), key=lambda names: names[-1])
