"""Column lists, split answers and the request log, checked against plain-Python versions."""

import datetime as dt
import math
import os
from collections import defaultdict

import pandas as pd
import pytest

from ddlharvest import jobs
from ddlharvest.operators import columns, reports, requests
from ddlharvest.operators.columns import column_list
from ddlharvest.schemas import HISTORY, SOURCE_REPLIES, SOURCE_REQUESTS
from ddlharvest.sources.tables import SourceTables
from tests.conftest import data_root

T0 = dt.datetime(2026, 3, 1, 23, 59, 59, tzinfo=dt.timezone.utc)


def micros(t):
    return None if t is None else round((t if t.tzinfo else t.replace(tzinfo=dt.timezone.utc)).timestamp() * 1_000_000)


def test_column_list_minds_quotes_comments_and_brackets():
    ddl = """CREATE TABLE "d(b".t ( -- first, (comment
      "a, b"  DECIMAL(10, 2) not null, b VARCHAR(5) DEFAULT 'NOT NULL, (' ,, c,
      PRIMARY KEY (b), d DATE FORMAT '--' NOT CASESPECIFIC NOT NULL) INDEX (x)"""
    assert column_list(ddl) == [
        (1, '"a, b"', "DECIMAL(10, 2)", True),
        (2, "b", "VARCHAR(5)", False),
        (3, "c", None, False),
        (4, "d", "DATE", True),
    ]
    assert [column_list(x) for x in (None, "", "no list", "(a int", "(a 'int)")] == [None] * 5
    assert column_list("t ()") == []


def extraction(name, ddl):
    return ("d", name, ddl, None, "table", 0, "ddl_extraction", "", T0, "Success")


def reply(i, name, text, row_no=1, from_pass=-1, error=None):
    return (i, "D ", name, "T", from_pass, row_no, text, error)


def test_column_changes_match_names_ignoring_case(spark):
    history = spark.createDataFrame(
        [extraction("t", "(a int, B char(1), b date, gone int)"), extraction("same", "(a int)"), extraction("lost", "(a int)")], HISTORY
    )
    replies = spark.createDataFrame(
        [reply(1, "T", "(b CHAR(1), A INT NOT NULL, \rfresh date)"), reply(2, "same", "(a int)")], SOURCE_REPLIES
    )
    rows = columns.column_changes(columns.compared_columns(history, replies)).collect()
    assert sorted(tuple(r)[1:] for r in rows) == [
        ("t", "A", "altered", "int", "INT"), ("t", "fresh", "added", None, "date"), ("t", "gone", "removed", "int", None)
    ]


def test_split_answers_tell_what_history_holds(spark):
    cases = {"cut": "one\n", "whole": "one\ntwo", "other": "x"}
    history = spark.createDataFrame([extraction(n, ddl) for n, ddl in cases.items()], HISTORY)
    replies = []
    for name in [*cases, "none"]:
        replies += [reply(len(replies) + 9, name, "two", 2), reply(len(replies) + 1, name, "one\r", 1)]
    replies += [reply(90, "null", None, 1), reply(91, "null", "x", 2), reply(92, "single", "x"), reply(93, "none", None, None, 5, "later")]
    got = reports.reply_size_limit_report(history, spark.createDataFrame(replies, SOURCE_REPLIES)).collect()
    # The source spells the database differently from the history, so nothing is stored under its name.
    assert {r.object: (r.db, r.rows, r.kept_chars, r.lost_chars, r.stored) for r in got} == {n: ("D", 2, 4, 3, None) for n in [*cases, "none"]}
    spelled = history.selectExpr("'D' as db", *[c for c in history.columns if c != "db"])
    got = reports.reply_size_limit_report(spelled, spark.createDataFrame(replies, SOURCE_REPLIES)).collect()
    assert {r.object: r.stored for r in got} == {"cut": "cut", "whole": "whole", "other": "other", "none": None}


def expected_latencies(rows):
    groups = defaultdict(list)
    for r in rows:
        groups[r.pass_number, r.table_kind].append((micros(r.request_time), micros(r.end_time)))
    out = {}
    for key, spans in groups.items():
        took = sorted(e - b for b, e in spans if b is not None and e is not None and e >= b)
        ranks = [took[math.ceil(q * len(took) / 100) - 1] if took else None for q in (50, 95, 99)]
        out[key] = (len(spans), sum(e is None for _, e in spans), *ranks, max(took, default=None), sum(took) if took else None)
    return out


def expected_load(rows):
    minute = 60_000_000
    spans = [(micros(r.request_time), micros(r.end_time)) for r in rows if r.request_time]
    changes, started, ended = defaultdict(int), defaultdict(int), defaultdict(int)
    for b, e in spans:
        started[b // minute] += 1
        if e is not None and e > b:
            changes[b] += 1
            changes[e] -= 1
            ended[e // minute] += 1
    out, running, instants = {}, 0, sorted(changes)
    at = 0
    for m in sorted({*started, *ended}):
        peak = 0 if at < len(instants) and instants[at] == m * minute else running
        while at < len(instants) and instants[at] // minute == m:
            running += changes[instants[at]]
            peak = max(peak, running)
            at += 1
        out[m * minute] = (started[m], ended[m], peak, running)
    return out


def small_log(spark):
    """Made-up requests: at the turn of a day, without an end, ending early, or at the turn of a minute."""
    spans = [(0, 0.5), (0, 1), (0, 61), (1, 1), (1, None), (2, 1.9), (61, 61.000001), (61, 300), (3600 * 30, 3600 * 30 + 1)]
    at = lambda s: None if s is None else T0 + dt.timedelta(seconds=s)
    rows = [(i, "d", "t", "T" if i % 2 else None, 0, at(b), at(e)) for i, (b, e) in enumerate(spans)]
    return spark.createDataFrame([*rows, (99, None, None, "V", None, None, None)], SOURCE_REQUESTS)


@pytest.mark.parametrize("name", ["small", "sf0.001"])
def test_request_log_reports(spark, name):
    log = small_log(spark) if name == "small" else SourceTables(os.path.join(data_root(), name)).requests(spark)
    rows = log.collect()
    got = {(r[0], r[1]): tuple(r)[2:] for r in requests.request_latency_report(log).collect()}
    assert got == expected_latencies(rows)
    load = {micros(r[0]): tuple(r)[1:] for r in requests.source_load(log).collect()}
    assert load == expected_load(rows)
    assert load[max(load)][-1] == 0


def test_unreadable_tables_are_reported(spark, scratch_dir):
    folder = os.path.join(data_root(), "sf0.001")
    listed = {(r.db, r.object) for r in jobs.table_columns(spark, folder, f"{scratch_dir}/unread").collect()}
    unread = {tuple(r) for r in spark.read.parquet(f"{scratch_dir}/unread").collect()}
    tables = {(r.db, r.object) for r in columns.extracted_tables(SourceTables(folder).history(spark)).collect()}
    assert listed | unread == tables and not listed & unread


def test_unchanged_but_unreadable_tables_are_reported(spark):
    # Made-up definitions: one without a column list that did not change, one that lost a column.
    history = spark.createDataFrame([extraction("odd", "no list"), extraction("t", "t (a INT, b INT)")], HISTORY)
    replies = spark.createDataFrame([reply(1, "odd", "no list"), reply(2, "t", "t (a INT)")], SOURCE_REPLIES)
    read = columns.compared_columns(history, replies)
    assert {r.object: (r.stored is None, r.now is None) for r in read.collect()} == {"odd": (True, True), "t": (False, False)}
    assert [(r.object, r.column_name, r.change) for r in columns.column_changes(read).collect()] == [("t", "b", "removed")]


def test_definitions_are_read_a_few_at_a_time():
    # Made-up definitions in one large batch.
    n = 3 * columns.ROWS_AT_ONCE + 1
    batch = pd.DataFrame({"db": "d", "object": [f"t{i}" for i in range(n)], "stored": [f"t (c{i} DATE NOT NULL)" for i in range(n)]})
    pieces = list(columns.read_columns(iter([batch]), ("stored",)))
    assert max(map(len, pieces)) == columns.ROWS_AT_ONCE
    read = pd.concat(pieces)
    assert list(read["object"]) == list(batch["object"])
    assert [c[0]["column_name"] for c in read["stored"]] == [f"c{i}" for i in range(n)]
