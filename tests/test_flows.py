"""Run sequences over a history store, on the sf0.001 snapshot and made-up rows."""

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ddlharvest import schemas as S
from ddlharvest.operators import history as H
from ddlharvest.operators import reports as R
from ddlharvest.operators.catalog import full_inventory
from ddlharvest.operators.lists import apply_exclusions
from ddlharvest.plans import compaction, flows
from ddlharvest.plans import outputs as O
from ddlharvest.plans.fetchers import RecordedReplies
from ddlharvest.plans.status import merge_object_status
from ddlharvest.sources.history_store import HistoryStore
from ddlharvest.sources.tables import SourceTables
from tests.conftest import data_root

ID = S.IDENTITY


@pytest.fixture()
def snap():
    return SourceTables(os.path.join(data_root(), "sf0.001"))


def inputs(spark, t, include=False):
    return flows.Inputs(
        t.objects(spark), t.databases(spark),
        include=t.lines(spark, "include") if include else None, exclude=t.lines(spark, "exclude"),
    )


def bag(df, cols=ID):
    return Counter(tuple(r) for r in df.select(*cols).collect())


def test_full_then_retries_on_empty_history(spark, snap, scratch_dir):
    store = HistoryStore(location=f"{scratch_dir}/h")
    fetcher = RecordedReplies(snap.replies(spark))
    assert H.next_pass_value(store.read(spark)) == 0
    full = flows.run_extraction(store, inputs(spark, snap), fetcher)
    assert full.flow == "full" and full.pass_number == 0
    expected = apply_exclusions(full_inventory(snap.objects(spark), snap.databases(spark)), snap.lines(spark, "exclude"))
    assert bag(full.rows) == bag(expected)
    assert full.rows.select("timestamp").distinct().count() == 1
    assert full.rows.filter(
        (F.col("result") == "Success") != F.col("error_message").isNull()
    ).count() == 0
    previous_failures = bag(full.rows.filter(F.col("result") == "Failure"))
    for n in (1, 2):
        retry = flows.run_extraction(store, inputs(spark, snap), fetcher)
        assert retry.flow == "retry" and retry.pass_number == n
        assert bag(retry.rows) == previous_failures
        previous_failures = bag(retry.rows.filter(F.col("result") == "Failure"))
    history = store.read(spark)
    ran = history.groupBy("pass_number").count().collect()
    assert {r.pass_number: r["count"] for r in ran}[0] == full.rows.count()
    assert sorted(r.pass_number for r in history.select("pass_number").distinct().collect()) == [0, 1, 2]
    # a selective pass in between does not change what the next retry takes
    sel = flows.run_extraction(store, inputs(spark, snap, include=True), fetcher)
    assert sel.flow == "selective" and sel.pass_number == -1
    retry = flows.run_extraction(store, inputs(spark, snap), fetcher)
    assert retry.flow == "retry" and retry.pass_number == 3
    assert bag(retry.rows) == previous_failures


def test_retry_reads_one_partition(spark, snap, scratch_dir):
    store = HistoryStore(location=f"{scratch_dir}/h")
    store.append(snap.history(spark))
    history = store.read(spark)
    failures = H.failed_objects(history, next_pass=3)
    plan = failures._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(pass_number" in plan and "(pass_number#" in plan and "= 2)" in plan


def test_history_with_only_selective_pass_means_full(spark, snap, scratch_dir):
    store = HistoryStore(location=f"{scratch_dir}/h")
    fetcher = RecordedReplies(snap.replies(spark))
    sel = flows.run_selective(store, inputs(spark, snap, include=True), fetcher)
    assert sel.pass_number == -1
    assert flows.run_extraction(store, inputs(spark, snap), fetcher).flow == "full"


def test_selective_keeps_duplicates_and_failures_of_pass_minus_one_are_never_retried(spark, snap, scratch_dir):
    store = HistoryStore(location=f"{scratch_dir}/h")
    fetcher = RecordedReplies(snap.replies(spark))
    sel = flows.run_selective(store, inputs(spark, snap, include=True), fetcher)
    from ddlharvest.operators.lists import resolve_list

    expected = apply_exclusions(resolve_list(snap.lines(spark, "include"), snap.objects(spark)), snap.lines(spark, "exclude"))
    assert bag(sel.rows) == bag(expected)
    assert H.failed_objects(store.read(spark)).count() == 0


def test_retry_without_failures_appends_nothing(spark, scratch_dir):
    store = HistoryStore(location=f"{scratch_dir}/h")
    ts = dt.datetime(2024, 1, 1)
    # made-up history: pass 0 all successful, plus a later pass of another process
    rows = [
        ("d", "t", "x", None, "table", 0, "ddl_extraction", "", ts, "Success"),
        ("d", "t", "", "bad", "table", 5, "ddl_transpile", "c", ts, "Failure"),
        ("d", "u", "", "bad", "table", 7, "DDL_Extraction ", "", ts, "Failure"),
    ]
    store.append(spark.createDataFrame(rows, S.HISTORY))
    empty_replies = spark.createDataFrame([], S.SOURCE_REPLIES)
    result = flows.run_retry(spark, store, RecordedReplies(empty_replies))
    assert result.pass_number == 1 and result.rows.count() == 0
    assert store.read(spark).count() == 3
    assert H.next_pass_value(store.read(spark)) == 1


def test_resume_twice_appends_nothing_the_second_time(spark, snap, scratch_dir):
    store = HistoryStore(location=f"{scratch_dir}/h")
    fetcher = RecordedReplies(snap.replies(spark))
    store.append(snap.history(spark).filter(F.col("pass_number") == 0).limit(20))
    first = flows.resume_full_pass(store, inputs(spark, snap), fetcher)
    assert first.rows.count() > 0
    second = flows.resume_full_pass(store, inputs(spark, snap), fetcher)
    assert second.rows.count() == 0


def test_retry_until_stable_stops(spark, snap, scratch_dir):
    store = HistoryStore(location=f"{scratch_dir}/h")
    fetcher = RecordedReplies(snap.replies(spark))
    flows.run_full(store, inputs(spark, snap), fetcher)
    results = flows.retry_until_stable(spark, store, fetcher)
    passes = [r.pass_number for r in results]
    assert passes == list(range(1, len(passes) + 1))
    history = store.read(spark)
    last = passes[-1] if passes else 0
    now = bag(history.filter((F.col("pass_number") == last) & (F.col("result") == "Failure")))
    before = bag(history.filter((F.col("pass_number") == last - 1) & (F.col("result") == "Failure")))
    assert not now or now == before


def test_compaction_keeps_rows_and_is_repeatable(spark, snap, scratch_dir):
    store = HistoryStore(location=f"{scratch_dir}/h")
    original = snap.history(spark)
    for _ in range(3):
        store.append(original.filter(F.col("pass_number") >= 0))
    before = bag(store.read(spark), S.HISTORY_COLUMNS)
    after = compaction.compact_history(spark, store, records_per_file=100)
    assert bag(after, S.HISTORY_COLUMNS) == before
    again = compaction.compact_history(spark, store, records_per_file=100)
    assert bag(again, S.HISTORY_COLUMNS) == before


def test_status_merge_equals_latest_status_and_is_idempotent(spark, snap, scratch_dir):
    history = snap.history(spark)
    root = f"{scratch_dir}/status"
    merged = merge_object_status(history, root)
    want = bag(R.latest_object_status(history), S.STATUS.fieldNames())
    assert bag(merged, S.STATUS.fieldNames()) == want
    again = merge_object_status(history, root)
    assert bag(again, S.STATUS.fieldNames()) == want


def test_export_files_hold_exact_text(spark, snap, scratch_dir):
    history = snap.history(spark)
    out = f"{scratch_dir}/export"
    manifest = O.export_definitions(history, out).collect()
    texts = {
        (r.db, r.object, r.object_type): r.ddl_output
        for r in H.latest_successes(history).collect()
        if r.ddl_output
    }
    assert len(manifest) == len(texts)
    for m in manifest[:50]:
        with open(f"{out}/{m.path}", encoding="utf-8") as fh:
            assert fh.read() == texts[(m.db, m.object, m.object_type)]
    O.export_definitions(history, out)
    with open(f"{out}/{manifest[0].path}", encoding="utf-8") as fh:
        assert fh.read() == texts[(manifest[0].db, manifest[0].object, manifest[0].object_type)]


def test_rerun_list_round_trip(spark, snap, scratch_dir):
    history = snap.history(spark)
    written = O.write_object_list(O.failures_to_include_list(history), f"{scratch_dir}/rerun")
    from ddlharvest.operators.lists import resolve_list

    back = resolve_list(O.read_written_list(spark, f"{scratch_dir}/rerun"), snap.objects(spark))
    want = R.persistent_failures(history).filter(~F.col("object").contains("."))
    assert bag(back) == Counter(set(bag(want)))
    assert written.count() == len(bag(want))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_partition_probe_equals_full_scan(spark, scale, scratch_dir):
    t = SourceTables(os.path.join(data_root(), scale))
    store = HistoryStore(location=f"{scratch_dir}/h")
    store.append(t.history(spark))
    history = store.read(spark)
    processes = [r.process for r in history.select("process").distinct().collect()] + ["no such process"]
    for process in processes:
        assert store.next_pass(spark, process) == H.next_pass_value(history, process)


def test_status_merge_resumes_and_repeats(spark, snap, scratch_dir):
    history = snap.history(spark)
    root = f"{scratch_dir}/status"
    first_half = history.filter(F.col("pass_number") <= 0)
    merged = merge_object_status(first_half, root)
    assert bag(merged, S.STATUS.fieldNames()) == bag(R.latest_object_status(first_half), S.STATUS.fieldNames())
    for _ in range(2):
        merged = merge_object_status(history, root)
        assert bag(merged, S.STATUS.fieldNames()) == bag(R.latest_object_status(history), S.STATUS.fieldNames())


def test_excluding_a_failed_object_does_not_stop_its_retry(spark, scratch_dir):
    # made-up catalog and replies: d.t fails until pass 1, d.u always succeeds
    ts = dt.datetime(2024, 1, 1)
    objects = spark.createDataFrame(
        [("d", n, "T", i, "me", ts, ts, None, None, None) for i, n in enumerate(["t", "u"])], S.SOURCE_OBJECTS
    )
    databases = spark.createDataFrame([("d", "D", "owner", ts, 0, None)], S.SOURCE_DATABASES)
    replies = spark.createDataFrame(
        [
            (1, "d", "t", "T", -1, None, None, "transient"),
            (2, "d", "t", "T", 1, 1, "CREATE TABLE d.t", None),
            (3, "d", "u", "T", -1, 1, "CREATE TABLE d.u", None),
        ],
        S.SOURCE_REPLIES,
    )
    fetcher = RecordedReplies(replies)
    store = HistoryStore(location=f"{scratch_dir}/h")
    full = flows.run_extraction(store, flows.Inputs(objects, databases), fetcher)
    assert {(r.object, r.result) for r in full.rows.collect()} == {("t", "Failure"), ("u", "Success")}
    exclude = spark.createDataFrame([(1, "d.t", "table")], S.OBJECT_LIST_LINES)
    retry = flows.run_extraction(store, flows.Inputs(objects, databases, exclude=exclude), fetcher)
    assert retry.flow == "retry" and [(r.object, r.result) for r in retry.rows.collect()] == [("t", "Success")]


def test_compaction_after_runs_keeps_every_row(spark, snap, scratch_dir):
    store = HistoryStore(location=f"{scratch_dir}/h")
    fetcher = RecordedReplies(snap.replies(spark))
    flows.run_full(store, inputs(spark, snap), fetcher)
    flows.run_retry(spark, store, fetcher)
    flows.run_selective(store, inputs(spark, snap, include=True), fetcher)
    before = bag(store.read(spark), S.HISTORY_COLUMNS)
    after = compaction.compact_history(spark, store, records_per_file=50)
    assert bag(after, S.HISTORY_COLUMNS) == before
    assert store.next_pass(spark) == H.next_pass_value(after)
