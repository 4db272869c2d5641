"""Streaming jobs end where the batch reports end, whatever the batch split."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ddlharvest import schemas as S
from ddlharvest.operators import reports as R
from ddlharvest.operators.lists import apply_exclusions, resolve_list
from ddlharvest.plans.fetchers import RecordedReplies
from ddlharvest.sources.history_store import HistoryStore
from ddlharvest.sources.tables import SourceTables
from ddlharvest.streaming import history_streams as HS
from ddlharvest.streaming.selective import SelectiveStream, stream_selective_extraction
from tests.conftest import data_root


@pytest.fixture()
def snap():
    return SourceTables(os.path.join(data_root(), "sf0.001"))


def bag(df, cols):
    return Counter(tuple(r) for r in df.select(*cols).collect())


def split(df, folder, parts, seed, mode="overwrite"):
    # rows in random order across files, so batches mix passes and times
    df.orderBy(F.rand(seed)).repartition(parts).write.mode(mode).parquet(folder)


def test_pass_counts_survive_restart(spark, snap, scratch_dir):
    history = snap.history(spark)
    half = F.pmod(F.xxhash64(*S.HISTORY_COLUMNS), F.lit(2)) == 0
    first, rest = history.filter(half), history.filter(~half)
    src, table, ck = f"{scratch_dir}/src", f"{scratch_dir}/counts", f"{scratch_dir}/ck"
    split(first, src, 3, 7)
    HS.stream_pass_counts(spark, src, table, ck, max_files_per_trigger=1)
    split(rest, src, 2, 8, mode="append")
    # a second run resumes from the checkpoint and reads only the new files
    HS.stream_pass_counts(spark, src, table, ck, max_files_per_trigger=1)
    got = bag(HS.read_pass_counts(spark, table), ["process", "pass_number", "rows", "failures"])
    want = bag(R.pass_summary(first.unionByName(rest)), ["process", "pass_number", "rows", "failures"])
    assert got == want


def test_object_status_stream_equals_batch(spark, snap, scratch_dir):
    history = snap.history(spark)
    src = f"{scratch_dir}/src"
    split(history, src, 5, 3)
    HS.stream_object_status(spark, src, f"{scratch_dir}/status", f"{scratch_dir}/ck", max_files_per_trigger=1)
    got = bag(HS.read_object_status(spark, f"{scratch_dir}/status"), S.STATUS.fieldNames())
    assert got == bag(R.latest_object_status(history), S.STATUS.fieldNames())


def test_selective_stream_equals_batch_run(spark, snap, scratch_dir):
    lines = snap.lines(spark, "include")
    src = f"{scratch_dir}/lines"
    lines.repartitionByRange(3, "line_no").write.parquet(src)
    store = HistoryStore(location=f"{scratch_dir}/h")
    job = SelectiveStream(
        spark, store, snap.objects(spark), snap.lines(spark, "exclude"), RecordedReplies(snap.replies(spark)),
        f"{scratch_dir}/state",
    )
    stream_selective_extraction(spark, src, job, f"{scratch_dir}/ck", max_files_per_trigger=1)
    cols = ["db", "object", "object_type", "ddl_output", "error_message", "pass_number", "process", "catalog", "result"]
    appended = job.appended()
    expected = apply_exclusions(resolve_list(lines, snap.objects(spark)), snap.lines(spark, "exclude"))
    assert bag(appended, S.IDENTITY) == bag(expected, S.IDENTITY)
    assert appended.select("timestamp").distinct().count() == job.batches().count()
    # restarting on the same checkpoint finds nothing new and fetches nothing twice
    stream_selective_extraction(spark, src, job, f"{scratch_dir}/ck", max_files_per_trigger=1)
    assert bag(job.appended(), cols) == bag(appended, cols)


def test_replayed_batch_is_not_fetched_twice(spark, snap, scratch_dir):
    store = HistoryStore(location=f"{scratch_dir}/h")
    job = SelectiveStream(
        spark, store, snap.objects(spark), snap.lines(spark, "exclude"), RecordedReplies(snap.replies(spark)),
        f"{scratch_dir}/state",
    )
    batch = snap.lines(spark, "include")
    job.process(batch, 0)
    first = store.read(spark).count()
    assert first > 0
    # the same batch again, as after a failure before the stream recorded it
    job.process(batch, 0)
    assert store.read(spark).count() == first
    assert job.batches().count() == 1
