"""Compaction of history stores while others append to them."""

import datetime as dt
from collections import Counter

import pytest

from ddlharvest import schemas as S
from ddlharvest.plans import compaction
from ddlharvest.sources.files import data_files
from ddlharvest.sources.history_store import PACKED, HistoryStore
from ddlharvest.streaming.history_streams import stream_store

TIME = dt.datetime(2024, 3, 1)
STEPS = ["before", "while rows are copied", "between check and switch", "planned before the switch", "after"]


def rows(spark, pass_number, start, n):
    # Made-up history rows, each one twice.
    data = [(f"d{i // 2}", "t", None if i % 3 else "x", None, "table", pass_number, S.EXTRACTION, "", TIME, "Success") for i in range(start, start + n)]
    return spark.createDataFrame(data, S.HISTORY).repartition(3)


def bag(df):
    return Counter(map(tuple, df.collect()))


@pytest.fixture(params=["folder", "table"])
def store(request, spark, scratch_dir):
    made = HistoryStore(location=f"{scratch_dir}/h") if request.param == "folder" else HistoryStore(table=f"ddlh_compact.h{abs(hash(scratch_dir))}")
    made.append(rows(spark, 0, 0, 40))
    made.append(rows(spark, 0, 40, 20), pass_number=0)
    made.append(rows(spark, 1, 0, 9))
    return made


def streamed(spark, store, scratch_dir, name):
    """All rows that the stream has given since it first ran."""
    out = f"{scratch_dir}/{name}"
    writer = stream_store(spark, store).writeStream.format("parquet").option("checkpointLocation", f"{out}-progress")
    writer.trigger(availableNow=True).start(out).awaitTermination()
    return bag(spark.read.schema(S.HISTORY).parquet(out))


@pytest.mark.parametrize("step", STEPS)
def test_appends_survive_a_compaction(spark, store, scratch_dir, monkeypatch, step):
    new = rows(spark, 0, 100, 7)
    expected = bag(store.read(spark)) + bag(new)
    assert streamed(spark, store, scratch_dir, "old") == bag(store.read(spark))
    done = []

    def once(real, after=False):
        """The real step, with an append before or after its first call."""

        def run(*args, **kwargs):
            result = real(*args, **kwargs) if after else None
            if not done:
                done.append(1)
                store.append(new, pass_number=0)
            return result if after else real(*args, **kwargs)

        return run

    if step == "before":
        store.append(new)
    elif step == "while rows are copied":
        monkeypatch.setattr(compaction, "_read", once(compaction._read))
    elif step == "between check and switch":
        monkeypatch.setattr(compaction, "write_text", once(compaction.write_text, after=True))
    elif step == "planned before the switch":
        # The append has chosen the old folder and writes to it when the compaction is over.
        path = HistoryStore.data_path if store.table is None else HistoryStore.partition_paths
        busy = []

        def late(self, spark):
            chosen = path(self, spark)
            if not busy:
                busy.append(1)
                compaction.compact_history(spark, store, records_per_file=10)
            return chosen

        monkeypatch.setattr(HistoryStore, path.__name__, late)
        store.append(new, pass_number=0)
    if step != "planned before the switch":
        compaction.compact_history(spark, store, records_per_file=10)
    if step == "after":
        store.append(new)
    assert bag(store.read(spark)) == expected
    assert bag(compaction.compact_history(spark, store, records_per_file=1000)) == expected
    assert streamed(spark, store, scratch_dir, "old") == streamed(spark, store, scratch_dir, "fresh") == expected


def test_few_large_files_per_pass(spark, store):
    root = store.location if store.table is None else store.table_root(spark)
    old = set(data_files(spark, root))
    compaction.compact_history(spark, store)
    made = sorted(f.split("/")[-2] for f in set(data_files(spark, root)) - old)
    assert made == ["pass_number=0", "pass_number=1"]
    assert all(f.split("/")[-1].startswith(PACKED) for f in set(data_files(spark, root)) - old)
    if store.table:
        assert [f.name for f in spark.table(store.table).schema][-1] == "pass_number"
        assert len(spark.sql(f"SHOW PARTITIONS {store.table}").collect()) == 2


def test_a_compaction_that_breaks_off_loses_nothing(spark, store, monkeypatch):
    expected = bag(store.read(spark))
    with monkeypatch.context() as patch:
        patch.setattr(compaction, "_pass_counts", lambda df, turns=[]: turns.append(1) or {0: len(turns)})
        with pytest.raises(compaction.CompactionMismatch):
            compaction.compact_history(spark, store)
    assert bag(store.read(spark)) == expected
    assert bag(compaction.compact_history(spark, store)) == expected


def test_files_are_bounded_by_their_text(spark, store, monkeypatch):
    expected = bag(store.read(spark))
    root = store.location if store.table is None else store.table_root(spark)
    old = set(data_files(spark, root))
    monkeypatch.setattr(compaction, "BYTES_PER_FILE", 1500)
    assert bag(compaction.compact_history(spark, store)) == expected
    made = Counter(f.split("/")[-2] for f in set(data_files(spark, root)) - old)
    # 60 rows of over 100 bytes each, and nine.
    assert made["pass_number=0"] > 2 and made["pass_number=1"] == 1
