"""History stores kept as catalog tables, named with two or three parts."""

import datetime as dt

import pytest

from ddlharvest import schemas as S
from ddlharvest.sources.history_store import HistoryStore

TS = dt.datetime(2024, 3, 1)


def rows(spark, pass_number, n):
    # made-up history rows
    data = [(f"d{i}", "t", "x", None, "table", pass_number, "ddl_extraction", "", TS, "Success") for i in range(n)]
    return spark.createDataFrame(data, S.HISTORY)


@pytest.mark.parametrize("name", ["ddlh_test_ns.history", "spark_catalog.ddlh_test_ns3.history"])
def test_table_store_creates_namespace_and_appends(spark, name):
    store = HistoryStore(table=name)
    assert store.read(spark).count() == 0
    assert store.next_pass(spark) == 0
    store.append(rows(spark, 0, 3))
    # retry rows carry object_type third: columns are matched by name
    store.append(rows(spark, 1, 2).select("db", "object", "object_type", *[c for c in S.HISTORY_COLUMNS if c not in ("db", "object", "object_type")]))
    got = store.read(spark)
    assert got.columns == S.HISTORY_COLUMNS
    assert sorted((r.pass_number, r.db) for r in got.collect()) == [(0, "d0"), (0, "d1"), (0, "d2"), (1, "d0"), (1, "d1")]
    assert store.next_pass(spark) == 2


def test_folder_store_reads_empty_with_schema(spark, scratch_dir):
    store = HistoryStore(location=f"{scratch_dir}/none")
    df = store.read(spark)
    assert df.count() == 0 and df.schema == S.HISTORY
    assert store.pass_partitions(spark) == []
    with pytest.raises(ValueError):
        HistoryStore()
