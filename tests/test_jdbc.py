"""Reading a catalog over JDBC, against an embedded in-memory Derby database."""

import datetime as dt
from collections import Counter

from ddlharvest import schemas as S
from ddlharvest.sources.tables import kind_predicates, read_catalog_jdbc

DERBY = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def test_catalog_read_in_parallel_partitions_keeps_every_row(spark):
    ts = dt.datetime(2024, 1, 1)
    # made-up catalog rows, including padding and kinds that are never fetched
    rows = [
        ("d", "t  ", "T"), ("d", "t  ", "T"), ("d", "v", "V"), ("e", "m", "M"), ("e", "p", "P"),
        ("e", "f", "F"), ("e", "o", "O"), ("e", "n", "G"), ("E", "it's", "T"),
    ]
    df = spark.createDataFrame(
        [(a, b, c, i, "me", ts, ts, None, None, None) for i, (a, b, c) in enumerate(rows)], S.SOURCE_OBJECTS
    ).select("database_name", "table_name", "table_kind")
    url = "jdbc:derby:memory:catalog_test;create=true"
    (
        df.write.format("jdbc").options(url=url, dbtable="CAT", **DERBY)
        .option("createTableColumnTypes", "database_name VARCHAR(64), table_name VARCHAR(64), table_kind VARCHAR(4)")
        .mode("overwrite").save()
    )
    got = read_catalog_jdbc(spark, url, "CAT", DERBY, predicates=kind_predicates('"table_kind"'))
    assert got.rdd.getNumPartitions() == 6
    got = got.toDF(*[c.lower() for c in got.columns])
    assert Counter(map(tuple, got.collect())) == Counter(rows)
    tables = got.filter("table_kind = 'T'")
    plan = tables._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [" in plan and "EqualTo(table_kind,T)" in plan
    assert tables.count() == 3
