"""Tables of batches: replays, batches written together, and no batch at all."""

from pyspark.sql import types as T

from ddlharvest.sources.batches import put_batches, read_batches

SCHEMA = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType())])


def test_a_batch_written_again_replaces_only_itself(spark, scratch_dir):
    folder = f"{scratch_dir}/t"
    assert read_batches(spark, folder, SCHEMA, "b int").collect() == []
    put = lambda rows: put_batches(spark.createDataFrame(rows, "k string, v long, b int"), folder, ["b"])
    put([("x", 1, 0), ("y", 2, 0), ("x", 3, 1)])
    put([("y", 4, 2)])
    put([("x", 5, 0)])
    put([])
    assert sorted(map(tuple, read_batches(spark, folder, SCHEMA, "b int").collect())) == [("x", 3, 1), ("x", 5, 0), ("y", 4, 2)]
