"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ddlharvest.session import fresh_dir


def connected_components(links: DataFrame) -> DataFrame:
    """`node` and `root` for every node of `links` (a, b): root is the smallest node it reaches.

    Large-star and small-star steps alternate until no link changes. Each step
    is one aggregation and one join over the links, written to the shared work
    folder, so neither links nor components ever meet in one task.
    """
    spark = links.sparkSession
    folder = fresh_dir(spark, "components")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def star(edges: DataFrame, both: bool) -> DataFrame:
        """Hang each node's neighbours (its smaller ones unless `both`) on the smallest of them."""
        sides = edges.select("a", "b")
        if both:
            sides = sides.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = sides.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        hung = sides.join(least, "a")
        if both:
            hung = hung.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        else:
            hung = hung.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(least.select("a", F.col("m").alias("b")))
        return hung.where("a > b").distinct()

    # Every link points from its larger node to its smaller one.
    edges = written(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "start")
    mark = lambda df: tuple(df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
    before, turn = mark(edges), 0
    while True:
        turn += 1
        edges = written(star(star(edges, both=True), both=False), f"turn-{turn}")
        after = mark(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )
