"""Walks over large graphs given as tables of links.

Rounds of joins write their results to the shared work folder and read them again,
so plans stay short, a lost executor costs one round at most, and no part of a graph
reaches Spark's driver.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ddlharvest.session import fresh_dir


def levels(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """`node` and `level` of the nodes from which no endless walk starts.

    `nodes` has distinct nodes, `links` (node, to) leads from nodes to nodes. A node
    without links has level 1, any other one more than the greatest level it leads
    to. Nodes that lie on a cycle or lead to one have no row; a link from a node to
    itself is a cycle.

    A node with one link left is skipped by the links that lead to it, so a chain of
    such nodes halves in every round. The number of rounds grows with the depth of
    what remains.
    """
    spark, folder = nodes.sparkSession, fresh_dir(nodes.sparkSession, "levels")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def mark(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "to", "add").cast("decimal(38,0)"))).first())

    # A node's level is the greatest of its `base` and, per link, the target's level plus `add`.
    waiting = nodes.select("node", F.lit(1).cast("bigint").alias("base"))
    open_links = written(links.select("node", "to", F.lit(1).cast("bigint").alias("add")).distinct(), "links")
    longest, before, turn = nodes.count(), mark(open_links), 0
    while True:
        left = open_links.groupBy("node").agg(F.count("to").alias("n"), F.min("to").alias("next"), F.min("add").alias("via"))
        state = written(waiting.join(left, "node", "left"), f"state/turn={turn}")
        skip = (F.col("n") == 1) & (F.col("next") != F.col("node"))
        # A skipped node may have led to one that is settled already.
        target = spark.read.parquet(f"{folder}/state").where(F.col("n").isNull() | (F.col("turn") == turn)).select(
            F.col("node").alias("to"), F.col("n").isNull().alias("settled"), F.coalesce(skip, F.lit(False)).alias("skipped"), "next", "via", F.col("base").alias("gain")
        )
        add = F.col("add") + F.when(F.col("skipped"), F.col("via")).otherwise(0)
        # A walk longer than the number of nodes repeats one.
        endless = ~F.col("settled") & (add > longest)
        to = F.when(F.col("settled"), None).when(endless, F.col("node")).when(F.col("skipped"), F.col("next")).otherwise(F.col("to"))
        moved = written(
            open_links.join(target, "to").select(
                "node", to.alias("to"), F.when(endless, 1).otherwise(add).alias("add"),
                F.when(F.col("settled") | F.col("skipped"), F.col("gain") + F.col("add")).alias("base"),
            ),
            f"moved-{turn}",
        )
        open_links = moved.where("to is not null").groupBy("node", "to").agg(F.max("add").alias("add"))
        after = mark(open_links)
        if after == before:
            break
        gained = moved.groupBy("node").agg(F.max("base").alias("gained"))
        waiting = state.where("n is not null").join(gained, "node", "left").select("node", F.greatest("base", "gained").alias("base"))
        before, turn = after, turn + 1
    return spark.read.parquet(f"{folder}/state").where("n is null").select("node", F.col("base").alias("level"))


def reach(start: DataFrame, follow: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """All rows that can be reached from `start`, with `depth`, the least number of steps to each.

    `follow` gives the rows one step behind those given to it, in the columns of
    `start`; cycles end, as each row is followed once. There is one round for each step.
    """
    spark, folder = start.sparkSession, fresh_dir(start.sparkSession, "reach")
    columns, depth = start.columns, 0
    latest = start.distinct()
    while True:
        latest.write.parquet(f"{folder}/depth={depth}")
        latest = spark.read.parquet(f"{folder}/depth={depth}")
        found = spark.read.parquet(folder)
        if latest.isEmpty():
            return found.select(*columns, F.col("depth").cast("int").alias("depth"))
        known = [F.col(f"n.{c}").eqNullSafe(F.col(f"k.{c}")) for c in columns]
        latest = follow(latest).select(*columns).distinct().alias("n").join(found.alias("k"), known, "left_anti")
        depth += 1
