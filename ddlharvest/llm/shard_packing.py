"""Packing documents into shards without splitting groups of equal texts.

Best fit decreasing: groups enter in order of falling size, each into the shard
with the least room that still holds it. The shards' remaining room is kept in a
balanced search tree, so that shard is found in logarithmic time. For a fixed
number of shards the smallest capacity with which all groups fit is sought.

Only what can unbalance shards is packed on its own: groups above a small part of
a shard. All others are first gathered by a hash of their text into units about
as small. The packed list therefore has at most `2 * UNITS` entries per shard,
whatever the number of documents.

Defined results: a null text has size 0 plus 1; null texts form a group. Slots
follow the ids. An empty table gives no rows.
"""

from __future__ import annotations

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ddlharvest.functions.ranking import with_positions
from ddlharvest.session import fresh_dir

UNITS = 256  # units in a shard, about


class RoomTree:
    """A treap of (room, shard) pairs: random priorities keep it balanced."""

    def __init__(self):
        self.root = None  # nodes are [key, priority, left, right]
        self.draw = random.Random(11).random

    def _split(self, node, key):
        """Nodes below `key`, and the others."""
        if node is None:
            return None, None
        side = 3 if node[0] < key else 2
        low, high = self._split(node[side], key)
        node[side] = low if side == 3 else high
        return (node, high) if side == 3 else (low, node)

    def _merge(self, low, high):
        if low is None or high is None:
            return low or high
        if low[1] > high[1]:
            low[3] = self._merge(low[3], high)
            return low
        high[2] = self._merge(low, high[2])
        return high

    def add(self, room: int, shard: int) -> None:
        low, high = self._split(self.root, (room, shard))
        self.root = self._merge(self._merge(low, [(room, shard), self.draw(), None, None]), high)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return the pair with the least room of at least `size`."""
        low, high = self._split(self.root, (size, -1))
        if high is None:
            self.root = low
            return None
        least = high
        while least[2] is not None:
            least = least[2]
        _, rest = self._split(high, (least[0][0], least[0][1] + 1))
        self.root = self._merge(low, rest)
        return least[0]


def best_fit(sizes: list[int], capacity: int) -> list[int]:
    """A shard for each size; no shard exceeds `capacity` unless one size alone does."""
    tree, out, used = RoomTree(), [0] * len(sizes), 0
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        found = tree.take(sizes[i])
        if found is None:
            found, used = (max(capacity, sizes[i]), used), used + 1
        out[i] = found[1]
        tree.add(found[0] - sizes[i], found[1])
    return out


def even_fit(sizes: list[int], shards: int) -> list[int]:
    """A shard for each size, all within the least capacity that `shards` shards allow.

    A size above the mean of what is left gets a shard of its own, so that it
    does not raise the capacity of the others.
    """
    order = sorted(range(len(sizes)), key=lambda i: (-sizes[i], i))
    out, alone, total = [0] * len(sizes), 0, sum(sizes)
    while alone < min(shards - 1, len(order)) and sizes[order[alone]] * (shards - alone) >= total:
        out[order[alone]] = alone
        total -= sizes[order[alone]]
        alone += 1
    rest, free = order[alone:], shards - alone
    if not rest:
        return out
    low, high = -(-total // free), total
    fits = lambda capacity: max(best_fit([sizes[i] for i in rest], capacity)) < free
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if fits(middle) else (middle + 1, high)
    for i, shard in zip(rest, best_fit([sizes[i] for i in rest], low), strict=True):
        out[i] = alone + shard
    return out


def pack_documents(docs: DataFrame, shards: int | None = None, capacity: int | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, size, text_crc32, shard and slot of every document.

    Give either the number of `shards`, which then are near equal in bytes, or the
    `capacity` in bytes, and as few shards as best fit needs are opened.
    """
    spark = docs.sparkSession
    folder = fresh_dir(spark, "shards")
    text = F.coalesce(docs[text_col], F.lit(""))
    size = (F.octet_length(text) + F.lit(1)).cast("bigint")
    docs.select(docs[id_col].alias("doc_id"), size.alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("text_key")).write.parquet(f"{folder}/sizes")
    rows = spark.read.parquet(f"{folder}/sizes")
    total = rows.agg(F.sum("size")).first()[0] or 0
    wanted = shards or max(1, -(-total // capacity))
    groups = rows.groupBy("text_key").agg(F.sum("size").alias("bytes"))
    heavy = F.col("bytes") * F.lit(wanted * UNITS) > F.lit(total)
    # Heavy groups keep their key; the others share one of wanted * UNITS units.
    unit = F.when(heavy, F.col("text_key"))
    items = groups.groupBy(unit.alias("heavy"), F.when(~heavy, F.pmod("text_key", F.lit(wanted * UNITS))).alias("unit")).agg(F.sum("bytes").alias("bytes"))
    listed = items.orderBy("heavy", "unit").collect()
    sizes = [r["bytes"] for r in listed]
    placed = even_fit(sizes, shards) if shards else best_fit(sizes, capacity)
    pairs = list(zip(listed, placed, strict=True))
    alone = spark.createDataFrame([(r["heavy"], s) for r, s in pairs if r["heavy"] is not None], "text_key bigint, own int")
    units = spark.createDataFrame([(r["unit"], s) for r, s in pairs if r["unit"] is not None], "unit bigint, shared int")
    dealt = rows.withColumn("unit", F.pmod("text_key", F.lit(wanted * UNITS))).join(F.broadcast(alone), "text_key", "left").join(F.broadcast(units), "unit", "left")
    dealt = dealt.select("doc_id", "size", "text_crc32", F.coalesce("own", "shared").alias("shard"))
    # Positions over all shards, less the rows of the shards before.
    numbered = with_positions(dealt, ["shard", "doc_id"])
    first = numbered.groupBy("shard").agg(F.min("position").alias("first"))
    return numbered.join(F.broadcast(first), "shard").select("doc_id", "size", "text_crc32", "shard", (F.col("position") - F.col("first")).cast("bigint").alias("slot"))
