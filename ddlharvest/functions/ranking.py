"""Positions in a global order without funnelling rows through one task.

`with_positions` numbers all rows 1..n: rows are range-partitioned by the
order, sorted and materialised once, and each row's position is the row count
of the partitions before it plus its index inside its own partition;
`with_sum_before` adds up weights in the same way. `top_k`
keeps only the first k rows, which Spark selects per partition before merging.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ddlharvest.session import work_dir

_PART = "_ddlh_part"
_INDEX = "_ddlh_index"


def _order_cols(order: Sequence[str | Column]) -> list[Column]:
    return [F.col(c).asc() if isinstance(c, str) else c for c in order]


def _placed(df: DataFrame, order: Sequence[str | Column]) -> DataFrame:
    """`df` in the given order, with each row's partition and its index within it.

    Rows are range-partitioned by the order, sorted inside each partition and
    checkpointed, which fixes both. `monotonically_increasing_id` then holds
    each row's partition (upper bits) and index within it (lower 33 bits).
    """
    spark = df.sparkSession
    work_dir(spark)
    cols = _order_cols(order)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(parts, *cols).sortWithinPartitions(*cols).checkpoint(eager=True)
    numbered = ranged.withColumn(_INDEX, F.monotonically_increasing_id())
    return numbered.withColumn(_PART, F.shiftright(_INDEX, 33)).withColumn(_INDEX, F.col(_INDEX).bitwiseAND(F.lit((1 << 33) - 1)))


def _with_offset(placed: DataFrame, total: Column) -> DataFrame:
    """`placed` with `_off`, the total of all earlier partitions; one small row per partition is broadcast."""
    earlier = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    sums = placed.groupBy(_PART).agg(total.alias("_n"))
    offsets = sums.select(_PART, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off"))
    return placed.join(F.broadcast(offsets), _PART)


def with_positions(df: DataFrame, order: Sequence[str | Column], name: str = "position") -> DataFrame:
    """All rows of `df` with a 1-based bigint position in the given order.

    A position is the row count of the earlier partitions plus the row's index in
    its own, so no row moves after the sort.
    """
    rows = _with_offset(_placed(df, order), F.count(F.lit(1)))
    return rows.withColumn(name, F.col("_off") + F.col(_INDEX) + F.lit(1)).drop(_PART, "_off", _INDEX)


def with_sum_before(df: DataFrame, order: Sequence[str | Column], weight: str, name: str) -> DataFrame:
    """All rows of `df` with the sum of `weight`, a whole number, over the rows before each."""
    rows = _with_offset(_placed(df, order), F.sum(weight))
    within = Window.partitionBy(_PART).orderBy(_INDEX).rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("_off") + F.coalesce(F.sum(weight).over(within), F.lit(0))
    return rows.withColumn(name, before).drop(_PART, "_off", _INDEX)


def top_k(df: DataFrame, order: Sequence[str | Column], k: int, name: str = "position") -> DataFrame:
    """The first `k` rows in the given order, numbered 1..k."""
    cols = _order_cols(order)
    head = df.orderBy(*cols).limit(k)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*cols)).cast("int"))
