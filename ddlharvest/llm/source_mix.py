"""Mixing sources to target weights by hierarchical budgeting.

The token budget flows down a tree, for instance from domains over languages to
sources. Each node divides what it gets among its children by their weights, but
gives none more than its leaves can supply within the allowed epochs. What one
child cannot use goes to its siblings first; only what all of them together
cannot use returns to their parent's siblings. A leaf then takes whole epochs of
its documents while its budget lasts, and of the next epoch, in an order drawn
from the seed, the longest prefix that fits.

The prefix is found from sums over slices of that order; only the one slice where
the budget ends is looked at row by row. So a source with a third of all
documents is never sorted or summed in one task. All that remains per leaf is one
threshold, and documents are chosen by comparing with it.

Defined results: null values of the levels count as one value, the empty string;
a null text has no tokens and follows its threshold like any other; rows that are
equal in id and text are taken or left together.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ddlharvest.session import fresh_dir

SLICE_ROWS = 10_000  # documents in a slice of a leaf's order, about


def count_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def divide(nodes: DataFrame, parent: Sequence[str]) -> DataFrame:
    """`share` of each row's `budget`, given to all children of a parent by weight and limit.

    Children are looked at from the one that its limit binds soonest; as long as
    the limit lies below what the weight would give, the child gets its limit.
    """
    group = Window.partitionBy(*parent) if parent else Window.partitionBy(F.lit(0))
    rising = group.orderBy(F.col("limit") / F.col("weight"), *[c for c in nodes.columns if c.startswith("level")])
    before = F.coalesce(F.sum("limit").over(rising.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(rising.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    rated = nodes.withColumn("rate", F.greatest(F.col("budget") - before, F.lit(0.0)) / left)
    rated = rated.withColumn("bound", F.col("limit") <= F.col("rate") * F.col("weight"))
    common = F.max(F.when(~F.col("bound"), F.col("rate"))).over(group)
    share = F.when(F.col("bound"), F.col("limit")).otherwise(F.least(F.col("limit"), common * F.col("weight")))
    return rated.withColumn("share", share).drop("rate", "bound")


def leaf_budgets(leaves: DataFrame, depth: int, weights: Sequence[Mapping[str, float]], budget: float, max_epochs: int, smoothing: float) -> DataFrame:
    """`share` tokens for each leaf (level0.., tokens).

    A node without a weight weighs tokens ** smoothing, on the scale of its siblings' given weights.
    """
    names = [f"level{i}" for i in range(depth)]
    above = None
    for i in range(depth):
        own = names[: i + 1]
        nodes = leaves.groupBy(*own).agg(F.sum("tokens").cast("double").alias("supply")).where("supply > 0")
        given = F.create_map(*[F.lit(x) for pair in weights[i].items() for x in pair]) if weights[i] else F.lit(None)
        known = F.try_element_at(given, F.col(names[i])) if weights[i] else given
        nodes = nodes.withColumn("given", known.cast("double")).withColumn("smoothed", F.pow("supply", F.lit(smoothing)))
        siblings = Window.partitionBy(*names[:i]) if i else Window.partitionBy(F.lit(0))
        scale = F.sum(F.when(F.col("given") > 0, F.col("given"))).over(siblings) / F.sum(F.when(F.col("given") > 0, F.col("smoothed"))).over(siblings)
        nodes = nodes.withColumn("weight", F.coalesce("given", F.col("smoothed") * F.coalesce(scale, F.lit(1.0)))).where("weight > 0").drop("given", "smoothed")
        nodes = nodes.withColumn("limit", F.col("supply") * F.lit(max_epochs))
        nodes = nodes.withColumn("budget", F.lit(float(budget))) if above is None else nodes.join(above, names[:i])
        above = divide(nodes, names[:i]).select(*own, F.col("share").alias("budget"))
    return above.withColumnRenamed("budget", "share")


def mix_sources(
    docs: DataFrame,
    levels: Sequence[Column],
    weights: Sequence[Mapping[str, float]] | None = None,
    budget_share: float = 1.0,
    max_epochs: int = 2,
    smoothing: float = 0.7,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """`row` (a document whole), `levels`, `n_tokens` and `copies` of every document.

    `copies` says how often the document goes into the mix: 0 leaves it out. The
    budget is `budget_share` of the documents' own tokens.
    """
    spark = docs.sparkSession
    folder = fresh_dir(spark, "source-mix")
    names = [f"level{i}" for i in range(len(levels))]
    keys = [F.coalesce(c.cast("string"), F.lit("")).alias(n) for c, n in zip(levels, names, strict=True)]
    tokens, place = count_words(docs[text_col]).alias("tokens"), F.xxhash64(docs[id_col], docs[text_col]).alias("place")
    docs.select(*keys, tokens, place).write.parquet(f"{folder}/counted")
    counted = spark.read.parquet(f"{folder}/counted")
    leaves = counted.groupBy(*names).agg(F.sum("tokens").alias("tokens"), F.count(F.lit(1)).alias("n"))
    total = leaves.agg(F.sum("tokens")).first()[0] or 0
    shares = leaf_budgets(leaves, len(levels), weights or [{}] * len(levels), total * budget_share, max_epochs, smoothing)
    # A leaf without a token has no share and no epoch.
    epochs = F.floor(F.try_divide(F.coalesce("share", F.lit(0.0)), "tokens") + F.lit(1e-9))
    plan = leaves.join(shares, names, "left").select(
        *names,
        F.coalesce(epochs, F.lit(0)).alias("epochs"),
        F.ceil(F.col("n") / F.lit(SLICE_ROWS)).alias("slices"),
        (F.coalesce("share", F.lit(0.0)) - F.coalesce(epochs, F.lit(0)) * F.col("tokens")).alias("rest"),
    )
    plan.write.parquet(f"{folder}/plan")
    plan = spark.read.parquet(f"{folder}/plan")

    # The order of the last, partial epoch: a hash drawn from the seed and the epoch's number.
    drawn = lambda c: F.shiftrightunsigned(F.xxhash64(c, F.lit(seed), F.col("epochs")), 1)
    placed = counted.join(plan, names).withColumn("at", drawn(F.col("place")))
    placed = placed.withColumn("slice", F.least(F.floor(F.col("at") / F.lit(2.0**63) * F.col("slices")), F.col("slices") - 1))
    sums = placed.groupBy(*names, "slice", "rest").agg(F.sum("tokens").alias("t"), F.max("at").alias("last"))
    upto = Window.partitionBy(*names).orderBy("slice")
    sums = sums.withColumn("upto", F.sum("t").over(upto))
    whole = sums.where("upto <= rest").groupBy(*names).agg(F.max("last").alias("cut"))
    ends = sums.where("upto > rest and upto - t <= rest").select(*names, "slice", (F.col("upto") - F.col("t")).alias("start"))
    within = Window.partitionBy(*names, "slice").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    inside = placed.join(ends, [*names, "slice"]).withColumn("upto", F.col("start") + F.sum("tokens").over(within)).where("upto <= rest")
    cuts = whole.unionByName(inside.groupBy(*names).agg(F.max("at").alias("cut"))).groupBy(*names).agg(F.max("cut").alias("cut"))
    plan.join(cuts, names, "left").select(*names, "epochs", F.coalesce("cut", F.lit(-1)).alias("cut")).write.parquet(f"{folder}/cuts")

    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), *keys, tokens, place)
    chosen = rows.join(spark.read.parquet(f"{folder}/cuts"), names)
    copies = F.col("epochs") + F.when(drawn(F.col("place")) <= F.col("cut"), 1).otherwise(0)
    return chosen.select("row", F.array(*names).alias("levels"), F.col("tokens").alias("n_tokens"), copies.cast("int").alias("copies"))


def take_mix(mixed: DataFrame) -> DataFrame:
    """The documents of a mix with all their columns, each as often as it goes in."""
    repeated = mixed.where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("epoch"))
    return repeated.select("row.*")
