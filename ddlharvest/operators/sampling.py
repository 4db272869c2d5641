"""Stratified sampling of the inventory for a pilot migration.

Every stratum `(db, object_type)` of n objects contributes exactly
ceil(fraction * n) objects. Objects are ordered inside their stratum by a
seeded hash, and the first k are kept. The ranks come from a global,
range-partitioned numbering, so a stratum that holds a large share of all
objects is split over many tasks instead of being sorted in one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ddlharvest.functions.joins import sized
from ddlharvest.functions.ranking import with_positions

STRATUM = ["db", "object_type"]


def stratified_sample(inventory: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """The sampled inventory rows `(db, object, object_type)`, each once."""
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be in (0, 1]")
    keyed = inventory.select("db", "object", "object_type").withColumn(
        "_r", F.xxhash64(F.lit(seed), "db", "object", "object_type")
    )
    ranked = with_positions(keyed, ["db", "object_type", "_r", "object"], name="_pos")
    per = ranked.groupBy(*STRATUM).agg(
        F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n")
    ).withColumn("_k", F.ceil(F.col("_n") * F.lit(float(fraction))))
    # one row per stratum: broadcast if its size allows, so rows rarely shuffle by stratum
    return (
        ranked.join(sized(per), STRATUM)
        .filter(F.col("_pos") - F.col("_first") < F.col("_k"))
        .select("db", "object", "object_type")
    )


def pilot_sample(inventory: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """The sample as include-list lines: `object = db.name`, `object_type`."""
    sample = stratified_sample(inventory, fraction, seed)
    return sample.select(F.concat_ws(".", "db", "object").alias("object"), "object_type")
