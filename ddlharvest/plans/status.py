"""An object status table kept current by merging history writes.

The status of an object is an aggregate whose parts merge: attempts add up, the
latest timestamp wins (a tie keeps Success if any part has it, and the greatest
pass), and the last success time is the greatest one. Every history write is
therefore stored as a batch of its own with the status after that write alone, and
reading combines the batches. A write that has a batch is never merged again, so a
rerun takes up after the last merged write and merging twice changes nothing; the
order of writes does not matter, so all new ones are merged by one job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ddlharvest import schemas as S
from ddlharvest.functions.joins import sized
from ddlharvest.operators.history import of_process
from ddlharvest.sources.batches import put_batches, read_batches

# Times are kept as whole microseconds: local times are ambiguous when clocks go back.
WRITE = ["of_process", "write_pass", "write_micros"]
WRITE_TYPES = "of_process string, write_pass int, write_micros bigint"


def fold_status(parts: DataFrame, *keys: str) -> DataFrame:
    """Merge partial status rows per identity and `keys` (associative and commutative)."""
    ok = F.col("status") == F.lit(S.SUCCESS)
    merged = parts.groupBy(*keys, *S.IDENTITY).agg(
        F.sum("attempts").alias("attempts"),
        F.max(F.struct(F.col("last_time").alias("t"), ok.alias("ok"))).alias("_ok"),
        F.max(F.struct(F.col("last_time").alias("t"), F.col("last_pass").alias("p"))).alias("_p"),
        F.max("last_success_time").alias("last_success_time"),
    )
    return merged.select(
        *keys, *S.IDENTITY,
        F.col("attempts").cast("bigint").alias("attempts"),
        F.when(F.col("_ok.ok"), F.lit(S.SUCCESS)).otherwise(F.lit(S.FAILURE)).alias("status"),
        F.col("_p.p").cast("int").alias("last_pass"),
        F.col("_ok.t").alias("last_time"),
        "last_success_time",
    )


def read_status(spark: SparkSession, root: str, process: str = S.EXTRACTION) -> DataFrame:
    """The current status of every object in the table at `root`."""
    return fold_status(read_batches(spark, root, S.STATUS, WRITE_TYPES).where(F.col("of_process") == process))


def merge_object_status(history: DataFrame, root: str, process: str = S.EXTRACTION) -> DataFrame:
    """Merge every history write that is new into the status table at `root`."""
    spark = history.sparkSession
    rows = of_process(history, process).withColumns(
        {"of_process": F.lit(process), "write_pass": F.col("pass_number"), "write_micros": F.unix_micros("timestamp")}
    )
    merged = read_batches(spark, root, S.STATUS, WRITE_TYPES).select(*WRITE).distinct()
    new = rows.join(sized(merged), WRITE, "left_anti")
    attempts = new.select(
        *WRITE, *S.IDENTITY, F.lit(1).alias("attempts"), F.col("result").alias("status"), F.col("pass_number").alias("last_pass"),
        F.col("timestamp").alias("last_time"), F.when(F.col("result") == S.SUCCESS, F.col("timestamp")).alias("last_success_time"),
    )
    put_batches(fold_status(attempts, *WRITE), root, WRITE)
    return read_status(spark, root, process)
