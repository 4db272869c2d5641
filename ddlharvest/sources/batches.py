"""Result tables that grow by batches, each batch a partition of its own.

Writing a batch again replaces just that batch, so a replay after a failure adds
nothing. Readers combine the batches of a key with one aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ddlharvest.sources.tables import read_table


def put_batches(rows: DataFrame, folder: str, batch: list[str]) -> None:
    """Write `rows` to the table at `folder`; the columns `batch` tell the batch of each row."""
    # Rebalancing gives each batch few files and splits large ones over tasks.
    spread = rows.hint("rebalance", *batch)
    spread.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*batch).parquet(folder)


def read_batches(spark: SparkSession, folder: str, schema: T.StructType, batch: str) -> DataFrame:
    """All rows of all batches with the columns of their batch (a DDL string); none before the first."""
    return read_table(spark, folder, T.StructType([*schema, *T.StructType.fromDDL(batch)]))
