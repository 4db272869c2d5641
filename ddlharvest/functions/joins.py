"""Materialising a join side so that Spark knows its true size."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ddlharvest.session import fresh_dir


def sized(df: DataFrame) -> DataFrame:
    """`df` written once to the shared work folder and read back.

    A side derived from a large table carries the large table's size estimate,
    so Spark would shuffle the other side even when this one turns out tiny. The
    written files have a known size in bytes, by which Spark itself chooses
    between a broadcast and a shuffle.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, "side")
    df.write.parquet(path)
    return spark.read.parquet(path)
