"""Rewrite a history store into fewer, larger files without changing its rows.

A folder store is rewritten as a new version, a catalog table partition by
partition. The rows of the files found are written to a new folder in files of at most
about `records_per_file` rows and `BYTES_PER_FILE` of text each, and their number per
pass is checked before readers are switched to it. Until then readers use the old files, which stay in place, also for
streams. Appends may go on meanwhile: files that arrive in the old folder are carried
over before and after the switch (see `sources.history_store`).

A compaction that breaks off before the switch changes nothing for readers. If it
breaks off right after it, rows appended in that moment are missing until the next
compaction, which first carries over what the last one left.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from ddlharvest import schemas as S
from ddlharvest.sources.files import data_files, read_text, write_text
from ddlharvest.sources.history_store import PACKED, REPLACES, HistoryStore, carry_over


# A task holds the rows of one file while it writes them.
BYTES_PER_FILE = 256 * 1024 * 1024


class CompactionMismatch(RuntimeError):
    pass


def _pass_counts(df: DataFrame) -> dict[int, int]:
    # One small row per pass: the only data brought to the driver.
    return {r["pass_number"]: r["n"] for r in df.groupBy("pass_number").agg(F.count(F.lit(1)).alias("n")).collect()}


def _pass_bytes(df: DataFrame) -> dict[int, int]:
    """Bytes of each pass before compression: its texts and about 100 bytes a row for the rest."""
    texts = [f.name for f in S.HISTORY if f.dataType == StringType()]
    size = F.octet_length(F.concat_ws("", *texts)) + F.lit(100)
    return {r["pass_number"]: r["n"] for r in df.groupBy("pass_number").agg(F.sum(size).alias("n")).collect()}


def _read(spark: SparkSession, fmt: str, folder: str, files: list[str], pass_number: int | None) -> DataFrame:
    """The rows of some files of a version folder, or of the partition folder of one pass."""
    reader = spark.read.format(fmt).option("basePath", folder)
    paths = [f"{folder}/{file}" for file in files]
    if pass_number is None:
        return reader.schema(S.HISTORY).load(paths)
    stored = StructType([field for field in S.HISTORY if field.name != "pass_number"])
    return reader.schema(stored).load(paths).withColumn("pass_number", F.lit(pass_number))


def _replace(
    spark: SparkSession, fmt: str, new: str, current: Callable[[], str], switch: Callable[[], None], records_per_file: int, pass_number: int | None = None
) -> None:
    """Write what lies in the current folder to `new` and switch to it."""
    old = current()
    last = read_text(spark, f"{old}/{REPLACES}")
    if last is not None:
        carry_over(spark, last.split("\n")[0], current)
    files = data_files(spark, old)
    if not files:
        return
    rows = _read(spark, fmt, old, files, pass_number)
    before, sizes = _pass_counts(rows), _pass_bytes(rows)
    # Each pass gets a run of task numbers, and each task writes one file.
    tasks, first = 0, {}
    for p, n in before.items():
        count = max(1, -(-n // records_per_file), -(-sizes.get(p, 0) // BYTES_PER_FILE))
        first[p], tasks = (tasks, count), tasks + count
    place = F.lit(0)
    for p, (start, count) in first.items():
        own = F.lit(start) + F.pmod(F.xxhash64(*S.IDENTITY, "timestamp"), F.lit(count))
        place = F.when(F.col("pass_number").eqNullSafe(F.lit(p)), own).otherwise(place)
    grouped = rows.repartitionById(tasks, place.cast("int"))
    writer = (grouped if pass_number is None else grouped.drop("pass_number")).write.format(fmt)
    writer = writer.option("maxRecordsPerFile", records_per_file).option("mapreduce.output.basename", PACKED)
    (writer.partitionBy("pass_number") if pass_number is None else writer).save(new)
    after = _pass_counts(_read(spark, fmt, new, data_files(spark, new), pass_number))
    if after != before:
        raise CompactionMismatch(f"row counts per pass differ: before {before}, after {after}")
    write_text(spark, f"{new}/{REPLACES}", "\n".join([old, *files]))
    carry_over(spark, old, lambda: new)
    switch()
    carry_over(spark, old, current)


def compact_history(spark: SparkSession, store: HistoryStore, records_per_file: int = 2_000_000) -> DataFrame:
    """Compact a store and return its rows read back."""
    if store.table is None:
        version = store.new_version_name()
        new = f"{store.location.rstrip('/')}/{version}"
        _replace(spark, store.fmt, new, lambda: store.data_path(spark), lambda: store.switch_to(spark, version), records_per_file)
        return store.read(spark)
    folder = f"{store.table_root(spark)}/{PACKED}-{uuid.uuid4().hex[:12]}"
    for p in store.partition_paths(spark):
        new = f"{folder}/pass_number={p}"
        switch = lambda p=p, new=new: spark.sql(f"ALTER TABLE {store.table} PARTITION (pass_number = {p}) SET LOCATION '{new}'")
        _replace(spark, store.fmt, new, lambda p=p: store.partition_path(spark, p), switch, records_per_file, pass_number=p)
    return store.read(spark)
