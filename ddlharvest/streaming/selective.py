"""Serve include-list lines that arrive as a stream, as selective passes.

Each micro-batch of lines is resolved, filtered by the exclude list, fetched
and appended to the history at pass -1 with one timestamp per batch, exactly
as `run_selective` would treat those lines. Rejected lines are written per
batch. A wildcard expands once over the whole stream: databases already
expanded are kept in a small table and anti-joined away in later batches.

Restart safety: the batch timestamp is recorded before anything is appended.
A replayed batch reuses it, finds its rows already in the history and skips
the append, so no line is fetched and logged twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ddlharvest import schemas as S
from ddlharvest.operators.catalog import catalog_objects
from ddlharvest.operators.history import run_timestamp, to_history_rows
from ddlharvest.operators.lists import apply_exclusions, rejected_entries, valid_entries
from ddlharvest.plans.fetchers import Fetcher
from ddlharvest.sources.files import read_text, write_text
from ddlharvest.sources.history_store import HistoryStore
from ddlharvest.sources.tables import empty, read_table

SEEN = T.StructType([T.StructField("db_lower", T.StringType())])
BATCHES = T.StructType([T.StructField("batch_id", T.LongType()), T.StructField("timestamp", T.TimestampType())])


class SelectiveStream:
    """State folders of one streaming selective extraction."""

    def __init__(
        self,
        spark: SparkSession,
        store: HistoryStore,
        objects: DataFrame,
        exclude_lines: DataFrame | None,
        fetcher: Fetcher,
        state_root: str,
    ) -> None:
        self.spark = spark
        self.store = store
        self.objects = objects
        self.exclude = exclude_lines if exclude_lines is not None else empty(spark, S.OBJECT_LIST_LINES)
        self.fetcher = fetcher
        self.root = state_root.rstrip("/")

    def _batch_timestamp(self, batch_id: int) -> dt.datetime:
        path = f"{self.root}/batches/{batch_id}.ts"
        stored = read_text(self.spark, path)
        if stored:
            return dt.datetime.fromisoformat(stored.strip())
        ts = run_timestamp()
        write_text(self.spark, path, ts.isoformat())
        return ts

    def seen_wildcards(self) -> DataFrame:
        return read_table(self.spark, f"{self.root}/seen_wildcards", SEEN)

    def process(self, lines: DataFrame, batch_id: int) -> None:
        ts = self._batch_timestamp(batch_id)
        lines = lines.persist()
        try:
            rejected_entries(lines, "include").withColumn("batch_id", F.lit(batch_id)).write.mode(
                "overwrite"
            ).parquet(f"{self.root}/rejected/batch={batch_id}")
            valid = valid_entries(lines)
            wild = (
                valid.filter(F.col("is_wildcard"))
                .select(F.lower("db").alias("db_lower"))
                .distinct()
                .join(self.seen_wildcards(), "db_lower", "left_anti")
                .persist()
            )
            cat = catalog_objects(self.objects)
            expanded = cat.join(wild, F.lower(cat["db"]) == wild["db_lower"], "left_semi").dropDuplicates(
                S.IDENTITY
            )
            explicit = valid.filter(~F.col("is_wildcard")).select(*S.IDENTITY)
            candidates = apply_exclusions(expanded.unionByName(explicit), self.exclude)
            already = (
                self.store.read(self.spark)
                .filter(F.col("pass_number") == F.lit(S.SELECTIVE_PASS))
                .filter(F.col("timestamp") == F.lit(ts).cast("timestamp"))
                .limit(1)
                .count()
                > 0
            )
            if not already:
                rows = to_history_rows(
                    self.fetcher.fetch(candidates, S.SELECTIVE_PASS), S.SELECTIVE_PASS, timestamp=ts
                )
                self.store.append(rows, pass_number=S.SELECTIVE_PASS)
            wild.write.mode("append").parquet(f"{self.root}/seen_wildcards")
            wild.unpersist()
            self.spark.createDataFrame([(batch_id, ts)], BATCHES).write.mode("overwrite").parquet(
                f"{self.root}/batch_log/batch={batch_id}"
            )
        finally:
            lines.unpersist()

    def batches(self) -> DataFrame:
        """One row per finished batch with the timestamp its rows carry."""
        return read_table(self.spark, f"{self.root}/batch_log", BATCHES).select("batch_id", "timestamp")

    def appended(self) -> DataFrame:
        """The history rows this stream appended."""
        history = self.store.read(self.spark).filter(F.col("pass_number") == F.lit(S.SELECTIVE_PASS))
        return history.join(self.batches().select("timestamp"), "timestamp", "left_semi").select(
            *S.HISTORY_COLUMNS
        )

    def rejected(self) -> DataFrame:
        schema = T.StructType(
            [
                T.StructField("list", T.StringType()),
                T.StructField("line_no", T.LongType()),
                T.StructField("object", T.StringType()),
                T.StructField("object_type", T.StringType()),
                T.StructField("reason", T.StringType()),
                T.StructField("batch_id", T.LongType()),
            ]
        )
        return read_table(self.spark, f"{self.root}/rejected", schema)


def stream_selective_extraction(
    spark: SparkSession,
    include_folder: str,
    job: SelectiveStream,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    once: bool = True,
):
    """Run the stream of include lines from `include_folder` through `job`."""
    reader = spark.readStream.schema(S.OBJECT_LIST_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.parquet(include_folder)
    writer = lines.writeStream.foreachBatch(job.process).option("checkpointLocation", checkpoint)
    if once:
        writer.trigger(availableNow=True).start().awaitTermination()
        return None
    return writer.start()
