"""Structured Streaming jobs over the migration history as it is appended.

The history folder is read as a file stream. Both jobs keep their aggregation
state in Spark's state store (checkpointed, so a restart counts each row
once), emit updated keys per micro-batch, and write them as one batch of a result
table, in which the latest batch of each key counts; so a batch costs as much as
the keys it changed. Neither uses a watermark: rows of old
passes can arrive at any time and must still count, and the state is bounded
by the number of keys (passes or objects), not by time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ddlharvest import schemas as S
from ddlharvest.sources.batches import put_batches, read_batches
from ddlharvest.sources.history_store import HistoryStore

PASS_COUNTS = T.StructType(
    [
        T.StructField("process", T.StringType()),
        T.StructField("pass_number", T.IntegerType()),
        T.StructField("rows", T.LongType()),
        T.StructField("failures", T.LongType()),
    ]
)


def read_history_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(S.HISTORY)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def stream_store(spark: SparkSession, store: HistoryStore, max_files_per_trigger: int | None = None) -> DataFrame:
    """The rows of a history store as they are appended, each once, also across compactions.

    The stream takes the files that appends wrote, in whichever folder they lie, and
    leaves out those that compactions made of them. The store must exist.
    """
    root = store.location if store.table is None else store.table_root(spark)
    stored = T.StructType([field for field in S.HISTORY if field.name != "pass_number"])
    reader = spark.readStream.schema(stored).format(store.fmt).option("recursiveFileLookup", True).option("pathGlobFilter", "part-*")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    own_pass = F.regexp_extract("_metadata.file_path", r"/pass_number=(-?[0-9]+)/[^/]*$", 1).try_cast("int")
    return reader.load(root).withColumn("pass_number", own_pass).select(*S.HISTORY_COLUMNS)


def pass_counts(history: DataFrame) -> DataFrame:
    """Rows and failures per process and pass (works on batch and stream)."""
    return history.groupBy("process", "pass_number").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(F.col("result") == F.lit(S.FAILURE)).cast("bigint").alias("failures"),
    )


def object_status(history: DataFrame, process: str = S.EXTRACTION) -> DataFrame:
    """Latest status per object (works on batch and stream).

    Every piece is an order-insensitive aggregate, so late or reordered rows
    never overturn a newer attempt but still raise `attempts`.
    """
    rows = history.filter(F.col("process") == F.lit(process))
    ok = F.col("result") == F.lit(S.SUCCESS)
    ts = F.col("timestamp")
    parts = rows.groupBy(*S.IDENTITY).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max(F.struct(ts.alias("t"), ok.alias("ok"))).alias("_ts_ok"),
        F.max(F.struct(ts.alias("t"), F.col("pass_number").alias("p"))).alias("_ts_pass"),
        F.max(F.when(ok, ts)).alias("last_success_time"),
    )
    return parts.select(
        *S.IDENTITY,
        F.col("attempts").cast("bigint").alias("attempts"),
        F.when(F.col("_ts_ok.ok"), F.lit(S.SUCCESS)).otherwise(F.lit(S.FAILURE)).alias("status"),
        F.col("_ts_pass.p").cast("int").alias("last_pass"),
        F.col("_ts_ok.t").alias("last_time"),
        "last_success_time",
    )


def _run_upserting(
    updates: DataFrame,
    table_root: str,
    checkpoint: str,
    once: bool,
):
    def write(batch: DataFrame, batch_id: int) -> None:
        put_batches(batch.withColumn("batch_id", F.lit(batch_id)), table_root, ["batch_id"])

    writer = (
        updates.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
    )
    if once:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return None
    return writer.start()


def stream_pass_counts(
    spark: SparkSession,
    history_folder: str,
    table_root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    once: bool = True,
):
    """Keep running counts per process and pass in the table at `table_root`.

    With `once` the stream processes what is there and stops; otherwise the
    started query is returned.
    """
    updates = pass_counts(read_history_stream(spark, history_folder, max_files_per_trigger))
    return _run_upserting(updates, table_root, checkpoint, once)


def stream_object_status(
    spark: SparkSession,
    history_folder: str,
    table_root: str,
    checkpoint: str,
    process: str = S.EXTRACTION,
    max_files_per_trigger: int | None = None,
    once: bool = True,
):
    """Keep the latest status per object in the table at `table_root`."""
    updates = object_status(read_history_stream(spark, history_folder, max_files_per_trigger), process)
    return _run_upserting(updates, table_root, checkpoint, once)


def _latest(spark: SparkSession, table_root: str, schema: T.StructType, keys: list[str]) -> DataFrame:
    """For each key its row in the latest batch that has one."""
    values = [c for c in schema.fieldNames() if c not in keys]
    rows = read_batches(spark, table_root, schema, "batch_id bigint")
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("latest"))
    return latest.select(*keys, "latest.*").select(*schema.fieldNames())


def read_pass_counts(spark: SparkSession, table_root: str) -> DataFrame:
    return _latest(spark, table_root, PASS_COUNTS, ["process", "pass_number"])


def read_object_status(spark: SparkSession, table_root: str) -> DataFrame:
    return _latest(spark, table_root, S.STATUS, S.IDENTITY)
