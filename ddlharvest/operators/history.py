"""Operators over the migration history: stamping, pass numbers, failures.

The history is an append-only log with one row per attempt. These functions
derive what a run needs from it: the next pass number, the failures to retry,
and each object's latest successful extraction.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ddlharvest import schemas as S
from ddlharvest.functions.joins import sized
from ddlharvest.functions.ranking import top_k


def run_timestamp() -> dt.datetime:
    """One timestamp for a whole run, taken on the driver when the run starts."""
    return dt.datetime.now(dt.timezone.utc)


def classify(error_message: Column | str = "error_message") -> Column:
    """`Success` exactly when the error is NULL; an empty error is still an error."""
    err = F.col(error_message) if isinstance(error_message, str) else error_message
    return F.when(err.isNull(), F.lit(S.SUCCESS)).otherwise(F.lit(S.FAILURE))


def stamp_run_metadata(
    fetched: DataFrame,
    pass_number: int,
    process: str = S.EXTRACTION,
    catalog: str = "",
    timestamp: dt.datetime | None = None,
) -> DataFrame:
    """Add pass number, process, catalog and one shared run timestamp."""
    ts = timestamp or run_timestamp()
    return fetched.withColumns(
        {
            "pass_number": F.lit(int(pass_number)).cast("int"),
            "process": F.lit(process),
            "catalog": F.lit(catalog),
            "timestamp": F.lit(ts).cast("timestamp"),
        }
    )


def to_history_rows(
    fetched: DataFrame,
    pass_number: int,
    process: str = S.EXTRACTION,
    catalog: str = "",
    timestamp: dt.datetime | None = None,
) -> DataFrame:
    """Stamp fetched rows and derive the result, in the history's column order."""
    stamped = stamp_run_metadata(fetched, pass_number, process, catalog, timestamp)
    return stamped.withColumn("result", classify("error_message")).select(*S.HISTORY_COLUMNS)


def classify_result(history: DataFrame) -> DataFrame:
    """Every history row with the result derived from its error alone."""
    return history.select(
        "db", "object", "object_type", "pass_number", "process", "error_message",
        classify("error_message").alias("derived"),
    )


def of_process(history: DataFrame, process: str) -> DataFrame:
    """Rows of one process, compared exactly (case and spaces matter)."""
    return history.filter(F.col("process") == F.lit(process))


def next_pass_number(history: DataFrame, process: str = S.EXTRACTION) -> DataFrame:
    """One row: 1 + the highest pass of the process, or 0 when it has none >= 0."""
    top = F.max("pass_number")
    return of_process(history, process).agg(
        (F.coalesce(top, F.lit(-1)) + F.lit(1)).cast("int").alias("next_pass")
    )


def next_pass_value(history: DataFrame, process: str = S.EXTRACTION) -> int:
    """The next pass number as an int: the only value a run collects."""
    return int(next_pass_number(history, process).first()["next_pass"])


def failed_objects(history: DataFrame, process: str = S.EXTRACTION, next_pass: int | None = None) -> DataFrame:
    """Failures of the latest pass, which the next retry attempts again.

    With `next_pass` known the filter is on a literal pass, so a store
    partitioned by pass reads only that one partition.
    """
    n = next_pass_value(history, process) if next_pass is None else next_pass
    if n <= 0:
        return history.sparkSession.createDataFrame([], S.OBJECT_SET)
    return (
        history.filter(F.col("pass_number") == F.lit(n - 1))
        .filter((F.col("process") == F.lit(process)) & (F.col("result") == F.lit(S.FAILURE)))
        .select("db", "object", "object_type")
    )


def extraction_successes(history: DataFrame, process: str = S.EXTRACTION) -> DataFrame:
    return of_process(history, process).filter(F.col("result") == F.lit(S.SUCCESS))


def latest_successes(history: DataFrame, with_text: bool = True, process: str = S.EXTRACTION) -> DataFrame:
    """Each object's latest successful extraction.

    Latest means the greatest timestamp, then the greatest pass, then the
    longest text, then the smallest text by bytes. Columns: identity,
    `timestamp`, `pass_number`, `chars` and, with `with_text`, `ddl_output`.
    Without text the choice of equal-length texts cannot matter, so the
    aggregation stays narrow and never moves definition text.
    """
    rows = extraction_successes(history, process)
    fields = [
        (-F.unix_micros("timestamp")).alias("neg_ts"),
        (-F.col("pass_number")).alias("neg_pass"),
        (-F.coalesce(F.length("ddl_output"), F.lit(-1))).alias("neg_len"),
    ]
    if with_text:
        fields.append(F.col("ddl_output").alias("ddl_output"))
    best = rows.groupBy(*S.IDENTITY).agg(F.min(F.struct(*fields)).alias("b"))
    out = [
        *S.IDENTITY,
        F.timestamp_micros(-F.col("b.neg_ts")).alias("timestamp"),
        (-F.col("b.neg_pass")).cast("int").alias("pass_number"),
        F.greatest(-F.col("b.neg_len"), F.lit(0)).cast("bigint").alias("chars"),
    ]
    if with_text:
        out.append(F.col("b.ddl_output").alias("ddl_output"))
    return best.select(*out)


def read_back(store_rows: DataFrame, pass_number: int, timestamp: dt.datetime, process: str = S.EXTRACTION) -> DataFrame:
    """The rows one run appended, found by its pass partition and timestamp."""
    return store_rows.filter(
        (F.col("pass_number") == F.lit(pass_number))
        & (F.col("timestamp") == F.lit(timestamp).cast("timestamp"))
        & (F.col("process") == F.lit(process))
    )


def preview_history(history: DataFrame, n: int = 10) -> DataFrame:
    """The first `n` rows in a fixed, fully specified order, numbered."""
    order = [
        F.col("pass_number").asc(), F.col("db").asc(), F.col("object").asc(),
        F.col("object_type").asc(), F.col("process").asc(), F.col("timestamp").asc(),
        F.col("result").asc(), F.col("error_message").asc_nulls_first(),
        F.col("ddl_output").asc_nulls_first(), F.col("catalog").asc_nulls_first(),
    ]
    head = top_k(history, order, n)
    return head.select("position", *S.HISTORY_COLUMNS)


def alike_rows(history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows that may equal another row, and those that equal none.

    Rows are first compared by hash, which moves no definition text. The few keys of
    rows that are alike are written, so that Spark knows their size.
    """
    rows = history.select(*S.HISTORY_COLUMNS).withColumn("_hash", F.xxhash64(*S.HISTORY_COLUMNS))
    alike = sized(rows.groupBy("_hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("_hash"))
    return rows.join(alike, "_hash", "left_semi").drop("_hash"), rows.join(alike, "_hash", "left_anti").drop("_hash")


def dedup_history(history: DataFrame) -> DataFrame:
    """One row per distinct row over all ten columns; NULLs compare equal."""
    alike, single = alike_rows(history)
    return single.unionByName(alike.dropDuplicates())


def object_status_history(history: DataFrame, process: str = S.EXTRACTION) -> DataFrame:
    """Per object, the outcomes of its attempts in pass order, and where failures cleared.

    An attempt is a distinct (pass, timestamp); it succeeded if any of its rows
    did. Selective attempts come last and clear nothing, as retries ignore them.
    """
    attempts = (
        of_process(history, process)
        .groupBy(*S.IDENTITY, "pass_number", "timestamp")
        .agg(F.coalesce(F.bool_or(F.col("result") == F.lit(S.SUCCESS)), F.lit(False)).alias("ok"))
    )
    selective = F.col("pass_number") == F.lit(S.SELECTIVE_PASS)
    attempt = F.struct(selective.alias("selective"), "pass_number", "timestamp", "ok")
    ordered = attempts.groupBy(*S.IDENTITY).agg(F.sort_array(F.collect_list(attempt)).alias("a"))
    before = F.concat(F.array(F.lit(True)), F.transform("a", lambda x: x["ok"]))
    steps = F.arrays_zip(F.col("a").alias("now"), F.slice(before, F.lit(1), F.size("a")).alias("before"))
    cleared = F.filter(steps, lambda s: s["now"]["ok"] & ~s["before"] & ~s["now"]["selective"])
    return ordered.select(
        *S.IDENTITY,
        F.transform("a", lambda x: x["pass_number"]).alias("passes"),
        F.transform("a", lambda x: F.when(x["ok"], F.lit(S.SUCCESS)).otherwise(F.lit(S.FAILURE))).alias("outcomes"),
        F.transform(cleared, lambda s: s["now"]["pass_number"]).alias("cleared_at"),
    )
