"""Reports over the history and the catalog for planning and checking a migration.

Each report is a handful of aggregations and joins. Aggregations are keyed so
that Spark combines map-side before shuffling; a database or object type that
holds a large share of all rows is therefore never gathered whole in one task.
Where a report only needs to know that rows are equal, it compares 64-bit
hashes first and checks the few candidate groups exactly afterwards, so the
definition text is not shuffled for the common case.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ddlharvest import schemas as S
from ddlharvest.functions.joins import sized
from ddlharvest.functions.names import char_length, error_reason, fold, kind_label, line_count, normalize_newlines, trim_spaces
from ddlharvest.functions.ranking import top_k
from ddlharvest.operators.catalog import FETCHED_KINDS, catalog_objects
from ddlharvest.operators.definitions import attach_definitions
from ddlharvest.operators.history import alike_rows, extraction_successes, latest_successes, of_process

ID = S.IDENTITY


def _ok() -> F.Column:
    return F.col("result") == F.lit(S.SUCCESS)


def _failed() -> F.Column:
    return F.col("result") == F.lit(S.FAILURE)


def ddl_size_profile(history: DataFrame) -> DataFrame:
    """Size of the latest extracted definitions per database and object type."""
    latest = latest_successes(history, with_text=False)
    return latest.groupBy("db", "object_type").agg(
        F.count(F.lit(1)).alias("objects"),
        F.count_if(F.col("chars") == 0).alias("empty"),
        F.sum("chars").cast("bigint").alias("total_chars"),
        F.max("chars").cast("bigint").alias("max_chars"),
        (F.sum("chars") / F.count(F.lit(1))).cast("double").alias("mean_chars"),
    )


def largest_definitions(history: DataFrame, k: int = 20) -> DataFrame:
    """The `k` objects with the longest latest definitions, with line counts.

    The ranking needs only lengths, so it runs on narrow columns; text is read
    back for the k winners alone (a broadcast bounded by k) to count lines,
    taking the smallest text when equal-length rows tie.
    """
    latest = latest_successes(history, with_text=False)
    order = [F.col("chars").desc(), F.col("db").asc(), F.col("object").asc(), F.col("object_type").asc()]
    top = top_k(latest, order, k)
    at = [*ID, "timestamp", "pass_number"]
    rows = extraction_successes(history).join(F.broadcast(top.select(*at)), at, "left_semi")
    text = rows.groupBy(*ID).agg(
        F.min(
            F.struct((-F.coalesce(F.length("ddl_output"), F.lit(-1))).alias("neg_len"), F.col("ddl_output").alias("t"))
        ).alias("_b")
    )
    return top.join(F.broadcast(text), ID).select(
        "position", *ID, "chars", line_count(F.col("_b.t")).alias("lines")
    )


def stage_backlog(history: DataFrame, stage: str = S.TRANSPILE) -> DataFrame:
    """Objects done by the previous stage but not yet by `stage`."""
    previous = {S.TRANSPILE: S.EXTRACTION, S.APPLY: S.TRANSPILE}.get(stage)
    if previous is None:
        raise ValueError(f"stage must be {S.TRANSPILE!r} or {S.APPLY!r}, not {stage!r}")
    p = F.col("process")
    rows = history.filter(p.isin(previous, stage))
    per = rows.groupBy(*ID).agg(
        F.max(F.when((p == previous) & _ok(), F.col("timestamp"))).alias("waiting_since"),
        F.bool_or((p == stage) & _ok()).alias("_done"),
        F.bool_or(p == stage).alias("tried"),
    )
    return per.filter(F.col("waiting_since").isNotNull() & ~F.col("_done")).select(*ID, "waiting_since", "tried")


def stage_flags(history: DataFrame) -> DataFrame:
    """Per identity: whether each stage has a successful row."""
    p = F.col("process")
    return (
        history.filter(_ok() & p.isin(list(S.PROCESSES)))
        .groupBy(*ID)
        .agg(
            F.bool_or(p == S.EXTRACTION).alias("_x"),
            F.bool_or(p == S.TRANSPILE).alias("_t"),
            F.bool_or(p == S.APPLY).alias("_a"),
        )
    )


def migration_progress(inventory: DataFrame, history: DataFrame) -> DataFrame:
    """Per inventory database: objects and how many each stage completed."""
    joined = inventory.join(stage_flags(history), ID, "left")
    return joined.groupBy("db").agg(
        F.count(F.lit(1)).alias("objects"),
        F.count_if(F.coalesce(F.col("_x"), F.lit(False))).alias("extracted"),
        F.count_if(F.coalesce(F.col("_t"), F.lit(False))).alias("transpiled"),
        F.count_if(F.coalesce(F.col("_a"), F.lit(False))).alias("applied"),
    )


def hollow_successes(history: DataFrame) -> DataFrame:
    """Extraction rows marked Success whose text is empty or NULL."""
    rows = of_process(history, S.EXTRACTION).filter(_ok())
    hollow = F.col("ddl_output").isNull() | (F.col("ddl_output") == F.lit(""))
    return rows.filter(hollow).select(*ID, "pass_number", "timestamp")


def definition_drift(history: DataFrame, replies: DataFrame, pass_number: int = 3) -> DataFrame:
    """Latest extractions whose current source definition differs or is unavailable."""
    latest = latest_successes(history, with_text=True).select(*ID, F.col("ddl_output").alias("_stored"))
    now = attach_definitions(latest, replies, pass_number)
    change = (
        F.when(F.col("error_message").isNotNull(), F.lit("unavailable"))
        .when(~F.col("ddl_output").eqNullSafe(F.col("_stored")), F.lit("changed"))
    )
    return now.select(*ID, change.alias("change")).filter(F.col("change").isNotNull())


def reply_size_limit_report(history: DataFrame, replies: DataFrame, pass_number: int = 3) -> DataFrame:
    """Objects whose answer spans several rows, what the first row keeps of it, and what history holds.

    `stored` is 'cut' if the latest extraction equals the first row, 'whole' if
    it equals all rows joined, else 'other'; NULL without a successful one. Rows
    are counted first, so only the text of answers with several rows moves.
    """
    asked = replies.where(F.col("from_pass") <= F.lit(pass_number)).withColumns(
        {"_k_db": fold("database_name"), "_k_object": fold("object_name"), "_k_kind": F.col("table_kind")}
    )
    per_set = asked.groupBy("_k_db", "_k_object", "_k_kind", "from_pass").agg(
        F.count("row_no").alias("rows"), F.count("error_text").alias("errors")
    )
    newest = per_set.groupBy("_k_db", "_k_object", "_k_kind").agg(F.max(F.struct("from_pass", "rows", "errors")).alias("a"))
    several = sized(newest.where("a.rows >= 2 and a.errors = 0").select("_k_db", "_k_object", "_k_kind", "a.from_pass"))
    cell = F.when(F.col("row_no").isNotNull(), F.struct("row_no", "reply_id", normalize_newlines("reply_text").alias("text")))
    whole = (
        asked.join(several, ["_k_db", "_k_object", "_k_kind", "from_pass"], "left_semi")
        .groupBy("_k_db", "_k_object", "_k_kind")
        .agg(F.array_sort(F.collect_list(cell)).alias("cells"), F.min(F.struct("reply_id", "database_name", "object_name")).alias("s"))
        .select(
            trim_spaces("s.database_name").alias("db"),
            trim_spaces("s.object_name").alias("object"),
            kind_label("_k_kind").alias("object_type"),
            F.size("cells").cast("bigint").alias("rows"),
            F.col("cells.text")[0].alias("_first"),
            F.array_join("cells.text", "").alias("_all"),
        )
        .where("_first is not null")
    )
    whole = sized(whole)
    stored = latest_successes(history.join(whole.select(*ID), ID, "left_semi"))
    stored = stored.select(*ID, F.lit(True).alias("_held"), normalize_newlines("ddl_output").alias("_text"))
    held = F.when(F.col("_text") == F.col("_first"), "cut").when(F.col("_text") == F.col("_all"), "whole").when(F.col("_held"), "other")
    kept = char_length("_first")
    return whole.join(stored, ID, "left").select(
        *ID, "rows", kept.alias("kept_chars"), (char_length("_all") - kept).alias("lost_chars"), held.alias("stored")
    )


def pass_summary(history: DataFrame) -> DataFrame:
    """Per process and pass: rows, successes, failures, objects, time span."""
    return history.groupBy("process", "pass_number").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(_ok()).alias("successes"),
        F.count_if(_failed()).alias("failures"),
        F.count_distinct(F.struct(*ID)).alias("objects"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
    )


def history_runs(history: DataFrame) -> DataFrame:
    """One row per write (process, pass, timestamp), flagging late writes.

    A write is late when the same process has a later pass (pass -1 aside)
    with an earlier timestamp. The lateness test runs on the small table of
    per-pass first timestamps, not on the rows.
    """
    writes = history.groupBy("process", "pass_number", "timestamp").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(_failed()).alias("failures")
    )
    per_pass = (
        history.filter(F.col("pass_number") != F.lit(-1))
        .groupBy("process", "pass_number")
        .agg(F.min("timestamp").alias("_first"))
    )
    later = Window.partitionBy("process").orderBy("pass_number").rowsBetween(1, Window.unboundedFollowing)
    earliest_later = per_pass.select(
        "process", "pass_number", F.min("_first").over(later).alias("_earliest_later")
    )
    late = (F.col("pass_number") != F.lit(-1)) & F.coalesce(
        F.col("_earliest_later") < F.col("timestamp"), F.lit(False)
    )
    return writes.join(earliest_later, ["process", "pass_number"], "left").select(
        "process", "pass_number", "timestamp", "rows", "failures", late.alias("late")
    )


def _status_parts(rows: DataFrame) -> DataFrame:
    """Per identity, the mergeable pieces of an object's status."""
    ts = F.col("timestamp")
    return rows.groupBy(*ID).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max(F.struct(ts.alias("t"), _ok().alias("ok"))).alias("_ts_ok"),
        F.max(F.struct(ts.alias("t"), F.col("pass_number").alias("p"))).alias("_ts_pass"),
        F.max(F.when(_ok(), ts)).alias("last_success_time"),
    )


def latest_object_status(history: DataFrame, process: str = S.EXTRACTION) -> DataFrame:
    """Current status of every object the process has attempted."""
    parts = _status_parts(of_process(history, process))
    return parts.select(
        *ID,
        F.col("attempts").cast("bigint").alias("attempts"),
        F.when(F.col("_ts_ok.ok"), F.lit(S.SUCCESS)).otherwise(F.lit(S.FAILURE)).alias("status"),
        F.col("_ts_pass.p").cast("int").alias("last_pass"),
        F.col("_ts_ok.t").alias("last_time"),
        "last_success_time",
    )


def persistent_failures(history: DataFrame, process: str = S.EXTRACTION) -> DataFrame:
    """Objects attempted at least once and never extracted successfully."""
    err = F.col("error_message")
    last = F.struct(
        (-F.unix_micros("timestamp")).alias("neg_ts"), err.isNull().alias("no_msg"), err.alias("msg")
    )
    per = of_process(history, process).groupBy(*ID).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_distinct("pass_number").alias("passes"),
        F.bool_or(_ok()).alias("_ok"),
        F.min(last).alias("_last"),
    )
    return per.filter(~F.col("_ok")).select(
        *ID, "attempts", F.col("passes").cast("bigint").alias("passes"), F.col("_last.msg").alias("last_error")
    )


def failure_reasons(history: DataFrame, process: str = S.EXTRACTION) -> DataFrame:
    """Failure counts per pass, object type and grouped reason."""
    rows = of_process(history, process).filter(_failed()).withColumn("reason", error_reason("error_message"))
    return rows.groupBy("pass_number", "object_type", "reason").agg(
        F.count(F.lit(1)).alias("failures"), F.count_distinct(F.struct("db", "object")).alias("objects")
    )


def extraction_attempts(history: DataFrame) -> DataFrame:
    """Per identity: extraction attempts and whether any succeeded."""
    return of_process(history, S.EXTRACTION).groupBy(*ID).agg(
        F.count(F.lit(1)).alias("attempts"), F.bool_or(_ok()).alias("_ok"),
        F.max(F.when(_ok(), F.col("timestamp"))).alias("last_success_time"),
    )


def never_extracted(inventory: DataFrame, history: DataFrame) -> DataFrame:
    """Inventory objects the extraction has never delivered."""
    joined = inventory.join(extraction_attempts(history), ID, "left")
    return joined.filter(~F.coalesce(F.col("_ok"), F.lit(False))).select(
        *ID, F.coalesce(F.col("attempts"), F.lit(0)).cast("bigint").alias("attempts")
    )


def stale_extractions(inventory: DataFrame, objects: DataFrame, history: DataFrame) -> DataFrame:
    """Inventory objects altered after their latest successful extraction."""
    altered = (
        objects.filter(F.col("table_kind").isin(list(FETCHED_KINDS)))
        .select(
            trim_spaces("database_name").alias("db"),
            trim_spaces("table_name").alias("object"),
            kind_label("table_kind").alias("object_type"),
            "last_alter_time",
        )
        .groupBy(*ID)
        .agg(F.max("last_alter_time").alias("last_alter_time"))
    )
    done = extraction_attempts(history).filter(F.col("last_success_time").isNotNull())
    return (
        inventory.join(done.select(*ID, "last_success_time"), ID)
        .join(altered, ID)
        .filter(F.col("last_alter_time") > F.col("last_success_time"))
        .select(*ID, "last_alter_time", "last_success_time")
    )


def dropped_objects(history: DataFrame, objects: DataFrame) -> DataFrame:
    """History objects that the current catalog no longer lists, in any database."""
    per = of_process(history, S.EXTRACTION).groupBy(*ID).agg(
        F.count(F.lit(1)).alias("rows"), F.max("timestamp").alias("last_time")
    )
    listed = catalog_objects(objects).dropDuplicates(ID)
    return per.join(listed, ID, "left_anti").select(*ID, "rows", "last_time")


def _exact_groups(history: DataFrame, keys: list[str], candidates: DataFrame) -> DataFrame:
    """For candidate groups, whether all their rows are equal in every column."""
    rows = history.join(sized(candidates.select(*keys)), keys, "left_semi")
    full = F.struct(*[F.col(c) for c in S.HISTORY_COLUMNS])
    return rows.groupBy(*keys).agg((F.min(full) == F.max(full)).alias("exact"))


def duplicate_attempts(history: DataFrame) -> DataFrame:
    """Objects attempted more than once within one process and pass.

    Groups are found and counted on narrow columns with a row hash; only the
    groups whose hashes all agree are compared column by column.
    """
    keys = ["process", "pass_number", *ID]
    groups = (
        history.withColumn("_h", F.xxhash64(*S.HISTORY_COLUMNS))
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("timestamp").alias("writes"),
            (F.min("_h") == F.max("_h")).alias("_same_hash"),
        )
        .filter(F.col("rows") >= 2)
    )
    maybe = groups.filter(F.col("_same_hash"))
    exact = _exact_groups(history, keys, maybe)
    return groups.join(exact, keys, "left").select(
        *keys,
        "rows",
        F.col("writes").cast("bigint").alias("writes"),
        F.coalesce(F.col("exact"), F.lit(False)).alias("exact"),
    )


def repeated_rows(history: DataFrame) -> DataFrame:
    """Stored rows equal in all columns to another row, with their copy count."""
    rows = alike_rows(history)[0]
    return rows.groupBy(*S.HISTORY_COLUMNS).agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") >= 2)


def check_history_invariants(history: DataFrame) -> DataFrame:
    """Rows that break the rules the extraction promises, by rule and object."""
    p = F.col("process")
    err = F.col("error_message")
    extraction = p == F.lit(S.EXTRACTION)
    expected = F.when(err.isNull(), F.lit(S.SUCCESS)).otherwise(F.lit(S.FAILURE))
    row_rules = F.array_compact(
        F.array(
            F.when(~p.isin(list(S.PROCESSES)) | p.isNull(), F.lit("unknown_process")),
            F.when(
                ~F.col("object_type").isin(list(S.OBJECT_TYPES)) | F.col("object_type").isNull(), F.lit("bad_type")
            ),
            F.when(extraction & ~F.col("result").eqNullSafe(expected), F.lit("result_mismatch")),
        )
    )
    keys = ["process", "pass_number", *ID]
    one = F.lit(1).cast("bigint").alias("_w")
    per_row = history.select(*keys, F.explode(row_rules).alias("rule"), one)

    retries = of_process(history, S.EXTRACTION).filter(F.col("pass_number") >= 1)
    failed_before = (
        of_process(history, S.EXTRACTION)
        .filter(_failed())
        .select(*ID, (F.col("pass_number") + 1).alias("pass_number"))
        .distinct()
    )
    orphans = retries.join(failed_before, [*ID, "pass_number"], "left_anti").select(
        *keys, F.lit("orphan_retry").alias("rule"), one
    )
    # a group of copies counts as many offending rows as it has copies, without
    # expanding it into one row per copy
    repeated = repeated_rows(history).select(
        *keys, F.lit("repeated_row").alias("rule"), F.col("copies").cast("bigint").alias("_w")
    )
    flagged = per_row.unionByName(orphans).unionByName(repeated)
    return flagged.groupBy("rule", *keys).agg(F.sum("_w").alias("rows"))


def approx_ddl_length_quantiles(history: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, p90 and p99 of definition length per object type.

    `percentile_approx` merges per-partition sketches, so no object type is
    gathered in one task; its rank error is at most n / accuracy.
    """
    rows = of_process(history, S.EXTRACTION).filter(_ok()).withColumn("_len", char_length("ddl_output"))
    q = F.percentile_approx("_len", [0.5, 0.9, 0.99], accuracy)
    per = rows.groupBy("object_type").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return per.select(
        "object_type",
        F.col("n").cast("bigint").alias("n"),
        F.col("_q")[0].cast("bigint").alias("p50"),
        F.col("_q")[1].cast("bigint").alias("p90"),
        F.col("_q")[2].cast("bigint").alias("p99"),
    )


def approx_distinct_definitions(history: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct non-empty definition texts per object type (HyperLogLog++)."""
    rows = of_process(history, S.EXTRACTION).filter(_ok() & (F.col("ddl_output") != F.lit("")))
    return rows.groupBy("object_type").agg(
        F.approx_count_distinct("ddl_output", rsd).cast("bigint").alias("distinct_texts")
    )
