"""Extraction runs: choose the work, fetch definitions, append one pass.

    candidates = whole inventory | resolved include list | failures of last pass
    selected   = candidates less the exclude list          (not on a retry)
    history   += stamp(fetch(selected))

| Flow      | When                                   | Pass     | Exclusions |
| --------- | -------------------------------------- | -------- | ---------- |
| full      | no include list, no pass >= 0 yet      | 0        | applied    |
| retry     | no include list, some pass >= 0        | max + 1  | ignored    |
| selective | an include list is given (even empty)  | -1       | applied    |

Each run is one Spark plan from the catalog to the history sink. Rows are
fetched once, appended once, and the appended rows are read back from the
store (by pass partition and run timestamp) instead of fetching again. Only
the next pass number is collected to the driver.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ddlharvest import schemas as S
from ddlharvest.operators.catalog import full_inventory
from ddlharvest.operators.history import (
    failed_objects,
    next_pass_value,
    read_back,
    run_timestamp,
    to_history_rows,
)
from ddlharvest.operators.lists import apply_exclusions, rejected_entries, resolve_list
from ddlharvest.operators.reports import never_extracted, stale_extractions
from ddlharvest.plans.fetchers import Fetcher
from ddlharvest.session import work_dir
from ddlharvest.sources.history_store import HistoryStore
from ddlharvest.sources.tables import empty

FULL, RETRY, SELECTIVE = "full", "retry", "selective"


_REJECTED = T.StructType(
    [
        T.StructField("list", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("object", T.StringType()),
        T.StructField("object_type", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)


@dataclass(frozen=True)
class Inputs:
    """What a run reads besides the history. `include` None means no list given.

    `wildcards_ignore_case` says how `db.*` entries match database names; the
    source's own rule is not known, so ignoring case is the default.
    """

    objects: DataFrame
    databases: DataFrame
    include: DataFrame | None = None
    exclude: DataFrame | None = None
    wildcards_ignore_case: bool = True

    @property
    def spark(self) -> SparkSession:
        return self.objects.sparkSession

    def exclude_lines(self) -> DataFrame:
        return self.exclude if self.exclude is not None else empty(self.spark, S.OBJECT_LIST_LINES)

    def rejected(self) -> DataFrame:
        """Rejected lines of the lists this run reads, as a side output."""
        out = empty(self.spark, _REJECTED)
        if self.include is not None:
            out = out.unionByName(rejected_entries(self.include, "include"))
        if self.exclude is not None:
            out = out.unionByName(rejected_entries(self.exclude, "exclude"))
        return out




def keep_rejected(rejected: DataFrame, ts: dt.datetime | None = None, folder: str | None = None) -> str:
    """Append rejected list lines to `folder`, by default one in the shared work folder."""
    folder = folder or f"{work_dir(rejected.sparkSession)}/rejected_lines"
    stamped = rejected.withColumn("run_timestamp", F.lit(ts or run_timestamp()).cast("timestamp"))
    stamped.write.mode("append").parquet(folder)
    return folder


@dataclass(frozen=True)
class RunResult:
    flow: str
    pass_number: int
    timestamp: dt.datetime
    rows: DataFrame
    rejected: DataFrame


def full_candidates(inputs: Inputs) -> DataFrame:
    inventory = full_inventory(inputs.objects, inputs.databases)
    return apply_exclusions(inventory, inputs.exclude_lines(), inputs.wildcards_ignore_case)


def selective_candidates(inputs: Inputs) -> DataFrame:
    include = inputs.include if inputs.include is not None else empty(inputs.spark, S.OBJECT_LIST_LINES)
    resolved = resolve_list(include, inputs.objects, inputs.wildcards_ignore_case)
    return apply_exclusions(resolved, inputs.exclude_lines(), inputs.wildcards_ignore_case)


def select_work(
    history: DataFrame, inputs: Inputs, process: str = S.EXTRACTION, next_pass: int | None = None
) -> tuple[str, int, DataFrame]:
    """The flow, its pass number and the candidate objects."""
    if inputs.include is not None:
        return SELECTIVE, S.SELECTIVE_PASS, selective_candidates(inputs)
    n = next_pass_value(history, process) if next_pass is None else next_pass
    if n == 0:
        return FULL, S.FULL_PASS, full_candidates(inputs)
    return RETRY, n, failed_objects(history, process, next_pass=n)


def select_work_rows(history: DataFrame, inputs: Inputs, process: str = S.EXTRACTION) -> DataFrame:
    flow, n, candidates = select_work(history, inputs, process)
    return candidates.select(
        *S.IDENTITY, F.lit(flow).alias("flow"), F.lit(n).cast("int").alias("pass_number")
    )


def execute(
    store: HistoryStore,
    candidates: DataFrame,
    fetcher: Fetcher,
    pass_number: int,
    flow: str,
    rejected: DataFrame,
    process: str = S.EXTRACTION,
    catalog: str = "",
    rejected_dir: str | None = None,
) -> RunResult:
    """Fetch, stamp and append one pass; return the rows as stored."""
    spark = candidates.sparkSession
    ts = run_timestamp()
    keep_rejected(rejected, ts, rejected_dir)
    rows = to_history_rows(fetcher.fetch(candidates, pass_number), pass_number, process, catalog, ts)
    store.append(rows, pass_number=pass_number)
    appended = read_back(store.read(spark), pass_number, ts, process)
    return RunResult(flow, pass_number, ts, appended, rejected)


def run_full(store: HistoryStore, inputs: Inputs, fetcher: Fetcher, rejected_dir: str | None = None) -> RunResult:
    """Pass 0 over the whole inventory less exclusions."""
    return execute(store, full_candidates(inputs), fetcher, S.FULL_PASS, FULL, inputs.rejected(), rejected_dir=rejected_dir)


def run_selective(store: HistoryStore, inputs: Inputs, fetcher: Fetcher, rejected_dir: str | None = None) -> RunResult:
    """Pass -1 over the include list less exclusions; duplicates are kept."""
    return execute(
        store, selective_candidates(inputs), fetcher, S.SELECTIVE_PASS, SELECTIVE, inputs.rejected(),
        rejected_dir=rejected_dir,
    )


def run_retry(spark: SparkSession, store: HistoryStore, fetcher: Fetcher, process: str = S.EXTRACTION) -> RunResult:
    """Pass n over the failures of pass n - 1, ignoring exclusions.

    The failures are read from the pass n - 1 partition only.
    """
    history = store.read(spark)
    n = store.next_pass(spark, process)
    candidates = failed_objects(history, process, next_pass=n)
    if n == 0 or candidates.isEmpty():
        # nothing failed in the latest pass: append nothing, so the pass number stays
        return RunResult(RETRY, n, run_timestamp(), empty(spark, S.HISTORY), empty(spark, _REJECTED))
    return execute(store, candidates, fetcher, n, RETRY, empty(spark, _REJECTED), process)


def run_extraction(store: HistoryStore, inputs: Inputs, fetcher: Fetcher, rejected_dir: str | None = None) -> RunResult:
    """Choose the flow from the history and include list, then run it."""
    history = store.read(inputs.spark)
    n = None if inputs.include is not None else store.next_pass(inputs.spark)
    flow, n, candidates = select_work(history, inputs, next_pass=n)
    rejected = inputs.rejected() if flow != RETRY else empty(inputs.spark, _REJECTED)
    return execute(store, candidates, fetcher, n, flow, rejected, rejected_dir=rejected_dir)


def resume_full_pass(
    store: HistoryStore, inputs: Inputs, fetcher: Fetcher, rejected_dir: str | None = None
) -> RunResult:
    """Finish an interrupted pass 0: fetch only objects pass 0 has not logged."""
    history = store.read(inputs.spark)
    logged = (
        history.filter(F.col("pass_number") == F.lit(S.FULL_PASS))
        .filter(F.col("process") == F.lit(S.EXTRACTION))
        .select(*S.IDENTITY)
        .distinct()
    )
    candidates = full_candidates(inputs).join(logged, S.IDENTITY, "left_anti")
    return execute(store, candidates, fetcher, S.FULL_PASS, FULL, inputs.rejected(), rejected_dir=rejected_dir)


def run_incremental(
    store: HistoryStore, inputs: Inputs, fetcher: Fetcher, rejected_dir: str | None = None
) -> RunResult:
    """A selective pass over objects never delivered or altered since delivery."""
    history = store.read(inputs.spark)
    inventory = full_inventory(inputs.objects, inputs.databases)
    todo = (
        never_extracted(inventory, history).select(*S.IDENTITY)
        .unionByName(stale_extractions(inventory, inputs.objects, history).select(*S.IDENTITY))
        .distinct()
    )
    candidates = apply_exclusions(todo, inputs.exclude_lines(), inputs.wildcards_ignore_case)
    return execute(
        store, candidates, fetcher, S.SELECTIVE_PASS, SELECTIVE, inputs.rejected(), rejected_dir=rejected_dir
    )


def _failure_bag(history: DataFrame, pass_number: int) -> DataFrame:
    return (
        history.filter(F.col("pass_number") == F.lit(pass_number))
        .filter((F.col("process") == F.lit(S.EXTRACTION)) & (F.col("result") == F.lit(S.FAILURE)))
        .groupBy(*S.IDENTITY)
        .agg(F.count(F.lit(1)).alias("_n"))
    )


def _same_bag(a: DataFrame, b: DataFrame) -> bool:
    joined = a.alias("a").join(b.alias("b"), S.IDENTITY, "full_outer")
    return joined.filter(~F.col("a._n").eqNullSafe(F.col("b._n"))).isEmpty()


def retry_until_stable(
    spark: SparkSession, store: HistoryStore, fetcher: Fetcher
) -> list[RunResult]:
    """Retry passes until failures stop changing; every pass is appended first.

    Stops after a pass with no failures, after a pass whose failures equal
    those of the pass before it, or when there is nothing to retry.
    """
    results: list[RunResult] = []
    while True:
        history = store.read(spark)
        n = store.next_pass(spark)
        if n == 0 or failed_objects(history, next_pass=n).isEmpty():
            break
        result = run_retry(spark, store, fetcher)
        results.append(result)
        after = store.read(spark)
        now = _failure_bag(after, n)
        if now.isEmpty() or _same_bag(now, _failure_bag(after, n - 1)):
            break
    return results


def union_results(spark: SparkSession, results: list[RunResult]) -> DataFrame:
    out = empty(spark, S.HISTORY)
    for r in results:
        out = out.unionByName(r.rows)
    return out
