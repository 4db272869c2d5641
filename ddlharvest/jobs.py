"""Ready-made jobs over a folder of snapshot tables.

Each job takes a session and the folder holding `source_databases`,
`source_objects`, `source_replies`, `include_lines`, `exclude_lines` and
`migration_history` (each `<name>.parquet`), and returns a DataFrame. Jobs
that write output take an output folder; by default they use a fresh folder
under the session's `spark.checkpoint.dir`.

Runs that append to a history (`run_full`, `run_retry`, ...) live in
`ddlharvest.plans.flows` and take a `HistoryStore` to write to.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ddlharvest import schemas as S
from ddlharvest.functions.joins import sized
from ddlharvest.operators import catalog as C
from ddlharvest.operators import columns
from ddlharvest.operators import definitions as D
from ddlharvest.operators import dependencies
from ddlharvest.operators import history as H
from ddlharvest.operators import lists as L
from ddlharvest.operators import reports as R
from ddlharvest.operators import renames
from ddlharvest.operators import requests as Q
from ddlharvest.operators.scoring import predict_fetch_failure as _predict
from ddlharvest.operators.sampling import pilot_sample as _pilot
from ddlharvest.plans import flows
from ddlharvest.plans import outputs as O
from ddlharvest.plans.status import merge_object_status as _merge_status
from ddlharvest.session import fresh_dir
from ddlharvest.sources.tables import SourceTables
from ddlharvest.sources.tables import read_object_list as _read_list
from ddlharvest.sources.tables import scan_source_catalog as _scan


def _t(folder: str) -> SourceTables:
    return SourceTables(folder)


def _inventory(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(folder)
    return C.full_inventory(t.objects(spark), t.databases(spark))


# -- catalog ---------------------------------------------------------------

def scan_source_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Every catalog row's database, name and kind exactly as stored; the input of every inventory."""
    return _scan(_t(folder).objects(spark))


def list_databases(spark: SparkSession, folder: str) -> DataFrame:
    """Trimmed names of the databases of kind D, once each."""
    return C.list_databases(_t(folder).databases(spark))


def sorted_databases(spark: SparkSession, folder: str) -> DataFrame:
    """Kind-D database names numbered in byte order (upper case before lower case)."""
    return C.sorted_databases(_t(folder).databases(spark))


def full_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Every table, view, macro, procedure and function of every kind-D database, once each."""
    return _inventory(spark, folder)


def list_objects_by_kind(spark: SparkSession, folder: str, kind: str = "T") -> DataFrame:
    """The inventory rows of one kind code (T, V, M, P or F)."""
    t = _t(folder)
    return C.list_objects_by_kind(t.objects(spark), t.databases(spark), kind)


def list_database_objects(
    spark: SparkSession, folder: str, database: str = "EDW_STAGE", kinds: tuple[str, ...] = C.FETCHED_KINDS
) -> DataFrame:
    """Objects of one database named ignoring case, whatever the database's kind."""
    return C.list_database_objects(_t(folder).objects(spark), database, kinds)


def label_object_kinds(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog rows of fetched kinds with their type label; other kinds dropped."""
    return C.label_object_kinds(_t(folder).objects(spark))


def trim_identifiers(spark: SparkSession, folder: str) -> DataFrame:
    """Every catalog row with its names stripped of padding spaces."""
    return C.trim_identifiers(_t(folder).objects(spark))


def union_object_kinds(spark: SparkSession, folder: str) -> DataFrame:
    """The five per-kind inventories combined by column name; equals the full inventory."""
    t = _t(folder)
    objects, databases = t.objects(spark), t.databases(spark)
    return C.union_object_kinds(C.list_objects_by_kind(objects, databases, k) for k in C.FETCHED_KINDS)


def inventory_by_database(spark: SparkSession, folder: str) -> DataFrame:
    """Per catalog database, distinct objects by kind, zeros for empty databases."""
    t = _t(folder)
    return C.inventory_by_database(t.databases(spark), t.objects(spark))


def risky_object_names(spark: SparkSession, folder: str) -> DataFrame:
    """Names that need care when quoted, listed, split or moved, with the reason flags."""
    return C.risky_object_names(_t(folder).objects(spark))


# -- object lists ------------------------------------------------------------

def read_object_list(spark: SparkSession, folder: str, which: str | None = "exclude") -> DataFrame:
    """A list's lines as stored, without blank lines; no list gives an empty one."""
    lines = _t(folder).lines(spark, which) if which else None
    return _read_list(lines, spark)


def parse_object_list(spark: SparkSession, folder: str, which: str = "include") -> DataFrame:
    """Each list line split at its first dot into trimmed database, name and type."""
    return L.parse_object_list(_t(folder).lines(spark, which))


def rejected_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of both lists that select nothing, with the first failing reason."""
    t = _t(folder)
    return L.rejected_entries(t.lines(spark, "include"), "include").unionByName(
        L.rejected_entries(t.lines(spark, "exclude"), "exclude")
    )


def filter_by_type(spark: SparkSession, folder: str, which: str = "include", object_type: str = "table") -> DataFrame:
    """Valid explicit entries of one type, as written."""
    return L.filter_by_type(_t(folder).lines(spark, which), object_type)


def wildcard_databases(spark: SparkSession, folder: str, which: str = "include") -> DataFrame:
    """Distinct lower-case databases named by whole-database entries."""
    return L.wildcard_databases(_t(folder).lines(spark, which))


def expand_wildcards(spark: SparkSession, folder: str, which: str = "include") -> DataFrame:
    """Catalog objects of the databases that whole-database entries name, once each."""
    t = _t(folder)
    return L.expand_wildcards(t.lines(spark, which), t.objects(spark))


def union_list_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Wildcard expansions and explicit include entries, duplicates kept, with their origin."""
    t = _t(folder)
    return L.union_list_entries(t.lines(spark, "include"), t.objects(spark))


def resolve_inclusions(spark: SparkSession, folder: str) -> DataFrame:
    """The concrete objects a selective run considers, duplicates kept; rejected lines are stored."""
    t = _t(folder)
    flows.keep_rejected(L.rejected_entries(t.lines(spark, "include"), "include"))
    return L.resolve_list(t.lines(spark, "include"), t.objects(spark))


def resolve_exclusions(spark: SparkSession, folder: str) -> DataFrame:
    """The concrete objects and entries the exclude list names, duplicates kept; rejected lines are stored."""
    t = _t(folder)
    flows.keep_rejected(L.rejected_entries(t.lines(spark, "exclude"), "exclude"))
    return L.resolve_list(t.lines(spark, "exclude"), t.objects(spark))


def exclusion_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Exclude lines whose database or object is gone from the catalog."""
    t = _t(folder)
    return L.exclusion_drift(t.lines(spark, "exclude"), t.databases(spark), t.objects(spark))


def object_status_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per object, its outcomes across passes and where failures cleared."""
    return H.object_status_history(_t(folder).history(spark))


def apply_exclusions(spark: SparkSession, folder: str) -> DataFrame:
    """The full inventory less what the exclude list removes."""
    return L.apply_exclusions(_inventory(spark, folder), _t(folder).lines(spark, "exclude"))


def include_exclude_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Included objects the exclude list removes, and by which kind of entry."""
    t = _t(folder)
    return L.include_exclude_conflicts(t.lines(spark, "include"), t.lines(spark, "exclude"), t.objects(spark))


def exclude_line_effect(spark: SparkSession, folder: str) -> DataFrame:
    """How many inventory objects each valid exclude line removes."""
    return L.exclude_line_effect(_t(folder).lines(spark, "exclude"), _inventory(spark, folder))


def unmatched_includes(spark: SparkSession, folder: str) -> DataFrame:
    """Explicit include entries naming no catalog object of that type."""
    t = _t(folder)
    return L.unmatched_includes(t.lines(spark, "include"), t.objects(spark))


def wildcard_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per list and whole-database entry: lines, objects reached, database kind."""
    t = _t(folder)
    return L.wildcard_coverage(
        t.lines(spark, "include"), t.lines(spark, "exclude"), t.databases(spark), t.objects(spark)
    )


# -- definitions -------------------------------------------------------------

def attach_ddl(spark: SparkSession, folder: str, pass_number: int = 0) -> DataFrame:
    """Every inventory object with its definition or fetch error in a pass, from the recorded replies."""
    return D.attach_definitions(_inventory(spark, folder), _t(folder).replies(spark), pass_number)


def flatten_fetch_result(spark: SparkSession, folder: str, pass_number: int = 0) -> DataFrame:
    """Each answered object's definition and error as separate columns."""
    return D.flatten_fetch_result(_t(folder).replies(spark), pass_number)


def multi_row_replies(spark: SparkSession, folder: str, pass_number: int = 0) -> DataFrame:
    """Objects whose answer spans several rows, so the kept first row may be cut short."""
    return D.multi_row_replies(_t(folder).replies(spark), pass_number)


def normalize_ddl_newlines(spark: SparkSession, folder: str) -> DataFrame:
    """Reply cells with every CR turned into LF."""
    return D.normalize_ddl_newlines(_t(folder).replies(spark))


def build_show_statement(spark: SparkSession, folder: str) -> DataFrame:
    """The quoted SHOW statement that asks the source for each inventory object."""
    return D.build_show_statement(_inventory(spark, folder))


def stamp_run_metadata(
    spark: SparkSession, folder: str, pass_number: int = 0, process: str = S.EXTRACTION, catalog: str = ""
) -> DataFrame:
    """Fetched rows stamped with pass, process, catalog and one run timestamp."""
    fetched = attach_ddl(spark, folder, pass_number)
    return H.stamp_run_metadata(fetched, pass_number, process, catalog)


def plan_full_pass(spark: SparkSession, folder: str) -> DataFrame:
    """The rows a full pass would append, without writing them (a dry run)."""
    t = _t(folder)
    candidates = L.apply_exclusions(_inventory(spark, folder), t.lines(spark, "exclude"))
    return H.to_history_rows(D.attach_definitions(candidates, t.replies(spark), S.FULL_PASS), S.FULL_PASS)


def definition_drift(spark: SparkSession, folder: str, pass_number: int = 3) -> DataFrame:
    """Latest extractions whose current source definition changed or is unavailable."""
    t = _t(folder)
    return R.definition_drift(t.history(spark), t.replies(spark), pass_number)


def reply_size_limit_report(spark: SparkSession, folder: str, pass_number: int = 3) -> DataFrame:
    """Objects whose definition the source splits over rows: what is kept, lost and stored."""
    t = _t(folder)
    return R.reply_size_limit_report(t.history(spark), t.replies(spark), pass_number)


def table_columns(spark: SparkSession, folder: str, unread_dir: str | None = None) -> DataFrame:
    """Every extracted table's columns; tables whose column list can't be read are written to `unread_dir`."""
    read = sized(columns.stored_columns(_t(folder).history(spark)))
    O.write_table(read.where("stored is null").select("db", "object"), unread_dir or fresh_dir(spark, "unread-tables"))
    return columns.table_columns(read)


def column_changes(spark: SparkSession, folder: str, pass_number: int = 3, unread_dir: str | None = None) -> DataFrame:
    """Columns that changed at the source since extraction; tables that can't be compared are written to `unread_dir`."""
    t = _t(folder)
    read = sized(columns.compared_columns(t.history(spark), t.replies(spark), pass_number))
    unread = read.where("coalesce(size(stored), 0) <= 0 or coalesce(size(now), 0) <= 0")
    O.write_table(unread.select("db", "object"), unread_dir or fresh_dir(spark, "uncompared-tables"))
    return columns.column_changes(read)


# -- request log ---------------------------------------------------------------

def apply_order(spark: SparkSession, folder: str) -> DataFrame:
    """Waves in which converted definitions can be created on the target, and the names they miss."""
    return dependencies.apply_order(dependencies.converted_objects(_t(folder).history(spark)))


def blocked_by_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Missing definitions, with how many objects cannot be created without each."""
    history = _t(folder).history(spark)
    return dependencies.blocked_by_failures(dependencies.converted_objects(history), history)


def complete_include_list(spark: SparkSession, folder: str, pass_number: int = 3, out_dir: str | None = None) -> DataFrame:
    """The include list's objects and all that they refer to; the list and what it cannot hold are stored."""
    t = _t(folder)
    start = L.resolve_list(t.lines(spark, "include"), t.objects(spark))
    found = dependencies.with_references(start, t.objects(spark), t.replies(spark), pass_number)
    return O.write_completed_list(found, t.replies(spark), pass_number, out_dir or fresh_dir(spark, "completed_list"))


def request_latency_report(spark: SparkSession, folder: str) -> DataFrame:
    """How long the source took to answer, per pass and kind of object."""
    return Q.request_latency_report(_t(folder).requests(spark))


def source_load(spark: SparkSession, folder: str) -> DataFrame:
    """How many requests the source served at once, minute by minute."""
    return Q.source_load(_t(folder).requests(spark))


def source_outages(spark: SparkSession, folder: str, gap_seconds: int = 10) -> DataFrame:
    """Spells in which the source dropped connections, and how many objects stayed unanswered."""
    return Q.source_outages(_t(folder).requests(spark), gap_seconds * 1_000_000)


def request_of_attempt(spark: SparkSession, folder: str, unrequested_dir: str | None = None) -> DataFrame:
    """The history write that records each request; writes without a request are stored."""
    t = _t(folder)
    writes = Q.history_writes(t.history(spark))
    matched = sized(Q.request_writes(t.requests(spark), writes))
    O.write_table(Q.unrequested_writes(matched, writes), unrequested_dir or fresh_dir(spark, "unrequested_writes"))
    return Q.request_of_attempt(matched)


def fetch_batches(spark: SparkSession, folder: str, n: int = 24) -> DataFrame:
    """A full pass in batches of nearly equal expected duration."""
    return Q.fetch_batches(apply_exclusions(spark, folder), _t(folder).requests(spark), n)


def renamed_objects(spark: SparkSession, folder: str, pass_number: int = 3) -> DataFrame:
    """Dropped objects that live on under a new name."""
    t = _t(folder)
    return renames.renamed_objects(t.history(spark), t.objects(spark), _inventory(spark, folder), t.replies(spark), pass_number)


# -- history -----------------------------------------------------------------

def read_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored history row with the declared schema."""
    return _t(folder).history(spark)


def classify_result(spark: SparkSession, folder: str) -> DataFrame:
    """Every history row with Success or Failure derived from its error alone."""
    return H.classify_result(_t(folder).history(spark))


def next_pass_number(spark: SparkSession, folder: str, process: str = S.EXTRACTION) -> DataFrame:
    """The next pass number of a process: highest pass plus one, or 0."""
    return H.next_pass_number(_t(folder).history(spark), process)


def failed_objects(spark: SparkSession, folder: str, process: str = S.EXTRACTION) -> DataFrame:
    """Failures of the latest pass, which the next retry fetches again."""
    return H.failed_objects(_t(folder).history(spark), process)


def select_work(spark: SparkSession, folder: str, use_include: bool = False) -> DataFrame:
    """The flow, pass number and candidate objects the next run would take."""
    t = _t(folder)
    inputs = flows.Inputs(
        t.objects(spark), t.databases(spark),
        include=t.lines(spark, "include") if use_include else None,
        exclude=t.lines(spark, "exclude"),
    )
    return flows.select_work_rows(t.history(spark), inputs)


def preview_history(spark: SparkSession, folder: str) -> DataFrame:
    """The first ten history rows in a fixed order, numbered."""
    return H.preview_history(_t(folder).history(spark))


def ddl_size_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Size of the latest definitions per database and object type."""
    return R.ddl_size_profile(_t(folder).history(spark))


def largest_definitions(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty objects with the longest latest definitions."""
    return R.largest_definitions(_t(folder).history(spark))


def stage_backlog(spark: SparkSession, folder: str, stage: str = S.TRANSPILE) -> DataFrame:
    """Objects done by the previous migration stage but not yet by this one."""
    return R.stage_backlog(_t(folder).history(spark), stage)


def migration_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Per inventory database: objects and how many each stage completed."""
    return R.migration_progress(_inventory(spark, folder), _t(folder).history(spark))


def hollow_successes(spark: SparkSession, folder: str) -> DataFrame:
    """Extraction rows marked Success that carry no text."""
    return R.hollow_successes(_t(folder).history(spark))


def pass_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per process and pass: rows, successes, failures, objects, time span."""
    return R.pass_summary(_t(folder).history(spark))


def history_runs(spark: SparkSession, folder: str) -> DataFrame:
    """One row per history write, flagging writes older than a later pass."""
    return R.history_runs(_t(folder).history(spark))


def latest_object_status(spark: SparkSession, folder: str, process: str = S.EXTRACTION) -> DataFrame:
    """Current status of every object a process has attempted."""
    return R.latest_object_status(_t(folder).history(spark), process)


def persistent_failures(spark: SparkSession, folder: str, process: str = S.EXTRACTION) -> DataFrame:
    """Objects attempted but never extracted, with the last error."""
    return R.persistent_failures(_t(folder).history(spark), process)


def failure_reasons(spark: SparkSession, folder: str, process: str = S.EXTRACTION) -> DataFrame:
    """Failures per pass, type and grouped error reason."""
    return R.failure_reasons(_t(folder).history(spark), process)


def never_extracted(spark: SparkSession, folder: str) -> DataFrame:
    """Inventory objects the extraction has never delivered, with their attempts."""
    return R.never_extracted(_inventory(spark, folder), _t(folder).history(spark))


def stale_extractions(spark: SparkSession, folder: str) -> DataFrame:
    """Inventory objects altered after their latest successful extraction."""
    t = _t(folder)
    return R.stale_extractions(_inventory(spark, folder), t.objects(spark), t.history(spark))


def dropped_objects(spark: SparkSession, folder: str) -> DataFrame:
    """History objects the catalog no longer lists."""
    t = _t(folder)
    return R.dropped_objects(t.history(spark), t.objects(spark))


def duplicate_attempts(spark: SparkSession, folder: str) -> DataFrame:
    """Objects attempted more than once within one pass, and whether the rows are exact copies."""
    return R.duplicate_attempts(_t(folder).history(spark))


def approx_ddl_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, p90 and p99 definition length per object type."""
    return R.approx_ddl_length_quantiles(_t(folder).history(spark))


def approx_distinct_definitions(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate number of distinct definition texts per object type."""
    return R.approx_distinct_definitions(_t(folder).history(spark))


def predict_fetch_failure(spark: SparkSession, folder: str) -> DataFrame:
    """Each inventory object's estimated chance of a failed fetch."""
    t = _t(folder)
    return _predict(_inventory(spark, folder), t.objects(spark), t.history(spark))


# -- jobs that write ---------------------------------------------------------

def dedup_history(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The history without exact repeats, written as a new table."""
    out = out_dir or fresh_dir(spark, "dedup_history")
    return O.write_table(H.dedup_history(_t(folder).history(spark)), out, partition_by=["pass_number"])


def check_history_invariants(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Rule violations, written as a quarantine table; the history is untouched."""
    out = out_dir or fresh_dir(spark, "history_quarantine")
    return O.write_table(R.check_history_invariants(_t(folder).history(spark)), out)


def export_definitions(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Latest definitions as one `.sql` file per object, with the manifest returned."""
    out = out_dir or fresh_dir(spark, "definitions")
    return O.export_definitions(_t(folder).history(spark), out)


def failures_to_include_list(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Never-extracted objects written as an include list (CSV with header)."""
    out = out_dir or fresh_dir(spark, "rerun_list")
    return O.write_object_list(O.failures_to_include_list(_t(folder).history(spark)), out)


def unused_to_exclude_list(
    spark: SparkSession, folder: str, since: dt.datetime = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc), out_dir: str | None = None
) -> DataFrame:
    """Objects nobody has used since a date, written as an exclude list to retire them."""
    out = out_dir or fresh_dir(spark, "unused_list")
    return O.write_object_list(O.unused_objects(_inventory(spark, folder), _t(folder).objects(spark), since), out)


def pilot_sample(
    spark: SparkSession, folder: str, fraction: float = 0.01, seed: int = 42, out_dir: str | None = None
) -> DataFrame:
    """A stratified sample of the inventory written as an include list."""
    out = out_dir or fresh_dir(spark, "pilot_list")
    return O.write_object_list(_pilot(_inventory(spark, folder), fraction, seed), out)


def merge_object_status(
    spark: SparkSession, folder: str, process: str = S.EXTRACTION, out_dir: str | None = None
) -> DataFrame:
    """Upsert every history write into a status table and return the table."""
    out = out_dir or fresh_dir(spark, "object_status")
    return _merge_status(_t(folder).history(spark), out, process)
