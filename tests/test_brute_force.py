"""Jobs without a SQL statement, checked against plain-Python versions."""

import datetime as dt
import os
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from ddlharvest import schemas as S
from ddlharvest.operators import lists as L
from ddlharvest.plans import flows
from ddlharvest.plans.fetchers import RecordedReplies
from ddlharvest.sources.history_store import HistoryStore
from ddlharvest.sources.tables import SourceTables
from tests.conftest import data_root

TYPES = {"table", "view", "macro", "procedure", "udf"}


def py_parse(obj, typ):
    """The list-line rules, written out directly."""
    t = obj.strip(" ") if obj is not None else None
    ty = typ.strip(" ") if typ is not None else None
    if t is None or "." not in t:
        return t, None, ty, "no_dot"
    db, name = t.split(".", 1)
    db, name = db.strip(" "), name.strip(" ")
    if t.count(".") > 1:
        return db, name, ty, "extra_dot"
    if db == "" or name == "":
        return db, name, ty, "empty_part"
    if name != "*" and ty not in TYPES:
        return db, name, ty, "bad_type"
    return db, name, ty, None


def blank(v):
    return v is None or v.strip(" ") == ""


piece = st.text(alphabet=st.sampled_from(list("ab.* \tXé")), max_size=8)
maybe = st.one_of(st.none(), piece)
typ = st.one_of(st.none(), st.sampled_from(["table", " view ", "Table", "udf", "", "   ", "trigger"]), piece)


@settings(max_examples=4, deadline=None)
@given(st.lists(st.tuples(maybe, typ), min_size=1, max_size=150))
def test_parse_and_reject_match_the_rules(spark, rows):
    lines = spark.createDataFrame([(i, o, t) for i, (o, t) in enumerate(rows)], S.OBJECT_LIST_LINES)
    parsed = {r.line_no: (r.db, r.object, r.object_type) for r in L.parse_object_list(lines).collect()}
    rejected = {r.line_no: r.reason for r in L.rejected_entries(lines, "include").collect()}
    for i, (o, t) in enumerate(rows):
        if blank(o) and blank(t):
            assert i not in parsed and i not in rejected
            continue
        db, name, ty, reason = py_parse(o, t)
        assert parsed[i] == (db, name, ty)
        assert rejected.get(i) == reason


def test_incremental_fetches_never_delivered_and_stale_objects(spark, scratch_dir):
    t = SourceTables(os.path.join(data_root(), "sf0.001"))
    objects = t.objects(spark).collect()
    dbs = {r.database_name.strip(" ") for r in t.databases(spark).collect() if r.db_kind == "D"}
    labels = {"T": "table", "V": "view", "M": "macro", "P": "procedure", "F": "udf"}
    inventory, altered = set(), {}
    for r in objects:
        if r.table_kind in labels and r.database_name.strip(" ") in dbs:
            key = (r.database_name.strip(" "), r.table_name.strip(" "), labels[r.table_kind])
            inventory.add(key)
            altered[key] = max(altered.get(key, r.last_alter_time), r.last_alter_time)
    last_success = {}
    for r in t.history(spark).collect():
        if r.process == "ddl_extraction" and r.result == "Success":
            key = (r.db, r.object, r.object_type)
            last_success[key] = max(last_success.get(key, r.timestamp), r.timestamp)
    todo = {k for k in inventory if k not in last_success or altered[k] > last_success[k]}
    explicit, wild = set(), set()
    for r in L.valid_entries(t.lines(spark, "exclude")).collect():
        (wild.add(r.db.lower()) if r.is_wildcard else explicit.add((r.db, r.object, r.object_type)))
    todo = {k for k in todo if k not in explicit and k[0].lower() not in wild}

    store = HistoryStore(location=f"{scratch_dir}/h")
    store.append(t.history(spark))
    inputs = flows.Inputs(t.objects(spark), t.databases(spark), exclude=t.lines(spark, "exclude"))
    result = flows.run_incremental(store, inputs, RecordedReplies(t.replies(spark)))
    got = Counter((r.db, r.object, r.object_type) for r in result.rows.collect())
    assert got == Counter(todo)
    assert all(r.pass_number == -1 for r in result.rows.collect())


def test_stamped_rows_share_one_timestamp(spark):
    from ddlharvest.operators.history import stamp_run_metadata

    df = spark.createDataFrame([("d", "t", "table", "x", None)] * 5, "db string, object string, object_type string, ddl_output string, error_message string")
    when = dt.datetime(2026, 5, 1, 12, 0, tzinfo=dt.timezone.utc)
    rows = stamp_run_metadata(df, 3, "ddl_extraction", "", when).collect()
    assert {(r.pass_number, r.process, r.catalog, r.timestamp) for r in rows} == {(3, "ddl_extraction", "", dt.datetime(2026, 5, 1, 12, 0))}
