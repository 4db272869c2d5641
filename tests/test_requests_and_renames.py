"""Outages, request matching, batches and renames against plain Python."""

import datetime as dt
import os
import random
import re
from collections import Counter, defaultdict

import pytest

from ddlharvest import jobs
from ddlharvest import schemas as S
from ddlharvest.functions.ranking import with_sum_before
from ddlharvest.operators import renames, requests
from ddlharvest.operators.definitions import attach_definitions
from ddlharvest.sources.tables import SourceTables
from tests.conftest import data_root

START = dt.datetime(2024, 5, 1, 23, 59, 30)


def made_up_requests(dice, n):
    """Requests around midnight, half of them dropped; times repeat and some gaps are exactly ten seconds."""
    out, at = [], 0
    for i in range(n):
        at += dice.choice([0, 1, 3_000_000, 10_000_000, 10_000_001, 47_000_000])
        time = START + dt.timedelta(microseconds=at)
        out.append((i, f"D{i % 2} ", f"t{dice.randrange(4)}", "T", dice.randrange(2), time, None if dice.random() < 0.5 else time + dt.timedelta(seconds=dice.choice([-1, 0, 2]))))
    return out


@pytest.fixture(params=["made up", "sf0.001", "odd"])
def tables(request, spark):
    """Requests and history, as DataFrames and as rows."""
    if request.param == "made up":
        dice = random.Random(1)
        log = spark.createDataFrame(made_up_requests(dice, 150), S.SOURCE_REQUESTS)
        times = [START + dt.timedelta(seconds=s) for s in (-90_000, -5, 0, 30, 600)]
        # Made-up writes: repeated rows, a failure beside a success, and a mistyped process.
        history = [
            (f"D{dice.randrange(2)}", f"t{dice.randrange(4)}", "", None, "table", dice.randrange(2), dice.choice([S.EXTRACTION, "DDL_Extraction ", S.APPLY]), "", dice.choice(times), dice.choice(["Success", "Failure"]))
            for _ in range(60)
        ]
        history = spark.createDataFrame(history, S.HISTORY)
    else:
        t = SourceTables(os.path.join(data_root(), request.param))
        log, history = t.requests(spark), t.history(spark).drop("ddl_output")
    return log, history, log.collect(), history.collect()


def test_outages(tables):
    log, _, rows, _ = tables
    gap = dt.timedelta(seconds=10)
    spells = []
    for r in sorted((r for r in rows if r.end_time is None), key=lambda r: r.request_time):
        if not spells or r.request_time - spells[-1][-1].request_time > gap:
            spells.append([])
        spells[-1].append(r)
    expected = set()
    for spell in spells:
        first, last = spell[0].request_time, spell[-1].request_time
        answered = [r for r in rows if r.end_time is not None]
        latest = {r[1:5]: r.request_time for r in spell}
        open_ = [k for k, t in latest.items() if not any(r[1:5] == k and r.request_time > t for r in answered)]
        expected.add((first, last, len(spell), sum(first <= r.request_time <= last for r in answered), len(open_)))
    got = requests.source_outages(log).collect()
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)


def test_requests_and_their_writes(tables):
    log, history, rows, past = tables
    written = defaultdict(lambda: defaultdict(set))
    for h in past:
        if h.process.strip(" ").lower() == S.EXTRACTION:
            written[h.db, h.object, h.object_type, h.pass_number][h.timestamp].add(h.result)
    found, last = {}, {}
    for r in sorted(rows, key=lambda r: (r.request_time, r.request_id)):
        key = (r.database_name.strip(" "), r.object_name.strip(" "), S.KIND_LABELS[r.table_kind], r.pass_number)
        time = max((t for t in written[key] if t <= r.request_time), default=None)
        found[r.request_id] = (key, time)
        last[key, time] = r.request_id
    results = lambda key, time: None if time is None else "Success" if "Success" in written[key][time] else "Failure"
    expected = {i: (time, results(key, time), None if time is None else last[key, time] == i) for i, (key, time) in found.items()}
    writes = requests.history_writes(history)
    matched = requests.request_writes(log, writes)
    got = requests.request_of_attempt(matched).collect()
    assert {r.request_id: tuple(r)[1:] for r in got} == expected and len(got) == len(rows)
    left = Counter((*key, t) for key, times in written.items() for t in times) - Counter(set((*key, t) for key, t in found.values()))
    assert Counter(map(tuple, requests.unrequested_writes(matched, writes).collect())) == left


@pytest.mark.parametrize("n", [1, 7])
def test_batches_are_nearly_equal(spark, n):
    folder = os.path.join(data_root(), "sf0.001")
    rows = jobs.fetch_batches(spark, folder, n).collect()
    took = defaultdict(list)
    for r in SourceTables(folder).requests(spark).collect():
        if r.end_time is not None and r.end_time >= r.request_time:
            us = (r.end_time - r.request_time) // dt.timedelta(microseconds=1)
            took[r.database_name.strip(" ").lower(), r.table_kind].append(us)
            took[r.table_kind].append(us)
    for r in rows:
        kind = S.LABEL_KINDS[r.object_type]
        known = took.get((r.db.lower(), kind)) or took.get(kind)
        assert r.expected_us == (sum(known) // len(known) if known else 1_000_000)
    loads, most = Counter(), max(r.expected_us for r in rows)
    for r in rows:
        loads[r.batch] += r.expected_us
    assert set(loads) <= set(range(1, n + 1))
    assert all(abs(loads[b] - sum(loads.values()) / n) <= most for b in range(1, n + 1))
    assert Counter(tuple(r)[:3] for r in rows) == Counter(map(tuple, jobs.apply_exclusions(spark, folder).select(*S.IDENTITY).collect()))


def test_sums_before_each_row(spark):
    weights = [random.Random(2).randrange(9) for _ in range(500)]
    rows = with_sum_before(spark.createDataFrame(list(enumerate(weights)), "i int, w int").repartition(5), ["i"], "w", "before").collect()
    assert {r.i: r.before for r in rows} == {i: sum(weights[:i]) for i in range(500)}


def plain_remainder(text, db, name, new=""):
    w, quoted = r"[^\W]", lambda n: re.escape('"' + n.replace('"', '""') + '"')
    pattern = rf'(?i)(?:(?<!{w}){re.escape(db)}|{quoted(db)})\.(?:{re.escape(name)}(?!{w})|{quoted(name)}(?!"))'
    return re.sub(pattern, lambda _: new, text, count=1)


def test_own_name_is_left_out_once(spark):
    # Made-up definitions: quoting, case, longer names around it, pattern characters, no name at all.
    texts = [
        ("create D.t as d.T", "d", "t"), ('view "d"."t" (', "D", "T"), ("xd.t d.t2 d.t_ d.t.", "d", "t"), ('d."a""b"', "d", 'a"b'), ("d.t", "e", "t"), ("\U0001f642 é.ñ$1 x", "É", "ñ$1"),
        (r"x a\E.b*c y", r"a\E", "b*c"), ("", "d", "t"), ("d.td.t", "d", "t"),
    ]
    rows = spark.createDataFrame([(i, *t) for i, t in enumerate(texts)], "i int, text string, db string, object string")
    column = renames.without_own_name(*[renames.F.col(c) for c in ("text", "db", "object")])
    assert {r.i: r.rest for r in rows.select("i", column.alias("rest")).collect()} == {i: plain_remainder(*t) for i, t in enumerate(texts)}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_renamed_objects(spark, scale):
    t = SourceTables(os.path.join(data_root(), scale))
    inventory = jobs.full_inventory(spark, t.folder)
    tried = {(r.db, r.object, r.object_type) for r in t.history(spark).where("process = 'ddl_extraction'").collect()}
    new = [r for r in attach_definitions(inventory, t.replies(spark), 3).collect() if tuple(r)[:3] not in tried and r.ddl_output]
    day = dt.datetime(2024, 1, 1)
    # Made up: one object renamed, two that share a definition, one whose definition nobody has.
    moved, shared = new[0], new[1]
    old = [("Old", "one", moved), ("Old", "two", shared), ("Old", "three", shared)]
    replies = {tuple(r)[:3]: r.ddl_output for r in new}
    rows = [(db, name, plain_remainder(r.ddl_output, r.db, r.object, f'"old".{name}'), None, r.object_type, 0, S.EXTRACTION, "", day, "Success") for db, name, r in old]
    rows.append(("Old", "four", moved.ddl_output + " x", None, "table", 0, S.EXTRACTION, "", day, "Success"))
    history = t.history(spark).unionByName(spark.createDataFrame(rows, S.HISTORY))
    got = {tuple(r)[:3]: tuple(r)[3:] for r in renames.renamed_objects(history, t.objects(spark), inventory, t.replies(spark)).collect()}

    listed = {(r.db, r.object, r.object_type) for r in renames.dropped_objects(history, t.objects(spark)).collect()}
    latest = [r for r in renames.latest_successes(history).collect() if (r.db, r.object, r.object_type) in listed and r.ddl_output]
    groups = defaultdict(lambda: ([], []))
    for r in latest:
        groups[r.object_type, plain_remainder(r.ddl_output, r.db, r.object)][0].append((r.db, r.object, r.object_type))
    for (db, name, kind), ddl in replies.items():
        groups[kind, plain_remainder(ddl, db, name)][1].append((db, name))
    expected = {
        o: (len(gone), len(found), *(found[0] if len(gone) == len(found) == 1 else (None, None))) for gone, found in groups.values() if found for o in gone
    }
    assert got == expected
    assert got["Old", "one", moved.object_type][0] >= 1 and got["Old", "two", shared.object_type][0] >= 2
