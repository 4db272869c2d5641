"""References, creation order and blocked objects against plain Python."""

import datetime as dt
import os
import random
import re
from collections import defaultdict

import pytest

from ddlharvest import jobs
from ddlharvest import schemas as S
from ddlharvest.functions.graphs import levels, reach
from ddlharvest.operators import dependencies as D
from ddlharvest.operators.definitions import attach_definitions
from ddlharvest.sources.tables import SourceTables, read_object_list_csv
from tests.conftest import data_root

PART = r'(?:[^\W]+|"(?:[^"]|"")+")'


def plain_references(text):
    found = re.finditer(rf"(?i)(?<!\w)(?:from|join|into|update)(?=\s+({PART})\.({PART}))", text)
    bare = lambda p: (p[1:-1].replace('""', '"') if p[0] == '"' else p).lower()
    return {(bare(m[1]), bare(m[2])) for m in found}


def plain_levels(nodes, links):
    """Longest walks from each node; None where one never ends."""
    to, known = defaultdict(set), {}
    for a, b in links:
        to[a].add(b)
    waiting = set(nodes)
    while ready := {n for n in waiting if all(t in known for t in to[n])}:
        known |= {n: 1 + max((known[t] for t in to[n]), default=0) for n in ready}
        waiting -= ready
    return known


def random_graph(dice, n, forward):
    """Made-up links, mostly from later to earlier nodes; `forward` of them may close cycles."""
    links = {(a, dice.randrange(a)) for a in range(1, n) for _ in range(dice.choice([0, 1, 1, 1, 2, 3]))}
    return links | {(dice.randrange(n), dice.randrange(n)) for _ in range(forward)}


@pytest.mark.parametrize("seed", [0, 3])
def test_levels_of_random_graphs(spark, seed):
    dice = random.Random(seed)
    links = random_graph(dice, 120, forward=2 * seed)
    nodes = spark.createDataFrame([(i,) for i in range(120)], "node long")
    got = {r.node: r.level for r in levels(nodes, spark.createDataFrame(sorted(links), "node long, to long")).collect()}
    assert got == plain_levels(range(120), links)


def test_a_long_chain_takes_few_rounds(spark, monkeypatch):
    size, ring = 3000, 7
    links = [(i, i - 1) for i in range(1, size)] + [(size + i, size + (i + 1) % ring) for i in range(ring)] + [(size + ring, size), (size + ring, 5)]
    rounds = []
    monkeypatch.setattr("ddlharvest.functions.graphs.F.max", lambda c, real=D.F.max: rounds.append(c) or real(c))
    found = levels(spark.createDataFrame([(i,) for i in range(size + ring + 1)], "node long"), spark.createDataFrame(links, "node long, to long"))
    assert {r.node: r.level for r in found.collect()} == {i: i + 1 for i in range(size)}
    assert len(rounds) < 40  # two for each round


def test_reach_follows_cycles_once(spark):
    links = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "a"), ("c", "d"), ("x", "y")], "node string, to string")
    found = reach(spark.createDataFrame([("a",), ("a",), (None,)], "node string"), lambda latest: latest.join(links, "node").select(links["to"].alias("node")))
    assert {(r.node, r.depth) for r in found.collect()} == {("a", 0), (None, 0), ("b", 1), ("c", 2), ("d", 3)}


# Made-up definitions: quoting, case, words inside words, comments, names without a database.
TEXTS = [
    "", "select 1", "SELECT * FROM a.b, c.d JOIN\n\te.F on x", "from A.b from a.B", "xfrom a.b from_x.y update a.b.c", 'Insert INTO "We ""ird"."na.me" -- from c.d',
    'from "a from x.y".z', 'from "open.x', "join é_1.ñ2", "from a . b", "from(a.b)", 'update a."b" set', "'from q.r'", 'from ""."x"', "from from a.b",
]


def test_references(spark):
    rows = spark.createDataFrame(list(enumerate(TEXTS)), "i int, text string")
    got = {r.i: {tuple(x) for x in r.names} for r in rows.select("i", D.references(D.F.col("text")).alias("names")).collect()}
    assert got == {i: plain_references(t) for i, t in enumerate(TEXTS)}


def history_rows(dice, n):
    """Made-up objects that refer to each other, some to nothing that exists, some twice under one name."""
    day, rows = dt.datetime(2024, 1, 1), []
    for i in range(n):
        names = [f"db.{dice.choice('vV')}{dice.randrange(max(1, i))}" for _ in range(dice.choice([0, 1, 1, 2]))]
        names += [f"db.v{dice.randrange(n)}"] * (dice.random() < 0.05) + [f"Lost.t{dice.randrange(4)}"] * (dice.random() < 0.1)
        text = "create " + " ".join(f"from {name}" for name in names)
        for kind in dice.choice([["view"], ["view"], ["view", "macro"]]):
            rows.append(("db", f"v{i}", text if kind == "view" else "create", None, kind, 0, S.TRANSPILE, "", day, "Success"))
    rows.append(("db", "v1", "from old.text", None, "view", 0, S.TRANSPILE, "", day - dt.timedelta(1), "Success"))
    rows.append(("db", "gone", "", None, "view", 0, S.TRANSPILE, "", day, "Success"))
    rows += [("LOST", "t0", "", None, "table", 0, S.EXTRACTION, "", day, "Success"), ("lost", "T1", "", "no", "table", 0, S.EXTRACTION, "", day, "Failure")]
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_waves_and_blocked_objects(spark, seed):
    rows = history_rows(random.Random(seed), 60)
    latest = {(r[0], r[1], r[4]): r[2] for r in rows if r[6] == S.TRANSPILE and r[2] and r[2] != "from old.text"}
    names = defaultdict(set)
    for o in latest:
        names[o[0].lower(), o[1].lower()].add(o)
    needs = {o: plain_references(t) - {(o[0].lower(), o[1].lower())} for o, t in latest.items()}
    missing = {o: sorted(".".join(n) for n in needs[o] if n not in names) for o in latest}
    links = [(o, p) for o in latest for n in needs[o] for p in names.get(n, {o})]
    waves = plain_levels(latest, links)

    history = spark.createDataFrame(rows, S.HISTORY)
    objects = D.converted_objects(history)
    order = {(r.db, r.object, r.object_type): r for r in D.apply_order(objects).collect()}
    assert {o: (r.wave, r.missing) for o, r in order.items()} == {o: (waves.get(o), missing[o]) for o in latest}

    users = defaultdict(set)
    for o, p in links:
        users[p].add(o)
    expected = {}
    for cause in {m for own in missing.values() for m in own}:
        direct = {o for o in latest if cause in missing[o]}
        blocked, todo = set(direct), list(direct)
        while todo:
            new = users[todo.pop()] - blocked
            blocked |= new
            todo += new
        expected[cause] = ({"lost.t0": "not converted", "lost.t1": "not extracted"}.get(cause, "unknown"), len(direct), len(blocked))
        assert all(order[o].wave is None for o in blocked)
    assert {r.name: (r.reason, r.direct, r.blocked) for r in D.blocked_by_failures(objects, history).collect()} == expected


def test_nothing_converted(spark):
    history = spark.createDataFrame([], S.HISTORY)
    objects = D.converted_objects(history)
    assert D.apply_order(objects).collect() == D.blocked_by_failures(objects, history).collect() == []


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_completed_include_list(spark, scale, scratch_dir):
    folder = os.path.join(data_root(), scale)
    t = SourceTables(folder)
    start = {tuple(r) for r in jobs.resolve_inclusions(spark, folder).select(*S.IDENTITY).collect()}
    known = spark.createDataFrame(sorted(start), S.OBJECT_SET).union(D.catalog_objects(t.objects(spark))).distinct()
    names, needs = defaultdict(set), {}
    for r in attach_definitions(known, t.replies(spark), 3).collect():
        names[r.db.lower(), r.object.lower()].add((r.db, r.object, r.object_type))
        needs[r.db, r.object, r.object_type] = plain_references(r.ddl_output or "")
    depths, latest, depth = {}, start, 0
    while latest:
        depths |= dict.fromkeys(latest, depth)
        latest = {o for x in latest for n in needs.get(x, ()) for o in names.get(n, {(*n, None)})} - depths.keys()
        depth += 1
    got = jobs.complete_include_list(spark, folder, out_dir=scratch_dir)
    assert {(r.db, r.object, r.object_type): r.depth for r in got.collect()} == depths and got.count() == len(depths)
    assert max(depths.values()) > 0

    listed = {(r.object, r.object_type) for r in read_object_list_csv(spark, f"{scratch_dir}/list").collect()}
    unnameable = {tuple(r) for r in spark.read.parquet(f"{scratch_dir}/unnameable").collect()}
    typed = {o for o in depths if o[2]}
    assert listed == {(f"{db}.{name}", kind) for db, name, kind in typed - unnameable}
    assert unnameable == {o for o in typed if "." in o[0] + o[1] or o[1] == "*"}
    assert spark.read.parquet(f"{scratch_dir}/unfetched").where("error_message IS NULL").count() == 0
