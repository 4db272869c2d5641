"""Include and exclude list rules on small hand-made lists and catalogs."""

import datetime as dt
import glob

from ddlharvest import schemas as S
from ddlharvest.operators import catalog as C
from ddlharvest.operators import lists as L
from ddlharvest.sources.tables import read_object_list_csv

TS = dt.datetime(2024, 1, 1)


def lines(spark, rows):
    return spark.createDataFrame([(i + 1, o, t) for i, (o, t) in enumerate(rows)], S.OBJECT_LIST_LINES)


def objects(spark, rows):
    full = [(db, name, kind, i, "me", TS, TS, None, None, None) for i, (db, name, kind) in enumerate(rows)]
    return spark.createDataFrame(full, S.SOURCE_OBJECTS)


def databases(spark, rows):
    return spark.createDataFrame([(n, k, "owner", TS, 0, None) for n, k in rows], S.SOURCE_DATABASES)


def test_rejected_reasons_in_order(spark):
    got = {
        r["object"]: r["reason"]
        for r in L.rejected_entries(
            lines(
                spark,
                [
                    ("d.t", "Table"),
                    ("d.t", "trigger"),
                    ("d.t", None),
                    ("nodot", "table"),
                    ("a.b.c", "table"),
                    (".t", "table"),
                    ("d. ", "view"),
                    ("object", "object_type"),
                    ("d.*", None),
                    (" d.t ", " table "),
                    (None, "   "),
                ],
            ),
            "include",
        ).collect()
    }
    assert got == {
        "d.t": "bad_type",
        "nodot": "no_dot",
        "a.b.c": "extra_dot",
        ".t": "empty_part",
        "d. ": "empty_part",
        "object": "no_dot",
    }


def test_parse_splits_at_first_dot_and_trims(spark):
    rows = L.parse_object_list(lines(spark, [(" a.b.c ", " view "), ("x. * ", None), ("  ", None)])).collect()
    assert [(r.db, r.object, r.object_type, r.is_wildcard) for r in rows] == [
        ("a", "b.c", "view", False),
        ("x", "*", None, True),
    ]


def test_wildcards_ignore_case_explicit_entries_do_not(spark):
    cat = objects(spark, [("d", "t", "T"), ("d", "T", "T"), ("d", "v", "V"), ("e", "t", "T")])
    inv = C.catalog_objects(cat).distinct()
    excl = lines(spark, [("D.*", None)])
    assert L.apply_exclusions(inv, excl).collect() == [("e", "t", "table")]
    excl = lines(spark, [("d.T", "table")])
    kept = sorted(tuple(r) for r in L.apply_exclusions(inv, excl).collect())
    assert kept == [("d", "t", "table"), ("d", "v", "view"), ("e", "t", "table")]


def test_wrong_type_and_padded_entries(spark):
    inv = C.catalog_objects(objects(spark, [("d", "t", "T")]))
    assert L.apply_exclusions(inv, lines(spark, [("d.t", "view")])).count() == 1
    assert L.apply_exclusions(inv, lines(spark, [(" d.t ", " table ")])).count() == 0


def test_typed_wildcard_expands_all_kinds_without_star_object(spark):
    cat = objects(spark, [("d", "t", "T"), ("d", "v", "V"), ("d", "m", "M"), ("d", "x", "X")])
    got = sorted(tuple(r) for r in L.resolve_list(lines(spark, [("d.*", "table")]), cat).collect())
    assert got == [("d", "m", "macro"), ("d", "t", "table"), ("d", "v", "view")]


def test_overlapping_entries_repeat_and_exclusion_wins(spark):
    cat = objects(spark, [("d", "t", "T"), ("d", "u", "T")])
    inc = lines(spark, [("d.*", None), ("d.t", "table"), ("d.t", "table"), ("d.missing", "view")])
    resolved = sorted(tuple(r) for r in L.resolve_list(inc, cat).collect())
    assert resolved == [
        ("d", "missing", "view"), ("d", "t", "table"), ("d", "t", "table"), ("d", "t", "table"), ("d", "u", "table"),
    ]
    kept = L.apply_exclusions(L.resolve_list(inc, cat), lines(spark, [("d.t", "table")]))
    assert sorted(tuple(r) for r in kept.collect()) == [("d", "missing", "view"), ("d", "u", "table")]


def test_exclusion_is_idempotent_and_a_subset(spark):
    cat = objects(spark, [("d", "t", "T"), ("d", "u", "V"), ("e", "t", "T")])
    dbs = databases(spark, [("d", "D"), ("e", "D")])
    inv = C.full_inventory(cat, dbs)
    excl = lines(spark, [("e.*", None), ("d.u", "view")])
    once = L.apply_exclusions(inv, excl)
    twice = L.apply_exclusions(once, excl)
    assert sorted(once.collect()) == sorted(twice.collect())
    assert once.subtract(inv).count() == 0


def test_full_inventory_trims_and_uses_kind_d_only(spark):
    cat = objects(spark, [("d", "t  ", "T"), ("d", "t", "T"), ("u", "x", "T"), ("gone", "y", "T"), ("d", "z", "O")])
    dbs = databases(spark, [("d   ", "D"), ("u", "U")])
    assert [tuple(r) for r in C.full_inventory(cat, dbs).collect()] == [("d", "t", "table")]


def test_trim_removes_spaces_only(spark):
    cat = objects(spark, [("\td ", " a b\t ", "T")])
    row = C.trim_identifiers(cat).first()
    assert (row.database_name, row.table_name) == ("\td", "a b\t")


def test_csv_list_header_by_name_and_blank_line(spark, scratch_dir):
    path = f"{scratch_dir}/list.csv"
    with open(path, "w") as fh:
        fh.write("Object,object_type\nd.t,table\n \nd.*,\n")
    got = [(r.object, r.object_type) for r in read_object_list_csv(spark, path).orderBy("line_no").collect()]
    assert got == [("d.t", "table"), ("d.*", None)]


def test_missing_list_is_empty(spark):
    assert read_object_list_csv(spark, None).count() == 0


def test_written_list_round_trips_quotes_and_commas(spark, scratch_dir):
    from ddlharvest.plans.outputs import write_object_list

    # made-up names that need quoting in CSV
    rows = [('d.a"b', "table"), ("d.x,y", "view"), ("d.plain", "macro")]
    df = spark.createDataFrame(rows, S.OBJECT_LIST_CSV)
    back = write_object_list(df, f"{scratch_dir}/list")
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)
    parts = sorted(glob.glob(f"{scratch_dir}/list/*.csv"))
    texts = [open(p, encoding="utf-8").read() for p in parts]
    assert all(t.startswith("object,object_type\n") for t in texts)
    assert any('"d.a""b"' in t for t in texts)
    again = read_object_list_csv(spark, f"{scratch_dir}/list")
    assert sorted((r.object, r.object_type) for r in again.collect()) == sorted(rows)


def test_wildcards_can_match_case_sensitively(spark):
    cat = objects(spark, [("d", "t", "T"), ("D", "u", "T")])
    inv = C.catalog_objects(cat)
    excl = lines(spark, [("D.*", None)])
    assert sorted(tuple(r) for r in L.apply_exclusions(inv, excl, ignore_case=False).collect()) == [("d", "t", "table")]
    assert L.apply_exclusions(inv, excl).count() == 0
    inc = lines(spark, [("d.*", None)])
    assert [tuple(r) for r in L.resolve_list(inc, cat, ignore_case=False).collect()] == [("d", "t", "table")]
