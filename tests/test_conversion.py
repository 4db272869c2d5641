"""The conversion pass against its rules, and its second run."""

import datetime as dt

from ddlharvest import schemas as S
from ddlharvest.plans.conversion import convert_tables
from ddlharvest.sources.history_store import HistoryStore

DAY = dt.datetime(2024, 1, 1)
# Made-up definitions and what becomes of them: a statement, or what the error has to name.
TABLES = {
    "all": ("t (a byteint, b SMALLINT not null, c Integer, d bigint, e Decimal(10, 2) NOT NULL, f float, g CHAR(3), h varchar(9) cs, i date, j TIMESTAMP(6))",
            "(`a` TINYINT, `b` SMALLINT NOT NULL, `c` INT, `d` BIGINT, `e` DECIMAL(10, 2) NOT NULL, `f` DOUBLE, `g` STRING, `h` STRING, `i` DATE, `j` TIMESTAMP)"),
    "qu`ote": ('t ("a ""b`" INTEGER, " " DECIMAL)', '(`a "b``` INT, ` ` DECIMAL)'),
    "twice": ('t (a INTEGER, "A" DATE)', {"A", "DATE"}),
    "unknown": ("t (a INTEGER, b CLOB(5))", {"b", "CLOB(5)"}),
    "untyped": ("t (a)", {"a", "none"}),
    "unread": ("no list", set()),
    "empty": ("t ()", set()),
}


def row(name, text, process=S.EXTRACTION, hours=0, result="Success", kind="table"):
    return ("d", name, text, None, kind, 0, process, "", DAY + dt.timedelta(hours=hours), result)


def test_tables_are_converted_once(spark, scratch_dir):
    store = HistoryStore(location=f"{scratch_dir}/h")
    rows = [row(name, text) for name, (text, _) in TABLES.items()]
    rows += [row("done", "t (a DATE)"), row("done", "x", S.TRANSPILE), row("view", "t (a DATE)", kind="view")]
    rows += [row("changed", "t (a DATE)", hours=2), row("changed", "t (a INTEGER)"), row("changed", "x", S.TRANSPILE, 1), row("changed", "", S.TRANSPILE, 3, "Failure")]
    store.append(spark.createDataFrame(rows, S.HISTORY))
    first = {r.object: r for r in convert_tables(spark, store).collect()}
    assert set(first) == {*TABLES, "changed"}
    assert first["changed"].ddl_output == "CREATE TABLE `d`.`changed` (`a` DATE)"
    for name, (_, expected) in TABLES.items():
        r = first[name]
        assert (r.object_type, r.pass_number, r.process, r.catalog) == ("table", 1, S.TRANSPILE, "mig_target")
        if isinstance(expected, str):
            assert (r.ddl_output, r.error_message, r.result) == (f"CREATE TABLE `d`.`{name.replace('`', '``')}` {expected}", None, "Success")
        else:
            assert (r.ddl_output, r.result) == ("", "Failure") and expected <= set(r.error_message.split())
    again = convert_tables(spark, store)
    assert {(r.object, r.pass_number) for r in again.collect()} == {(name, 2) for name, r in first.items() if r.result == "Failure"}
