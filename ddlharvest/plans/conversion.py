"""The conversion pass: statements for the target from extracted table definitions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ddlharvest import schemas as S
from ddlharvest.operators.columns import extracted_tables, with_columns_read
from ddlharvest.operators.history import extraction_successes, latest_successes, read_back, run_timestamp, to_history_rows
from ddlharvest.sources.history_store import HistoryStore

# Source types and what they become on the target; DECIMAL alone keeps its brackets.
TYPES = {
    "BYTEINT": "TINYINT", "SMALLINT": "SMALLINT", "INTEGER": "INT", "BIGINT": "BIGINT", "DECIMAL": "DECIMAL", "FLOAT": "DOUBLE",
    "CHAR": "STRING", "VARCHAR": "STRING", "DATE": "DATE", "TIMESTAMP": "TIMESTAMP",
}


def unconverted_tables(history: DataFrame) -> DataFrame:
    """db, object and columns (`stored`) of tables extracted after they were last converted, or never converted."""
    keys = ["db", "object"]
    converted = extraction_successes(history, S.TRANSPILE).where("object_type = 'table'").groupBy(*keys).agg(F.max("timestamp").alias("converted"))
    times = latest_successes(history.where("object_type = 'table'"), with_text=False).select(*keys, "timestamp")
    due = times.join(converted, keys, "left").where("converted is null or timestamp > converted").select(*keys)
    return with_columns_read(extracted_tables(history).join(due, keys, "left_semi"), "stored")


def _bare(name: Column) -> Column:
    quoted = (F.length(name) > 1) & name.startswith('"') & name.endswith('"')
    return F.when(quoted, F.replace(F.substring(name, F.lit(2), F.length(name) - 2), F.lit('""'), F.lit('"'))).otherwise(name)


def _quoted(name: Column) -> Column:
    return F.concat(F.lit("`"), F.replace(name, F.lit("`"), F.lit("``")), F.lit("`"))


def target_statements(tables: DataFrame) -> DataFrame:
    """A CREATE TABLE statement for each of `unconverted_tables`, or an error that names the column at fault."""
    known = F.create_map(*[F.lit(word) for pair in TYPES.items() for word in pair])

    def read(column: Column) -> Column:
        source = F.upper(column["data_type"])
        word = F.regexp_extract(source, r"^[^(]*", 0)
        kept = F.when(word == "DECIMAL", F.substring(column["data_type"], F.length(word) + 1, F.length(source))).otherwise("")
        return F.struct(_bare(column["column_name"]).alias("name"), F.concat(F.try_element_at(known, word), kept).alias("type"), column["data_type"].alias("source"), column["not_null"].alias("not_null"))

    rows = tables.select("db", "object", F.transform("stored", read).alias("columns"))
    names = F.transform("columns", lambda c: F.lower(c["name"]))
    twice = F.filter("columns", lambda c, i: F.exists(F.slice(names, F.lit(1), i), lambda n: n == F.lower(c["name"])))
    wrong = F.filter("columns", lambda c: c["type"].isNull())
    error = (
        F.when(F.coalesce(F.size("columns"), F.lit(0)) <= 0, "no column list can be read")
        .when(F.size(wrong) > 0, F.concat(F.lit("column "), F.get(wrong, F.lit(0))["name"], F.lit(" has type "), F.coalesce(F.get(wrong, F.lit(0))["source"], F.lit("none"))))
        .when(F.size(twice) > 0, F.concat(F.lit("column "), F.get(twice, F.lit(0))["name"], F.lit(" has type "), F.get(twice, F.lit(0))["source"], F.lit(" and the name of an earlier one")))
    )
    lines = F.transform("columns", lambda c: F.concat(_quoted(c["name"]), F.lit(" "), c["type"], F.when(c["not_null"], " NOT NULL").otherwise("")))
    statement = F.concat(F.lit("CREATE TABLE "), _quoted(F.col("db")), F.lit("."), _quoted(F.col("object")), F.lit(" ("), F.array_join(lines, ", "), F.lit(")"))
    checked = rows.withColumn("error_message", error)
    return checked.select(
        "db", "object", F.when(F.col("error_message").isNull(), statement).otherwise("").alias("ddl_output"), "error_message", F.lit("table").alias("object_type")
    )


def convert_tables(spark: SparkSession, store: HistoryStore, catalog: str = "mig_target") -> DataFrame:
    """Convert new and changed tables, append the outcome as the next conversion pass, and return it.

    Tables that failed stay due, so a second run tries just those again.
    """
    pass_number, time = store.next_pass(spark, S.TRANSPILE), run_timestamp()
    statements = target_statements(unconverted_tables(store.read(spark)))
    store.append(to_history_rows(statements, pass_number, S.TRANSPILE, catalog, time), pass_number)
    return read_back(store.read(spark), pass_number, time, S.TRANSPILE)
