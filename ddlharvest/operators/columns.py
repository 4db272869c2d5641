"""Columns of extracted tables, read from their definitions.

A definition's column list stands between its first `(` and the matching `)`.
Definitions are parsed in Arrow batches, one text at a time; everything after
that, the comparison of two readings included, is joins and aggregations.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ddlharvest.operators.definitions import attach_definitions
from ddlharvest.operators.history import latest_successes

# Comments, quoted parts (an open quote runs to the end), marks, white space, other text.
TOKEN = re.compile(r"""--[^\n]*|'[^']*(?:'|\Z)|"[^"]*(?:"|\Z)|[(),]|\s+|[^\s(),'"-]+|-""")
CONSTRAINTS = ("CONSTRAINT", "PRIMARY", "UNIQUE", "FOREIGN", "CHECK")
# Columns read from a text take many times its memory, so this many rows are read at a time.
ROWS_AT_ONCE = 250
COLUMN = "struct<position: int, column_name: string, data_type: string, not_null: boolean>"


def column_list(ddl: str | None) -> list[tuple[int, str, str | None, bool]] | None:
    """(position, name, type, not null) of each column; None if no list opens and closes."""
    depth, pieces, word = 0, [[]], ""
    for token in TOKEN.findall(ddl or ""):
        if token.startswith("--"):
            continue
        if depth == 0:
            depth = int(token == "(")
            continue
        depth += (token == "(") - (token == ")")
        if depth == 0 or (depth == 1 and (token == "," or token.isspace())):
            if word:
                pieces[-1].append(word)
            word = ""
            if depth == 0:
                break
            if token == ",":
                pieces.append([])
        else:
            word += token
    else:
        return None
    columns = [p for p in pieces if p and p[0].upper() not in CONSTRAINTS]
    return [
        (i, words[0], words[1] if len(words) > 1 else None, ("NOT", "NULL") in zip(rest := [w.upper() for w in words[2:]], rest[1:]))
        for i, words in enumerate(columns, 1)
    ]


def read_columns(batches: Iterator[pd.DataFrame], texts: tuple[str, ...]) -> Iterator[pd.DataFrame]:
    """The rows of all batches in small pieces, each text replaced by its list of columns."""
    names = ["position", "column_name", "data_type", "not_null"]
    for batch in batches:
        for start in range(0, len(batch), ROWS_AT_ONCE):
            piece = batch.iloc[start : start + ROWS_AT_ONCE].copy()
            # A text that stands in several places is read once.
            known = {ddl: column_list(ddl) for ddl in {ddl for text in texts for ddl in piece[text]}}
            for text in texts:
                lists = [known[ddl] for ddl in piece[text]]
                piece[text] = [None if c is None else [dict(zip(names, column, strict=True)) for column in c] for c in lists]
            yield piece


def with_columns_read(tables: DataFrame, *texts: str) -> DataFrame:
    """`tables` (db, object and texts) with each text replaced by its array of columns, NULL if unreadable."""
    schema = ", ".join(["db string", "object string", *(f"{text} array<{COLUMN}>" for text in texts)])
    return tables.select("db", "object", *texts).mapInPandas(lambda batches: read_columns(batches, texts), schema)


def extracted_tables(history: DataFrame) -> DataFrame:
    """db, object, object_type and text of each table's latest successful extraction."""
    return latest_successes(history.where("object_type = 'table'")).select("db", "object", "object_type", F.col("ddl_output").alias("stored"))


def stored_columns(history: DataFrame) -> DataFrame:
    """db, object and `stored`, the array of columns of each extracted table."""
    return with_columns_read(extracted_tables(history), "stored")


def compared_columns(history: DataFrame, replies: DataFrame, pass_number: int = 3) -> DataFrame:
    """db, object and each table's columns as `stored` and as the source gives them `now`."""
    fetched = attach_definitions(extracted_tables(history), replies, pass_number)
    return with_columns_read(fetched.withColumnRenamed("ddl_output", "now"), "stored", "now")


def table_columns(read: DataFrame) -> DataFrame:
    """One row per column of `stored_columns`."""
    return read.select("db", "object", F.inline("stored"))


def column_changes(compared: DataFrame) -> DataFrame:
    """Columns added, removed or altered between the two readings of `compared_columns`.

    Names and types compare ignoring case; of a name repeated in one list the
    first column counts. Tables that lack columns in either reading are left out.
    """
    both = compared.where("size(stored) > 0 and size(now) > 0 and stored <> now")
    sides = [both.select("db", "object", F.lit(side).alias("side"), F.inline(side)) for side in ("stored", "now")]
    column = F.struct("position", "column_name", "data_type", "not_null")
    matched = (
        sides[0].unionByName(sides[1])
        .groupBy("db", "object", F.lower("column_name").alias("name"))
        .agg(*[F.min(F.when(F.col("side") == side, column)).alias(side) for side in ("stored", "now")])
    )
    same = F.lower("stored.data_type").eqNullSafe(F.lower("now.data_type")) & (F.col("stored.not_null") == F.col("now.not_null"))
    change = F.when(F.col("stored").isNull(), "added").when(F.col("now").isNull(), "removed").when(~same, "altered")
    return matched.withColumn("change", change).where("change is not null").select(
        "db", "object", F.coalesce("now.column_name", "stored.column_name").alias("column_name"), "change",
        F.col("stored.data_type").alias("old_type"), F.col("now.data_type").alias("new_type"),
    )
