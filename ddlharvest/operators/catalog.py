"""Inventory of the source catalog: databases, objects and their kinds.

Every function maps catalog DataFrames to a DataFrame. Names are trimmed of
spaces once, case is kept, and repeated catalog rows (re-sent export chunks)
count once wherever the result is a set of objects.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ddlharvest.functions.names import fold, kind_label, trim_spaces
from ddlharvest.functions.ranking import with_positions
from ddlharvest.schemas import KIND_LABELS

FETCHED_KINDS: tuple[str, ...] = tuple(KIND_LABELS)


def list_databases(databases: DataFrame, kind: str = "D") -> DataFrame:
    """Trimmed names of the databases whose kind is exactly `kind`, once each."""
    return (
        databases.filter(F.col("db_kind") == F.lit(kind))
        .select(trim_spaces("database_name").alias("database_name"))
        .dropDuplicates(["database_name"])
    )


def sorted_databases(databases: DataFrame) -> DataFrame:
    """Kind-D database names with their 1-based position in byte order."""
    names = list_databases(databases)
    return with_positions(names, ["database_name"]).select(F.col("position").cast("int"), "database_name")


def catalog_objects(objects: DataFrame, kinds: Iterable[str] = FETCHED_KINDS) -> DataFrame:
    """Catalog rows of the given kinds as trimmed `(db, object, object_type)`.

    The kind filter is on the stored column, so it reaches the Parquet scan;
    repeated rows are kept.
    """
    return objects.filter(F.col("table_kind").isin(list(kinds))).select(
        trim_spaces("database_name").alias("db"),
        trim_spaces("table_name").alias("object"),
        kind_label("table_kind").alias("object_type"),
    )


def full_inventory(
    objects: DataFrame, databases: DataFrame, kinds: Iterable[str] = FETCHED_KINDS
) -> DataFrame:
    """Every object of the fetched kinds in every kind-D database, once each.

    Membership is a semi join on the trimmed, case-sensitive database name, so
    objects of user spaces and of unlisted databases drop out.
    """
    dbs = list_databases(databases).select(F.col("database_name").alias("db"))
    return (
        catalog_objects(objects, kinds)
        .join(dbs, "db", "left_semi")
        .dropDuplicates(["db", "object", "object_type"])
    )


def list_objects_by_kind(objects: DataFrame, databases: DataFrame, kind: str = "T") -> DataFrame:
    """The inventory rows of one kind code."""
    if kind not in KIND_LABELS:
        raise ValueError(f"kind must be one of {sorted(KIND_LABELS)}, not {kind!r}")
    return full_inventory(objects, databases, kinds=[kind])


def list_database_objects(
    objects: DataFrame, database: str = "EDW_STAGE", kinds: Iterable[str] = FETCHED_KINDS
) -> DataFrame:
    """Objects of one database named ignoring case, whatever its kind."""
    wanted = database.strip(" ").lower()
    return (
        objects.filter(F.col("table_kind").isin(list(kinds)) & (fold("database_name") == F.lit(wanted)))
        .select(
            trim_spaces("database_name").alias("db"),
            trim_spaces("table_name").alias("object"),
            kind_label("table_kind").alias("object_type"),
        )
        .dropDuplicates(["db", "object", "object_type"])
    )


def label_object_kinds(objects: DataFrame) -> DataFrame:
    """Catalog rows of fetched kinds with their type label; others dropped."""
    return objects.filter(F.col("table_kind").isin(list(FETCHED_KINDS))).select(
        trim_spaces("database_name").alias("database_name"),
        trim_spaces("table_name").alias("table_name"),
        "table_kind",
        kind_label("table_kind").alias("object_type"),
    )


def trim_identifiers(objects: DataFrame) -> DataFrame:
    """Every catalog row with its names stripped of padding spaces."""
    return objects.select(
        "tvm_id",
        trim_spaces("database_name").alias("database_name"),
        trim_spaces("table_name").alias("table_name"),
    )


def union_object_kinds(frames: Iterable[DataFrame]) -> DataFrame:
    """Bag union of per-kind object sets, matching columns by name."""
    frames = list(frames)
    if not frames:
        raise ValueError("nothing to combine")
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def inventory_by_database(databases: DataFrame, objects: DataFrame) -> DataFrame:
    """Per catalog database: distinct objects by kind, zeros for empty ones.

    Objects are first made distinct, then counted per database with partial
    aggregation, so one very large database never lands whole in one task.
    """
    distinct_objects = objects.select(
        trim_spaces("database_name").alias("db"),
        trim_spaces("table_name").alias("object"),
        "table_kind",
    ).dropDuplicates(["db", "object", "table_kind"])
    k = F.col("table_kind")
    counts = distinct_objects.groupBy("db").agg(
        F.count_if(k == "T").alias("tables"),
        F.count_if(k == "V").alias("views"),
        F.count_if(k == "M").alias("macros"),
        F.count_if(k == "P").alias("procedures"),
        F.count_if(k == "F").alias("udfs"),
        F.count_if(~k.isin(list(FETCHED_KINDS))).alias("other"),
    )
    dbs = databases.select(trim_spaces("database_name").alias("db"), "db_kind")
    count_cols = ["tables", "views", "macros", "procedures", "udfs", "other"]
    return dbs.join(counts, "db", "left").select(
        "db", "db_kind", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in count_cols]
    )


def risky_object_names(objects: DataFrame, long_over: int = 30) -> DataFrame:
    """Names that need care when quoted, listed, split or moved, with flags."""
    name = trim_spaces("table_name")
    rows = objects.filter(F.col("table_kind").isin(list(FETCHED_KINDS))).select(
        trim_spaces("database_name").alias("db"),
        name.alias("object"),
        "table_kind",
        (F.col("table_name") != name).alias("padded_row"),
    )
    named = rows.groupBy("db", "object", "table_kind").agg(F.bool_or("padded_row").alias("padded"))
    o = F.col("object")
    flagged = named.select(
        "db",
        "object",
        "table_kind",
        "padded",
        o.rlike(r"[^\x00-\x7F]").alias("non_ascii"),
        (o.contains("'") | o.contains('"')).alias("quote"),
        o.contains(".").alias("dot"),
        o.rlike(r"\p{Ll}").alias("lower"),
        (F.length(o) > F.lit(long_over)).alias("long"),
    )
    flags = ["padded", "non_ascii", "quote", "dot", "lower", "long"]
    return flagged.filter(F.greatest(*[F.col(c) for c in flags]))
