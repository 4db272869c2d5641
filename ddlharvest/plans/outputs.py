"""Jobs that write their result somewhere: tables, include lists, text files.

Each writer returns the written result read back, so callers see exactly what
was stored. Output folders are created by the writer; rewriting a folder
replaces its contents.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ddlharvest import schemas as S
from ddlharvest.functions.names import char_length, kind_label, trim_spaces
from ddlharvest.operators.definitions import attach_definitions, replies_for
from ddlharvest.operators.history import latest_successes
from ddlharvest.operators.reports import persistent_failures
from ddlharvest.sources.files import qualified
from ddlharvest.sources.tables import read_object_list_csv


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write a result as a new Parquet table and read it back with its schema."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_object_list(lines: DataFrame, path: str) -> DataFrame:
    """Write `(object, object_type)` rows as a CSV list with a header line.

    Quotes inside values are doubled (RFC 4180), and white space is kept,
    so names holding quotes, commas, tabs or line feeds read back unchanged.
    """
    (
        lines.select("object", "object_type")
        .write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return lines.sparkSession.read.csv(
        path, schema=S.OBJECT_LIST_CSV, header=True, enforceSchema=False, escape='"', multiLine=True,
        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
    )


def failures_to_include_list(history: DataFrame) -> DataFrame:
    """Objects never extracted, as distinct include-list lines.

    Names containing a dot cannot be written as `db.name` unambiguously and
    are left out.
    """
    failures = persistent_failures(history)
    return (
        failures.filter(~F.col("object").contains("."))
        .select(F.concat_ws(".", "db", "object").alias("object"), "object_type")
        .distinct()
    )


def nameable() -> Column:
    """Whether an explicit list line `db.name` can name the object."""
    return ~F.col("db").contains(".") & ~F.col("object").contains(".") & ~F.col("object").isin("", "*") & (F.col("db") != "")


def unused_objects(inventory: DataFrame, objects: DataFrame, since: dt.datetime) -> DataFrame:
    """Inventory objects last used before `since`, as distinct exclude-list lines.

    An object without a logged access may be in use and is never proposed; nor
    are names that no explicit list line can hold.
    """
    old = F.coalesce(F.col("last_access_time") < F.lit(since), F.lit(False))
    seen = objects.select(
        trim_spaces("database_name").alias("db"), trim_spaces("table_name").alias("object"),
        kind_label("table_kind").alias("object_type"), old.alias("old"),
    )
    unused = seen.groupBy(*S.IDENTITY).agg(F.every("old").alias("old")).where("old").select(*S.IDENTITY)
    return (
        unused.where(nameable())
        .join(inventory, S.IDENTITY, "left_semi")
        .select(F.concat_ws(".", "db", "object").alias("object"), "object_type")
    )


def write_completed_list(found: DataFrame, replies: DataFrame, pass_number: int, folder: str) -> DataFrame:
    """Store the objects of `with_references` as an include list, and what is wrong with some.

    `<folder>/list` holds the list, `<folder>/unnameable` the objects that no list
    line can name, `<folder>/unfetched` those whose definition cannot be fetched, with
    the error. Returns all of `found`, read back.
    """
    found = write_table(found, f"{folder}/found")
    objects = found.where("object_type IS NOT NULL").select(*S.IDENTITY)
    write_object_list(objects.where(nameable()).select(F.concat_ws(".", "db", "object").alias("object"), "object_type"), f"{folder}/list")
    write_table(objects.where(~nameable()), f"{folder}/unnameable")
    fetched = attach_definitions(objects, replies_for(objects, replies), pass_number)
    write_table(fetched.where("error_message IS NOT NULL").select(*S.IDENTITY, "error_message"), f"{folder}/unfetched")
    return found


def read_written_list(spark: SparkSession, path: str) -> DataFrame:
    return read_object_list_csv(spark, path)


def export_plan(history: DataFrame) -> DataFrame:
    """Latest non-empty definition per object with its relative file path."""
    latest = latest_successes(history, with_text=True).filter(
        F.col("ddl_output").isNotNull() & (F.col("ddl_output") != F.lit(""))
    )
    path = F.concat_ws("/", "db", "object_type", F.concat(F.col("object"), F.lit(".sql")))
    return latest.select(*S.IDENTITY, path.alias("path"), char_length("ddl_output").alias("chars"), "ddl_output")


def _write_files(batches: Iterator[pd.DataFrame], root: str) -> Iterator[pd.DataFrame]:
    from pyarrow import fs as pafs

    if root.startswith("file:"):
        filesystem, base = pafs.LocalFileSystem(), "/" + root[len("file:"):].lstrip("/")
    else:
        filesystem, base = pafs.FileSystem.from_uri(root.replace("s3a://", "s3://", 1))
    for pdf in batches:
        for rel, text in zip(pdf["path"], pdf["ddl_output"]):
            if ".." in rel.split("/"):
                raise ValueError(f"a name leads out of the export folder: {rel!r}")
            target = f"{base.rstrip('/')}/{rel}"
            filesystem.create_dir(target.rsplit("/", 1)[0], recursive=True)
            with filesystem.open_output_stream(target) as out:
                out.write(text.encode("utf-8"))
        yield pdf.drop(columns=["ddl_output"])


def export_definitions(history: DataFrame, out_dir: str) -> DataFrame:
    """Write each object's latest definition to `<out_dir>/<db>/<type>/<name>.sql`.

    Files are written by the executors, each overwriting its target, so a
    retried task rewrites the same files. A name that leads out of the folder
    fails the export. The manifest of written files is
    stored under `<out_dir>/_manifest` and returned.
    """
    import sys

    from ddlharvest.session import pickle_by_value

    pickle_by_value(sys.modules[__name__])
    plan = export_plan(history)
    schema = "db string, object string, object_type string, path string, chars bigint"
    # The file system that Spark itself uses for the folder, also where its path has no scheme.
    root = qualified(history.sparkSession, out_dir)
    manifest = plan.mapInPandas(lambda it: _write_files(it, root), schema)
    return write_table(manifest, f"{out_dir.rstrip('/')}/_manifest")
