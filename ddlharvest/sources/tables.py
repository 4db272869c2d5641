"""Readers for the engine's inputs, always with declared schemas.

A run's inputs are a catalog snapshot (`source_databases`, `source_objects`),
the source's recorded definition replies (`source_replies`), its request log
(`source_requests`), the include and
exclude lists (`include_lines`, `exclude_lines`) and the migration history.
Snapshots are Parquet tables named `<folder>/<table>.parquet`; a live catalog
can be read through JDBC instead (`read_catalog_jdbc`), and lists can come
from CSV files (`read_object_list_csv`).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ddlharvest import schemas as S
from ddlharvest.functions.names import blank
from ddlharvest.sources.files import path_exists

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "source_databases": S.SOURCE_DATABASES,
    "source_objects": S.SOURCE_OBJECTS,
    "source_replies": S.SOURCE_REPLIES,
    "source_requests": S.SOURCE_REQUESTS,
    "include_lines": S.OBJECT_LIST_LINES,
    "exclude_lines": S.OBJECT_LIST_LINES,
    "migration_history": S.HISTORY,
}


def empty(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


# Tables that may not exist yet; a missing catalog or reply table is an error.
OPTIONAL = ("include_lines", "exclude_lines", "migration_history")


def read_table(spark: SparkSession, path: str, schema: T.StructType, optional: bool = True) -> DataFrame:
    """Read Parquet at `path` with a declared schema; a missing `optional` path is empty."""
    if not path_exists(spark, path):
        if not optional:
            raise FileNotFoundError(f"no table at {path}")
        return empty(spark, schema)
    return spark.read.schema(schema).parquet(path)


@dataclass(frozen=True)
class SourceTables:
    """The snapshot tables of one warehouse, stored as `<folder>/<name>.parquet`."""

    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}.parquet"

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return read_table(spark, self.path(name), TABLE_SCHEMAS[name], optional=name in OPTIONAL)

    def databases(self, spark: SparkSession) -> DataFrame:
        return self.read(spark, "source_databases")

    def objects(self, spark: SparkSession) -> DataFrame:
        return self.read(spark, "source_objects")

    def replies(self, spark: SparkSession) -> DataFrame:
        return self.read(spark, "source_replies")

    def requests(self, spark: SparkSession) -> DataFrame:
        return self.read(spark, "source_requests")

    def lines(self, spark: SparkSession, which: str) -> DataFrame:
        if which not in ("include", "exclude"):
            raise ValueError(f"list must be 'include' or 'exclude', not {which!r}")
        return self.read(spark, f"{which}_lines")

    def history(self, spark: SparkSession) -> DataFrame:
        return self.read(spark, "migration_history")


def scan_source_catalog(objects: DataFrame) -> DataFrame:
    """The object catalog's three identifying columns, every row unchanged."""
    return objects.select("database_name", "table_name", "table_kind")


def read_object_list(lines: DataFrame | None, spark: SparkSession | None = None) -> DataFrame:
    """List lines as stored, without blank lines.

    A line is blank when both the object and the type are NULL or only spaces.
    `None` stands for "no list given" and yields an empty list.
    """
    if lines is None:
        if spark is None:
            raise ValueError("a session is needed to build an empty list")
        return empty(spark, S.OBJECT_LIST_LINES)
    return lines.select("line_no", "object", "object_type").filter(
        ~(blank("object") & blank("object_type"))
    )


def read_object_list_csv(spark: SparkSession, path: str | None) -> DataFrame:
    """Read a CSV list with header `object,object_type`.

    The header is matched by name, so swapped columns are caught, and blank
    lines are skipped. `line_no` is a unique number that follows the order of
    the file (not the physical line number). No path gives an empty list.
    """
    if not path:
        return empty(spark, S.OBJECT_LIST_LINES)
    raw = spark.read.csv(
        path,
        schema=S.OBJECT_LIST_CSV,
        header=True,
        enforceSchema=False,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        multiLine=True,
        escape='"',
    )
    numbered = raw.select(F.monotonically_increasing_id().alias("line_no"), "object", "object_type")
    return read_object_list(numbered)


def kind_predicates(column: str = "table_kind", kinds: tuple[str, ...] = ("T", "V", "M", "P", "F")) -> list[str]:
    """One JDBC predicate per kind plus one for every other kind, covering all rows."""
    listed = ", ".join(f"'{k}'" for k in kinds)
    return [f"{column} = '{k}'" for k in kinds] + [f"({column} NOT IN ({listed}) OR {column} IS NULL)"]


def read_catalog_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    predicates: list[str] | None = None,
) -> DataFrame:
    """Read a catalog view over JDBC, split into one partition per predicate.

    Pass `predicates` such as one `TableKind = 'T'` clause per kind to read in
    parallel; column selections and filters on the result are pushed down.
    """
    props = dict(properties or {})
    if predicates:
        return spark.read.jdbc(url, table, predicates=predicates, properties=props)
    return spark.read.format("jdbc").options(url=url, dbtable=table, **props).load()
