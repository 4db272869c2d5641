"""The migration history: an append-only log partitioned by pass number.

A store is either a folder (Parquet by default) or a catalog table name with
two or three parts. Folder stores keep their data in a version folder named by
a small `_current` pointer file, tables keep each pass in a partition with a
location of its own. Compaction can so write a new folder, check it, and switch
readers to it in one step while old files stay in place.

A folder that replaces another one records which files it took over. Rows that an
append puts into the old folder after that are carried over, by the append itself
or by the compaction, whichever ends last. Their files and those of compactions are
named `packed-...`, so a stream that takes only the files of appends sees each row
once, wherever it lies.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ddlharvest import schemas as S
from ddlharvest.sources.files import copy_file, data_files, has_data_files, path_exists, read_text, write_text

POINTER = "_current"
FIRST_VERSION = "v0"
REPLACES = "_replaces"
PACKED = "packed"


def carry_over(spark: SparkSession, old: str, current: Callable[[], str]) -> None:
    """Copy what arrived in `old` after it was replaced into the folder that readers use.

    `current` tells that folder. Copies have fixed names, so repeating this, even at
    the same time, adds nothing.
    """
    while (target := current()) != old:
        taken, folder = set(), target
        while folder != old:
            record = read_text(spark, f"{folder}/{REPLACES}")
            if record is None:
                raise ValueError(f"{target} does not replace {old}")
            folder, *files = record.split("\n")
            taken.update(files)
        for file in data_files(spark, old):
            parent, _, name = file.rpartition("/")
            packed = "/".join(filter(None, (parent, name if name.startswith(PACKED) else f"{PACKED}-{name}")))
            if not {file, packed} & taken and not path_exists(spark, f"{target}/{packed}"):
                copy_file(spark, f"{old}/{file}", f"{target}/{packed}")
        if current() == target:
            return


@dataclass(frozen=True)
class HistoryStore:
    """Where the history lives.

    `location` is a folder; `table` a catalog name such as `ns.history` or
    `catalog.ns.history` (the session's current catalog is never switched).
    Exactly one of them is given.
    """

    location: str | None = None
    table: str | None = None
    fmt: str = "parquet"

    def __post_init__(self) -> None:
        if (self.location is None) == (self.table is None):
            raise ValueError("give exactly one of location or table")

    # -- locating -------------------------------------------------------
    def data_path(self, spark: SparkSession) -> str:
        root = self.location.rstrip("/")
        version = (read_text(spark, f"{root}/{POINTER}") or FIRST_VERSION).strip()
        return f"{root}/{version}"

    def table_root(self, spark: SparkSession) -> str:
        """The folder of a table, under which its partitions lie."""
        return _location(spark.sql(f"DESCRIBE TABLE EXTENDED {self.table}"))

    def partition_path(self, spark: SparkSession, pass_number: int) -> str:
        return _location(spark.sql(f"DESCRIBE TABLE EXTENDED {self.table} PARTITION (pass_number = {int(pass_number)})"))

    def partition_paths(self, spark: SparkSession) -> dict[int, str]:
        """Where each pass of a table lies, nothing before the table exists."""
        if not self.exists(spark):
            return {}
        names = [r["partition"].split("=", 1)[1] for r in spark.sql(f"SHOW PARTITIONS {self.table}").collect()]
        return {int(p): self.partition_path(spark, int(p)) for p in names if p.lstrip("-").isdigit()}

    def exists(self, spark: SparkSession) -> bool:
        if self.table is not None:
            return spark.catalog.tableExists(self.table)
        return has_data_files(spark, self.data_path(spark))

    # -- reading --------------------------------------------------------
    def read(self, spark: SparkSession) -> DataFrame:
        """Every stored row with the declared ten columns, empty when missing."""
        if not self.exists(spark):
            return spark.createDataFrame([], S.HISTORY)
        if self.table is not None:
            return spark.table(self.table).select(*S.HISTORY_COLUMNS)
        reader = spark.read.schema(S.HISTORY).format(self.fmt)
        return reader.load(self.data_path(spark)).select(*S.HISTORY_COLUMNS)

    def pass_partitions(self, spark: SparkSession) -> list[int] | None:
        """Pass numbers present as partition folders, or None for table stores."""
        if self.table is not None:
            return None
        jvm = spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.data_path(spark))
        fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(path):
            return []
        found = []
        for status in fs.listStatus(path):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith("pass_number="):
                value = name.split("=", 1)[1]
                if value.lstrip("-").isdigit():
                    found.append(int(value))
        return sorted(found)

    def next_pass(self, spark: SparkSession, process: str = S.EXTRACTION) -> int:
        """1 + the highest pass holding a row of `process`, or 0 when none does.

        On a folder store the pass folders are listed and probed from the
        highest down, each probe reading one partition until a row of the
        process turns up, instead of scanning the whole history.
        """
        passes = self.pass_partitions(spark)
        history = self.read(spark)
        if passes is None:
            top = history.filter(F.col("process") == F.lit(process)).agg(F.max("pass_number")).first()[0]
            return 0 if top is None else int(top) + 1
        for p in reversed(passes):
            probe = read_pass(history, p).filter(F.col("process") == F.lit(process)).limit(1)
            if not probe.isEmpty():
                return p + 1
        return 0

    # -- writing --------------------------------------------------------
    def ensure_namespace(self, spark: SparkSession) -> None:
        if self.table is None:
            return
        parts = self.table.split(".")
        if len(parts) < 2:
            return
        namespace = ".".join(f"`{p.strip('`')}`" for p in parts[:-1])
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace}")

    def append(
        self, rows: DataFrame, pass_number: int | None = None, max_records_per_file: int = 1_000_000
    ) -> None:
        """Append stamped rows, matching columns by name, partitioned by pass.

        When all rows belong to one known pass (every run's case) a folder
        store writes them straight into that pass's partition folder, so the
        writer needs no per-task sort by partition value.
        """
        spark = rows.sparkSession
        out = rows.select(*[F.col(c).cast(S.HISTORY[c].dataType).alias(c) for c in S.HISTORY_COLUMNS])
        if self.table is None:
            version = self.data_path(spark)
            one_pass = pass_number is not None
            writer = (out.drop("pass_number") if one_pass else out).write.mode("append").format(self.fmt).option("maxRecordsPerFile", max_records_per_file)
            if one_pass:
                writer.save(f"{version}/pass_number={int(pass_number)}")
            else:
                writer.partitionBy("pass_number").save(version)
            carry_over(spark, version, lambda: self.data_path(spark))
            return
        self.ensure_namespace(spark)
        before = self.partition_paths(spark)
        writer = (
            out.write.mode("append")
            .format(self.fmt)
            .partitionBy("pass_number")
            .option("maxRecordsPerFile", max_records_per_file)
        )
        writer.saveAsTable(self.table)
        root = self.table_root(spark)
        for p, path in self.partition_paths(spark).items():
            # A partition that this append meant to create lay in its usual place.
            old = before.get(p, f"{root}/pass_number={p}")
            if path != old:
                carry_over(spark, old, lambda p=p: self.partition_path(spark, p))

    def switch_to(self, spark: SparkSession, version: str) -> None:
        write_text(spark, f"{self.location.rstrip('/')}/{POINTER}", version)

    def new_version_name(self) -> str:
        return f"v-{uuid.uuid4().hex[:12]}"


def _location(described: DataFrame) -> str:
    """The first location in a description: the partition's own, if one is described."""
    return next(r["data_type"] for r in described.collect() if r["col_name"] == "Location").rstrip("/")


def read_pass(history: DataFrame, pass_number: int) -> DataFrame:
    """Rows of one pass; on a partitioned store only that folder is scanned."""
    return history.filter(F.col("pass_number") == F.lit(pass_number))
