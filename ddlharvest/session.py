"""Session settings and the shared work folder.

Jobs that must cut lineage or stage intermediate tables write under the folder
the cluster names in `spark.checkpoint.dir`. A local folder is made only when
that setting is unset, which happens in tests and single-machine runs.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings this engine relies on: adaptive execution re-plans joins from
# runtime sizes, coalesces small shuffle partitions and splits skewed ones;
# streaming state (one entry per object for status streams) lives in RocksDB
# on local disk with changelog checkpoints rather than in executor memory.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.compression.codec": "zstd",
}


def build_session(master: str | None = None, app_name: str = "ddlharvest", **conf: str) -> SparkSession:
    """A session with the settings above; extra settings override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    quiet = {"spark.ui.enabled": "false", "spark.ui.showConsoleProgress": "false"}
    for key, value in {**RECOMMENDED_CONF, **quiet, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    work_dir(spark)
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder, set to a fresh local folder only when unset."""
    current = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if current:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(current)
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        # Executors would each write to a disk of their own.
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="ddlharvest-")
    spark.conf.set("spark.checkpoint.dir", local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def pickle_by_value(*modules) -> None:
    """Ship these modules' code inside the tasks that use them.

    Functions run on executors (Arrow-batched per-partition code) are then
    serialised by value, so executors need no installed copy of the package.
    """
    from pyspark import cloudpickle

    for module in modules:
        cloudpickle.register_pickle_by_value(module)


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the work folder."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
