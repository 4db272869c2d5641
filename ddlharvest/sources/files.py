"""Small file-system helpers that go through Hadoop, so they work on any store."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def qualified(spark: SparkSession, path: str) -> str:
    """`path` with the scheme and authority of the file system Spark would use for it."""
    fs, p = _fs_path(spark, path)
    return fs.makeQualified(p).toString()


def has_data_files(spark: SparkSession, path: str) -> bool:
    """True when `path` holds at least one non-hidden file at any depth."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return False
    files = fs.listFiles(p, True)
    while files.hasNext():
        name = files.next().getPath().getName()
        if not name.startswith(("_", ".")):
            return True
    return False


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (overwriting), e.g. a pointer or marker."""
    fs, p = _fs_path(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def data_files(spark: SparkSession, folder: str) -> list[str]:
    """Paths of the files under `folder` that readers see, relative to it."""
    fs, p = _fs_path(spark, folder)
    if not fs.exists(p):
        return []
    root, found, files = fs.makeQualified(p).toUri().getPath(), [], fs.listFiles(p, True)
    while files.hasNext():
        path = files.next().getPath().toUri().getPath()[len(root) :].lstrip("/")
        if not any(part.startswith(("_", ".")) for part in path.split("/")):
            found.append(path)
    return sorted(found)


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    """Copy one file; readers see it whole or not at all."""
    fs, p = _fs_path(spark, target)
    from_fs, from_path = _fs_path(spark, source)
    jvm = spark.sparkContext._jvm
    part = jvm.org.apache.hadoop.fs.Path(p.getParent(), f".{p.getName()}.{uuid.uuid4().hex}")
    jvm.org.apache.hadoop.fs.FileUtil.copy(from_fs, from_path, fs, part, False, spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.rename(part, p) and not fs.exists(p):
        raise OSError(f"could not create {target}")
