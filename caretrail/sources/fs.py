"""Small file-system helpers over Hadoop's FileSystem API.

They touch only metadata (existence checks, listing, small commit records),
so they work the same on HDFS, object stores and local disk.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    return jvm.org.apache.hadoop.fs.Path(path)


def _fs(spark: SparkSession, path: str):
    jpath = _jvm_path(spark, path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the direct children of a folder; empty if it does not exist."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(jpath))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file in one step; fails if it already exists (no silent overwrite).

    The text is written under a temporary name first, so no reader ever sees a part of it.
    """
    fs, target = _fs(spark, path)
    if fs.exists(target):
        raise FileExistsError(path)
    jpath = _jvm_path(spark, f"{path}.{uuid.uuid4().hex}.tmp")
    stream = fs.create(jpath, False)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()
    if not fs.rename(jpath, target):
        raise FileExistsError(path)


def read_text(spark: SparkSession, path: str) -> str:
    fs, jpath = _fs(spark, path)
    stream = fs.open(jpath)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())


def data_files(spark: SparkSession, path: str) -> dict[str, str]:
    """Every data file at or below a path, with a text that changes whenever the file does.

    The text is made of the columns that ``file_version`` reads, so the rows of
    a file can be told from those of its earlier contents.
    """
    rows = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
            .select("path", file_version().alias("version")).collect())
    return {row["path"]: row["version"] for row in rows}


def file_version() -> Column:
    """Path, length and modification time of the file that a row was read from."""
    return F.concat_ws("|", "_metadata.file_path", "_metadata.file_size", F.unix_millis("_metadata.file_modification_time"))


def fingerprint(spark: SparkSession, path: str) -> str | None:
    """A text that changes whenever a file at or below the path does; None if there is no such path."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return None
    status = fs.getFileStatus(jpath)
    if not status.isDirectory():
        return f"{status.getLen()}|{status.getModificationTime()}"
    return hashlib.sha256("\n".join(sorted(data_files(spark, path).values())).encode()).hexdigest()
