"""Versioned folders: a new version is written beside the old one, then a pointer file switches to it."""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import SparkSession

POINTER = "_CURRENT"


def new_version(folder: str) -> str:
    """A folder for the next version; nothing refers to it until ``publish`` does."""
    return posixpath.join(folder, f"v-{uuid.uuid4().hex}")


def _path(spark: SparkSession, path: str):
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)


def publish(spark: SparkSession, version: str) -> None:
    """Make ``version`` the live one of its folder.

    The pointer is written under a new name and renamed over the old one, so
    a crash leaves either the old pointer or the new one, never part of one.
    """
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    folder, name = posixpath.split(version)
    written = _path(spark, f"{version}.pointer")
    out = written.getFileSystem(conf).create(written, False)
    try:
        out.write(bytearray(name.encode()))
    finally:
        out.close()
    rename = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(written.getFileSystem(conf).getUri(), conf)
    files.rename(written, _path(spark, posixpath.join(folder, POINTER)), options)


def live_version(spark: SparkSession, folder: str) -> str | None:
    """The live version of a folder, or None before the first one; a damaged pointer is an error."""
    pointer = _path(spark, posixpath.join(folder, POINTER))
    fs = pointer.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(pointer):
        return None
    stream = fs.open(pointer)
    try:
        name = bytes(stream.readAllBytes()).decode().strip()
    finally:
        stream.close()
    if not name:
        raise RuntimeError(f"{pointer} is empty; write the name of the version to use into it")
    return posixpath.join(folder, name)
