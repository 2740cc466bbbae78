"""Read the text tables and run batch functions over them."""

from __future__ import annotations

import posixpath
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` of ``data_dir``: one Parquet file or folder per table."""
    return spark.read.parquet(posixpath.join(data_dir, f"{name}.parquet"))


def partitions(spark: SparkSession) -> int:
    """Partitions of a shuffle whose rows are dealt by hash range."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within this block, Spark deletes the shuffle files of each query as soon as it ends.

    For jobs of many steps that store what later steps read.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)
