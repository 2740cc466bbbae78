"""Tell by a table's files whether something derived from it still holds."""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adplan.sources.readers import table_path


def table_files(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """``path, length, modificationTime`` of each file of a table; none is opened."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(table_path(data_dir, table))
    return files.select("path", "length", "modificationTime")


def fingerprint(spark: SparkSession, data_dir: str, table: str, settings: dict) -> str:
    """Digest of a table's files (path, size, modification time) and of the settings of what is derived from it."""
    files = table_files(spark, data_dir, table)
    found = files.agg(F.count("*"), F.bit_xor(F.xxhash64(*files.columns))).first()
    return hashlib.sha256(json.dumps([*found, settings], sort_keys=True).encode()).hexdigest()
