"""Keep the latest setup per line item in a stored current table.

A merge compares each incoming setup with the stored one by ``setup_at``: a
later setup replaces the stored row, an earlier one (a late arrival) never
does, and merging the same rows again changes nothing. Rows equal in
(line_item_id, setup_at) are copies, so the winner is unique.

The table lies in buckets by hash of the key. A merge rewrites only the
buckets that its rows fall into.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adplan.sources.versions import live_version, new_version, publish

#: Buckets of a new table; a table keeps the number that it was made with.
BUCKETS = 32


def latest_per_key(rows: DataFrame, key: str = "line_item_id", order: str = "setup_at") -> DataFrame:
    """The row with the greatest ``order`` per ``key``.

    ``max_by`` over a struct of the row aggregates partially on the map side,
    so a hot key is reduced before the shuffle and never gathered into one
    task as a whole group.
    """
    cols = [c for c in rows.columns if c != key]
    return (
        rows.groupBy(key)
        .agg(F.max_by(F.struct(*cols), F.col(order)).alias("_row"))
        .select(key, *[F.col(f"_row.{c}").alias(c) for c in cols])
        .select(*rows.columns)
    )


def _buckets(spark: SparkSession, table_dir: str) -> tuple[int, dict[int, str]]:
    """How many buckets the current table has, and where those that hold rows lie."""
    current = live_version(spark, table_dir)
    if current is None:
        return 0, {}
    rows = spark.read.parquet(posixpath.join(current, "buckets")).collect()
    return rows[0]["of"], {r["bucket"]: r["folder"] for r in rows if r["folder"]}


def _read_buckets(spark: SparkSession, schema: T.StructType, folders: list[str]) -> DataFrame:
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def current_table(spark: SparkSession, table_dir: str, schema: T.StructType) -> DataFrame:
    """The table under ``table_dir`` as it is now; empty before the first merge."""
    return _read_buckets(spark, schema, list(_buckets(spark, table_dir)[1].values()))


def merge_latest(
    spark: SparkSession,
    incoming: DataFrame,
    table_dir: str,
    schema: T.StructType,
    key: str = "line_item_id",
    order: str = "setup_at",
    buckets: int = BUCKETS,
) -> DataFrame:
    """Merge ``incoming`` rows into the current table under ``table_dir`` and return the new table.

    The row with the greatest ``order`` per ``key`` wins.

    The table is a folder of versions; ``_CURRENT`` names the live one. A
    version holds the buckets that its merge wrote and a list of where every
    bucket lies, in this version or an earlier one. Readers of an old version
    are never disturbed, and a failed merge leaves the old version live.
    """
    known, folders = _buckets(spark, table_dir)
    buckets = known or buckets
    bucket = F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")
    incoming = incoming.select(*schema.fieldNames())
    touched = [r[0] for r in incoming.select(bucket).distinct().collect()]
    stored = _read_buckets(spark, schema, [folders[b] for b in touched if b in folders])
    version = new_version(table_dir)
    merged = latest_per_key(stored.unionByName(incoming), key, order).withColumn("bucket", bucket)
    merged.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(version)
    folders |= {b: posixpath.join(version, f"bucket={b}") for b in touched}
    listed = [(b, buckets, folders.get(b)) for b in range(buckets)]
    spark.createDataFrame(listed, "bucket int, of int, folder string").coalesce(1).write.parquet(posixpath.join(version, "buckets"))
    publish(spark, version)
    return _read_buckets(spark, schema, list(folders.values()))
