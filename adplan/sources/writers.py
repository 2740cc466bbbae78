"""Write job outputs as Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adplan.sources.versions import new_version, publish


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Store ``df`` as the new version of the table at ``path`` and return what was stored.

    A failed write leaves the version before live, and results read from
    earlier versions stay readable. Rows are dealt by the partition columns
    first, so each folder gets few files and a large one is still split.
    """
    version = new_version(path)
    # Spark reads an empty partition value back as null, so folders are named after
    # derived keys and the files keep the columns themselves.
    keys = {f"{c}_key": F.when(F.col(c).isNull(), "none").otherwise(F.concat(F.lit("is "), F.col(c).cast("string"))) for c in partition_by or []}
    writer = (df.withColumns(keys).hint("rebalance", *keys) if keys else df).write
    if keys:
        writer = writer.partitionBy(*keys)
    writer.parquet(version)
    publish(df.sparkSession, version)
    return df.sparkSession.read.schema(df.schema).parquet(version).select(*df.columns)
