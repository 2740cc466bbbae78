"""Dense 0-based indices of ids, ordered by frequency, computed without the driver.

``StringIndexer`` collects every label to the driver, which does not hold for
tens of millions of line items. Here ids are range-partitioned by
(weight descending, id ascending) and numbered in two passes: each partition
numbers its own rows, and a per-partition offset (one small row per
partition) turns local numbers into global ones. The ordered frame is
checkpointed first, so both passes see the same partition layout even after a
lost executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adplan.settings import checkpoint_dir


def dense_index(
    ids: DataFrame,
    id_col: str,
    weight_col: str,
    index_col: str = "idx",
    tie_col: str | None = None,
    group_col: str | None = None,
) -> DataFrame:
    """Number distinct ids 0..n-1 by ``weight_col`` descending, ties by ``tie_col`` ascending.

    ``ids`` holds one row per id (per group). ``tie_col`` defaults to
    ``id_col``; strings compare in binary order. With ``group_col``, each
    group is numbered from 0 on its own, in the same single pass. Returns
    ``group_col`` (if any), ``id_col`` and ``index_col`` (int).
    """
    spark = ids.sparkSession
    checkpoint_dir(spark)
    tie = tie_col or id_col
    groups = [group_col] if group_col else []
    order = [F.col(g).asc() for g in groups] + [F.col(weight_col).desc(), F.col(tie).asc()]
    ordered = (
        ids.select(*groups, id_col, weight_col, tie)
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select(
            *groups,
            id_col,
            F.spark_partition_id().alias("_part"),
            F.monotonically_increasing_id().alias("_mid"),
        )
        .checkpoint()
    )
    # Within a partition, monotonically_increasing_id is (partition << 33) + position.
    local = ordered.select(
        *groups,
        id_col,
        "_part",
        (F.col("_mid") - F.shiftleft(F.col("_part").cast("bigint"), 33)).alias("_pos"),
    )
    sizes = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"))
    # One row per partition: bounded by the partition count, so broadcasting is safe.
    numbered = local.join(F.broadcast(offsets), "_part").select(
        *groups, id_col, (F.col("_offset") + F.col("_pos")).alias("_global")
    )
    if not group_col:
        return numbered.select(id_col, F.col("_global").cast("int").alias(index_col))
    # Groups are contiguous in the order; each starts at its smallest global number.
    starts = numbered.groupBy(group_col).agg(F.min("_global").alias("_start"))
    # One row per group (a handful of sides), so broadcasting is safe.
    return numbered.join(F.broadcast(starts), group_col).select(
        group_col, id_col, (F.col("_global") - F.col("_start")).cast("int").alias(index_col)
    )


def index_both_sides(pairs: DataFrame, entity_col: str, tactic_col: str = "tactic") -> DataFrame:
    """Index the entities and the tactics of an interaction table in one pass.

    Each side is numbered from 0 by the number of pairs holding the id,
    descending; ties go by the id written as text, ascending in binary order
    (so advertiser "10" precedes "2"). Returns ``side`` ('entity' or
    'tactic'), ``key`` (the id as text) and ``idx``.
    """
    entities = pairs.groupBy(F.col(entity_col).cast("string").alias("key")).agg(
        F.count(F.lit(1)).alias("_weight")
    ).withColumn("side", F.lit("entity"))
    tactics = pairs.groupBy(F.col(tactic_col).cast("string").alias("key")).agg(
        F.count(F.lit(1)).alias("_weight")
    ).withColumn("side", F.lit("tactic"))
    return dense_index(entities.unionByName(tactics), "key", "_weight", "idx", group_col="side")
