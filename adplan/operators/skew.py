"""Joins on keys that very many rows share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of one key that a task should join.
ROWS_PER_TASK = 100_000


def split_join(rows: DataFrame, other: DataFrame, keys: list[str], how: str = "inner", rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Join ``rows`` with ``other`` on ``keys``, dealing the rows of a popular key to several tasks.

    Each of these tasks gets a copy of what ``other`` holds for the key, so
    that should be little. ``how`` is ``inner`` or ``left``. ``rows`` is read
    twice, the first time for its keys only.
    """
    parts = F.ceil(F.count("*") / rows_per_task).cast("int")
    # One row at most for every ``rows_per_task`` rows, so it is small enough to send to all tasks.
    popular = F.broadcast(rows.groupBy(*keys).agg(parts.alias("_parts")).where("_parts > 1"))
    known = F.coalesce("_parts", F.lit(1))
    dealt = rows.join(popular, keys, "left").withColumn("_part", F.pmod(F.xxhash64(*rows.columns), known).cast("int")).drop("_parts")
    copies = other.join(popular, keys, "left").withColumn("_part", F.explode(F.sequence(F.lit(0), known - 1))).drop("_parts")
    return dealt.join(copies, [*keys, "_part"], how).drop("_part")
