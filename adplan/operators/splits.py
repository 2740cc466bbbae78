"""Stable training and hold-out marks for interaction pairs and model samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adplan.functions.split import is_test_column
from adplan.operators.history import ENTITY_COLUMN, entity_text


def split_pairs(pairs: DataFrame, path: str) -> DataFrame:
    """Mark each (entity, tactic) pair: ``is_test`` from the hash of "42|entity|tactic".

    The entity is hashed as text (advertisers in decimal), so the mark depends
    only on the pair, never on partitioning or row order.
    """
    entity = ENTITY_COLUMN[path]
    return pairs.withColumn("is_test", is_test_column(entity_text(path), F.col("tactic")))


def split_samples(samples: DataFrame) -> DataFrame:
    """Mark each sample: ``is_test`` from the hash of "42|sample_id"."""
    return samples.withColumn("is_test", is_test_column(F.col("sample_id").cast("string")))
