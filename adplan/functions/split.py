"""Stable hash splits that do not depend on partitioning or row order.

``randomSplit`` draws per partition, so the same rows split differently when
the input is repartitioned. Here a row's side is a pure function of its key:
the first 8 hex digits of ``md5("<seed>|<key parts joined by |>")``, read as an
unsigned number, modulo 100. Buckets at or above the training share are held
out.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adplan.settings import SEED, TRAIN_PERCENT


def hash_of(*keys: Column | str, seed: int = SEED) -> Column:
    """Unsigned 32-bit hash of the key columns."""
    parts = [F.lit(str(seed))] + [F.col(k) if isinstance(k, str) else k for k in keys]
    digest = F.md5(F.concat_ws("|", *[p.cast("string") for p in parts]))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def bucket_of(*keys: Column | str, seed: int = SEED) -> Column:
    """Hash bucket 0..99 of the key columns."""
    return (hash_of(*keys, seed=seed) % 100).cast("int")


def is_test_column(*keys: Column | str, seed: int = SEED, train_percent: int = TRAIN_PERCENT) -> Column:
    """True for held-out rows: hash bucket >= train_percent."""
    return bucket_of(*keys, seed=seed) >= F.lit(train_percent)
