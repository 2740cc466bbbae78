"""Setup history: explode setups into tactic uses and derive interaction pairs.

Kinds and paths:

* kind ``keyword`` reads keyword setups and cleans each keyword into a tactic;
  kind ``segment`` reads segment setups and keeps segments unchanged, so case
  and trailing spaces make different segments.
* path ``warm`` pairs a tactic with its line item; path ``cold`` pairs it with
  the advertiser, for line items that have no history yet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adplan.functions.text import clean_keyword

KINDS = ("keyword", "segment")
PATHS = ("warm", "cold")
ARRAY_COLUMN = {"keyword": "keywords", "segment": "segments"}
ELEMENT_COLUMN = {"keyword": "keyword", "segment": "segment"}
ENTITY_COLUMN = {"warm": "line_item_id", "cold": "advertiser_id"}


def tactic_of(kind: str, element: Column | str) -> Column:
    """Tactic text of one setup element: cleaned for keywords, unchanged for segments."""
    col = F.col(element) if isinstance(element, str) else element
    return clean_keyword(col) if kind == "keyword" else col


def filter_category(setups: DataFrame, category: str | None) -> DataFrame:
    """Setups of one campaign category, matched exactly; ``None`` keeps all.

    Case and spaces matter and a null category never matches. As a plain
    equality it is pushed into the Parquet scan, which skips the files of other
    categories when the history is stored by category.
    """
    if category is None:
        return setups
    return setups.where(F.col("camp_category") == F.lit(category))


def explode_setups(setups: DataFrame, kind: str) -> DataFrame:
    """One row per element of each setup's array, keeping repeats and null elements.

    A null or empty array gives exactly one row with a null element.
    """
    array_col, element_col = ARRAY_COLUMN[kind], ELEMENT_COLUMN[kind]
    return setups.select(
        "line_item_id",
        "advertiser_id",
        "camp_category",
        F.explode_outer(array_col).alias(element_col),
        "setup_at",
    )


def drop_copies(setups: DataFrame) -> DataFrame:
    """Count exact copy rows once.

    Rows equal in (line_item_id, setup_at) are equal in every column, so a
    whole-row ``distinct`` removes exactly the copies. It runs as a hash
    aggregate with map-side partial aggregation, where a key-only
    ``dropDuplicates`` would need a sort-based ``first`` over the arrays.
    """
    return setups.distinct()


def history(setups: DataFrame, kind: str) -> DataFrame:
    """The tactic-use history: copies dropped, arrays exploded, tactic attached.

    Keyword histories carry both the raw ``keyword`` and the cleaned ``tactic``;
    segment histories carry the ``segment`` unchanged.
    """
    exploded = explode_setups(drop_copies(setups), kind)
    if kind == "keyword":
        return exploded.select(
            "line_item_id",
            "advertiser_id",
            "camp_category",
            "keyword",
            clean_keyword("keyword").alias("tactic"),
            "setup_at",
        )
    return exploded


def tactic_uses(setups: DataFrame, kind: str, scope: tuple[str, ...] = ()) -> DataFrame:
    """(line_item_id, advertiser_id, tactic) per non-null setup element, with the ``scope`` columns.

    Null elements and null or empty arrays give no row. Columns are pruned
    before the explode so the scan reads only what is needed.
    """
    array_col = ARRAY_COLUMN[kind]
    uses = setups.select(*scope, "line_item_id", "advertiser_id", F.explode(array_col).alias("element"))
    return uses.where(F.col("element").isNotNull()).select(
        *scope, "line_item_id", "advertiser_id", tactic_of(kind, "element").alias("tactic")
    )


def pair_uses(setups: DataFrame, kind: str, path: str, scope: tuple[str, ...] = ()) -> DataFrame:
    """(entity, tactic) of each tactic use, repeats included, with the ``scope`` columns.

    The cold path skips rows without an advertiser.
    """
    uses = tactic_uses(setups, kind, scope)
    if path == "cold":
        uses = uses.where(F.col("advertiser_id").isNotNull())
    return uses.select(*scope, ENTITY_COLUMN[path], "tactic")


def interactions(setups: DataFrame, kind: str, path: str, scope: tuple[str, ...] = ()) -> DataFrame:
    """Distinct (entity, tactic) pairs, each rated 1.0; apart for each value of ``scope``.

    How often a pair occurs is not kept. ``distinct`` aggregates partially
    before the shuffle, so a hot entity or tactic is combined on the map side.
    """
    return pair_uses(setups, kind, path, scope).distinct().withColumn("rating", F.lit(1.0))


def entity_text(path: str) -> Column:
    """The entity of a path as text: the line item id, or the advertiser id in decimal."""
    return F.col(ENTITY_COLUMN[path]).cast("string")


def existing_tactics(setups: DataFrame, kind: str, scope: tuple[str, ...] = ()) -> DataFrame:
    """Tactics each line item already uses, over its whole history; apart for each value of ``scope``."""
    return tactic_uses(setups, kind, scope).select(*scope, "line_item_id", "tactic").distinct()


def known_entities(setups: DataFrame, scope: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Distinct known line items and known (non-null) advertisers, apart for each value of ``scope``.

    A line item whose only setup has a null or empty array is still known.
    """
    line_items = setups.select(*scope, "line_item_id").distinct()
    advertisers = setups.where(F.col("advertiser_id").isNotNull()).select(*scope, "advertiser_id").distinct()
    return line_items, advertisers
