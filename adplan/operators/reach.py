"""Audience reach per tactic.

Keyword reach is measured per raw spelling. A cleaned keyword's reach is the
sum over the spellings that the scoped history actually uses; spellings the
history never uses do not count, even when they clean to a used tactic.
Segment reach is the latest measurement per segment, never a sum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adplan.functions.text import clean_keyword


def used_spellings(kw_setups: DataFrame, scope: tuple[str, ...] = ()) -> DataFrame:
    """Distinct non-null raw keyword spellings of the keyword setups, apart for each value of ``scope``."""
    return (
        kw_setups.select(*scope, F.explode("keywords").alias("keywords"))
        .where(F.col("keywords").isNotNull())
        .distinct()
    )


def reach_in_history(kw_reach: DataFrame, kw_setups: DataFrame) -> DataFrame:
    """Reach rows whose raw spelling occurs exactly in the setups, with their tactic.

    A left semi join: each reach row appears at most once whatever the number
    of uses. Spark broadcasts the smaller side when its measured size is under
    the broadcast threshold and shuffles both sides otherwise.
    """
    return kw_reach.join(used_spellings(kw_setups), "keywords", "left_semi").select(
        "keywords", "user_reach", "measured_at", clean_keyword("keywords").alias("tactic")
    )


def keyword_reach(kw_reach: DataFrame, kw_setups: DataFrame) -> DataFrame:
    """Reach per cleaned keyword: every used spelling and measurement summed.

    Null reach is ignored; a tactic whose rows are all null gets 0.
    """
    return (
        reach_in_history(kw_reach, kw_setups)
        .groupBy("tactic")
        .agg(F.coalesce(F.sum("user_reach"), F.lit(0)).cast("bigint").alias("user_reach"))
    )


def keyword_reach_by_category(kw_reach: DataFrame, kw_setups: DataFrame) -> DataFrame:
    """``keyword_reach`` within each ``camp_category``: only the spellings used there count."""
    return (
        kw_reach.join(used_spellings(kw_setups, ("camp_category",)), "keywords")
        .groupBy("camp_category", clean_keyword("keywords").alias("tactic"))
        .agg(F.coalesce(F.sum("user_reach"), F.lit(0)).cast("bigint").alias("user_reach"))
    )


def segment_reach(seg_reach: DataFrame) -> DataFrame:
    """Current reach per segment: the row with the latest ``measured_at`` wins.

    A null latest reach stays null even when an older row has a value. The
    winner is picked with ``max_by`` over a struct, which aggregates partially
    on the map side and needs no window.
    """
    latest = F.max_by(F.struct("user_reach", "measured_at"), "measured_at")
    return (
        seg_reach.groupBy(F.col("user_segment").alias("tactic"))
        .agg(latest.alias("latest"))
        .select("tactic", "latest.user_reach", "latest.measured_at")
    )


def tactic_reach(kind: str, reach: DataFrame, setups: DataFrame) -> DataFrame:
    """(tactic, user_reach) for a kind: summed keyword reach or current segment reach."""
    if kind == "keyword":
        return keyword_reach(reach, setups)
    return segment_reach(reach).select("tactic", "user_reach")
