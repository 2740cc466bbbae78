"""The known tactic that a misspelled one most likely means.

Two texts within ``d`` edits become equal once each loses up to ``d`` of its
characters. So both sides are joined on what is left of them, and only pairs
that meet there have their distance computed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most edits in a correction, and the characters that a tactic needs for each.
MAX_EDITS = 2
LENGTH_PER_EDIT = 4
#: Characters at each end of a shortened text that are joined on, so that long texts have no more keys than others.
END = 16


def _edits(length: Column) -> Column:
    """Edits allowed for a tactic of this length."""
    return F.least(F.lit(MAX_EDITS), F.floor(length / LENGTH_PER_EDIT)).cast("int")


def _one_less(texts: Column) -> Column:
    """The texts, and each of them without any one character."""

    def without_one(text: Column) -> Column:
        cuts = F.sequence(F.lit(0), F.length(text))
        return F.transform(cuts, lambda at: F.concat(F.substring(text, F.lit(1), at), F.substring(text, at + 2, F.length(text))))

    return F.array_distinct(F.flatten(F.transform(texts, without_one)))


def _keys(text: Column, edits: Column) -> Column:
    """Hashes of both ends of the text after losing up to ``edits`` characters."""
    kept = END + MAX_EDITS
    short = F.when(F.length(text) > 2 * kept, F.concat(F.left(text, F.lit(kept)), F.right(text, F.lit(kept)))).otherwise(text)
    left = F.when(edits > 1, _one_less(_one_less(F.array(short)))).when(edits > 0, _one_less(F.array(short)))
    return F.array_distinct(F.transform(left, lambda x: F.xxhash64(F.left(x, F.lit(END)), F.right(x, F.lit(END)))))


def nearest_spellings(tactics: DataFrame, known: DataFrame) -> DataFrame:
    """``tactic, correction, distance, user_reach``: the closest known tactic, if any is close enough.

    ``tactics`` holds ``tactic`` and ``known`` holds ``tactic`` and
    ``user_reach``, each tactic once. A correction takes at most two edits and
    at most one for every four characters of the tactic. The fewest edits win,
    then the largest reach, then binary order.
    """
    length = F.length("tactic")
    asked = tactics.where(length >= LENGTH_PER_EDIT).select("tactic", F.explode(_keys(F.col("tactic"), _edits(length))).alias("key"))
    # A known tactic may be shorter than the one that it corrects.
    offered = known.select(
        F.col("tactic").alias("correction"), "user_reach", F.explode(_keys(F.col("tactic"), _edits(length + MAX_EDITS))).alias("key")
    )
    distance = F.levenshtein("tactic", "correction", MAX_EDITS)
    met = asked.join(offered, "key").withColumn("distance", distance).where(F.col("distance").between(1, _edits(length)))
    best = F.min(F.struct("distance", (-F.col("user_reach")).alias("less_reach"), "correction", "user_reach"))
    return met.groupBy("tactic").agg(best.alias("best")).select("tactic", "best.correction", "best.distance", "best.user_reach")
