"""Corrections of misspelled keywords that have no reach."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adplan.operators import history as hist
from adplan.operators.skew import split_join
from adplan.operators.spelling import nearest_spellings
from adplan.plans.reach import KEYWORD_REACH_SQL, TACTICS_WITHOUT_REACH_SQL, keyword_reach
from adplan.plans.requests import scoped_setups
from adplan.settings import checkpoint_dir, output_dir, source_tag
from adplan.sources import write_table


def correct_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyword with reach that each misspelled food keyword without reach most likely means.

    Also stores the line item and keyword pairs with corrected keywords, each
    pair once, as ``corrected_interactions``: models that learn from them count
    a misspelling's uses for the keyword that was meant.
    """
    checkpoint_dir(spark)
    pairs = hist.interactions(scoped_setups(spark, data_dir, "keyword"), "keyword", "warm").checkpoint()
    reach = keyword_reach(spark, data_dir).checkpoint()
    missing = pairs.groupBy("tactic").agg(F.count("*").alias("n_line_items")).join(reach, "tactic", "left_anti")
    tag = source_tag(data_dir)
    found = nearest_spellings(missing, reach).join(missing, "tactic")
    found = write_table(found.select("tactic", "correction", "distance", "user_reach", "n_line_items"), output_dir(spark, "keyword_corrections", tag))
    corrected = split_join(pairs, found.select("tactic", "correction"), ["tactic"], "left")
    corrected = corrected.select("line_item_id", F.coalesce("correction", "tactic").alias("tactic"), "rating").distinct()
    write_table(corrected, output_dir(spark, "corrected_interactions", tag))
    return found


# Reference SQL --------------------------------------------------------------

CORRECT_KEYWORDS_SQL = f"""
WITH reach AS ({KEYWORD_REACH_SQL}),
missing AS (SELECT tactic, n_line_items FROM ({TACTICS_WITHOUT_REACH_SQL}) WHERE kind = 'keyword' AND length(tactic) >= 4)
SELECT m.tactic, r.tactic AS correction, CAST(levenshtein(m.tactic, r.tactic) AS INTEGER) AS distance, r.user_reach, m.n_line_items
FROM missing m JOIN reach r
  ON abs(length(m.tactic) - length(r.tactic)) <= 2 AND levenshtein(m.tactic, r.tactic) <= least(2, length(m.tactic) // 4)
QUALIFY row_number() OVER (PARTITION BY m.tactic ORDER BY distance, r.user_reach DESC, r.tactic) = 1
"""
