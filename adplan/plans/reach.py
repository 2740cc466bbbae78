"""Reach jobs: reach rows used by the history, reach per tactic, the stored reach table,
and tactics that have no reach."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adplan.functions.text import clean_keyword
from adplan.operators import history as hist
from adplan.operators import reach as rch
from adplan.plans.sqlparts import clean_sql
from adplan.settings import KEYWORD_CATEGORY, output_dir, source_tag
from adplan.sources import read_table, write_table


def _food_setups(spark: SparkSession, data_dir: str) -> DataFrame:
    return hist.filter_category(read_table(spark, data_dir, "kw_targeting"), KEYWORD_CATEGORY)


def reach_in_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyword reach rows whose raw spelling the food history uses, with their tactic."""
    return rch.reach_in_history(read_table(spark, data_dir, "kw_reach"), _food_setups(spark, data_dir))


def keyword_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reach per cleaned keyword, summed over the spellings the food history uses."""
    return rch.keyword_reach(read_table(spark, data_dir, "kw_reach"), _food_setups(spark, data_dir))


def segment_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current reach per segment: the latest measurement wins."""
    return rch.segment_reach(read_table(spark, data_dir, "seg_reach"))


def load_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store keyword and segment reach as one table keyed by tactic, partitioned by kind."""
    kw = read_table(spark, data_dir, "kw_reach").select(
        F.lit("keyword").alias("kind"),
        F.col("keywords").alias("raw"),
        clean_keyword("keywords").alias("tactic"),
        "user_reach",
        "measured_at",
    )
    seg = read_table(spark, data_dir, "seg_reach").select(
        F.lit("segment").alias("kind"),
        F.col("user_segment").alias("raw"),
        F.col("user_segment").alias("tactic"),
        "user_reach",
        "measured_at",
    )
    built = kw.unionByName(seg)
    return write_table(built, output_dir(spark, "reach", source_tag(data_dir)), partition_by=["kind"])


def tactics_without_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tactics of the line-item interactions that no plan can use, for lack of reach.

    Keywords with no keyword_reach row, and segments with no current reach or a
    null one; each with the number of line items using it.
    """
    kw_setups = _food_setups(spark, data_dir)
    seg_setups = read_table(spark, data_dir, "seg_targeting")
    kw_pairs = hist.interactions(kw_setups, "keyword", "warm")
    seg_pairs = hist.interactions(seg_setups, "segment", "warm")
    kw_reach = rch.keyword_reach(read_table(spark, data_dir, "kw_reach"), kw_setups).select("tactic")
    seg_reach = (
        rch.segment_reach(read_table(spark, data_dir, "seg_reach"))
        .where(F.col("user_reach").isNotNull())
        .select("tactic")
    )
    kw_missing = kw_pairs.join(kw_reach, "tactic", "left_anti")
    seg_missing = seg_pairs.join(seg_reach, "tactic", "left_anti")
    counted = [
        part.groupBy("tactic")
        .agg(F.count(F.lit(1)).alias("n_line_items"))
        .select(F.lit(kind).alias("kind"), "tactic", "n_line_items")
        for kind, part in (("keyword", kw_missing), ("segment", seg_missing))
    ]
    return counted[0].unionByName(counted[1])


FOOD_SPELLINGS_SQL = """
SELECT DISTINCT k AS keywords
FROM (SELECT unnest(keywords) AS k FROM kw_targeting WHERE camp_category = 'food')
WHERE k IS NOT NULL
"""
REACH_IN_HISTORY_SQL = f"""
SELECT keywords, user_reach, measured_at, {clean_sql('keywords')} AS tactic
FROM kw_reach WHERE keywords IN ({FOOD_SPELLINGS_SQL})
"""
KEYWORD_REACH_SQL = f"""
SELECT tactic, CAST(coalesce(sum(user_reach), 0) AS BIGINT) AS user_reach
FROM ({REACH_IN_HISTORY_SQL}) GROUP BY tactic
"""
SEGMENT_REACH_SQL = """
SELECT user_segment AS tactic, user_reach, measured_at FROM (
  SELECT *, row_number() OVER (PARTITION BY user_segment ORDER BY measured_at DESC) AS rn FROM seg_reach
) WHERE rn = 1
"""
LOAD_REACH_SQL = f"""
SELECT 'keyword' AS kind, keywords AS raw, {clean_sql('keywords')} AS tactic, user_reach, measured_at FROM kw_reach
UNION ALL
SELECT 'segment', user_segment, user_segment, user_reach, measured_at FROM seg_reach
"""
TACTICS_WITHOUT_REACH_SQL = f"""
WITH kw_pairs AS (
  SELECT DISTINCT line_item_id, {clean_sql('k')} AS tactic
  FROM (SELECT line_item_id, unnest(keywords) AS k FROM kw_targeting WHERE camp_category = 'food')
  WHERE k IS NOT NULL
), seg_pairs AS (
  SELECT DISTINCT line_item_id, s AS tactic
  FROM (SELECT line_item_id, unnest(segments) AS s FROM seg_targeting) WHERE s IS NOT NULL
), kw_r AS ({KEYWORD_REACH_SQL}), seg_r AS ({SEGMENT_REACH_SQL})
SELECT 'keyword' AS kind, tactic, count(*) AS n_line_items FROM kw_pairs
WHERE tactic NOT IN (SELECT tactic FROM kw_r) GROUP BY tactic
UNION ALL
SELECT 'segment', tactic, count(*) FROM seg_pairs
WHERE tactic NOT IN (SELECT tactic FROM seg_r WHERE user_reach IS NOT NULL) GROUP BY tactic
"""
