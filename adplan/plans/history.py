"""Setup-history jobs: explode setups, keep a category, interaction pairs,
known ids, tactics in use, stored histories and the latest setup per line item."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adplan.operators import history as hist
from adplan.operators.upsert import merge_latest
from adplan.plans.sqlparts import clean_sql
from adplan.settings import KEYWORD_CATEGORY, output_dir, source_tag
from adplan.sources import read_table, write_table
from adplan.sources.schemas import KW_TARGETING, SEG_TARGETING


def _setups(spark: SparkSession, data_dir: str, kind: str, category: str | None = None) -> DataFrame:
    name = "kw_targeting" if kind == "keyword" else "seg_targeting"
    return hist.filter_category(read_table(spark, data_dir, name), category)


def explode_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per keyword use of every setup, repeats and copies included."""
    return hist.explode_setups(_setups(spark, data_dir, "keyword"), "keyword")


def explode_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per segment use of every setup, repeats and copies included."""
    return hist.explode_setups(_setups(spark, data_dir, "segment"), "segment")


def filter_category(spark: SparkSession, data_dir: str, category: str = KEYWORD_CATEGORY) -> DataFrame:
    """Keyword setups of one campaign category, matched exactly."""
    return _setups(spark, data_dir, "keyword", category)


def interactions_line_item_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (line item, cleaned keyword) pairs of the food history, rated 1."""
    return hist.interactions(_setups(spark, data_dir, "keyword", KEYWORD_CATEGORY), "keyword", "warm")


def interactions_advertiser_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (advertiser, cleaned keyword) pairs of the food history, rated 1."""
    return hist.interactions(_setups(spark, data_dir, "keyword", KEYWORD_CATEGORY), "keyword", "cold")


def interactions_line_item_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (line item, segment) pairs of the whole segment history, rated 1."""
    return hist.interactions(_setups(spark, data_dir, "segment"), "segment", "warm")


def interactions_advertiser_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (advertiser, segment) pairs of the whole segment history, rated 1."""
    return hist.interactions(_setups(spark, data_dir, "segment"), "segment", "cold")


def known_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct line items, advertisers, keyword tactics and segments of both histories."""
    kw = _setups(spark, data_dir, "keyword")
    seg = _setups(spark, data_dir, "segment")
    ids = kw.select("line_item_id", "advertiser_id").unionByName(seg.select("line_item_id", "advertiser_id"))
    parts = [
        ids.select(F.lit("line_item").alias("kind"), F.col("line_item_id").alias("value")),
        ids.where(F.col("advertiser_id").isNotNull()).select(
            F.lit("advertiser").alias("kind"), F.col("advertiser_id").cast("string").alias("value")
        ),
        hist.tactic_uses(kw, "keyword").select(F.lit("keyword").alias("kind"), F.col("tactic").alias("value")),
        hist.tactic_uses(seg, "segment").select(F.lit("segment").alias("kind"), F.col("tactic").alias("value")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def existing_tactics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tactics each line item already uses: food keywords and all segments."""
    kw = hist.existing_tactics(_setups(spark, data_dir, "keyword", KEYWORD_CATEGORY), "keyword")
    seg = hist.existing_tactics(_setups(spark, data_dir, "segment"), "segment")
    return kw.select(F.lit("keyword").alias("kind"), "line_item_id", "tactic").unionByName(
        seg.select(F.lit("segment").alias("kind"), "line_item_id", "tactic")
    )


def _load_history(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    name = "keyword_history" if kind == "keyword" else "segment_history"
    built = hist.history(_setups(spark, data_dir, kind), kind)
    return write_table(built, output_dir(spark, name, source_tag(data_dir)), partition_by=["camp_category"])


def load_keyword_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the keyword history, partitioned by category: one row per keyword use, with its tactic.

    Exact copy setups count once. Reads back the stored table.
    """
    return _load_history(spark, data_dir, "keyword")


def load_segment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the segment history, partitioned by category: one row per segment use."""
    return _load_history(spark, data_dir, "segment")


def _upsert(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """Merge one setup table into the current table kept for that source."""
    name = "line_item_keywords" if kind == "keyword" else "line_item_segments"
    schema = KW_TARGETING if kind == "keyword" else SEG_TARGETING
    return merge_latest(spark, _setups(spark, data_dir, kind), output_dir(spark, name, source_tag(data_dir)), schema)


def upsert_line_item_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge keyword setups into the current table of each line item's latest setup."""
    return _upsert(spark, data_dir, "keyword")


def upsert_line_item_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge segment setups into the current table of each line item's latest setup."""
    return _upsert(spark, data_dir, "segment")


def _explode_sql(table: str, array: str, element: str) -> str:
    return f"""
SELECT line_item_id, advertiser_id, camp_category,
       unnest(CASE WHEN {array} IS NULL OR len({array}) = 0 THEN [NULL::VARCHAR] ELSE {array} END) AS {element},
       setup_at
FROM {table}
"""


EXPLODE_KEYWORDS_SQL = _explode_sql("kw_targeting", "keywords", "keyword")
EXPLODE_SEGMENTS_SQL = _explode_sql("seg_targeting", "segments", "segment")
FILTER_CATEGORY_SQL = "SELECT * FROM kw_targeting WHERE camp_category = 'food'"

FOOD_KEYWORD_USES_SQL = f"""
SELECT line_item_id, advertiser_id, {clean_sql('k')} AS tactic
FROM (SELECT line_item_id, advertiser_id, unnest(keywords) AS k FROM kw_targeting WHERE camp_category = 'food')
WHERE k IS NOT NULL
"""
SEGMENT_USES_SQL = """
SELECT line_item_id, advertiser_id, s AS tactic
FROM (SELECT line_item_id, advertiser_id, unnest(segments) AS s FROM seg_targeting)
WHERE s IS NOT NULL
"""
INTERACTIONS_LINE_ITEM_KEYWORD_SQL = (
    f"SELECT DISTINCT line_item_id, tactic, 1.0::DOUBLE AS rating FROM ({FOOD_KEYWORD_USES_SQL})"
)
INTERACTIONS_ADVERTISER_KEYWORD_SQL = (
    f"SELECT DISTINCT advertiser_id, tactic, 1.0::DOUBLE AS rating FROM ({FOOD_KEYWORD_USES_SQL}) "
    "WHERE advertiser_id IS NOT NULL"
)
INTERACTIONS_LINE_ITEM_SEGMENT_SQL = (
    f"SELECT DISTINCT line_item_id, tactic, 1.0::DOUBLE AS rating FROM ({SEGMENT_USES_SQL})"
)
INTERACTIONS_ADVERTISER_SEGMENT_SQL = (
    f"SELECT DISTINCT advertiser_id, tactic, 1.0::DOUBLE AS rating FROM ({SEGMENT_USES_SQL}) "
    "WHERE advertiser_id IS NOT NULL"
)
KNOWN_VALUES_SQL = f"""
SELECT DISTINCT kind, value FROM (
  SELECT 'line_item' AS kind, line_item_id AS value FROM kw_targeting
  UNION ALL SELECT 'line_item', line_item_id FROM seg_targeting
  UNION ALL SELECT 'advertiser', CAST(advertiser_id AS VARCHAR) FROM kw_targeting WHERE advertiser_id IS NOT NULL
  UNION ALL SELECT 'advertiser', CAST(advertiser_id AS VARCHAR) FROM seg_targeting WHERE advertiser_id IS NOT NULL
  UNION ALL SELECT 'keyword', {clean_sql('k')} FROM (SELECT unnest(keywords) AS k FROM kw_targeting) WHERE k IS NOT NULL
  UNION ALL SELECT 'segment', s FROM (SELECT unnest(segments) AS s FROM seg_targeting) WHERE s IS NOT NULL
)
"""
EXISTING_TACTICS_SQL = f"""
SELECT DISTINCT 'keyword' AS kind, line_item_id, tactic FROM ({FOOD_KEYWORD_USES_SQL})
UNION ALL
SELECT DISTINCT 'segment' AS kind, line_item_id, tactic FROM ({SEGMENT_USES_SQL})
"""
LOAD_KEYWORD_HISTORY_SQL = f"""
SELECT line_item_id, advertiser_id, camp_category, keyword,
       CASE WHEN keyword IS NULL THEN NULL ELSE {clean_sql('keyword')} END AS tactic, setup_at
FROM ({_explode_sql('(SELECT DISTINCT * FROM kw_targeting)', 'keywords', 'keyword')})
"""
LOAD_SEGMENT_HISTORY_SQL = _explode_sql("(SELECT DISTINCT * FROM seg_targeting)", "segments", "segment")


def _latest_sql(table: str) -> str:
    return f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY line_item_id ORDER BY setup_at DESC) AS rn FROM {table}
) WHERE rn = 1
"""


UPSERT_LINE_ITEM_KEYWORDS_SQL = _latest_sql("kw_targeting")
UPSERT_LINE_ITEM_SEGMENTS_SQL = _latest_sql("seg_targeting")
