"""Feature jobs over the interaction pairs: stable splits, dense indices and one-hot vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adplan.operators import history as hist
from adplan.operators.indexing import dense_index, index_both_sides
from adplan.operators.splits import split_pairs
from adplan.plans.requests import scoped_setups
from adplan.plans.sqlparts import clean_sql, is_test_sql


def model_pairs(spark: SparkSession, data_dir: str, kind: str, path: str) -> DataFrame:
    """Interaction pairs of one candidate model, scoped as the model is."""
    return hist.interactions(scoped_setups(spark, data_dir, kind), kind, path)


def split_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training or held-out mark of every pair of the four candidate models."""
    parts = []
    for kind in hist.KINDS:
        for path in hist.PATHS:
            marked = split_pairs(model_pairs(spark, data_dir, kind, path), path)
            parts.append(
                marked.select(
                    F.lit(kind).alias("kind"),
                    F.lit(path).alias("path"),
                    hist.entity_text(path).alias("entity"),
                    "tactic",
                    "is_test",
                )
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def index_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense index of each line item and keyword tactic of the food keyword pairs, most frequent first."""
    pairs = model_pairs(spark, data_dir, "keyword", "warm")
    index = index_both_sides(pairs, "line_item_id")
    side = F.when(F.col("side") == "entity", F.lit("line_item")).otherwise(F.col("side"))
    return index.select(side.alias("side"), F.col("key").alias("id"), "idx")


def index_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advertiser and segment pairs with dense indices for both sides.

    Advertisers tie-break on their decimal text, so "10" precedes "2".
    """
    pairs = model_pairs(spark, data_dir, "segment", "cold")
    index = index_both_sides(pairs, "advertiser_id")
    adv = index.where(F.col("side") == "entity").select(
        F.col("key").cast("bigint").alias("advertiser_id"), F.col("idx").alias("advertiser_idx")
    )
    seg = index.where(F.col("side") == "tactic").select(F.col("key").alias("tactic"), F.col("idx").alias("segment_idx"))
    return pairs.join(adv, "advertiser_id").join(seg, "tactic").select(
        "advertiser_id", "tactic", "rating", "advertiser_idx", "segment_idx"
    )


def one_hot_tactics(spark: SparkSession, data_dir: str) -> DataFrame:
    """A full-width indicator vector per segment of the vocabulary.

    Segments are indexed by the number of line items using them, descending.
    The vocabulary is the segment catalogue, whose size does not grow with the
    setup history; only its size, one number, reaches the driver.
    """
    pairs = model_pairs(spark, data_dir, "segment", "warm")
    weights = pairs.groupBy("tactic").agg(F.count(F.lit(1)).alias("_weight"))
    indexed = dense_index(weights, "tactic", "_weight", "idx")
    size = indexed.agg(F.count(F.lit(1))).first()[0]
    vector = F.transform(
        F.sequence(F.lit(0), F.lit(max(size - 1, 0))),
        lambda i: F.when(i == F.col("idx"), F.lit(1.0)).otherwise(F.lit(0.0)),
    )
    return indexed.select(F.col("tactic").alias("segment"), "idx", vector.alias("vector"))


# Reference SQL --------------------------------------------------------------

_FOOD_PAIRS_SQL = f"""
SELECT DISTINCT line_item_id, advertiser_id, {clean_sql('k')} AS tactic
FROM (SELECT line_item_id, advertiser_id, unnest(keywords) AS k FROM kw_targeting WHERE camp_category = 'food')
WHERE k IS NOT NULL"""
_SEG_PAIRS_SQL = """
SELECT DISTINCT line_item_id, advertiser_id, s AS tactic
FROM (SELECT line_item_id, advertiser_id, unnest(segments) AS s FROM seg_targeting) WHERE s IS NOT NULL"""

SPLIT_INTERACTIONS_SQL = f"""
WITH kw AS ({_FOOD_PAIRS_SQL}), seg AS ({_SEG_PAIRS_SQL}),
pairs AS (
  SELECT DISTINCT 'keyword' AS kind, 'warm' AS path, line_item_id AS entity, tactic FROM kw
  UNION ALL SELECT DISTINCT 'keyword', 'cold', CAST(advertiser_id AS VARCHAR), tactic FROM kw WHERE advertiser_id IS NOT NULL
  UNION ALL SELECT DISTINCT 'segment', 'warm', line_item_id, tactic FROM seg
  UNION ALL SELECT DISTINCT 'segment', 'cold', CAST(advertiser_id AS VARCHAR), tactic FROM seg WHERE advertiser_id IS NOT NULL
)
SELECT kind, path, entity, tactic, {is_test_sql("entity || '|' || tactic")} AS is_test FROM pairs
"""

INDEX_DICTIONARY_SQL = f"""
WITH pairs AS (SELECT DISTINCT line_item_id, tactic FROM ({_FOOD_PAIRS_SQL}))
SELECT 'line_item' AS side, id, CAST(row_number() OVER (ORDER BY n DESC, id) - 1 AS INTEGER) AS idx
FROM (SELECT line_item_id AS id, count(*) AS n FROM pairs GROUP BY 1)
UNION ALL
SELECT 'tactic', id, CAST(row_number() OVER (ORDER BY n DESC, id) - 1 AS INTEGER)
FROM (SELECT tactic AS id, count(*) AS n FROM pairs GROUP BY 1)
"""

INDEX_IDS_SQL = f"""
WITH pairs AS (SELECT DISTINCT advertiser_id, tactic FROM ({_SEG_PAIRS_SQL}) WHERE advertiser_id IS NOT NULL),
adv AS (
  SELECT advertiser_id, CAST(row_number() OVER (ORDER BY n DESC, CAST(advertiser_id AS VARCHAR)) - 1 AS INTEGER) AS advertiser_idx
  FROM (SELECT advertiser_id, count(*) AS n FROM pairs GROUP BY 1)
),
seg AS (
  SELECT tactic, CAST(row_number() OVER (ORDER BY n DESC, tactic) - 1 AS INTEGER) AS segment_idx
  FROM (SELECT tactic, count(*) AS n FROM pairs GROUP BY 1)
)
SELECT advertiser_id, tactic, 1.0::DOUBLE AS rating, advertiser_idx, segment_idx
FROM pairs JOIN adv USING (advertiser_id) JOIN seg USING (tactic)
"""

ONE_HOT_TACTICS_SQL = f"""
WITH pairs AS (SELECT DISTINCT line_item_id, tactic FROM ({_SEG_PAIRS_SQL})),
idx AS (
  SELECT tactic AS segment, CAST(row_number() OVER (ORDER BY n DESC, tactic) - 1 AS INTEGER) AS idx
  FROM (SELECT tactic, count(*) AS n FROM pairs GROUP BY 1)
)
SELECT segment, idx,
       list_transform(range((SELECT count(*) FROM idx)), lambda i: CASE WHEN i = idx THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END)
         AS vector
FROM idx
"""
