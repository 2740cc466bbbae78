"""Keyword cleaning jobs: each cleaning step, and the whole cleaner, per distinct raw keyword."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adplan.functions import text
from adplan.plans.sqlparts import DISTINCT_KEYWORDS_SQL, clean_sql
from adplan.sources import read_table


def distinct_keywords(kw_setups: DataFrame) -> DataFrame:
    """Distinct non-null raw keyword elements, compared as exact strings."""
    return (
        kw_setups.select(F.explode("keywords").alias("keyword"))
        .where(F.col("keyword").isNotNull())
        .distinct()
    )


def _per_keyword(spark: SparkSession, data_dir: str, fn) -> DataFrame:
    keywords = distinct_keywords(read_table(spark, data_dir, "kw_targeting"))
    return keywords.select("keyword", fn(F.col("keyword")).alias("value"))


def first_tab_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw keyword: the text before its first tab, which drops a trailing match type."""
    return _per_keyword(spark, data_dir, text.first_tab_field)


def blank_non_ascii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw keyword: every code point outside 33..125 replaced by one space."""
    return _per_keyword(spark, data_dir, text.blank_non_ascii)


def blank_punctuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw keyword: ASCII punctuation other than quotes replaced by spaces."""
    return _per_keyword(spark, data_dir, text.blank_punctuation)


def blank_punctuation_keep_dots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw keyword: punctuation blanked, dots and apostrophes kept, quotes and newlines blanked."""
    return _per_keyword(spark, data_dir, text.blank_punctuation_keep_dots)


def lower_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw keyword: lower-cased, white space stripped at both ends."""
    return _per_keyword(spark, data_dir, text.lower_trim)


def normalize_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw spelling of the setups or the reach table, with its tactic text."""
    setups = distinct_keywords(read_table(spark, data_dir, "kw_targeting")).select(F.col("keyword").alias("raw"))
    reach = read_table(spark, data_dir, "kw_reach").select(F.col("keywords").alias("raw"))
    raws = setups.unionByName(reach).where(F.col("raw").isNotNull()).distinct()
    return raws.select("raw", text.clean_keyword("raw").alias("value"))


def _per_keyword_sql(value_sql: str) -> str:
    return f"SELECT keyword, {value_sql} AS value FROM ({DISTINCT_KEYWORDS_SQL})"


FIRST_TAB_FIELD_SQL = _per_keyword_sql("split_part(keyword, chr(9), 1)")
BLANK_NON_ASCII_SQL = _per_keyword_sql("regexp_replace(keyword, '[^!-}]', ' ', 'g')")
BLANK_PUNCTUATION_SQL = _per_keyword_sql(
    "regexp_replace(keyword, '[!#$%&()*+,\\-./:;<=>?@\\[\\\\\\]^_`{|}~]', ' ', 'g')"
)
BLANK_PUNCTUATION_KEEP_DOTS_SQL = _per_keyword_sql(
    "regexp_replace(keyword, '[\\n!\"#$%&()*+,\\-/:;<=>?@\\[\\\\\\]^_`{|}~]', ' ', 'g')"
)
LOWER_TRIM_SQL = _per_keyword_sql("trim(lower(keyword), ' ' || chr(9) || chr(10) || chr(13))")
NORMALIZE_KEYWORDS_SQL = f"""
SELECT raw, {clean_sql('raw')} AS value FROM (
  SELECT keyword AS raw FROM ({DISTINCT_KEYWORDS_SQL})
  UNION
  SELECT keywords AS raw FROM kw_reach WHERE keywords IS NOT NULL
)
"""


