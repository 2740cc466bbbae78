"""Turn raw documents into training tokens: filter, de-duplicate, decontaminate, encode.

Every stage takes ``(spark, docs, data_dir)`` and works on what the one before
it kept. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession

from adplan.llm import bpe, decontamination, jaccard, quality, substring
from adplan.llm.tables import read
from adplan.settings import output_dir


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that break a quality rule."""
    return quality.keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    return jaccard.keep_one_of_each(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages out of the text that an earlier document holds."""
    return substring.remove_repeats(docs)


def benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold an item of ``benchmark``."""
    return decontamination.drop_contaminated(docs, read(spark, data_dir, "benchmark"))


def tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each text, and the text decoded from them."""
    return bpe.encode_texts(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("benchmark leaks", benchmark_leaks),
    ("tokens", tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored in a new folder and read again."""
    folder = output_dir(spark, "corpus", uuid.uuid4().hex)
    docs = read(spark, data_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        path = posixpath.join(folder, str(i))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
