"""Token counts for every context limit from one exact histogram of document lengths."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adplan.llm.bpe import load_ranks, split_pattern
from adplan.llm.tables import read
from adplan.llm.words import chunks
from adplan.settings import checkpoint_dir

#: Lengths in one block of the histogram; sums run within blocks, then over blocks.
BLOCK = 4096


def encoded_lengths(docs: DataFrame, ranks_file: str | None = None) -> DataFrame:
    """Tokens of every text as ``n_tokens``, one row per document; null and empty texts have none."""
    ranks = docs.sparkSession.sparkContext.broadcast(load_ranks(ranks_file))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        encoding = tiktoken.Encoding("ranks", pat_str=split_pattern(), mergeable_ranks=ranks.value, special_tokens={})
        for batch in chunks(batches):
            lengths = [len(encoding.encode_ordinary(text)) if text else 0 for text in batch["text"].to_pylist()]
            yield pa.record_batch({"n_tokens": pa.array(lengths, pa.int64())})

    return docs.select(docs["text"].cast("string").alias("text")).mapInArrow(count, "n_tokens long")


def length_table(lengths: DataFrame) -> DataFrame:
    """Answers for each context limit that some document's length reaches exactly.

    ``docs`` documents have ``limit`` tokens; ``docs_within`` have at most as
    many and ``quantile`` is their share; ``tokens_within`` is the total of
    those; ``tokens_truncated`` is the total when every text is cut at the
    limit. Between two listed limits, ``docs_within`` and ``tokens_within``
    stay the same and ``tokens_truncated`` grows by the number of longer texts
    for each token. An empty table gives no rows.
    """
    checkpoint_dir(lengths.sparkSession)
    # Stored, as it is read twice and each text should be encoded once.
    histogram = lengths.groupBy(F.col("n_tokens").alias("limit")).agg(F.count("*").alias("docs")).checkpoint()
    histogram = histogram.withColumns({"tokens": F.col("limit") * F.col("docs"), "block": F.floor(F.col("limit") / BLOCK)})
    blocks = histogram.groupBy("block").agg(F.sum("docs").alias("block_docs"), F.sum("tokens").alias("block_tokens"))
    longer = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    blocks = blocks.select(
        "block",
        F.coalesce(F.sum("block_docs").over(longer), F.lit(0)).alias("later_docs"),
        F.coalesce(F.sum("block_tokens").over(longer), F.lit(0)).alias("later_tokens"),
        F.sum("block_docs").over(everything).alias("all_docs"),
        F.sum("block_tokens").over(everything).alias("all_tokens"),
    )
    above = Window.partitionBy("block").orderBy(F.desc("limit")).rowsBetween(Window.unboundedPreceding, -1)
    rows = histogram.join(blocks, "block").withColumns({
        "docs_beyond": F.col("later_docs") + F.coalesce(F.sum("docs").over(above), F.lit(0)),
        "tokens_beyond": F.col("later_tokens") + F.coalesce(F.sum("tokens").over(above), F.lit(0)),
    })
    return rows.select(
        "limit", "docs",
        (F.col("all_docs") - F.col("docs_beyond")).alias("docs_within"),
        ((F.col("all_docs") - F.col("docs_beyond")) / F.col("all_docs")).alias("quantile"),
        (F.col("all_tokens") - F.col("tokens_beyond")).alias("tokens_within"),
        (F.col("all_tokens") - F.col("tokens_beyond") + F.col("limit") * F.col("docs_beyond")).alias("tokens_truncated"),
    )


def context_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals, quantiles and truncated totals of ``documents`` for every context limit."""
    return length_table(encoded_lengths(read(spark, data_dir, "documents")))
