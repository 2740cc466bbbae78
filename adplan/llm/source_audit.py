"""Source divergence audit: how each source's choice of terms differs from its language's and from its other sources'.

Every source of a language gets a smoothed share of each common term, in
billionths. Two shares p and q differ by (p - q)^2 / (p + q).

A source's most telling terms are those with the largest difference. That
grows with the term's count in the source and shrinks with its count in the
language, so a term can't be among the first k when k others are at least as
good in both counts and come first in UTF-8 order. Each partition keeps only
the terms that fewer than k others beat in this way; what all partitions keep
is merged and ranked exactly.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adplan.llm.tables import read
from adplan.settings import checkpoint_dir

#: Documents of a language that must hold a term before it counts.
MIN_DOCUMENTS = 10
#: Terms reported for each source.
TOP_TERMS = 10
#: Shares are whole numbers of this unit's parts.
UNIT = 1_000_000_000
#: Different terms that a task counts before it passes them on.
FLUSH_TERMS = 500_000
#: Counts that one task compares, and sources in a block; a task takes two blocks.
ROWS_PER_TASK = 200_000
SOURCE_BLOCK = 128

_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def count_terms(docs: DataFrame) -> DataFrame:
    """``lang, source, term, n, docs``: uses of each term and documents with it, by parts of the table.

    A row without a term stands for each source that occurs.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uses: dict = defaultdict(Counter)
        documents: dict = defaultdict(Counter)

        def flush() -> Iterator[pa.RecordBatch]:
            for (lang, source), terms in uses.items():
                yield pa.record_batch({
                    "lang": pa.array([lang] * len(terms), pa.string()),
                    "source": pa.array([source] * len(terms), pa.string()),
                    "term": pa.array(terms.keys(), pa.binary()),
                    "n": pa.array(terms.values(), pa.int64()),
                    "docs": pa.array([documents[lang, source][t] for t in terms], pa.int64()),
                })
            uses.clear()
            documents.clear()

        for batch in batches:
            for text, *group in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                terms = text.translate(_LETTERS).split()
                uses[*group].update(terms)
                uses[*group][None] += 0
                documents[*group].update(set(terms))
            if sum(map(len, uses.values())) > FLUSH_TERMS:
                yield from flush()
        yield from flush()

    text = F.coalesce(docs["text"].cast("string"), F.lit("")).cast("binary")
    groups = [F.coalesce(docs[c].cast("string"), F.lit("")).alias(c) for c in ("lang", "source")]
    return docs.select(text, *groups).mapInArrow(count, "lang string, source string, term binary, n long, docs long")


def share(n: Column, total: Column, terms: Column) -> Column:
    """1 and the term's smoothed share in billionths, rounded down; exact for any count."""
    parts = F.greatest(total + 2 * terms, F.lit(1)).cast("decimal(20,0)")
    return F.lit(1) + F.call_function("div", (n + 2).cast("decimal(20,0)") * UNIT, parts)


def divergence(p: Column | np.ndarray, q: Column | np.ndarray) -> Column | np.ndarray:
    """(p - q)^2 / (p + q), rounded down."""
    if isinstance(p, Column):
        return F.call_function("div", (p - q) * (p - q), p + q)
    return (p - q) ** 2 // (p + q)


def skyband(terms: DataFrame, k: int) -> DataFrame:
    """Each partition's ``lang, source, term, n, lang_n`` that fewer than ``k`` others of the source beat there.

    A term beats another with no smaller ``n``, no larger ``lang_n`` and
    smaller first 8 bytes. Whatever is left out has ``k`` kept ones that beat it.
    """

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, lang_n, start = None, np.empty(0, np.int64), np.empty(0, np.uint64)
        for batch in batches:
            names = np.array(list(zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), strict=True)), "O,O")
            cuts = np.flatnonzero(names[1:] != names[:-1]) + 1
            own_n = batch["lang_n"].to_numpy()
            own_start = np.array(batch["term"].to_pylist(), "S8").view(">u8").astype(np.uint64)
            kept = []
            for first, end in zip([0, *cuts], [*cuts, len(names)], strict=True):
                if names[first] != group:
                    group, lang_n, start = names[first], lang_n[:0], start[:0]
                for at in range(first, end, 256):
                    rows = np.arange(at, min(at + 256, end))
                    rows = rows[_beaten(lang_n, start, own_n[rows], own_start[rows]) < k]
                    before = np.triu(np.ones((len(rows), len(rows)), bool), 1)
                    rows = rows[_beaten(own_n[rows], own_start[rows], own_n[rows], own_start[rows], before) < k]
                    lang_n, start = np.append(lang_n, own_n[rows]), np.append(start, own_start[rows])
                    kept.append(rows)
            yield batch.take(pa.array(np.concatenate(kept))) if kept else batch

    rows = terms.select("lang", "source", "term", "n", "lang_n")
    return rows.sortWithinPartitions("lang", "source", F.desc("n"), "lang_n", "term").mapInArrow(keep, rows.schema)


def _beaten(lang_n: np.ndarray, start: np.ndarray, own_n: np.ndarray, own_start: np.ndarray, among: np.ndarray | bool = True) -> np.ndarray:
    """How many of the first terms, which have no smaller ``n``, beat each of the others."""
    return np.count_nonzero((lang_n[:, None] <= own_n) & (start[:, None] < own_start) & among, axis=0)


def _source_pairs(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang, source, item, value``: the summed difference of each two sources of a language, over all its terms."""
    parts = max(1, -(-counts.count() // ROWS_PER_TASK))
    part = F.pmod(F.xxhash64("term"), F.lit(parts)).cast("int").alias("part")
    # A task needs every source's total, also of those that lack its terms, and the number of its terms.
    heads = groups.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    sizes = counts.select("lang", "term").distinct().groupBy("lang", part).agg(F.count("*").alias("n"))
    heads = heads.join(sizes, ["lang", "part"], "left").withColumns({"n": F.coalesce("n", F.lit(0)), "term": F.lit(None).cast("binary")})
    uses = counts.select("lang", "source", "term", "n", part).join(groups, ["lang", "source"])
    rows = heads.unionByName(uses).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    rows = rows.withColumns({"a": F.least("block", "other"), "b": F.greatest("block", "other"), "p": share(F.when(F.col("term").isNull(), 0).otherwise(F.col("n")), F.col("total"), F.col("terms"))})

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        head = rows[rows["term"].isna()].sort_values(["block", "source"])
        uses = rows[rows["term"].notna()]
        names, absent = head["source"].to_numpy(), head["p"].to_numpy()
        column = pd.Index(names).get_indexer(uses["source"])
        term, found = pd.factorize(uses["term"])
        left, right = (np.flatnonzero(head["block"] == rows[c].iloc[0]) for c in ("a", "b"))
        # Terms that none of these sources has differ by the same amount.
        sums = (head["n"].iloc[0] - len(found)) * divergence(absent[left][:, None], absent[right])
        step = max(1, 1_000_000 // len(names))
        for at in range(0, len(found), step):
            here = (term >= at) & (term < at + step)
            shares = np.tile(absent, (min(step, len(found) - at), 1))
            shares[term[here] - at, column[here]] = uses["p"].to_numpy()[here]
            for i, source in enumerate(left):
                sums[i] += divergence(shares[:, [source]], shares[:, right]).sum(0)
        pairs = pd.DataFrame({"lang": rows["lang"].iloc[0], "source": np.repeat(names[left], len(right)), "item": np.tile(names[right], len(left)), "value": sums.ravel()})
        if rows["a"].iloc[0] != rows["b"].iloc[0]:
            pairs = pd.concat([pairs, pairs.rename(columns={"source": "item", "item": "source"})])
        return pairs[pairs["source"] != pairs["item"]]

    sums = rows.groupBy("lang", "a", "b", "part").applyInPandas(compare, "lang string, source string, item string, value long")
    return sums.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def audit(docs: DataFrame) -> DataFrame:
    """``lang, source, part, item, value, rank``: what sets each source of a language apart.

    Part ``pair`` has every other source of the language, by difference; part
    ``term`` has up to ten terms that the source uses more than its language.
    Null texts, languages and sources are empty strings. Repeated rows count
    each. A source without common terms gets pairs but no terms; where a
    language has none, all pairs differ by 0. Other columns are not read.
    """
    checkpoint_dir(docs.sparkSession)
    by_term = Window.partitionBy("lang", "term")
    counts = count_terms(docs).repartition("lang", "term").groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    counts = counts.withColumns({"lang_n": F.sum("n").over(by_term), "lang_docs": F.sum("docs").over(by_term)})
    counts = counts.where(F.col("term").isNull() | (F.col("lang_docs") >= MIN_DOCUMENTS)).checkpoint()
    common = counts.where("term is not null")
    langs = common.select("lang", "term", "lang_n").distinct().groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    groups = counts.groupBy("lang", "source").agg(F.sum("n").alias("total")).join(langs, "lang", "left").fillna(0, ["terms", "lang_total"])
    groups = groups.withColumn("block", F.floor(place / SOURCE_BLOCK).cast("int"))
    groups = groups.withColumn("blocks", F.max("block").over(Window.partitionBy("lang")) + 1).checkpoint()
    pairs = _source_pairs(common, groups.drop("lang_total")).withColumn("part", F.lit("pair"))

    p, q = share(F.col("n"), F.col("total"), F.col("terms")), share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))
    telling = skyband(common, TOP_TERMS).join(groups, ["lang", "source"]).withColumns({"p": p, "q": q}).where("p > q")
    telling = telling.select("lang", "source", F.lit("term").alias("part"), F.col("term").cast("string").alias("item"), divergence(F.col("p"), F.col("q")).alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")).cast("int")
    ranked = pairs.unionByName(telling).withColumn("rank", rank).where((F.col("part") == "pair") | (F.col("rank") <= TOP_TERMS))
    return ranked.select("lang", "source", "part", "item", "value", "rank")


def audit_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """What sets each source of ``documents`` apart within its language."""
    return audit(read(spark, data_dir, "documents"))
