"""Remove passages that stand in an earlier document, found by fixed-block anchors.

Every document is cut into blocks of half a passage. Any repeated passage then
covers a whole block of the other document, wherever it starts, so the index
holds those blocks only and every rolling window of that length is looked up.
Around the hits, full passages are compared, and overlapping ones together
cover the maximal repeat.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adplan.llm.tables import partitions, read, short_lived_shuffles
from adplan.llm.words import blobs, chunks, deal, joined, lowest, mix, ngrams, row_list, split_words, window_starts
from adplan.settings import checkpoint_dir

#: Words in the shortest passage that is removed.
PASSAGE = 50
BLOCK = PASSAGE // 2


def _anchor_hits(texts: DataFrame) -> DataFrame:
    """``doc_id, hits``: where a document's rolling windows equal a block of another one.

    A block that repeats within its own document is a hit too; the comparison
    of full passages sorts those out. Chunks of documents are numbered by task
    and order, so ``texts`` should come from stored files.
    """
    n = partitions(texts.sparkSession)
    doc_type = texts.schema["doc_id"].dataType.simpleString()

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, batch in enumerate(chunks(batches)):
            chunk = TaskContext.get().partitionId() << 32 | number
            words = split_words(batch["text"])
            at = window_starts(words.first, BLOCK)
            keys = ngrams(words.hashes, BLOCK)[at]
            anchor = (at - np.repeat(words.first[:-1], np.diff(words.first))[at]) % BLOCK == 0
            order, cuts = deal(keys, n)
            at, short, anchor = at[order].astype(np.uint32), keys[order].astype(np.uint32), anchor[order]
            parts = list(zip(cuts[:-1], cuts[1:], strict=True))
            gaps = [np.diff(at[a:b], prepend=np.uint32(0)) for a, b in parts]
            small = max((g.max(initial=0) for g in gaps), default=0) < 65536
            rows = {
                "part": pa.array(np.arange(n), pa.int32()),
                "kind": pa.array(np.ones(n), pa.int32()),
                "chunk": pa.array(np.full(n, chunk), pa.int64()),
                "keys": blobs([short[a:b] for a, b in parts]),
                "gaps": blobs([g.astype(np.uint16 if small else np.uint32) for g in gaps]),
                "anchors": blobs([np.packbits(anchor[a:b]) for a, b in parts]),
                "docs": pa.nulls(n, row_list(batch["doc_id"]).type),
            }
            yield pa.record_batch(rows)
            blocks = [short[a:b][anchor[a:b]] for a, b in parts]
            index = [np.concatenate([np.unique(x), _repeated(x)]) for x in blocks]
            yield pa.record_batch(rows | {"kind": pa.array(np.zeros(n), pa.int32()), "keys": blobs(index), "gaps": pa.nulls(n, pa.binary()), "anchors": pa.nulls(n, pa.binary())})
            yield pa.record_batch({
                "part": pa.array([chunk % n], pa.int32()), "kind": pa.array([2], pa.int32()), "chunk": pa.array([chunk], pa.int64()),
                "keys": blobs([words.first.astype(np.uint32)]), "gaps": pa.nulls(1, pa.binary()), "anchors": pa.nulls(1, pa.binary()), "docs": row_list(batch["doc_id"]),
            })

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[np.ndarray] = []
        index = again = None
        for batch in batches:
            for i, kind in enumerate(batch["kind"].to_pylist()):
                row = batch.slice(i, 1)
                if kind == 0:
                    parts.append(joined(row["keys"], np.uint32))
                    continue
                if kind == 2:
                    yield pa.record_batch({"chunk": row["chunk"], "places": row["keys"], "docs": row["docs"]})
                    continue
                if index is None:
                    blocks = np.concatenate([np.empty(0, np.uint32), *parts])
                    index, again, parts = np.unique(blocks), _repeated(blocks), []
                keys = joined(row["keys"], np.uint32)
                if not len(keys) or not len(index):
                    continue
                gaps = row["gaps"][0].as_py()
                at = np.cumsum(np.frombuffer(gaps, np.uint16 if len(gaps) == 2 * len(keys) else np.uint32), dtype=np.uint32)
                own = np.unpackbits(joined(row["anchors"], np.uint8), count=len(keys)).astype(bool)
                hit = np.where(own, _among(again, keys), _among(index, keys))
                yield pa.record_batch({"chunk": row["chunk"], "places": blobs([at[hit]]), "docs": row["docs"]})

    def by_document(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, docs, first, places = None, None, None, []

        def finish() -> Iterator[pa.RecordBatch]:
            hits = np.sort(np.concatenate([np.empty(0, np.uint32), *places]))
            cuts = np.searchsorted(hits, first)
            some = np.flatnonzero(np.diff(cuts))
            yield pa.record_batch({"doc_id": docs.take(pa.array(some)), "hits": blobs([hits[cuts[i] : cuts[i + 1]] - first[i] for i in some])})

        for batch in batches:
            for i, number in enumerate(batch["chunk"].to_pylist()):
                if number != chunk:
                    if chunk is not None:
                        yield from finish()
                    chunk, docs, first, places = number, batch["docs"].slice(i, 1).flatten(), joined(batch["places"].slice(i, 1), np.uint32), []
                else:
                    places.append(joined(batch["places"].slice(i, 1), np.uint32))
        if chunk is not None:
            yield from finish()

    sent = texts.mapInArrow(send, f"part int, kind int, chunk long, keys binary, gaps binary, anchors binary, docs array<{doc_type}>")
    sent = sent.repartitionById(n, F.col("part")).sortWithinPartitions("kind")
    hits = sent.mapInArrow(probe, f"chunk long, places binary, docs array<{doc_type}>")
    hits = hits.withColumn("later", F.col("docs").isNull()).repartition("chunk").sortWithinPartitions("chunk", "later")
    return hits.mapInArrow(by_document, f"doc_id {doc_type}, hits binary")


def _repeated(values: np.ndarray) -> np.ndarray:
    """The values that occur at least twice, sorted."""
    values = np.sort(values)
    return np.unique(values[1:][values[1:] == values[:-1]])


def _among(index: np.ndarray, keys: np.ndarray) -> np.ndarray:
    if not len(index):
        return np.zeros(len(keys), bool)
    return index[np.minimum(np.searchsorted(index, keys), len(index) - 1)] == keys


def _repeats(texts: DataFrame) -> DataFrame:
    """``doc_id, starts``: where passages start that also stand in a document with a smaller id.

    Of the documents of a chunk that share a passage, only the one with the smallest
    id has to be looked up elsewhere, so few copies of a frequent passage meet in a task.
    """
    n = partitions(texts.sparkSession)
    doc_type = texts.schema["doc_id"].dataType.simpleString()

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = TaskContext.get().partitionId()
        for batch in chunks(batches):
            words = split_words(batch["text"])
            near = np.zeros(len(words.hashes) + 1, np.int64)
            for first, end, hits in zip(words.first[:-1], words.first[1:], batch["hits"].to_pylist(), strict=True):
                hits = np.frombuffer(hits, np.uint32).astype(np.int64) + first
                np.add.at(near, np.minimum(np.maximum(hits - BLOCK, first), end), 1)
                np.add.at(near, np.minimum(hits + 1, end), -1)
            at = window_starts(words.first, PASSAGE)
            at = at[np.cumsum(near)[at] > 0]
            keys = ngrams(words.hashes, PASSAGE)[at]
            text = np.searchsorted(words.first, at, "right") - 1
            later = _later_copies(keys, pc.rank(batch["doc_id"], tiebreaker="dense").to_numpy()[text])
            own, cuts = np.unique(text[later], return_index=True)
            yield pa.record_batch({
                "part": pa.array((turn + np.arange(len(own))) % n, pa.int32()),
                "doc_id": batch["doc_id"].take(pa.array(own)),
                "keys": pa.nulls(len(own), pa.binary()),
                "starts": blobs(np.split((at - words.first[text])[later].astype(np.uint32), cuts[1:]) if len(own) else []),
            })
            turn += len(own)
            at, keys, text = at[~later], keys[~later], text[~later]
            # Dealt by their lowest block, most neighbouring passages go to the same task.
            order, cuts = deal(mix(lowest(ngrams(words.hashes, BLOCK), PASSAGE - BLOCK + 1)[at]), n)
            part = np.repeat(np.arange(n), np.diff(cuts))
            text, keys, at = text[order], keys[order], (at - words.first[text])[order].astype(np.uint32)
            edges = np.flatnonzero(np.append(True, (part[1:] != part[:-1]) | (text[1:] != text[:-1]))) if len(at) else np.empty(0, np.int64)
            ends = np.append(edges[1:], len(at))
            yield pa.record_batch({
                "part": pa.array(part[edges], pa.int32()),
                "doc_id": batch["doc_id"].take(pa.array(text[edges])),
                "keys": blobs([keys[a:b] for a, b in zip(edges, ends, strict=False)]),
                "starts": blobs([at[a:b] for a, b in zip(edges, ends, strict=False)]),
            })

    def earlier(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        current, own = None, []
        for batch in batches:
            rows, starts = [], []
            for i, (doc, keys, at) in enumerate(zip(batch["doc_id"].to_pylist(), batch["keys"].to_pylist(), batch["starts"].to_pylist(), strict=True)):
                if keys is None:  # settled before
                    rows.append(i)
                    starts.append(np.frombuffer(at, np.uint32))
                    continue
                if doc != current:
                    seen.update(own)
                    current, own = doc, []
                keys = np.frombuffer(keys, np.uint64).tolist()
                known = [k in seen for k in keys]
                if any(known):
                    rows.append(i)
                    starts.append(np.frombuffer(at, np.uint32)[known])
                own += keys
            yield pa.record_batch({"doc_id": batch["doc_id"].take(pa.array(rows, pa.int64())), "starts": blobs(starts)})

    hits = _anchor_hits(texts).groupBy("doc_id").agg(_all("hits")).checkpoint()
    # Sorted, so that a task that runs again makes the same chunks and sends the same rows to the same tasks.
    rows = texts.join(hits.hint("shuffle_hash"), "doc_id").sortWithinPartitions("doc_id")
    rows = rows.mapInArrow(passages, f"part int, doc_id {doc_type}, keys binary, starts binary")
    # In order of documents, a passage seen before stands in an earlier one.
    rows = rows.repartitionById(n, F.col("part")).sortWithinPartitions("doc_id")
    return rows.mapInArrow(earlier, f"doc_id {doc_type}, starts binary").groupBy("doc_id").agg(_all("starts"))


def _later_copies(keys: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """Which passages also stand in a document of lower rank."""
    order = np.lexsort((rank, keys))
    keys, ranks = keys[order], rank[order]
    first = np.append(True, keys[1:] != keys[:-1])[: len(keys)]
    later = np.empty(len(keys), bool)
    later[order] = ranks > ranks[first][np.cumsum(first) - 1]
    return later


def _all(column: str) -> Column:
    """The bytes of all of a document's rows."""
    return F.aggregate(F.collect_list(column), F.lit(bytearray()), lambda a, x: F.concat(a, x)).alias(column)


def _cut(docs: DataFrame, made: str, finish: Callable[[str | None, list[bytes], np.ndarray], tuple]) -> DataFrame:
    """Add or replace the columns ``made`` by what ``finish(text, words, which words stay)`` returns."""
    new = T.StructType.fromDDL(made)
    schema = T.StructType([f for f in docs.schema.fields if f.name not in new.names] + new.fields)
    known = docs.where("doc_id is not null")
    checkpoint_dir(docs.sparkSession)
    # Each step is stored, so that its shuffle files are gone before the next one writes its own.
    with short_lived_shuffles(docs.sparkSession):
        removed = _repeats(known.select("doc_id", known["text"].cast("string").alias("text"))).checkpoint()
    places = "_".join(["starts", *docs.columns])  # a name that no column has
    removed = removed.withColumnRenamed("starts", places).hint("shuffle_hash")
    rows = known.join(removed, "doc_id", "left").select(*docs.columns, places)
    rows = rows.unionByName(docs.where("doc_id is null").withColumn(places, F.lit(None).cast("binary")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            results = []
            for text, starts in zip(batch["text"].to_pylist(), batch[places].to_pylist(), strict=True):
                words = (text or "").encode().split()
                covered = np.zeros(len(words) + 1, np.int64)
                starts = np.unique(np.frombuffer(starts or b"", np.uint32))
                np.add.at(covered, starts, 1)
                np.add.at(covered, np.minimum(starts + PASSAGE, len(words)), -1)
                results.append(finish(text, words, np.cumsum(covered[:-1]) == 0))
            columns = {name: batch[name] for name in batch.schema.names}
            columns |= {name: pa.array(x) for name, x in zip(new.names, zip(*results, strict=True), strict=True)}
            yield pa.record_batch({f.name: columns[f.name] for f in schema})

    return rows.mapInArrow(cut, schema).select(*docs.columns, *[name for name in new.names if name not in docs.columns])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with every passage cut out of ``text`` that a document with a smaller ``doc_id`` holds.

    A text that loses words has the rest joined by single spaces; all others
    stay as they are, also null and empty ones and those without a ``doc_id``.
    Rows that repeat a ``doc_id`` should be copies of one row and don't count
    as earlier than each other. Other columns stay.
    """

    def finish(text: str | None, words: list[bytes], kept: np.ndarray) -> tuple[str | None]:
        return (text if kept.all() else b" ".join(compress(words, kept)).decode(),)

    return _cut(docs, "text string", finish)


def repeat_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, how many stand in repeated passages, and a digest of the others."""

    def finish(text: str | None, words: list[bytes], kept: np.ndarray) -> tuple[int, int, str]:
        rest = b" ".join(compress(words, kept))
        return len(words), len(words) - int(kept.sum()), hashlib.sha256(rest).hexdigest()

    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return _cut(docs, "n_words long, n_removed long, kept_sha256 string", finish).drop("text")
