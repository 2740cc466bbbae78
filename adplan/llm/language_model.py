"""Score documents with a recurrent language model and corpus-wide word counts.

The recurrent model knows the most frequent words of all training texts and one
number for all others. It learns from every training text, whole: each task
trains a copy on its own texts, and the copies are averaged after each pass.
Which of the others a text holds is scored by their counts in the
whole corpus: those words are dealt to tasks by hash, counted there, and each
text's share of the score comes back summed up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.core.broadcast import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adplan.llm.recurrent import END, VOCABULARY, RecurrentModel, Trainer
from adplan.llm.tables import partitions, read
from adplan.llm.words import CHUNK_BYTES, Words, blobs, chunks, deal, joined, row_list, split_words
from adplan.settings import checkpoint_dir

#: Passes over all training texts.
EPOCHS = 3
#: Pieces of the model at most that are averaged side by side.
PIECES = 64
#: Added to every count.
SMOOTHING = 0.1


class Vocabulary:
    """The frequent words, as sorted hashes with their numbers."""

    def __init__(self, hashes: np.ndarray):
        """``hashes``: distinct words, the most frequent first."""
        order = np.argsort(hashes)
        self.hashes, self.numbers = hashes[order], order + 2
        self.possible = np.zeros(1 << 16, bool)
        self.possible[self.hashes >> np.uint64(48)] = True

    def number(self, hashes: np.ndarray) -> np.ndarray:
        """Each word's number; 0 for words outside the vocabulary."""
        out = np.zeros(len(hashes), np.int64)
        if len(self.hashes):
            maybe = np.flatnonzero(self.possible[hashes >> np.uint64(48)])
            at = np.minimum(np.searchsorted(self.hashes, hashes[maybe]), len(self.hashes) - 1)
            out[maybe] = np.where(self.hashes[at] == hashes[maybe], self.numbers[at], 0)
        return out


def _texts(words: Words, numbers: np.ndarray) -> list[np.ndarray]:
    return [numbers[a:b] for a, b in zip(words.first[:-1], words.first[1:], strict=True)]


def frequent_words(texts: DataFrame) -> tuple[Vocabulary, np.ndarray]:
    """The most frequent words of all texts, and how often each numbered word stands there."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            words, n = np.unique(split_words(batch["text"], lower=True).hashes, return_counts=True)
            yield pa.record_batch({"word": pa.array(words.view(np.int64)), "n": pa.array(n)})

    words = texts.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    rows = words.orderBy(F.desc("n"), "word").limit(VOCABULARY - 2).collect()
    counts = np.zeros(VOCABULARY, np.int64)
    counts[END] = texts.count()
    counts[2 : 2 + len(rows)] = [r["n"] for r in rows]
    return Vocabulary(np.array([r["word"] for r in rows], np.int64).view(np.uint64)), counts


def fit_model(texts: DataFrame, vocabulary: Vocabulary, epochs: int = EPOCHS) -> RecurrentModel:
    """Train on every word of ``texts``, in all tasks at once.

    A task gets about ``CHUNK_BYTES`` of text or more, so that it makes some
    hundred updates before the average. Copies count by the words they read.
    """
    model = RecurrentModel()
    trainer = Trainer(model)
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    texts = texts.select("text").coalesce(max(1, size // CHUNK_BYTES))
    n = min(PIECES, partitions(texts.sparkSession))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        words: dict[int, int] = {}
        for batch in batches:
            for piece, read, state in zip(*(batch[c].to_pylist() for c in ("piece", "words", "state")), strict=True):
                sums[piece] = sums.get(piece, 0) + np.frombuffer(state, np.float32) * float(read)
                words[piece] = words.get(piece, 0) + read
        for piece, total in sums.items():
            yield pa.record_batch({"piece": pa.array([piece], pa.int32()), "words": pa.array([words[piece]]), "state": blobs([(total / words[piece]).astype(np.float32)])})

    for _ in range(epochs):
        start = texts.sparkSession.sparkContext.broadcast(trainer.state())

        def learn(batches: Iterator[pa.RecordBatch], start: Broadcast = start) -> Iterator[pa.RecordBatch]:
            own, read = Trainer(RecurrentModel()), 0
            own.restore(start.value)
            for batch in chunks(batches):
                words = split_words(batch["text"], lower=True)
                read += own.learn(_texts(words, vocabulary.number(words.hashes)))
            if read:
                yield pa.record_batch({"piece": pa.array(np.arange(n), pa.int32()), "words": pa.array(np.full(n, read)), "state": blobs(np.array_split(own.state(), n))})

        schema = "piece int, words long, state binary"
        rows = texts.mapInArrow(learn, schema).repartitionById(n, F.col("piece")).mapInArrow(add_up, schema).collect()
        if rows:
            trainer.restore(np.concatenate([np.frombuffer(r["state"], np.float32) for r in sorted(rows, key=lambda r: r["piece"])]))
        start.unpersist()
    return model


def score_texts(docs: DataFrame, learns: Column, epochs: int = EPOCHS) -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` for every document.

    ``learns`` tells which documents the model and the counts learn from. Tokens
    are the words, with A to Z lower-cased, and an end. ``base_score`` is the
    log10 probability by counts alone, ``score`` that of the recurrent model.
    Null and empty texts consist of an end. Repeated rows are scored alike and
    each counts. Chunks of documents are numbered by task and order, so ``docs``
    should come from stored files. A small corpus needs more ``epochs``. Other
    columns are not read.
    """
    checkpoint_dir(docs.sparkSession)
    n = partitions(docs.sparkSession)
    doc_type = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.coalesce(docs["text"].cast("string"), F.lit("")).alias("text"), F.coalesce(learns, F.lit(False)).alias("learns"))
    vocabulary, frequent = frequent_words(texts.where("learns"))
    model = fit_model(texts.where("learns"), vocabulary, epochs)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        logs = np.log10(frequent + SMOOTHING)
        for number, batch in enumerate(chunks(batches)):
            chunk = TaskContext.get().partitionId() << 32 | number
            words = split_words(batch["text"], lower=True)
            numbers = vocabulary.number(words.hashes)
            text = np.repeat(np.arange(batch.num_rows), np.diff(words.first))
            rare = numbers == 0
            known = np.bincount(text[~rare], frequent[numbers[~rare]] > 0, batch.num_rows) + (frequent[END] > 0)
            base = np.bincount(text[~rare], logs[numbers[~rare]], batch.num_rows) + logs[END]
            keys, owner = words.hashes[rare], text[rare].astype(np.uint16)
            order, cuts = deal(keys, n)
            parts = [order[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
            own = {"part": pa.array([chunk % n], pa.int32()), "chunk": pa.array([chunk], pa.int64())}
            yield pa.record_batch(own | {
                "keys": blobs([np.column_stack([np.diff(words.first) + 1.0, known, base, np.bincount(text[rare], minlength=batch.num_rows), model.score(_texts(words, numbers))])]),
                "owners": pa.nulls(1, pa.binary()),
                "learns": pa.nulls(1, pa.binary()),
                "docs": row_list(batch["doc_id"]),
            })
            yield pa.record_batch({
                "part": pa.array(np.arange(n), pa.int32()),
                "chunk": pa.array(np.full(n, chunk), pa.int64()),
                "keys": blobs([keys[x] for x in parts]),
                "owners": blobs([owner[x] for x in parts]),
                "learns": blobs([np.packbits(batch["learns"].to_numpy(zero_copy_only=False))] * n),
                "docs": pa.nulls(n, row_list(batch["doc_id"]).type),
            })

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for batch in batches:
            for i, (chunk, keys, owners, learns) in enumerate(zip(*(batch[c].to_pylist() for c in ("chunk", "keys", "owners", "learns")), strict=True)):
                if owners is None:
                    yield pa.record_batch({"chunk": batch["chunk"].slice(i, 1), "sums": batch["keys"].slice(i, 1), "docs": batch["docs"].slice(i, 1), "tokens": pa.array([0]), "distinct": pa.array([0])})
                elif keys:
                    owners = np.frombuffer(owners, np.uint16)
                    rows.append((chunk, np.frombuffer(keys, np.uint64), owners, np.unpackbits(np.frombuffer(learns, np.uint8))[owners].astype(bool)))
        if not rows:
            return
        values = np.sort(np.concatenate([keys[learns] for _, keys, _, learns in rows]))
        cuts = np.append(np.flatnonzero(np.append(True, values[1:] != values[:-1])[: len(values)]), len(values))
        index, counts = np.append(values[cuts[:-1]], np.uint64(2**64 - 1)), np.append(np.diff(cuts), 0)
        tokens, distinct = len(values), len(cuts) - 1
        for chunk, keys, owners, _ in rows:
            at = np.searchsorted(index, keys)
            found = np.where(index[at] == keys, counts[at], 0)
            size = int(owners.max()) + 1
            sums = np.column_stack([np.bincount(owners, found > 0, size), np.bincount(owners, np.log10(found + SMOOTHING), size)])
            yield pa.record_batch({"chunk": pa.array([chunk]), "sums": blobs([sums]), "docs": pa.nulls(1, pa.list_(arrow_type)), "tokens": pa.array([tokens]), "distinct": pa.array([distinct])})
            tokens = distinct = 0

    from pyspark.sql.pandas.types import to_arrow_type

    arrow_type = to_arrow_type(docs.schema["doc_id"].dataType)
    sent = texts.mapInArrow(send, f"part int, chunk long, keys binary, owners binary, learns binary, docs array<{doc_type}>")
    sums = sent.repartitionById(n, F.col("part")).mapInArrow(look_up, f"chunk long, sums binary, docs array<{doc_type}>, tokens long, distinct long").checkpoint()
    rare_tokens, rare_distinct = sums.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("distinct"), F.lit(0))).first()
    train_tokens = int(frequent[1:].sum()) + rare_tokens
    distinct = int(np.count_nonzero(frequent[1:])) + rare_distinct
    everything = np.log10(train_tokens + SMOOTHING * (distinct + 1))
    others = np.log10(rare_tokens + SMOOTHING * (rare_distinct + 1))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, docs, total = None, None, None

        def result() -> pa.RecordBatch:
            words, known, base, rare, score, rare_base = total.T
            return pa.record_batch({
                "doc_id": docs,
                "n_tokens": pa.array(words.astype(np.int64)),
                "n_known": pa.array(known.astype(np.int64)),
                "train_tokens": pa.array(np.full(len(words), train_tokens)),
                "base_score": pa.array(base + rare_base - words * everything),
                "score": pa.array(score + rare_base - rare * others),
            })

        for batch in batches:
            for i, chunk in enumerate(batch["chunk"].to_pylist()):
                row = batch.slice(i, 1)
                if chunk != current:
                    if current is not None:
                        yield result()
                    current, docs = chunk, row["docs"].flatten()
                    total = np.column_stack([joined(row["sums"], np.float64).reshape(-1, 5), np.zeros(len(docs))])
                else:
                    sums = joined(row["sums"], np.float64).reshape(-1, 2)
                    total[: len(sums), 1] += sums[:, 0]
                    total[: len(sums), 5] += sums[:, 1]
        if current is not None:
            yield result()

    sums = sums.select("chunk", "sums", "docs", F.col("docs").isNull().alias("later")).repartition("chunk").sortWithinPartitions("chunk", "later")
    return sums.mapInArrow(finish, f"doc_id {doc_type}, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probabilities of every document; a tenth of the documents is held out of training."""
    docs = read(spark, data_dir, "documents")
    held_out = lambda: F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(10)) == 0
    scores = score_texts(docs, ~held_out())
    return scores.select("doc_id", held_out().alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
