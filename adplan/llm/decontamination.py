"""Find benchmark items in documents despite small edits, and drop such documents.

An item of m words may differ from its copy by k word edits. Cut into k + 1
pieces, it leaves at least one piece unchanged in every such copy, so exact
hits of the pieces find all places worth checking. Myers' bit-parallel edit
distance then decides, one machine operation for a whole column of the
distance table. Short items are found as exact copies only, and no document is
dropped for them. In scripts without spaces each character counts as a word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adplan.llm.tables import read
from adplan.llm.words import Words, chunks, ngrams, split_words, window_starts

#: Share of an item's words that may be inserted, removed or replaced.
EDIT_RATE = 0.2
#: Shorter items can't be told from chance: only exact copies are reported, and they drop no document.
MIN_WORDS = 8
#: Characters of scripts that don't part words by spaces.
UNSPACED = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"
#: Characters of benchmark text sent to the executors at once; a larger benchmark takes several passes.
BLOCK_CHARS = 20_000_000


class Match(NamedTuple):
    text: int  #: index of the text
    item: int  #: index of the item
    distance: int  #: word edits
    first_word: int  #: first word of the piece that led to the match


def item_words(texts: pa.Array) -> Words:
    """The words of items and documents, without case and punctuation."""
    return split_words(pc.replace_substring_regex(texts.cast(pa.large_string()), UNSPACED, r" \1 "), lower=True, punctuation=False)


class ItemIndex:
    """Items of ``shortest`` words or more, split into pieces and looked up by piece length and hash."""

    def __init__(self, texts: list[str], shortest: int = 1):
        words = item_words(pa.array(texts, pa.string()))
        self.items = [words.hashes[a:b] for a, b in zip(words.first[:-1], words.first[1:], strict=True)]
        pieces: dict[int, list[tuple[int, int, int]]] = {}
        for item, hashes in enumerate(self.items):
            if len(hashes) < shortest:
                continue
            cuts = np.linspace(0, len(hashes), self.budget(item) + 2).astype(int)
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                pieces.setdefault(int(b - a), []).append((int(ngrams(hashes[a:b], b - a)[0]), item, int(a)))
        self.pieces = {}
        for size, rows in pieces.items():
            rows.sort()
            keys = np.array([r[0] for r in rows], np.uint64)
            possible = np.zeros(1 << 20, bool)
            possible[keys >> np.uint64(44)] = True
            self.pieces[size] = possible, keys, np.array([r[1:] for r in rows], np.int64)

    def budget(self, item: int) -> int:
        return int(len(self.items[item]) * EDIT_RATE) if len(self.items[item]) >= MIN_WORDS else 0

    def matches(self, words: Words) -> Iterator[Match]:
        """The best match of each item in each text."""
        found = []
        for size, (possible, keys, places) in self.pieces.items():
            hashes = ngrams(words.hashes, size)
            at = np.flatnonzero(possible[hashes >> np.uint64(44)])
            low, high = np.searchsorted(keys, hashes[at], "left"), np.searchsorted(keys, hashes[at], "right")
            count = high - low
            at, low = np.repeat(at, count), np.repeat(low - np.cumsum(count) + count, count)
            piece = low + np.arange(len(low))
            text = np.searchsorted(words.first, at, "right") - 1
            inside = at + size <= words.first[text + 1]
            found.append(np.column_stack([text, places[piece, 0], at - places[piece, 1]])[inside])
        rows = np.unique(np.concatenate(found), axis=0) if found else np.empty((0, 3), np.int64)
        # A short item is a single piece, so its first hit is an exact copy.
        short = np.array([len(x) < MIN_WORDS for x in self.items], bool)[rows[:, 1]]
        first = np.append(True, np.any(rows[1:, :2] != rows[:-1, :2], axis=1))[: len(rows)]
        for text, item, start in rows[short & first].tolist():
            yield Match(text, item, 0, start - int(words.first[text]))
        best: dict[tuple[int, int], Match] = {}
        for text, item, start in rows[~short].tolist():
            k, m = self.budget(item), len(self.items[item])
            a, b = max(start - k, int(words.first[text])), min(start + m + k, int(words.first[text + 1]))
            distance = edit_distance(self.items[item].tolist(), words.hashes[a:b].tolist())
            if distance <= k and ((text, item) not in best or distance < best[text, item].distance):
                best[text, item] = Match(text, item, distance, max(start - int(words.first[text]), 0))
        yield from best.values()


def edit_distance(pattern: list[int], text: list[int]) -> int:
    """Fewest edits that turn the pattern into some part of the text (Myers, bit-parallel)."""
    equal: dict[int, int] = {}
    for i, x in enumerate(pattern):
        equal[x] = equal.get(x, 0) | 1 << i
    full, last = (1 << len(pattern)) - 1, 1 << (len(pattern) - 1)
    up, down, score = full, 0, len(pattern)
    best = score
    for x in text:
        eq = equal.get(x, 0)
        vertical = eq | down
        horizontal = (((eq & up) + up) ^ up) | eq
        more, less = down | ~(horizontal | up), up & horizontal
        score += bool(more & last) - bool(less & last)
        best = min(best, score)
        more, less = more << 1, less << 1
        up = (less | ~(vertical | more)) & full
        down = more & vertical & full
    return best


def _item_blocks(benchmark: DataFrame) -> Iterator[tuple[list, list[str]]]:
    """Ids and texts of the benchmark in blocks of bounded size."""
    texts = benchmark.where("text is not null").select("item_id", benchmark["text"].cast("string").alias("text"))
    size = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    n = -(-size // BLOCK_CHARS)
    for block in range(n):
        rows = texts.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == block).collect()
        if rows:
            yield [r[0] for r in rows], [r[1] for r in rows]


def _over_texts(docs: DataFrame, texts: list[str], schema: object, result: Callable, shortest: int) -> DataFrame:
    items = docs.sparkSession.sparkContext.broadcast(texts)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = ItemIndex(items.value, shortest)
        for batch in chunks(batches):
            yield result(batch, list(index.matches(item_words(batch["text"]))))

    return docs.mapInArrow(scan, schema)


def find_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, distance, first_word`` for each item that a document holds.

    Case, punctuation and line breaks don't count. Null or empty texts and items match
    nothing; repeated items and documents are each reported. Other columns are not read.
    """
    rows = docs.select("doc_id", docs["text"].cast("string").alias("text"))
    kinds = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, item_id {benchmark.schema['item_id'].dataType.simpleString()}, distance int, first_word long"
    found = docs.sparkSession.createDataFrame([], kinds)
    for ids, texts in _item_blocks(benchmark):

        def report(batch: pa.RecordBatch, matches: list[Match], ids: list = ids) -> pa.RecordBatch:
            return pa.record_batch({
                "doc_id": batch["doc_id"].take(pa.array([m.text for m in matches], pa.int64())),
                "item_id": pa.array([ids[m.item] for m in matches], pa.array(ids).type),
                "distance": pa.array([m.distance for m in matches], pa.int32()),
                "first_word": pa.array([m.first_word for m in matches], pa.int64()),
            })

        found = found.unionByName(_over_texts(rows, texts, kinds, report, 1))
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item of ``MIN_WORDS`` words or more, with all their columns."""
    for _, texts in _item_blocks(benchmark):

        def clean(batch: pa.RecordBatch, matches: list[Match]) -> pa.RecordBatch:
            keep = np.ones(batch.num_rows, bool)
            keep[[m.text for m in matches]] = False
            return batch.filter(pa.array(keep))

        docs = _over_texts(docs, texts, docs.schema, clean, MIN_WORDS)
    return docs


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in ``documents``, with its edit distance."""
    return find_items(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
