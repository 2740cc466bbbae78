"""Byte-level BPE by merge replay.

The distinct words of a part of the corpus are laid end to end. An inverted
index leads from each possible merge to all places where it applies; merges
are replayed in rank order over all words at once, and each one updates only
the neighbours it touches. Texts then take their ids from the encoded words.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Callable, Iterator
from heapq import heappop, heappush
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from adplan.llm.tables import read
from adplan.llm.words import chunks

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
#: Encoded words that a task keeps for later texts; when full, it starts anew.
KEPT_WORDS = 400_000
#: Text bytes encoded at once: enough for each merge to meet many words.
CHUNK_BYTES = 8_000_000


def split_pattern() -> str:
    """The pattern whose matches are encoded one by one."""
    return r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def load_ranks(path: str | None = None) -> dict[bytes, int]:
    """Token bytes and ranks of a tiktoken file; by default the one in the folder ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class MergeReplay:
    """Encodes sets of words by the merges that a rank table implies."""

    def __init__(self, ranks: dict[bytes, int]):
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = [
            (ranks[token[:i]] << 32 | ranks[token[i:]], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        ]
        pairs.sort()
        self.pairs = np.array([p for p, _ in pairs] + [2**63 - 1], np.int64)
        self.merged = np.array([r for _, r in pairs] + [-1], np.int64)
        # After these merges one of a lower rank can follow, which then goes first.
        self.reopens = {part for pair, rank in pairs for part in (pair >> 32, pair & 0xFFFFFFFF) if rank < part}

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that each pair merges into, or -1."""
        pair = left << 32 | right
        at = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[at] == pair, self.merged[at], -1)

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in order, and where each word's ids start, with the end of the last."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(lengths)
        n = int(ends[-1]) if len(words) else 0
        ids = np.append(self.byte_ids[np.frombuffer(b"".join(words), np.uint8)], -1)
        word = np.append(np.repeat(np.arange(len(words)), lengths), -1)
        after, before = np.arange(1, n + 2), np.arange(-1, n)
        after[-1] = before[0] = n  # the item behind the last word borders on both ends
        rank = np.full(n + 1, -1)  # of the merge of each item with the next one
        index: dict[int, list[np.ndarray]] = {}
        queue: list[int] = []

        def note(places: np.ndarray) -> None:
            """Index the merges that the items at these places now allow."""
            right = after[places]
            found = np.where(word[places] == word[right], self._ranks(ids[places], ids[right]), -1)
            rank[places] = found
            places, found = places[found >= 0], found[found >= 0]
            order = np.argsort(found, kind="stable")
            places, found = places[order], found[order]
            cuts = np.flatnonzero(np.diff(found)) + 1
            for r, group in zip(found[np.append(0, cuts)].tolist() if len(found) else [], np.split(places, cuts), strict=False):
                if r in index:
                    index[r].append(group)
                else:
                    index[r] = [group]
                    heappush(queue, r)

        note(np.arange(n))
        while queue:
            r = heappop(queue)
            places = np.sort(np.concatenate(index.pop(r)))
            places = places[(rank[places] == r) & np.append(True, places[1:] != places[:-1])]
            if not len(places):
                continue
            if r in self.reopens:  # one merge a word, then look again
                first = np.append(True, np.diff(word[places]) > 0)
                if not first.all():
                    index[r] = [places[~first]]
                    heappush(queue, r)
                places = places[first]
            elif len(places) > 1:  # of overlapping merges in a row, every other one applies
                chained = np.append(False, after[places[:-1]] == places[1:])
                if chained.any():
                    starts = np.maximum.accumulate(np.where(chained, 0, np.arange(len(places))))
                    places = places[(np.arange(len(places)) - starts) % 2 == 0]
            gone = after[places]
            follower = after[gone]
            ids[places] = r
            ids[gone] = -1
            rank[gone] = -1
            after[places] = follower
            before[follower] = places
            left = before[places]
            note(np.concatenate([places, left[word[left] == word[places]]]))
        kept = np.flatnonzero(ids[:-1] >= 0)
        return ids[kept], np.searchsorted(kept, np.append(0, ends))

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


class _Numbers(dict):
    """Numbers words in the order in which they are first looked up."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


def text_encoder(replay: MergeReplay) -> Callable[[list[str]], tuple[np.ndarray, np.ndarray]]:
    """A function that encodes lists of texts and remembers the words it has met.

    It returns the ids of all texts in order, and where each text's ids start,
    with the end of the last.
    """
    find = regex.compile(split_pattern()).findall
    known = _Numbers()
    ids, bounds = np.empty(0, np.uint32), np.zeros(1, np.int64)

    def encode(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        nonlocal ids, bounds
        if len(known) > KEPT_WORDS:
            known.clear()
            ids, bounds = np.empty(0, np.uint32), np.zeros(1, np.int64)
        before = len(known)
        numbers = [np.fromiter(map(known.__getitem__, words), np.int64, len(words)) for words in map(find, texts)]
        text_ends = np.cumsum([0, *map(len, numbers)])
        if len(known) > before:
            more, starts = replay.encode([word.encode() for word in islice(known, before, None)])
            bounds = np.append(bounds, len(ids) + starts[1:])
            ids = np.append(ids, more.astype(np.uint32))
        w = np.concatenate([*numbers, np.empty(0, np.int64)])
        count = bounds[w + 1] - bounds[w]
        ends = np.append(0, np.cumsum(count))
        source = np.repeat(bounds[w] - ends[:-1], count)
        source += np.arange(len(source))
        return ids[source], ends[text_ends]

    return encode


def _encode_column(docs: DataFrame, ranks_file: str | None, schema: str, finish: Callable) -> DataFrame:
    """Replace ``text`` by what ``finish(replay, ids, bounds)`` returns: a dict of Arrow arrays."""
    ranks = docs.sparkSession.sparkContext.broadcast(load_ranks(ranks_file))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        replay = MergeReplay(ranks.value)
        encoder = text_encoder(replay)
        for batch in chunks(batches, "_text", CHUNK_BYTES):
            ids, bounds = encoder([text or "" for text in batch["_text"].to_pylist()])
            rest = {name: batch[name] for name in batch.schema.names if name != "_text"}
            yield pa.record_batch(rest | finish(replay, ids, bounds))

    return docs.mapInArrow(encode, schema)


def encode_texts(docs: DataFrame, ranks_file: str | None = None) -> DataFrame:
    """``doc_id``, the token ids of each whole text, and the text decoded from them.

    Null and empty texts have no ids and decode to an empty text. Rows that
    repeat are encoded alike; other columns are left out.
    """

    def finish(replay: MergeReplay, ids: np.ndarray, bounds: np.ndarray) -> dict[str, pa.Array]:
        lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids.astype(np.int32)))
        decoded = [replay.decode(ids[a:b]).decode() for a, b in pairwise(bounds)]
        return {"token_ids": lists, "decoded": pa.array(decoded, pa.string())}

    rows = docs.select("doc_id", docs["text"].cast("string").alias("_text"))
    return _encode_column(rows, ranks_file, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, token_ids array<int>, decoded string", finish)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: number of tokens, and digests of its ids and of the bytes decoded from them."""

    def finish(replay: MergeReplay, ids: np.ndarray, bounds: np.ndarray) -> dict[str, pa.Array]:
        texts = [ids[a:b] for a, b in pairwise(bounds)]
        return {
            "n_tokens": pa.array(np.diff(bounds), pa.int64()),
            "ids_sha256": pa.array([hashlib.sha256(x.astype("<u4").tobytes()).hexdigest() for x in texts]),
            "decoded_sha256": pa.array([hashlib.sha256(replay.decode(x)).hexdigest() for x in texts]),
        }

    docs = read(spark, data_dir, "documents").selectExpr("doc_id", "text AS _text")
    return _encode_column(docs, None, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string", finish)
