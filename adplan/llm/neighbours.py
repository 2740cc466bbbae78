"""Approximate nearest neighbours with balanced posting lists.

A sample of the vectors is halved again and again into equal parts; the middle
vector of each part heads a posting list, so all lists are about equally long.
The heads form a graph in which each knows its nearest ones. Every vector
walks that graph and enters the lists of the heads that are nearly as close to
it as the closest, so one at a boundary stands on both sides. A query reads
the lists whose heads are within a wider ratio of its closest head.

Neighbouring lists share a shelf, which one task holds and all queries for any
of its lists run past.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adplan.llm.tables import read

DIMENSIONS = 64
NEIGHBOURS = 10
#: One row in so many is a query: those whose id it divides.
QUERY_STEP = 100
#: Vectors from which the lists' heads are chosen, at most; the lists hold all vectors.
SAMPLE_ROWS = 65_536
#: Sampled vectors behind a head at least, and vectors in a list unless the sample is too small for that.
SAMPLE_PER_LIST = 16
LIST_ROWS = 128
#: Heads that each head knows in the graph, besides the one before and after it.
LINKS = 16
#: Heads that a search starts from.
ENTRIES = 32
#: A vector enters at most so many lists, whose heads are at most so many times as far as its closest.
COPIES = 3
COPY_RATIO = 1.1
#: A query reads the lists whose heads are at most so many times as far as its closest, and a few in any case.
READ_RATIO = 1.25
LEAST_LISTS = 12
#: Vectors that a task holds.
SHELF_ROWS = 8_192
#: Vectors that walk the graph together.
WALK_ROWS = 512


#: A few vectors more are compared exactly than the first, rounded distances call for.
ROUNDING = 1e-12

_POSTING = "cell long, asks boolean, id long, lists long, embedding binary"


def usable(vectors: DataFrame, dimensions: int) -> DataFrame:
    """``vec_id, embedding`` of the vectors with so many components, all finite and some not zero."""
    fits = lambda x: x.isNotNull() & (F.abs(x) < float("inf"))
    rows = vectors.where((F.size("embedding") == dimensions) & F.forall("embedding", fits) & F.exists("embedding", lambda x: x != 0))
    return rows.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")


def _matrix(column: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """The vectors of a list column, in the precision that they are stored in."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)


def _halves(vectors: np.ndarray, rows: np.ndarray, size: int) -> list[np.ndarray]:
    """Cut the rows into equal parts of at most ``size``, neighbouring parts next to each other."""
    if len(rows) <= size:
        return [rows]
    own, half = vectors[rows], len(rows) // 2
    ends = own[[0, -1]]
    for _ in range(6):
        order = np.argsort(own @ (ends[1] - ends[0]), kind="stable")
        ends = np.array([own[order[:half]].mean(0), own[order[half:]].mean(0)])
    return _halves(vectors, rows[order[:half]], size) + _halves(vectors, rows[order[half:]], size)


def head_graph(sample: np.ndarray, lists: int) -> tuple[np.ndarray, np.ndarray]:
    """The lists' heads, and for each the numbers of the heads it knows."""
    sample = np.unique(sample, axis=0)
    parts = _halves(sample, np.arange(len(sample)), max(1, len(sample) // lists))
    heads = np.array([sample[p][np.square(sample[p] - sample[p].mean(0)).sum(1).argmin()] for p in parts]).reshape(-1, sample.shape[1])
    n, squares = len(heads), np.square(heads).sum(1)
    known = min(LINKS + 1, n)
    links = [np.argpartition(squares - 2 * heads[at : at + 1024] @ heads.T, known - 1, 1)[:, :known] for at in range(0, n, 1024)]
    ring = np.arange(n)[:, None] + [-1, 1]
    return heads, np.column_stack([np.concatenate(links), ring % n])


def walk(vectors: np.ndarray, heads: np.ndarray, links: np.ndarray, ratio: float) -> np.ndarray:
    """Squared distances from vectors to the heads met on the way to all within ``ratio`` of the closest, else infinite."""
    found = np.full((len(vectors), len(heads)), np.inf)
    entries = np.unique(np.linspace(0, len(heads) - 1, ENTRIES).astype(int))
    found[:, entries] = np.square(vectors[:, None] - heads[entries]).sum(2)
    asked = np.zeros(found.shape, bool)
    while True:
        row, head = np.nonzero(~asked & (found <= ratio**2 * found.min(1, keepdims=True)))
        if not len(row):
            return found
        asked[row, head] = True
        row, head = np.repeat(row, links.shape[1]), links[head].ravel()
        new = np.unique((row * len(heads) + head)[np.isinf(found[row, head])])
        row, head = np.divmod(new, len(heads))
        found[row, head] = np.square(vectors[row] - heads[head]).sum(1)


def lists_of(vectors: np.ndarray, graph: tuple[np.ndarray, np.ndarray], ratio: float, least: int, most: int) -> np.ndarray:
    """Which lists each vector belongs to: those within ``ratio`` of its closest head, by number between the bounds."""
    chosen = np.zeros((len(vectors), len(graph[0])), bool)
    for at in range(0, len(vectors), WALK_ROWS):
        found = walk(vectors[at : at + WALK_ROWS], *graph, ratio)
        place = found.argsort(1, kind="stable").argsort(1)
        near = (found <= ratio**2 * found.min(1, keepdims=True)) & (place < most)
        chosen[at : at + WALK_ROWS] = near | ((place < least) & np.isfinite(found))
    return chosen


def _first_ids(vectors: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """The rows that hold the ``k`` smallest ids of each set of equal vectors."""
    same = np.unique(vectors, axis=0, return_inverse=True)[1].ravel()
    order = np.lexsort((ids, same))
    new = np.append(True, (same[order[1:]] != same[order[:-1]]) | (ids[order[1:]] != ids[order[:-1]]))[: len(order)]
    order = order[new]
    return order[np.arange(len(order)) - np.searchsorted(same[order], same[order]) < k]


def closest(queries: np.ndarray, vectors: np.ndarray, allowed: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query, vector and distance of each query's ``k`` nearest allowed vectors; ties go to the smaller id."""
    squares = np.square(vectors).sum(1)
    size = np.square(queries).sum(1)[:, None]
    about = np.where(allowed, squares - 2 * queries @ vectors.T + size, np.inf)
    last = np.partition(about, min(k, len(vectors)) - 1, 1)[:, [min(k, len(vectors)) - 1]]
    query, vector = np.nonzero(allowed & (about <= last + ROUNDING * (size + squares.max())))
    distance = np.sqrt(np.square(queries[query] - vectors[vector]).sum(1))
    order = np.lexsort((ids[vector], distance, query))
    query, vector, distance = query[order], vector[order], distance[order]
    first = np.arange(len(query)) - np.searchsorted(query, query) < k
    return query[first], vector[first], distance[first]


def nearest(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS, dimensions: int = DIMENSIONS) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` vectors nearest to each query, other than itself.

    ``score`` is the Euclidean distance; ties go to the smaller ``vec_id``.
    Vectors and queries that are null, zero, have another number of components
    or hold one that is null or not finite take no part. Rows that repeat a
    ``vec_id`` should be copies and count once. Other columns are not read.
    """
    spark = vectors.sparkSession
    rows = usable(vectors, dimensions)
    n = rows.count()
    share = F.pmod(F.xxhash64("vec_id"), F.lit(2**32)) < int(2**32 * min(1, SAMPLE_ROWS / max(n, 1)))
    sample = _matrix(rows.where(share).select("embedding").toArrow()["embedding"], dimensions)
    if not len(sample):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    graph = head_graph(sample.astype(np.float64), max(1, min(n // LIST_ROWS, SAMPLE_ROWS // SAMPLE_PER_LIST)))
    lists = len(graph[0])
    per_list = COPIES * n // lists + 1
    per_shelf = max(1, min(SHELF_ROWS // per_list, 63))
    parts = -(-per_list // SHELF_ROWS)
    kind = sample.dtype

    def shelve(asks: bool):
        bounds = (READ_RATIO, LEAST_LISTS, lists) if asks else (COPY_RATIO, 1, COPIES)

        def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids, own = batch["vec_id"].to_numpy(), _matrix(batch["embedding"], dimensions)
                if not asks:
                    # Thousands of equal vectors can't all be among the nearest, so they shrink here.
                    few = _first_ids(own, ids, k + 1)
                    ids, own = ids[few], own[few]
                row, number = np.nonzero(lists_of(own.astype(np.float64), graph, *bounds))
                shelf, bit = np.divmod(number, per_shelf)
                first = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (shelf[1:] != shelf[:-1]))[: len(row)])
                bits = np.bitwise_or.reduceat(np.int64(1) << bit, first) if len(first) else bit
                row, cell = row[first], shelf[first] * parts
                for part in range(parts) if asks else [ids[row] % parts]:
                    yield pa.record_batch({
                        "cell": pa.array(cell + part, pa.int64()),
                        "asks": pa.array(np.full(len(row), asks)),
                        "id": pa.array(ids[row]),
                        "lists": pa.array(bits),
                        "embedding": pa.array([own[i].tobytes() for i in row], pa.binary()),
                    })

        return post

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Hold the vectors of a cell, which come first, and run its queries past them."""
        held, waiting, shelf = None, [], None
        for batch in batches:
            cell, asks = batch["cell"].to_numpy(), batch["asks"].to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((cell[1:] != cell[:-1]) | (asks[1:] != asks[:-1])) + 1
            for a, b in zip([0, *cuts], [*cuts, len(cell)], strict=True):
                part = batch.slice(a, b - a)
                own = np.frombuffer(b"".join(part["embedding"].to_pylist()), kind).reshape(-1, dimensions)
                rows = own.astype(np.float64), part["id"].to_numpy(), part["lists"].to_numpy()
                if cell[a] != held:
                    held, waiting, shelf = cell[a], [], None
                if not asks[a]:
                    waiting.append(rows)
                    continue
                if shelf is None and waiting:
                    shelf = tuple(map(np.concatenate, zip(*waiting, strict=True)))
                    few = _first_ids(shelf[0], shelf[1], k + 1)
                    shelf, waiting = tuple(x[few] for x in shelf), []
                for at in range(0, len(own) if shelf else 0, WALK_ROWS):
                    asked, ids, wanted = (x[at : at + WALK_ROWS] for x in rows)
                    allowed = (wanted[:, None] & shelf[2] != 0) & (ids[:, None] != shelf[1])
                    query, vector, distance = closest(asked, shelf[0], allowed, shelf[1], k)
                    yield pa.record_batch({"query_id": ids[query], "vec_id": shelf[1][vector], "score": distance})

    posted = rows.mapInArrow(shelve(False), _POSTING).union(usable(queries, dimensions).mapInArrow(shelve(True), _POSTING))
    found = posted.repartition("cell").sortWithinPartitions("cell", "asks").mapInArrow(compare, "query_id long, vec_id long, score double")
    found = found.repartition("query_id").dropDuplicates(["query_id", "vec_id"])
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id")).cast("int")
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest other ``embeddings`` of every hundredth one."""
    vectors = read(spark, data_dir, "embeddings")
    return nearest(vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0))
