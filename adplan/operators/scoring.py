"""The best-scoring tactics of each entity, by factors, without scoring all pairs.

A score is the product of two factor vectors, so it is at most the product of
their lengths. Tactics lie in blocks of falling length, and an entity needs only
those that could still beat its k-th best score among the longest ones. That
is a block or two for nearly all entities; those that need more are kept apart,
so that few tasks get many blocks. Each task holds parts of the entities and
reads the blocks one by one, so neither all tactics nor all scores have to fit
into its memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adplan.operators.indexing import dense_index
from adplan.operators.skew import split_join

#: Tactics in a block.
BLOCK_SIZE = 1024
#: Blocks of the longest tactics that tell how many an entity needs.
FIRST_BLOCKS = 4
#: With fewer than two to this power blocks, every entity gets all of them.
FEW_BLOCKS_LEVEL = 3
#: Entities in a part at most; parts get smaller, down to the second number, while there are fewer than tasks.
ENTITIES_PER_PART, FEW_ENTITIES = 50_000, 1000
#: Entities that are scored against a block at once.
ROWS_AT_ONCE = 1000


def _length(factors: str) -> Column:
    return F.sqrt(F.aggregate(factors, F.lit(0.0), lambda total, x: total + x * x))


def _matrix(factors: pa.Array) -> np.ndarray:
    return factors.flatten().to_numpy().astype(np.float64).reshape(len(factors), -1)


class _Part:
    """Some entities with the ``k`` best of the tactics that they have met."""

    def __init__(self, entities: pa.Array, factors: pa.Array, k: int):
        self.entities, self.factors = entities, _matrix(factors)
        self.lengths = np.linalg.norm(self.factors, axis=1)
        self.scores = np.full((len(entities), k), -np.inf, np.float32)
        self.numbers = np.zeros(self.scores.shape, np.int64)
        self.tactics = np.full(self.scores.shape, None, object)

    def meet(self, block: pa.StructArray, longest: float, left_out: tuple[np.ndarray, np.ndarray]) -> None:
        """Score a block, sorted by number, for the entities that could gain from it.

        ``left_out``: entities' positions, in order, and the numbers of tactics that they pass over.
        """
        # A little more than the bound, as scores are rounded.
        hopeful = np.flatnonzero(self.lengths * longest * 1.00001 >= self.scores[:, -1])
        if not len(hopeful):
            return
        factors, numbers = _matrix(block.field("factors")).T, block.field("number").to_numpy()
        tactics = block.field("tactic").to_numpy(zero_copy_only=False)
        row, column = left_out[0], np.searchsorted(numbers, left_out[1])
        for at in range(0, len(hopeful), ROWS_AT_ONCE):
            rows = hopeful[at : at + ROWS_AT_ONCE]
            scores = (self.factors[rows] @ factors).astype(np.float32)
            a, b = np.searchsorted(row, [rows[0], rows[-1] + 1])
            place = np.searchsorted(rows, row[a:b])
            asked = rows[place] == row[a:b]
            scores[place[asked], column[a:b][asked]] = -np.inf
            self._keep_best(rows, scores, numbers, tactics)

    def _keep_best(self, rows: np.ndarray, scores: np.ndarray, numbers: np.ndarray, tactics: np.ndarray) -> None:
        k = self.scores.shape[1]
        least = self.scores[rows, -1]
        if scores.shape[1] > k:
            least = np.maximum(least, np.partition(scores, -k, axis=1)[:, -k])
        row, column = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
        better, row = np.unique(row, return_inverse=True)
        rows, old = rows[better], np.repeat(np.arange(len(better)), k)
        found = scores[better[row], column]
        row, score = np.append(row, old), np.append(found, self.scores[rows])
        number, tactic = np.append(numbers[column], self.numbers[rows]), np.append(tactics[column], self.tactics[rows])
        order = np.lexsort((number, -score, row))
        best = order[np.searchsorted(row[order], np.arange(len(rows)))[:, None] + np.arange(k)]
        self.scores[rows], self.numbers[rows], self.tactics[rows] = score[best], number[best], tactic[best]

    def result(self, entity_col: str) -> Iterator[pa.RecordBatch]:
        for at in range(0, len(self.entities), ROWS_AT_ONCE):
            row, place = np.nonzero(self.scores[at : at + ROWS_AT_ONCE] > -np.inf)
            row += at
            yield pa.record_batch({entity_col: self.entities.take(pa.array(row)), "tactic": pa.array(self.tactics[row, place], pa.string()), "score": pa.array(self.scores[row, place])})


def _meet_blocks(entity_col: str, k: int):
    """A function over sorted rows: the entities of a part, then each block after the pairs that leave out its tactics."""

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, part, waiting, left_out = None, None, [], []
        for batch in batches:
            kinds = np.column_stack([batch["part"].to_numpy(), batch["kind"].to_numpy()])
            # Rows of one kind come together, but each block on its own.
            cut = np.append(True, (kinds[1:] != kinds[:-1]).any(1) | (kinds[1:, 1] == 2))
            starts = np.flatnonzero(cut)
            for start, end in zip(starts, np.append(starts[1:], len(kinds)), strict=True):
                rows = batch.slice(start, end - start)
                number, kind = kinds[start]
                if number != current:
                    if part is not None:
                        yield from part.result(entity_col)
                    current, part, waiting, left_out = number, None, [], []
                if kind == 0:
                    waiting.append(rows.select([entity_col, "factors"]))
                    continue
                if part is None and not waiting:
                    continue
                if part is None:
                    own = pa.Table.from_batches(waiting).combine_chunks()
                    part, waiting = _Part(own[entity_col].chunk(0), own["factors"].chunk(0), k), []
                if kind == 1:
                    at = pc.index_in(rows[entity_col], value_set=part.entities)
                    known = at.is_valid().to_numpy(zero_copy_only=False)
                    left_out.append(np.stack([at.fill_null(0).to_numpy(zero_copy_only=False), rows["number"].to_numpy(zero_copy_only=False)])[:, known])
                else:
                    pairs = np.concatenate([np.empty((2, 0), np.int64), *left_out], axis=1)
                    part.meet(rows["tactics"].flatten(), rows["longest"][0].as_py(), tuple(pairs[:, np.argsort(pairs[0], kind="stable")]))
                    left_out = []
        if part is not None:
            yield from part.result(entity_col)

    return best


def _add_levels(longest: dict[str, tuple[np.ndarray, np.ndarray]], k: int, block_size: int):
    """A function that adds ``level`` to entities: each needs at most the first ``2 ** level`` blocks of its scope.

    ``longest`` holds, for scopes of many blocks, the factors of the first blocks and the greatest length in each block.
    """

    def level(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scopes, passed = batch["scope"].dictionary_encode(), batch["passed"].to_numpy()
            found, numbers = np.full(len(batch), FEW_BLOCKS_LEVEL, np.int32), scopes.indices.to_numpy()
            for number, scope in enumerate(scopes.dictionary.to_pylist()):
                if scope not in longest:
                    continue
                first, lengths = longest[scope]
                mine = np.flatnonzero(numbers == number)
                for at in range(0, len(mine), ROWS_AT_ONCE):
                    rows = mine[at : at + ROWS_AT_ONCE]
                    factors = _matrix(batch["factors"].take(pa.array(rows)))
                    own = np.linalg.norm(factors, axis=1) * 1.00001
                    blocks = np.full(len(rows), len(lengths))
                    # The first block is enough for most; the others look further.
                    for size in (block_size, len(first)):
                        unsure = np.flatnonzero(blocks > 1)
                        if not len(unsure):
                            break
                        scores = factors[unsure] @ first[:size].T
                        # The tactics that an entity passes over may all be among its best.
                        place = size - k - passed[rows[unsure]]
                        scores.partition(np.unique(np.maximum(place, 0)), axis=1)
                        least = np.where(place >= 0, scores[np.arange(len(unsure)), np.maximum(place, 0)], 0)
                        needed = np.divide(least, own[unsure], out=np.zeros(len(unsure)), where=own[unsure] > 0)
                        blocks[unsure] = np.searchsorted(-lengths, -needed, side="right")
                    found[rows] = np.ceil(np.log2(np.maximum(blocks, 1)))
            yield pa.record_batch([*batch.columns, pa.array(found)], names=[*batch.schema.names, "level"])

    return level


def deal_blocks(entities: DataFrame, tactics: DataFrame, entity_col: str, k: int, scope: str | None = None, block_size: int = BLOCK_SIZE, left_out: DataFrame | None = None) -> DataFrame:
    """The rows from which ``top_tactics`` finds the best tactics, with its parameters.

    Each ``part`` has its entities (``kind`` 0), the blocks that they may need (2), and before
    each block the pairs that leave out its tactics (1).
    """
    own = (F.col(scope) if scope else F.lit("")).alias("scope")
    tasks = int(entities.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Range partitions follow one another, so these numbers rise with the tactic's name.
    named = tactics.select(own, "tactic", "factors", _length("factors").alias("length")).repartitionByRange("tactic").sortWithinPartitions("tactic")
    named = named.withColumn("number", F.monotonically_increasing_id()).checkpoint()
    order = dense_index(named.select("scope", "tactic", "length"), "tactic", "length", group_col="scope")
    named = named.join(order, ["scope", "tactic"]).withColumn("block", F.floor(F.col("idx") / block_size).cast("int"))
    # Spread over all tasks, which then share the work of copying the blocks.
    blocks = named.repartition(tasks, "scope", "block").groupBy("scope", "block").agg(
        F.max("length").alias("longest"), F.sort_array(F.collect_list(F.struct("number", "tactic", "factors"))).alias("tactics")
    ).checkpoint()

    # One number per block, and the first few blocks of every scope that has many.
    many = blocks.groupBy("scope").agg(F.sort_array(F.collect_list("longest"), False).alias("lengths")).where(F.size("lengths") >= 2**FEW_BLOCKS_LEVEL)
    first = blocks.where(F.col("block") < FIRST_BLOCKS).groupBy("scope").agg(F.sort_array(F.collect_list(F.struct("block", F.col("tactics.factors").alias("factors")))).alias("first"))
    first = first.select("scope", F.flatten("first.factors").alias("first"))
    longest = {r["scope"]: (np.array(r["first"], np.float32), np.array(r["lengths"])) for r in many.join(first, "scope").collect()}
    asked = entities.select(own, entity_col, "factors")
    if left_out is None:
        asked = asked.withColumn("passed", F.lit(0).cast("long"))
    else:
        passed = left_out.select(own, entity_col).groupBy("scope", entity_col).agg(F.count("*").alias("passed"))
        asked = asked.join(passed, ["scope", entity_col], "left").fillna(0, "passed")
    kind, vector = (entities.schema[c].dataType.simpleString() for c in (entity_col, "factors"))
    asked = asked.mapInArrow(_add_levels(longest, k, block_size), f"scope string, {entity_col} {kind}, factors {vector}, passed long, level int")

    # A few rows per scope, so broadcasting is safe.
    count = F.coalesce("count", F.lit(1))
    n_parts = F.greatest(F.ceil(count / ENTITIES_PER_PART), F.least(F.ceil(count / FEW_ENTITIES), F.lit(tasks))).cast("int")
    last = F.greatest(F.ceil(F.log2(F.count("*"))), F.lit(FEW_BLOCKS_LEVEL)).cast("int")
    levels = blocks.groupBy("scope").agg(last.alias("last")).select("scope", F.explode(F.sequence(F.lit(0), "last")).alias("level"))
    sizes = levels.join(asked.groupBy("scope", "level").count(), ["scope", "level"], "left").select("scope", "level", n_parts.alias("parts"))
    before = F.sum("parts").over(Window.orderBy("scope", "level").rowsBetween(Window.unboundedPreceding, -1))
    sizes = F.broadcast(sizes.withColumn("first", F.coalesce(before, F.lit(0)).cast("int")).checkpoint())

    part = (F.col("first") + F.pmod(F.xxhash64(entity_col), F.col("parts"))).cast("int").alias("part")
    asked = asked.join(sizes, ["scope", "level"])
    within = F.expr("block < shiftleft(1, level)")
    every_part = F.explode(F.sequence("first", F.col("first") + F.col("parts") - 1)).alias("part")
    rows = asked.select(part, F.lit(-1).alias("block"), F.lit(0).alias("kind"), entity_col, "factors")
    rows = rows.unionByName(blocks.join(sizes, "scope").where(within).select(every_part, "block", F.lit(2).alias("kind"), "longest", "tactics"), allowMissingColumns=True)
    if left_out is None:
        return rows.withColumn("number", F.lit(None).cast("long"))
    pairs = split_join(left_out.select(own, entity_col, "tactic"), named.select("scope", "tactic", "number", "block"), ["scope", "tactic"])
    pairs = pairs.join(asked.select("scope", entity_col, "level", part), ["scope", entity_col]).where(within)
    return rows.unionByName(pairs.select("part", "block", F.lit(1).alias("kind"), entity_col, "number"), allowMissingColumns=True)


def top_tactics(entities: DataFrame, tactics: DataFrame, entity_col: str, k: int, scope: str | None = None, block_size: int = BLOCK_SIZE, left_out: DataFrame | None = None) -> DataFrame:
    """``entity_col, tactic, score``: the ``k`` tactics with the highest score, ties by tactic.

    ``entities`` holds ``entity_col`` and ``factors``, each entity once, and
    ``tactics`` holds ``tactic`` and ``factors``. With a ``scope`` column in
    both, an entity meets only the tactics of its own scope. Distinct pairs of
    ``entity_col`` and ``tactic`` in ``left_out``, with the ``scope`` if there is one, are passed over.
    All rows of an entity come from one task.
    """
    tasks = int(entities.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = deal_blocks(entities, tactics, entity_col, k, scope, block_size, left_out)
    dealt = rows.repartitionById(tasks, F.pmod("part", F.lit(tasks))).sortWithinPartitions("part", "block", "kind")
    kind = entities.schema[entity_col].dataType.simpleString()
    return dealt.mapInArrow(_meet_blocks(entity_col, k), f"{entity_col} {kind}, tactic string, score float")
