"""Near-duplicate documents: an exact Jaccard join on word shingles with signature trees.

1. Two sets that overlap enough share one of their first few shingles, in any
   fixed order. The order puts shingles that are frequent in the corpus last,
   so passages that many texts share seldom bring texts together.
2. Each text is first compared with two other texts only, the hubs with which
   it shares most of these shingles, if they are a good part of them. One is
   the least edited text around, which links with nearly every copy that links
   at all. That joins groups of copies at linear cost.
3. Texts that still share a shingle across groups go through signature trees.
   A node holds the OR of its texts' token bitmaps and their range of sizes;
   pairs of nodes are traversed together and dropped when even the largest
   possible overlap is too small, by the bitmaps or by what is left of the
   sets from the shared shingle on. What remains is compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adplan.llm.graph import connected_components
from adplan.llm.tables import partitions, read, short_lived_shuffles
from adplan.llm.words import blobs, chunks, deal, joined, mix, ngrams, split_words
from adplan.settings import checkpoint_dir

SHINGLE = 5
#: Texts link when their sets' intersection holds this many hundredths of the union.
PERCENT = 75
#: Cells that count shingles by hash; a fixed table, whatever the size of the corpus.
CELLS = 1 << 18
#: Level of frequency from which one shingle's texts are dealt to several tasks.
SPREAD_LEVEL = 4
BITS = 512
FANOUT = 8
#: Steps in which a shingle's place in its set is told; those of the first shingles fit a byte.
STEPS = 25_000 // (100 - PERCENT)
#: One shingle in so many may be missing behind a shared rare one; as many must then be shared before.
SLACK = 20
#: Rows of a few numbers each that may go to every executor.
BROADCAST_ROWS = 200_000
#: Texts of one shingle that meet in one task.
GROUP = 2048
#: Shingles of up to so many texts pass on pairs; the texts of others meet whole, so that
#: what is written grows with their number and not with its square.
TOGETHER = 256
#: Shingles that are counted at once for all pairs of texts that meet.
COLUMNS = 8192


def shingles(texts: pa.Array, levels: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, sorted, and where each text's start, with the end of the last.

    A shingle is a 60-bit hash, led by 3 bits for its level of frequency. A
    text with fewer words than a shingle has all its words as its only one.
    """
    words = split_words(texts, lower=True)
    hashes = np.zeros(len(words.hashes), np.uint64)
    full = ngrams(words.hashes, SHINGLE)
    hashes[: len(full)] = full
    count = np.diff(words.first)
    for text in np.flatnonzero((count > 0) & (count < SHINGLE)):
        a, b = words.first[text], words.first[text + 1]
        hashes[a] = ngrams(words.hashes[a:b], b - a)[0]
    own = np.maximum(count - SHINGLE + 1, count > 0)
    text = np.repeat(np.arange(len(count)), own)
    ends = np.append(0, np.cumsum(own))
    keys = hashes[np.arange(len(text)) + np.repeat(words.first[:-1] - ends[:-1], own)]
    if levels is not None:
        keys = levels[_cell(keys)] << np.uint64(60) | keys >> np.uint64(4)
    for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True):
        keys[a:b].sort()
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (text[1:] != text[:-1])
    return keys[new], np.append(0, np.cumsum(new))[ends]


def _cell(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(46)).astype(np.int64)


def _first(size: np.ndarray) -> np.ndarray:
    """How many of a set's shingles, from the lowest on, must hold one of any set that it links with."""
    return np.where(size > 0, size - -(-size * PERCENT // 100) + 1, 0)


def frequency_levels(texts: DataFrame) -> np.ndarray:
    """Level of each hash cell, by how far its count in the whole corpus stands above the usual."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CELLS, np.int64)
        for batch in chunks(batches):
            total += np.bincount(_cell(shingles(batch["text"])[0]), minlength=CELLS)
        used = np.flatnonzero(total)
        yield pa.record_batch({"cell": pa.array(used), "n": pa.array(total[used])})

    rows = texts.select("text").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(CELLS)
    total[rows["cell"].to_numpy(np.int64)] = rows["n"]
    usual = np.median(total)
    excess = (total - usual) / (4 * np.sqrt(usual) + 1)
    return np.clip(np.log2(np.maximum(excess, 0.5)) + 1, 0, 7).astype(np.uint64)


def _sets(texts: DataFrame, levels: np.ndarray) -> DataFrame:
    """``doc_id, n_shingles, frequent, same, last`` and a token bitmap for every text.

    Equal sets have an equal ``same``; ``last`` ends the part that ``_first`` counts;
    ``frequent`` counts the shingles above the lowest level of frequency.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            keys, bounds = shingles(batch["text"], levels)
            size = np.diff(bounds)
            bits = np.zeros((batch.num_rows, BITS), bool)
            bits[np.repeat(np.arange(batch.num_rows), size), (keys % np.uint64(BITS)).astype(np.int64)] = True
            yield pa.record_batch({
                "doc_id": batch["doc_id"],
                "n_shingles": pa.array(size, pa.int64()),
                "frequent": pa.array(np.diff(np.append(0, np.cumsum(keys >> np.uint64(60) > 0))[bounds]), pa.int64()),
                "same": pa.array(set_hashes(keys, bounds).view(np.int64), mask=size == 0),
                "last": pa.array(np.append(keys, np.uint64(0))[bounds[:-1] + _first(size) - 1].view(np.int64)),
                "bitmap": blobs(list(np.packbits(bits, axis=1))),
            })

    return texts.mapInArrow(describe, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, n_shingles long, frequent long, same long, last long, bitmap binary")


def set_hashes(keys: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A hash of each whole set."""
    sums = np.append(np.zeros(1, np.uint64), np.cumsum(mix(keys + np.uint64(1))))
    return mix(sums[bounds[1:]] - sums[bounds[:-1]])


def _shared(texts: DataFrame, levels: np.ndarray) -> DataFrame:
    """``shingle, same, place``: the sets that share one of their first shingles with another set.

    ``place`` tells in ``STEPS`` of the set's size how many of its shingles come before.
    """
    n = partitions(texts.sparkSession)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            every, bounds = shingles(batch["text"], levels)
            same = set_hashes(every, bounds)
            size = np.diff(bounds)
            first = _first(size)
            text = np.repeat(np.arange(len(size)), first)
            place = np.arange(len(text)) - np.repeat(np.cumsum(first) - first, first)
            keys = every[place + bounds[text]]
            place = (place * STEPS // size[text]).astype(np.uint8)
            level = keys >> np.uint64(60)
            spread = np.where(level >= SPREAD_LEVEL, same[text] % (np.uint64(1) << level), 0).astype(np.uint64)
            order, cuts = deal(mix(keys + spread), n)
            rows = [order[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
            yield pa.record_batch({
                "part": pa.array(np.arange(n), pa.int32()),
                "keys": blobs([keys[x] for x in rows]),
                "sets": blobs([same[text[x]] for x in rows]),
                "places": blobs([place[x] for x in rows]),
            })

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, same, place = [], [], []
        for batch in batches:
            keys.append(joined(batch["keys"], np.uint64))
            same.append(joined(batch["sets"], np.int64))
            place.append(joined(batch["places"], np.uint8))
        if not keys:
            return
        keys, same, place = np.concatenate(keys), np.concatenate(same), np.concatenate(place)
        order = np.argsort(keys, kind="stable")
        order = order[_kept(keys[order])]
        order = order[np.lexsort((same[order], keys[order]))]
        keys, same, place = keys[order], same[order], place[order]
        new = np.ones(len(keys), bool)
        new[1:] = (keys[1:] != keys[:-1]) | (same[1:] != same[:-1])
        keys, same, place = keys[new], same[new], place[new]
        kept = _kept(keys)
        yield pa.record_batch({"shingle": pa.array(keys[kept].view(np.int64)), "same": pa.array(same[kept]), "place": pa.array(place[kept].astype(np.int16))})

    sent = texts.select("text").mapInArrow(send, "part int, keys binary, sets binary, places binary")
    return sent.repartitionById(n, F.col("part")).mapInArrow(meet, "shingle long, same long, place short")


def _kept(ordered: np.ndarray) -> np.ndarray:
    """Which of the sorted shingles occur again, here or, if their texts are spread out, maybe in other tasks."""
    again = ordered[1:] == ordered[:-1]
    return np.append(again, False) | np.append(False, again) | (ordered >> np.uint64(60) >= SPREAD_LEVEL)


def _ones(bitmaps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmaps).sum(1, dtype=np.int64)


def _may_link(bits: np.ndarray, least: np.ndarray, most: np.ndarray, ones: np.ndarray, rest: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether the largest possible overlap is enough, for pairs ``a, b`` of nodes.

    Every bit that one side lacks stands for a token that the two don't share.
    ``rest`` counts a set's shingles from the shared one on, and those that may be
    missing; if that is the first they share, no others can be common.
    """
    kept = [np.empty(0, bool)]
    for at in range(0, len(a), 100_000):
        x, y = a[at : at + 100_000], b[at : at + 100_000]
        common = _ones(bits[x] & bits[y])
        overlap = np.minimum(most[x] - np.maximum(ones[x] - common, 0), most[y] - np.maximum(ones[y] - common, 0))
        overlap = np.minimum(overlap, np.minimum(rest[x], rest[y]))
        kept.append((100 + PERCENT) * overlap >= PERCENT * (least[x] + least[y]))
    return np.concatenate(kept)


def _leaf_pairs(bitmaps: np.ndarray, sizes: np.ndarray, rest: np.ndarray, groups: np.ndarray, leaf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``overlapping`` for many trees of one leaf at once; ``leaf`` numbers them in order."""
    ones = _ones(bitmaps)
    pairs = [(np.empty(0, np.int64), np.empty(0, np.int64))]
    for apart in range(1, FANOUT):
        a = np.flatnonzero((leaf[apart:] == leaf[:-apart]) & (groups[apart:] != groups[:-apart]))
        pairs.append((a, a + apart))
    a, b = map(np.concatenate, zip(*pairs, strict=True))
    kept = _may_link(bitmaps, sizes, sizes, ones, rest, a, b)
    return a[kept], b[kept]


def overlapping(bitmaps: np.ndarray, sizes: np.ndarray, rest: np.ndarray, groups: np.ndarray, home: np.ndarray) -> np.ndarray:
    """Pairs of sets from different groups that may overlap enough: dual traversal of a signature tree.

    Pairs of which neither set is at home here are left to other tasks.
    """
    order = np.lexsort((sizes, groups))
    ones = _ones(bitmaps)
    level = [bitmaps[order], sizes[order], sizes[order], ones[order], rest[order], groups[order], groups[order]]
    tree = [level]
    while len(level[0]) > FANOUT:
        cuts = np.arange(0, len(level[0]), FANOUT)
        merge = (np.bitwise_or, np.minimum, np.maximum, np.minimum, np.maximum, np.minimum, np.maximum)
        level = [f.reduceat(x, cuts, axis=0) for f, x in zip(merge, level, strict=True)]
        tree.append(level)
    a, b = np.triu_indices(len(level[0]))
    while tree:
        bits, least, most, ones, rest, low, high = tree.pop()
        possible = (low[a] != high[b]) | (high[a] != low[b])
        possible &= (100 * most[a] >= PERCENT * least[b]) & (100 * most[b] >= PERCENT * least[a])
        a, b = a[possible], b[possible]
        kept = _may_link(bits, least, most, ones, rest, a, b)
        a, b = a[kept], b[kept]
        if tree:
            n = len(tree[-1][0])
            i, j = np.divmod(np.arange(FANOUT * FANOUT), FANOUT)
            a, b = (a[:, None] * FANOUT + i).ravel(), (b[:, None] * FANOUT + j).ravel()
            inside = (a <= b) & (b < n)
            a, b = a[inside], b[inside]
    a, b = order[a[a != b]], order[b[a != b]]
    return np.column_stack([a, b])[home[a] | home[b]]


def _meetings(shared: DataFrame, groups: DataFrame) -> DataFrame:
    """``near, shingle, same, place, group, own, task, n``: who must meet in which task, as a shingle leads to several groups."""
    rows = shared.join(groups.select(F.col("node").alias("same"), F.col("component").alias("group")), "same", "left")
    rows = rows.withColumn("group", F.coalesce("group", "same"))
    sizes = rows.groupBy("shingle", "group").agg(F.count("*").alias("n"), F.min("same").alias("least")).groupBy("shingle")
    # Shingles with the same least text mostly bring the same pairs, so their texts meet once.
    sizes = sizes.agg(F.sum("n").alias("n"), F.min("least").alias("near"), F.max_by("group", "n").alias("main"), F.count("*").alias("groups")).where("groups > 1")
    tasks = F.ceil(F.col("n") / GROUP).cast("int")
    # The largest group is dealt out; the other texts of a shingle visit each of its parts.
    rows = rows.join(sizes, "shingle").withColumn("own", F.pmod(F.col("same"), tasks).cast("int"))
    parts = F.when(F.col("group") == F.col("main"), F.array("own")).otherwise(F.sequence(F.lit(0), tasks - 1))
    return rows.select("near", "shingle", "same", "place", "group", "own", "n", F.explode(parts).alias("task"))


def _tree_pairs(rows: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of sets from different groups that share a shingle of few texts and may overlap enough."""
    rows = rows.join(sets.select("same", "n_shingles", "bitmap"), "same")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_keys(batches, ["near", "shingle", "task"]):
            same, sizes, groups = (table[c].to_numpy() for c in ("same", "n_shingles", "group"))
            bitmaps = joined(table["bitmap"], np.uint64).reshape(len(same), -1)
            rest = sizes + -table["place"].to_numpy().astype(np.int64) * sizes // STEPS
            rest += np.where(table["shingle"].to_numpy() >> 60 > 0, 0, sizes // SLACK)
            home = table["own"].to_numpy() == table["task"].to_numpy()
            cuts = np.append(_key_starts(table, ["shingle", "task"]), len(same))
            count = np.diff(cuts)
            small = np.flatnonzero(np.repeat(count <= FANOUT, count))
            a, b = _leaf_pairs(bitmaps[small], sizes[small], rest[small], groups[small], np.repeat(np.arange(len(count)), count)[small])
            found = [np.column_stack([small[a], small[b]])]
            for i in np.flatnonzero(count > FANOUT):
                own = np.s_[cuts[i] : cuts[i + 1]]
                found.append(overlapping(bitmaps[own], sizes[own], rest[own], groups[own], home[own]) + cuts[i])
            pairs = np.sort(same[np.concatenate(found)], axis=1)
            pairs = pa.table({"a": pairs[:, 1], "b": pairs[:, 0]}).group_by(["a", "b"]).aggregate([([], "count_all")])
            yield from pairs.rename_columns(["a", "b", "common"]).combine_chunks().to_batches()

    rows = rows.repartition("near", "task").sortWithinPartitions("near", "shingle", "task")
    pairs = rows.mapInArrow(search, "a long, b long, common long").groupBy("a", "b").agg(F.sum("common").alias("common"))
    # A pair comes once for each shingle that it shares, from the first on. The next one
    # lies behind the lower of the two ends, or is rare or frequent and has too little left behind it.
    size = lambda side: F.col(f"{side}.n_shingles")
    pairs = pairs.join(sets.select("same", "n_shingles", "frequent", "last").alias("x"), F.col("a") == F.col("x.same")).join(sets.select("same", "n_shingles", "frequent", "last").alias("y"), F.col("b") == F.col("y.same"))
    needed = F.ceil((size("x") + size("y")) * PERCENT / (100 + PERCENT))
    low = F.when(F.col("x.last") <= F.col("y.last"), size("x")).otherwise(size("y"))
    rare = needed - F.floor(F.least(size("x"), size("y")) / SLACK)
    frequent = F.least(needed, F.col("x.frequent") + 1, F.col("y.frequent") + 1)
    behind = F.greatest(F.ceil(low * PERCENT / 100), rare, frequent) - 1
    return pairs.where(F.col("common") + behind >= needed).select("a", "b")


def _key_starts(table: pa.Table, keys: list[str]) -> np.ndarray:
    """Where each key's rows start in a sorted table."""
    columns = [table[k].to_numpy() for k in keys]
    return np.append(0, np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], axis=0)) + 1)


def _whole_keys(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Regroup sorted batches so that no key's rows are parted."""
    rest: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([rest, table]) if rest is not None else table
        if table.num_rows:
            cut = int(_key_starts(table, keys)[-1])
            if cut:
                yield table.slice(0, cut).combine_chunks()
            rest = table.slice(cut)
    if rest is not None:
        yield rest.combine_chunks()


def _with_texts(texts: DataFrame, sets: DataFrame, roles: DataFrame) -> DataFrame:
    """``roles`` with the text behind each ``same``; texts compress better in a shuffle than their sets."""
    roles = roles.join(sets.select("same", "doc_id"), "same").checkpoint()
    fields = [f.name for f in roles.schema if f.name != "doc_id"]
    roles = F.broadcast(roles) if roles.count() <= BROADCAST_ROWS else roles.hint("shuffle_hash")
    return texts.join(roles, "doc_id").select("text", *fields)


def _expand(batches: Iterator[pa.RecordBatch], levels: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Replace each ``text`` by its whole set, as ``keys``."""
    for batch in chunks(batches):
        keys, bounds = shingles(batch["text"], levels)
        columns = {name: batch[name] for name in batch.schema.names if name != "text"}
        yield pa.record_batch(columns | {"keys": blobs([keys[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)])})


def _links(texts: DataFrame, sets: DataFrame, pairs: DataFrame, levels: np.ndarray) -> DataFrame:
    """Those of the pairs ``a, b`` of sets that overlap enough, by comparing the sets in full."""
    parts = pairs.groupBy("b").agg(F.ceil(F.count("*") / GROUP).cast("int").alias("parts"))
    members = pairs.join(parts, "b").select(F.col("a").alias("same"), F.col("b").alias("hub"), F.pmod(F.xxhash64("a"), F.col("parts")).cast("int").alias("task"))
    hubs = parts.select(F.col("b").alias("same"), F.col("b").alias("hub"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("task"))
    roles = members.union(hubs).withColumn("member", F.col("same") != F.col("hub"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hub = np.empty(0, np.uint64)
        for batch in _expand(batches, levels):
            found = []
            for i, (member, keys) in enumerate(zip(batch["member"].to_pylist(), batch["keys"].to_pylist(), strict=True)):
                keys = np.frombuffer(keys, np.uint64)
                if not member:
                    hub = keys
                    continue
                at = np.searchsorted(hub, keys)
                common = np.count_nonzero(hub[np.minimum(at, len(hub) - 1)] == keys)
                if 100 * common >= PERCENT * (len(hub) + len(keys) - common):
                    found.append(i)
            found = pa.array(found, pa.int64())
            yield pa.record_batch({"a": batch["same"].take(found), "b": batch["hub"].take(found)})

    rows = _with_texts(texts, sets, roles).repartition("hub", "task").sortWithinPartitions("hub", "task", "member")
    return rows.mapInArrow(compare, "a long, b long")


def common_shingles(keys: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two of the sets share."""
    count = np.zeros((len(keys), len(keys)), np.float32)
    _, column, uses = np.unique(np.concatenate(keys), return_inverse=True, return_counts=True)
    row, kept = np.repeat(np.arange(len(keys)), [len(k) for k in keys]), uses[column] > 1
    row, column = row[kept], (np.cumsum(uses > 1) - 1)[column[kept]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        a, b = np.searchsorted(column, [at, at + COLUMNS])
        has = np.zeros((len(keys), COLUMNS), np.float32)
        has[row[a:b], column[a:b] - at] = 1
        count += has @ has.T
    return count


def _joining_links(texts: DataFrame, sets: DataFrame, meetings: DataFrame, levels: np.ndarray) -> DataFrame:
    """Links ``a, b`` that join the groups of all texts that meet, at most one for each text."""
    cell = F.xxhash64("near", F.ceil(F.col("n") / GROUP), "task").alias("cell")
    roles = meetings.groupBy(cell, "same").agg(F.any_value("group").alias("group"))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_keys(_expand(batches, levels), ["cell"]):
            cuts = np.append(_key_starts(table, ["cell"]), table.num_rows)
            for at, end in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
                own = table.slice(at, end - at)
                keys = [np.frombuffer(k, np.uint64) for k in own["keys"].to_pylist()]
                same, groups, sizes = own["same"].to_numpy(), own["group"].to_numpy(), np.array([len(k) for k in keys])
                bits = np.zeros((len(keys), BITS), bool)
                bits[np.repeat(np.arange(len(keys)), sizes), (np.concatenate(keys) % np.uint64(BITS)).astype(np.int64)] = True
                bitmaps = np.packbits(bits, axis=1).view(np.uint64)
                a, b = overlapping(bitmaps, sizes, sizes, groups, np.ones(len(keys), bool)).T
                common = common_shingles(keys)[a, b].astype(np.int64)
                linked = 100 * common >= PERCENT * (sizes[a] + sizes[b] - common)
                least = _least_linked(len(keys), a[linked], b[linked])
                joined_ = np.flatnonzero(least < np.arange(len(keys)))
                yield pa.record_batch({"a": same[joined_], "b": same[least[joined_]]})

    rows = _with_texts(texts, sets, roles).repartition("cell").sortWithinPartitions("cell", "same")
    return rows.mapInArrow(join, "a long, b long")


def _least_linked(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest number that links ``a, b`` lead to, for each number below ``n``."""
    least = np.arange(n)
    while True:
        low = np.minimum(least[a], least[b])
        if (least[a] == low).all() and (least[b] == low).all():
            return least
        np.minimum.at(least, least[a], low)
        np.minimum.at(least, least[b], low)
        least = least[least]


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id``: the smallest ``doc_id`` that links lead to, or its own.

    Null and empty texts have no shingles and link with nothing. Rows that
    repeat a ``doc_id`` should be copies of one row. Other columns are not read.
    """
    checkpoint_dir(docs.sparkSession)
    texts = docs.select("doc_id", docs["text"].cast("string").alias("text"))
    with short_lived_shuffles(docs.sparkSession):
        levels = frequency_levels(texts)
        every = _sets(texts, levels).checkpoint()
        sets = every.where("same is not null").groupBy("same").agg(*[F.min_by(c, "doc_id").alias(c) for c in ("doc_id", "n_shingles", "frequent", "last", "bitmap")])
        shared = _shared(texts, levels).checkpoint()
        # The text with the fewest rare shingles before a shared one is the least edited; the other hub is any.
        hubs = F.array(F.min_by("same", F.struct("place", "same")), F.min_by("same", F.xxhash64("same")))
        pairs = shared.join(shared.groupBy("shingle").agg(hubs.alias("hubs")), "shingle").select("same", F.posexplode("hubs").alias("turn", "hub"))
        pairs = pairs.where("same != hub").groupBy("same", "turn", "hub").agg(F.count("*").alias("n")).groupBy("same", "turn")
        pairs = pairs.agg(F.max(F.struct("n", "hub")).alias("best")).join(sets.select("same", "n_shingles"), "same")
        pairs = pairs.where(F.col("best.n") * 10 >= F.col("n_shingles")).select(F.col("same").alias("a"), F.col("best.hub").alias("b")).distinct()
        links = _links(texts, sets, pairs.checkpoint(), levels).checkpoint()
        meetings = _meetings(shared, connected_components(links)).checkpoint()
        few = F.col("n") <= TOGETHER
        pairs = _tree_pairs(meetings.where(few), sets).checkpoint()
        links = links.union(_links(texts, sets, pairs, levels))
        if not meetings.where(~few).isEmpty():
            links = links.union(_joining_links(texts, sets, meetings.where(~few), levels))
        groups = connected_components(links.checkpoint())
    labelled = every.join(groups.withColumnRenamed("node", "same"), "same", "left").withColumn("component", F.coalesce("component", "same"))
    smallest = labelled.where("same is not null").groupBy("component").agg(F.min("doc_id").alias("smallest"))
    return labelled.join(smallest, "component", "left").select("doc_id", "n_shingles", F.coalesce("smallest", "doc_id").alias("component_id"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The documents without near-duplicates of a smaller ``doc_id``, with all their columns."""
    extra = near_duplicates(docs).where("component_id < doc_id").select("doc_id").distinct()
    return docs.join(extra, "doc_id", "left_anti").select(*docs.columns)


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicates(read(spark, data_dir, "documents"))
