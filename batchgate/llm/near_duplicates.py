"""Near-duplicates by improved consistent weighted sampling.

A text is a set of five-word shingles, and a weighted one: how often a shingle occurs in it, times
its inverse document frequency. Texts are similar if either set says so:
weights find equal contents in different frames, and without them, near copies stay similar
however many there are. Two texts draw the same sample with a probability close to the
Jaccard similarity of their sets. Texts with equal samples in a band meet in a bucket, where each is compared with the bucket's first text. So a bucket of n copies takes n
comparisons, not n * n. Buckets that still hold texts of several groups then are crowded:
many texts share a template, say. Their texts are compared wherever the rarest shingles of
both allow them to be similar, which leaves out no similar pair. Every link is verified on
the whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchgate.llm.bitmaps import bitmap, flagged, slot_of
from batchgate.llm.components import components
from batchgate.llm.storage import stored
from batchgate.llm.text_arrays import Block, blocks, mix, sum_by

SHINGLE_WORDS = 5
#: Texts looked at together. Their shingles take many times as much memory.
SHINGLE_BYTES = 1 << 18
SIMILARITY = 0.8
#: At a similarity of 0.8, a pair shares no band in 3 of 100,000 cases.
BANDS, ROWS = 20, 4
#: Pairs that one task compares without trouble, so that few pairs don't start many tasks.
TASK_PAIRS = 500
ID_BITS = 45
#: Counters of how many texts have a shingle. Some shingles share one, which matters little for those
#: in more than 1 / COUNTERS of all texts times the mean number of shingles of a text.
COUNTERS = 1 << 21
#: Counters that are added up at once.
PART = 1 << 12
#: Samples are drawn by weights in steps of so much of their logarithm; the links are verified by exact ones.
STEP = 0.1
LEAST_WEIGHT, MOST_STEPS = 0.01, 120

# The random values r, c and beta of a sample, in the order of the rank that they give a
# shingle of weight 1. Its hash then ranks such a shingle without computing anything else.
_random = np.random.default_rng(20)
_R, _C, _BETA = _random.gamma(2, 1, 1 << 16), _random.gamma(2, 1, 1 << 16), _random.random(1 << 16)
_RANK = np.log(_C) + _R * _BETA - _R
_order = np.argsort(_RANK)
_R, _C, _BETA, _RANK = _R[_order], _C[_order], _BETA[_order], _RANK[_order]
_LOWEST = round(np.log(LEAST_WEIGHT) / STEP)
# By weight and the high bits of a shingle's hash: the rank of its sample and the sample's step. Filled as weights turn up.
_SAMPLES = np.zeros((MOST_STEPS - _LOWEST + 1, 1 << 16), np.uint32)
_FACTORS = _random.integers(1 << 62, 1 << 63, BANDS * ROWS, np.uint64) | np.uint64(1)


class Shingles:
    """The different shingles of each text of a block, with how often they occur.

    A text of fewer than five words is one shingle. ``keys`` holds the text's number and the shingle's id.
    """

    def __init__(self, block: Block):
        words = block.words()
        first, hashes = words.windows(SHINGLE_WORDS)
        text = words.texts()[first]
        short = np.flatnonzero((words.counts() > 0) & (words.counts() < SHINGLE_WORDS))
        whole = [mix(np.bitwise_xor.reduce(words.hashes[a:b] * np.arange(1, 2 * (b - a), 2, np.uint64))[None])[0] for a, b in zip(words.bounds[short], words.bounds[short + 1])]
        keys = np.concatenate([hashes, np.array(whole, np.uint64)]) >> np.uint64(64 - ID_BITS)
        self.keys, self.times = np.unique(keys | np.concatenate([text, short]).astype(np.uint64) << np.uint64(ID_BITS), return_counts=True)
        self.ids = self.keys & np.uint64((1 << ID_BITS) - 1)
        self.bounds = np.searchsorted(self.keys >> np.uint64(ID_BITS), np.arange(len(block) + 1, dtype=np.uint64))

    def weights(self, rarity: np.ndarray) -> np.ndarray:
        return self.times * rarity[_counter(self.ids)].astype(float)


def _counter(ids: np.ndarray) -> np.ndarray:
    return (ids & np.uint64(COUNTERS - 1)).astype(np.int64)


def _counted(texts: DataFrame) -> tuple[np.ndarray, int]:
    """How many texts have a shingle of each counter, and the number of texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = np.zeros(COUNTERS, np.int32), 0
        for batch in batches:
            total += len(batch)
            for block in blocks(batch["text"], SHINGLE_BYTES):
                np.add.at(n, _counter(Shingles(block).ids), 1)
        yield table({-1: np.array([total])})
        for part in np.flatnonzero(n.reshape(-1, PART).any(axis=1)):
            yield table({part: n[part * PART : (part + 1) * PART]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, n in zip(batch["part"].to_pylist(), batch["n"]):
                sums[part] = sums.get(part, 0) + np.frombuffer(n.as_buffer(), np.int64)
        yield table(sums)

    def table(parts: dict[int, np.ndarray]) -> pa.RecordBatch:
        return pa.record_batch({"part": pa.array(list(parts), pa.int64()), "n": pa.array([n.astype(np.int64).tobytes() for n in parts.values()], pa.binary())})

    schema = "part long, n binary"
    sums = texts.select("text").mapInArrow(count, schema).repartition("part").mapInArrow(add, schema)
    counts, total = np.zeros((COUNTERS // PART, PART), np.int64), 0
    for part, n in sums.collect():  # at most COUNTERS numbers
        if part < 0:
            total = int(np.frombuffer(n, np.int64)[0])
        else:
            counts[part] = np.frombuffer(n, np.int64)
    return counts.reshape(-1), total


def shingle_rarity(texts: DataFrame) -> np.ndarray:
    """The inverse document frequency of the shingles of each counter, as a share of that of the rarest."""
    counts, n = _counted(texts)
    # What a counter holds of shingles that are hardly found again.
    rare = max(1.0, counts.mean())
    found = np.log((n + rare) / np.maximum(counts, rare)) / np.log((n + rare) / rare) if n else np.ones(COUNTERS)
    return np.clip(found, LEAST_WEIGHT, 1).astype(np.float32)


def _samples(steps: np.ndarray) -> np.ndarray:
    """Where the samples of weights exp(STEP * steps) start in the flat _SAMPLES."""
    rows = np.clip(steps, _LOWEST, MOST_STEPS) - _LOWEST
    for row in np.flatnonzero(np.bincount(rows, minlength=1)):
        if not _SAMPLES[row, -1]:
            t = np.floor((row + _LOWEST) * STEP / _R + _BETA)
            place = np.where(t == 0, np.arange(1 << 16), np.searchsorted(_RANK, np.log(_C) - _R * (t - _BETA) - _R))
            _SAMPLES[row] = np.minimum(place, 65535).astype(np.uint32) << np.uint32(16) | (t.astype(np.int64) & 65535).astype(np.uint32)
    return rows << 16


def _bands(shingles: Shingles, weights: np.ndarray) -> np.ndarray:
    """The band keys of each text with shingles: all of its plain set, then those that its weights change; 0 for none."""
    starts = shingles.bounds[:-1][np.diff(shingles.bounds) > 0]
    steps = np.rint(np.log(weights) / STEP).astype(np.int64)
    odd = np.flatnonzero(steps)
    samples_of = _samples(steps[odd])
    plain, weighted = np.zeros((2, len(starts), BANDS), np.uint64)
    for k, factor in enumerate(_FACTORS):
        rank = shingles.ids * factor
        rank ^= rank >> np.uint64(29)
        rank *= np.uint64(0xBF58476D1CE4E5B9)
        samples = [np.minimum.reduceat(rank, starts) if len(starts) else rank] * 2
        if len(odd):
            own = rank[odd]
            sample = _SAMPLES.reshape(-1)[samples_of + (own >> np.uint64(48)).astype(np.int64)].astype(np.uint64)
            low = own + (sample & np.uint64(65535)) * np.uint64(0x9E3779B97F4A7C15) & np.uint64((1 << 48) - 1)
            rank[odd] = sample >> np.uint64(16) << np.uint64(48) | low
            samples[1] = np.minimum.reduceat(rank, starts)
        for out, sample in zip((plain, weighted), samples):
            out[:, k // ROWS] = mix(out[:, k // ROWS] + sample + np.uint64(k + 1))
    return np.hstack([plain, np.where(weighted == plain, np.uint64(0), weighted)])


def _sketches(texts: DataFrame, rarity: np.ndarray) -> DataFrame:
    """doc_id, two hashes of the weighted set and the band keys; null for texts without words."""
    shared = texts.sparkSession.sparkContext.broadcast(rarity)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"], SHINGLE_BYTES):
                shingles = Shingles(block)
                keys = _bands(shingles, shingles.weights(shared.value)).astype(np.int64)
                filled = np.diff(shingles.bounds) > 0
                marks = mix(shingles.ids + shingles.times.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
                sums = [sum_by(x.astype(np.int64), shingles.bounds) for x in (marks, mix(marks))]
                sizes = np.zeros(len(block), np.int64)
                sizes[filled] = (keys != 0).sum(axis=1)
                ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
                yield pa.record_batch({
                    "doc_id": batch["doc_id"][block.first : block.first + len(block)],
                    "mark": pa.array(sums[0], mask=~filled),
                    "mark2": pa.array(sums[1], mask=~filled),
                    "bands": pa.ListArray.from_arrays(pa.array(ends), pa.array(keys[keys != 0])),
                })

    return texts.mapInArrow(sketch, "doc_id long, mark long, mark2 long, bands array<long>")


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in parts whose texts take SHINGLE_BYTES or so; a pair of longer texts stands alone."""
    sizes = np.cumsum([len(a.as_buffer()) + len(b.as_buffer()) for a, b in zip(batch["a_text"], batch["b_text"])])
    starts = np.flatnonzero(np.diff(sizes // SHINGLE_BYTES, prepend=-1)) if len(batch) else []
    for at, to in zip(starts, [*starts[1:], len(batch)]):
        yield batch.slice(at, to - at)


def _verified(pairs: DataFrame, n: int, texts: DataFrame, rarity: np.ndarray, similarity: float) -> DataFrame:
    """Those of the n pairs (a, b) whose Jaccard similarity is high enough, with weights or without."""
    shared = pairs.sparkSession.sparkContext.broadcast(rarity)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _parts(batch):
                left, right = (Shingles(next(blocks(part[c], 1 << 62))) for c in ("a_text", "b_text"))
                x, y = left.weights(shared.value), right.weights(shared.value)
                common_keys, i, j = np.intersect1d(left.keys, right.keys, assume_unique=True, return_indices=True)
                near = np.zeros(len(part), bool)
                for v, w in ((x, y), (np.ones(len(x)), np.ones(len(y)))):
                    both = np.bincount((common_keys >> np.uint64(ID_BITS)).astype(np.int64), np.minimum(v[i], w[j]), len(part))
                    near |= both >= similarity * (sum_by(v, left.bounds) + sum_by(w, right.bounds) - both) - 1e-9
                near = pa.array(near)
                yield pa.record_batch({"a": part["a"].filter(near), "b": part["b"].filter(near)})

    a, b = (texts.select(F.col("doc_id").alias(c), F.col("text").alias(c + "_text")) for c in "ab")
    bodies = pairs.join(a, "a").join(b, "b").select("a", "b", "a_text", "b_text")
    return bodies.coalesce(1 + n // TASK_PAIRS).mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row per document: doc_id, group_id, group_size and kept.

    Documents linked over any number of steps are one group, named by its smallest doc_id,
    which is the one that stays. Null texts and texts without words are alone. Rows that repeat a
    doc_id count each for themselves in group_size. An empty table gives an empty result; other
    columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    rarity = shingle_rarity(texts)
    sketches = stored(_sketches(texts, rarity), "sketches")
    # Texts with the same set are one node of what follows.
    with_words = sketches.where("mark is not null")
    n = sketches.count()
    sets = stored(with_words.groupBy("mark", "mark2").agg(F.min("doc_id").alias("node"), F.count("*").alias("copies")), "sets", n)
    nodes = with_words.select(F.col("doc_id").alias("node"), "bands").join(sets.select("node"), "node", "left_semi")
    roots = _linked_nodes(stored(nodes.dropDuplicates(["node"]), "nodes", 2 * BANDS * n), texts, rarity, similarity)
    groups = sets.join(roots, "node", "left").withColumn("group_id", F.coalesce("root", "node"))
    sizes = groups.groupBy("group_id").agg(F.sum("copies").alias("group_size"))
    groups = stored(groups.join(sizes, "group_id").select("mark", "mark2", "group_id", "group_size"), "groups", n)
    alone = sketches.where("mark is null").select("doc_id", F.col("doc_id").alias("group_id"), F.lit(1).cast("long").alias("group_size"))
    grouped = with_words.join(groups, ["mark", "mark2"]).select("doc_id", "group_id", "group_size")
    return alone.union(grouped).withColumn("kept", F.col("group_id").eqNullSafe(F.col("doc_id")))


def _linked_nodes(nodes: DataFrame, texts: DataFrame, rarity: np.ndarray, similarity: float) -> DataFrame:
    """node and root for the nodes (node, bands) that are similar to another."""
    n = 2 * BANDS * nodes.count()
    members = nodes.select("node", F.explode("bands").alias("bucket"))
    roots = stored(nodes.limit(0).select("node", F.col("node").alias("root")), "roots")
    firsts = members.groupBy("bucket").agg(F.min("node").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    members = stored(members.join(stored(firsts, "firsts", n), "bucket").where("node != first"), "members", n)
    n = members.count()
    if not n:
        return roots
    # Only these texts are read again; the bitmap picks them without moving the others.
    bodies = stored(_among(texts, members.select(F.explode(F.array("node", "first")).alias("node")), BANDS * n), "texts")
    pairs = stored(members.select(F.col("node").alias("a"), F.col("first").alias("b")).distinct(), "pairs", n)
    roots = _compared(pairs, n, roots, bodies, rarity, similarity)
    members = members.join(roots, "node", "left").select("node", "bucket", F.coalesce("root", "node").alias("root"))
    crowded = members.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high")
    left = stored(members.join(crowded, "bucket", "left_semi").select("node", "root").distinct(), "crowded", n)
    if left.isEmpty():
        return roots
    pairs = stored(_possible_pairs(left, _among(bodies, left, n), rarity, similarity), "pairs")
    return _compared(pairs, pairs.count(), roots, bodies, rarity, similarity)


def _among(texts: DataFrame, nodes: DataFrame, n: int) -> DataFrame:
    """The texts of at most n nodes, and a few others by chance."""
    wanted = stored(bitmap(nodes.select(slot_of(F.xxhash64("node")).alias("slot"))), "wanted", n)
    return flagged(texts, slot_of(F.xxhash64("doc_id")), wanted, "wanted").where("wanted").drop("wanted")


def _compared(pairs: DataFrame, n: int, roots: DataFrame, texts: DataFrame, rarity: np.ndarray, similarity: float) -> DataFrame:
    """The roots after comparing the n pairs (a, b) whose nodes are not linked yet."""
    # One comparison each settles most nodes; only pairs that are still apart need theirs.
    for one_each in (True, False):
        apart = _apart(pairs, "a", "b", roots).select("a", "b")
        apart = stored(apart.groupBy("a").agg(F.min("b").alias("b")) if one_each else apart, "apart", n)
        to_compare = apart.count()
        if to_compare:
            roots = _joined(roots, stored(_verified(apart, to_compare, texts, rarity, similarity), "links"))
    return roots


def _possible_pairs(nodes: DataFrame, texts: DataFrame, rarity: np.ndarray, similarity: float) -> DataFrame:
    """Pairs (a, b) of nodes (node, root) with different roots, among them all that are similar.

    Let the shingles of all texts be in one order, rare ones first. What stands before the first
    shingle that two texts share is in one of them only. In similar texts, that is at most
    1 - similarity of each, and (1 - similarity) / (1 + similarity) of the smaller one.
    """

    often = _counted(texts)[0].astype(np.int32)
    shared = nodes.sparkSession.sparkContext.broadcast((often, rarity))

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often, rarity = shared.value
        for batch in batches:
            for block in blocks(batch["text"], SHINGLE_BYTES):
                shingles = Shingles(block)
                text = (shingles.keys >> np.uint64(ID_BITS)).astype(np.int64)
                n = often[_counter(shingles.ids)]
                order = np.lexsort((shingles.ids, n, text))
                for kind, weights in enumerate((np.ones(len(order)), shingles.weights(rarity)[order])):
                    sums = np.append(0, np.cumsum(weights))
                    start, end = sums[shingles.bounds[:-1]][text], sums[shingles.bounds[1:]][text]
                    # One that no other text has can't be shared.
                    early = (sums[:-1] - start <= (1 - similarity) * (end - start) + 1e-6) & (n[order] > 1)
                    yield pa.record_batch({
                        "node": batch["doc_id"].take(pa.array(block.first + text[early])),
                        "shingle": shingles.ids[order][early].astype(np.int64) * 2 + kind,
                        "size": (end - start)[early],
                        "rest": (end - sums[:-1])[early],
                    })

    found = texts.mapInArrow(rarest, "node long, shingle long, size double, rest double").join(nodes, "node")
    small = F.col("size") - F.col("rest") <= (1 - similarity) / (1 + similarity) * F.col("size") + 1e-6
    found = stored(found.withColumn("small", small), "rarest")
    groups = found.groupBy("shingle", "root").agg(F.count("*").alias("n"), F.max("small").alias("small"))
    # The largest group of a shingle meets the others, but not itself.
    largest = groups.groupBy("shingle").agg(F.max_by("root", F.struct("n", "root")).alias("largest"), F.count("*").alias("n"), F.max("small").alias("small"))
    found = stored(found.join(largest.where("n > 1 and small").select("shingle", "largest"), "shingle"), "shared")
    one, other = (found.select("shingle", "largest", *[F.col(c).alias(f"{x}_{c}") for c in ("node", "root", "size", "rest", "small")]) for x in "ab")
    one = one.where("a_root != largest").withColumn("b_small", F.explode(F.when(F.col("a_small"), F.array(F.lit(True), F.lit(False))).otherwise(F.array(F.lit(True)))))
    possible = (1 + similarity) * F.least("a_rest", "b_rest") >= similarity * (F.col("a_size") + F.col("b_size")) - 1e-6
    pairs = one.drop("largest").join(other.drop("largest"), ["shingle", "b_small"]).where((F.col("a_root") != F.col("b_root")) & possible)
    return pairs.select(F.greatest("a_node", "b_node").alias("a"), F.least("a_node", "b_node").alias("b")).distinct()


def _apart(pairs: DataFrame, a: str, b: str, roots: DataFrame) -> DataFrame:
    """The pairs whose two nodes are not linked so far, with the roots of those that have one."""
    left, right = (roots.select(F.col("node").alias(c), F.col("root").alias(f"{c}_root")) for c in (a, b))
    joined = pairs.drop("root").join(left, a, "left").join(right, b, "left")
    return joined.where(F.coalesce(f"{a}_root", a) != F.coalesce(f"{b}_root", b))


def _joined(roots: DataFrame, links: DataFrame) -> DataFrame:
    """The roots after adding links between nodes. Only what the links connect is looked at."""
    between = _apart(links, "a", "b", roots).select(F.coalesce("a_root", "a").alias("a"), F.coalesce("b_root", "b").alias("b"))
    between = stored(between.distinct(), "links", links.count())
    if between.isEmpty():
        return roots
    found = components(between)
    moved = roots.join(found.select(F.col("node").alias("root"), F.col("root").alias("end")), "root", "left")
    moved = moved.select("node", F.coalesce("end", "root").alias("root"))
    return stored(moved.union(found.join(roots, "node", "left_anti").select("node", "root")), "roots", roots.count() + found.count())
