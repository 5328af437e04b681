"""Placing rows in shards by a tree of regions, racks and shards, so that few rows move when it changes.

At each level a row draws a number for every child, by a hash of its key and the child's name, and
goes where the draw divided by the child's weight is smallest. A child's draws don't depend on its
siblings: when a weight grows, rows only move into that child, and when it shrinks, only out of it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from batchgate.llm.storage import stored

#: Region, rack and shard: each level maps a child's name to its subtree, the last to weights.
Tree = Mapping[str, "Tree"] | Mapping[int, float]
EIGHT_SHARDS: Tree = {
    "region 0": {"rack 0": {0: 1.0, 1: 1.0}, "rack 1": {2: 1.0, 3: 1.0}},
    "region 1": {"rack 0": {4: 1.0, 5: 1.0}, "rack 1": {6: 1.0, 7: 1.0}},
}


def weight(tree: Tree | float) -> float:
    """The weight of a subtree: the sum of its shards' weights."""
    return sum(map(weight, tree.values())) if isinstance(tree, Mapping) else tree


def shards(tree: Tree) -> list[int]:
    """All shards of a tree."""
    return [shard for name, child in tree.items() for shard in (shards(child) if isinstance(child, Mapping) else [name])]


def with_region(tree: Tree, shard: int, shard_weight: float = 1.0) -> Tree:
    """The tree with one more shard, in a region of its own, so that no other subtree's weight changes."""
    return {**tree, f"region of {shard}": {"rack 0": {shard: shard_weight}}}


def _drawn(key: Column, path: str, children: Tree) -> Column:
    """The path of the child that a key draws; for the last level, the shard."""

    def candidate(name: str | int, child: Tree | float) -> Column:
        # 53 bits of the hash, as a number between 0 and 1.
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(f"{path}/{name}")), 11) + 0.5) / float(1 << 53)
        found = f"{path}/{name}" if isinstance(child, Mapping) else str(name)
        return F.struct((-F.log(uniform) / weight(child)).alias("draw"), F.lit(found).alias("child"))

    weighted = [candidate(name, child) for name, child in children.items() if weight(child) > 0]
    return F.array_min(F.array(*weighted))["child"] if weighted else F.lit(None).cast("string")


def with_shard(rows: DataFrame, key: Column, tree: Tree, name: str) -> DataFrame:
    """Add the shard of a key, an integer column ``name``.

    The key and the tree decide alone, so equal keys, null ones too, share a shard. A subtree
    without weight gets no rows; the shard is null if the whole tree has none.
    """
    rows, level = rows.withColumn(name, F.lit("")), {"": tree}
    while level:
        rows = rows.withColumn(name, F.coalesce(*[F.when(F.col(name) == path, _drawn(key, path, children)) for path, children in level.items()]))
        level = {f"{path}/{k}": child for path, children in level.items() for k, child in children.items() if isinstance(child, Mapping)}
    return rows.withColumn(name, F.col(name).cast("int"))


def shard_documents(docs: DataFrame, tree: Tree = EIGHT_SHARDS, grown: Tree | None = None) -> DataFrame:
    """One row per document: doc_id, size, text_crc32, law, shard, slot, grown_shard.

    ``slot`` numbers the documents of a shard from 0 without gaps. ``grown_shard`` is the shard after
    the tree has become ``grown``: by default, one more shard of weight 1, which takes documents
    from all others while none move between those. ``size`` is the text's bytes and one for its end,
    ``law`` says that the key decides.

    A null text counts as empty. Documents without an id share a shard, and so do rows that repeat
    one; each row has a slot of its own. An empty table gives an empty result; other columns are ignored.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    rows = with_shard(rows, F.col("doc_id"), tree, "shard")
    rows = with_shard(rows, F.col("doc_id"), grown or with_region(tree, 1 + max(shards(tree))), "grown_shard")
    # Rows are numbered within the task that wrote them, and tasks by what the ones before hold: no
    # task ever sorts a whole shard. The upper bits of the id name the task.
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id()), "shards").withColumn("task", F.shiftright("row", 33))
    before = Window.partitionBy("shard").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("shard", "task").count().select("shard", "task", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy("shard", "task").orderBy("row"))
    return rows.withColumn("within", within).join(starts, ["shard", "task"]).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", (F.col("start") + F.col("within") - 1).alias("slot"), "grown_shard"
    )
