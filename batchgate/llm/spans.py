"""Joining documents with what was found in them, without moving the texts of the others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchgate.llm.bitmaps import bitmap, flagged, slot_of
from batchgate.llm.storage import stored


def with_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Add ``spans``, an array of (begin, end), to texts by doc_id; null where there are none."""
    lists = stored(spans.groupBy("doc_id").agg(F.collect_list(F.struct("begin", "end")).alias("spans")), "spans")
    slot = slot_of(F.xxhash64("doc_id"))
    affected = stored(bitmap(lists.select(slot.alias("slot"))), "affected")
    rows = flagged(texts, slot, affected, "affected")
    others = rows.where("not affected").drop("affected").withColumn("spans", F.lit(None).cast(lists.schema["spans"].dataType))
    return others.unionByName(rows.where("affected").drop("affected").join(lists, "doc_id", "left"))


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose doc_id is not among the dropped. Only texts that may go are moved."""
    dropped = stored(dropped.select("doc_id").distinct(), "dropped")
    slot = slot_of(F.xxhash64(F.col("doc_id").cast("long")))
    affected = stored(bitmap(dropped.select(slot.alias("slot"))), "affected")
    rows = flagged(docs, slot, affected, "maybe_dropped")
    return rows.where("not maybe_dropped").unionByName(rows.where("maybe_dropped").join(dropped, "doc_id", "left_anti")).select(*docs.columns)
