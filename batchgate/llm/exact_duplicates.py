"""Exact duplicates by progressive refinement: length, then prefix hash, then full hash.

Texts are equal when identical after lower-casing A-Z. Each step looks only at
texts that the step before could not tell apart, and only the last reads whole
texts. What survives a step is kept as a bitmap of a fixed size, so texts never
move between machines: the bitmap goes to them. A bit set by chance costs one
needless full hash and never a wrong result.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchgate.llm.bitmaps import bitmap, flagged, slot_of
from batchgate.llm.storage import stored

PREFIX_CHARS = 256


def normalised(text: Column) -> Column:
    """The text as it is compared: A-Z in lower case, null as empty."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def text_sha256(text: Column) -> Column:
    return F.sha2(normalised(text).cast("binary"), 256)


def _repeated(slots: DataFrame) -> DataFrame:
    """Bitmap of the slots that hold two rows or more."""
    return bitmap(slots.groupBy("slot").count().where("count > 1"))


def exact_duplicates(docs: DataFrame, digests: bool = False) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept.

    Of equal texts the row with the largest doc_id stays. Null texts count as
    empty and equal each other. Rows that repeat a doc_id and its text count as
    copies and get the same verdict. An empty table gives an empty result; other
    columns are ignored. With ``digests``, text_sha256 of every text comes too,
    which means reading every text to its end.
    """
    rows = docs.select("doc_id", F.col("text").alias("body"))
    length = F.octet_length(F.coalesce("body", F.lit("")))
    prefix = F.xxhash64(normalised(F.substring("body", 1, PREFIX_CHARS)))
    by_length = stored(_repeated(rows.select(slot_of(F.xxhash64(length)).alias("slot"))), "lengths")
    rows = flagged(rows, slot_of(F.xxhash64(length)), by_length, "same_length")
    by_prefix = stored(_repeated(rows.where("same_length").select(slot_of(F.xxhash64(length, prefix)).alias("slot"))), "prefixes")
    rows = flagged(rows, slot_of(F.xxhash64(length, prefix)), by_prefix, "same_prefix")
    alike = F.col("same_length") & F.col("same_prefix")
    sha = text_sha256(F.col("body"))
    hashed = stored(rows.select("doc_id", alike.alias("alike"), (sha if digests else F.when(alike, sha)).alias("text_sha256")), "hashes")
    groups = stored(
        hashed.where("alike").groupBy("text_sha256").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")), "groups"
    )
    alone = hashed.where("not alike").withColumns({"keep_id": F.col("doc_id"), "group_size": F.lit(1).cast("long")})
    out = alone.unionByName(hashed.where("alike").join(groups, "text_sha256"))
    kept = F.col("keep_id").eqNullSafe(F.col("doc_id"))
    return out.select("doc_id", "keep_id", "group_size", kept.alias("kept"), *(["text_sha256"] if digests else []))
