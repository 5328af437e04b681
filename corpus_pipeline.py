"""From raw documents to token ids: language, duplicates, source weights, encoding.

STAGES lists the stages in order. Each takes (spark, docs, folder) and returns the documents
that go on, with the same columns; the last returns their token ids. ``run`` applies them to
the documents of a folder and stores what each stage returns, so that none is computed twice.

A stage decides on rows, not on doc_id: rows that repeat one, with equal texts or others, are
documents of their own. Other columns are carried along, whatever their names. An empty table
gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchgate.llm.bitmaps import bitmap, flagged, slot_of
from batchgate.llm.exact_duplicates import exact_duplicates
from batchgate.llm.jobs import WORD_VOCABULARY
from batchgate.llm.languages import in_known_language, learn_languages
from batchgate.llm.near_duplicates import near_duplicates
from batchgate.llm.source_mixing import mix_sources
from batchgate.llm.spans import without
from batchgate.llm.storage import stored
from batchgate.llm.word_bpe import encode_texts


def _keyed(docs: DataFrame, once: bool) -> DataFrame:
    """The documents as one column, with a key as doc_id that tells rows with different contents apart.

    That is the id itself where one row has it. Others get a hash of what they hold, so that equal rows
    share a key; with ``once``, only one of these is returned. No other rows are moved.
    """
    slot = slot_of(F.xxhash64("doc_id"))
    repeated = stored(bitmap(docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").select(slot.alias("slot"))), "repeated")
    rows = flagged(docs.select("doc_id", F.struct("*").alias("document")), slot, repeated, "repeated")
    own = rows.where("not repeated").select(F.col("doc_id").cast("long"), "document")
    others = rows.where("repeated").select(F.xxhash64("doc_id", "document.text", "document.source").alias("doc_id"), "document")
    return own.union(others.dropDuplicates(["doc_id"]) if once else others)


def _texts(keyed: DataFrame) -> DataFrame:
    return keyed.select("doc_id", "document.text", "document.source")


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; null texts and texts without letters go."""
    return in_known_language(docs, learn_languages(docs))


def distinct_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts. Null texts are equal to empty ones."""
    rows = _keyed(docs, once=True)
    return without(rows, exact_duplicates(_texts(rows)).where("not kept")).select("document.*")


def distinct_contents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of similar texts. Texts without words are not similar to any."""
    rows = _keyed(docs, once=True)
    return without(rows, near_duplicates(_texts(rows)).where("not kept")).select("document.*")


def weighted_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document, and those of sources that gain weight again as often as the mix reads them."""
    rows = _keyed(docs, once=False)
    # The first reading of each row is the row itself. Equal rows share a key and what more is read of it.
    uses = mix_sources(_texts(rows)).where("repeat > 0").groupBy("doc_id").agg(F.count("*").cast("int").alias("more"))
    again = rows.join(stored(uses, "uses"), "doc_id").dropDuplicates(["doc_id"])
    again = again.select("document", F.explode(F.array_repeat(F.lit(0), F.col("more"))))
    return docs.unionByName(again.select("document.*"))


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of each document."""
    return encode_texts(docs, WORD_VOCABULARY)


STAGES = [
    ("language", known_language),
    ("exact duplicates", distinct_texts),
    ("near duplicates", distinct_contents),
    ("source weights", weighted_sources),
    ("token ids", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
