"""Jobs over a folder of corpus tables: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchgate.llm import page_text
from batchgate.llm.exact_duplicates import exact_duplicates
from batchgate.llm.languages import identify_languages, learn_languages
from batchgate.llm.line_chunks import without_repeated_chunks
from batchgate.llm.near_duplicates import near_duplicates
from batchgate.llm.perplexity import perplexity_quality
from batchgate.llm.repeated_passages import without_repeated_passages
from batchgate.llm.sharding import shard_documents
from batchgate.llm.source_mixing import mix_sources
from batchgate.llm.token_counts import token_counts
from batchgate.llm.vector_codes import compress_vectors
from batchgate.llm.whitening import whiten
from batchgate.llm.word_bpe import encode_texts

#: One document in so many is kept out of what the language model learns from.
HELD_OUT_OF = 5
BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word and repetition counts of each document, and whether base rules and its language's perplexity band keep it."""
    found = perplexity_quality(_table(spark, folder, "documents"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return found.select(*first, *[c for c in found.columns if c not in first])


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents have equal texts, which of them stays, and the digest of each text."""
    return exact_duplicates(_table(spark, folder, "documents"), digests=True)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, by a model that never saw the held-out ones."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % HELD_OUT_OF == 0
    found = identify_languages(docs, learn_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many tokens each document has, and whether it is over the context length."""
    return token_counts(_table(spark, folder, "documents"), BYTE_VOCABULARY)


def document_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of what they decode to."""
    return encode_texts(_table(spark, folder, "documents"), WORD_VOCABULARY, ids=False)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The order in which to read documents so that every block has the sources at their target weights."""
    return mix_sources(_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    return page_text.page_texts(_table(spark, folder, "pages"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document stand in passages of earlier ones, and the digest of the rest."""
    return without_repeated_passages(_table(spark, folder, "documents"), texts=False)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of similar documents that each belongs to, and which one stays."""
    return near_duplicates(_table(spark, folder, "documents"))


def repeated_line_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without runs of lines that an earlier one has."""
    return without_repeated_chunks(_table(spark, folder, "documents"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding along the eight directions in which they vary most, in standard deviations."""
    found = whiten(_table(spark, folder, "embeddings"))
    # At some number of vectors, the largest exact squares no longer fit a long.
    return found.withColumn("deviation", F.expr("try_cast(deviation as long)"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of each document, now and with one more shard."""
    return shard_documents(_table(spark, folder, "documents"))


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding as eight codebook entries, and how far off that is."""
    return compress_vectors(_table(spark, folder, "embeddings"))
