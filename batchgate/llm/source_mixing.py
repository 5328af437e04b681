"""Mixing sources to target weights by a temperature.

A source with share p of all tokens gets a weight in proportion to p**exponent.
An exponent of 1 keeps the shares as they are, 0 makes all sources equal. The
exponent is bisected until the mix has a wanted entropy, or until no source is
repeated more often than allowed. The weights are then realised as blocks: each
source is read in a random order, once more in another order for every repeat,
and every block takes its budget of tokens from each source.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from batchgate.llm.storage import stored

MAX_REPEATS = 2.0
BLOCK_TOKENS = 1 << 20
#: Random ranges that a source's running token count is split into, so no task orders a whole source.
RANGES = 4096
#: Bisection steps taken by one job, and jobs: 2**-20 is the precision of the exponent.
STEPS, JOBS = 4, 5


def estimated_tokens(text: Column) -> Column:
    """About four bytes a token, and one token that ends the document."""
    return F.ceil(F.coalesce(F.octet_length(text), F.lit(0)) / 4) + 1


def source_sizes(rows: DataFrame) -> DataFrame:
    """source, tokens and share of all tokens."""
    sizes = rows.groupBy("source").agg(F.sum("tokens").alias("tokens"))
    total = sizes.agg(F.sum("tokens").alias("total"))
    return sizes.crossJoin(F.broadcast(total)).select("source", "tokens", (F.col("tokens") / F.col("total")).alias("share"))


def mixing_exponent(sizes: DataFrame, max_repeats: float | None = MAX_REPEATS, entropy: float | None = None) -> float:
    """The exponent that meets the target.

    With ``entropy`` (in nats), the largest exponent whose weights reach it, or 0
    where even equal weights don't. Otherwise the smallest exponent at which no
    source is read more than ``max_repeats`` times while each is read once.
    """

    def flat_enough(exponents: list[float]) -> list[bool]:
        """Whether the weights of each exponent are at least as even as wanted."""
        log = F.log("share")
        columns = []
        for i, x in enumerate(exponents):
            power = F.exp(log * x)
            columns += [F.sum(power).alias(f"z{i}"), F.sum(power * log).alias(f"l{i}"), (F.exp((F.max(log) - F.min(log)) * (1 - x))).alias(f"r{i}")]
        row = sizes.agg(*columns).first()
        if entropy is None:
            return [row[f"r{i}"] is None or row[f"r{i}"] >= max_repeats for i in range(len(exponents))]
        return [row[f"z{i}"] is None or math.log(row[f"z{i}"]) - x * row[f"l{i}"] / row[f"z{i}"] >= entropy for i, x in enumerate(exponents)]

    low, high = 0.0, 1.0
    if flat_enough([high])[0]:
        return high
    if not flat_enough([low])[0]:
        return low
    for _ in range(JOBS):
        inner = [low + (high - low) * k / 2**STEPS for k in range(1, 2**STEPS)]
        found = flat_enough(inner)
        at, end = 0, 2**STEPS
        while end - at > 1:
            middle = (at + end) // 2
            at, end = (middle, end) if found[middle - 1] else (at, middle)
        low, high = low + (high - low) * at / 2**STEPS, low + (high - low) * end / 2**STEPS
    return low if entropy is not None else high


def mix_sources(
    docs: DataFrame,
    max_repeats: float | None = MAX_REPEATS,
    entropy: float | None = None,
    tokens: Column | None = None,
    block_tokens: int = BLOCK_TOKENS,
    seed: int = 0,
) -> DataFrame:
    """One row per use of a document: doc_id, source, repeat, block, place, weight.

    Every document is used at least once; sources that gain weight are read again,
    the last time in part. Reading the rows by block and place gives a stream in which
    each block of about ``block_tokens`` tokens has every source at its weight. ``weight``
    is that of the source. A null source and an empty one are the same source. Null texts
    count one token. Rows that repeat a doc_id are used each for itself. An empty table
    gives an empty result. ``tokens`` is a count per document, estimated from the bytes
    where it is not given.
    """
    rows = docs.select(
        "doc_id",
        F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"),
        (estimated_tokens(F.col("text")) if tokens is None else tokens).cast("long").alias("tokens"),
    )
    rows = stored(rows, "lengths")
    sizes = stored(source_sizes(rows), "sources")
    exponent = mixing_exponent(sizes, max_repeats, entropy)
    power = F.pow("share", F.lit(exponent))
    norm = sizes.agg(F.sum(power).alias("z"), F.max(F.col("share") / power).alias("least"))
    plan = stored(
        sizes.crossJoin(F.broadcast(norm)).select(
            "source", F.col("tokens").alias("size"), (power / F.col("z")).alias("weight"), (power / F.col("share") * F.col("least")).alias("uses")
        ),
        "weights",
    )
    # A hair over a whole number is rounding, not another repeat.
    last = F.greatest(F.ceil(F.col("uses") - 1e-9), F.lit(1)) - 1
    used = (
        rows.join(plan, "source")
        .withColumn("repeat", F.explode(F.sequence(F.lit(0).cast("long"), last)))
        .withColumn("place", F.xxhash64("doc_id", "repeat", F.lit(seed)))
        .withColumn("range", F.shiftrightunsigned("place", 64 - int(math.log2(RANGES))))
    )
    key = ["source", "repeat", "range"]
    before = F.sum("in_range").over(Window.partitionBy("source", "repeat").orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    ranges = stored(used.groupBy(key).agg(F.sum("tokens").alias("in_range")), "ranges").select(*key, F.coalesce(before, F.lit(0)).alias("before"))
    running = F.sum("tokens").over(Window.partitionBy(key).orderBy("place", "doc_id").rowsBetween(Window.unboundedPreceding, -1))
    offset = F.col("before") + F.coalesce(running, F.lit(0)) + F.col("repeat") * F.col("size")
    return (
        used.join(ranges, key)
        .withColumn("offset", offset)
        .where((F.col("repeat") == 0) | (F.col("offset") < F.col("uses") * F.col("size")))
        .select(
            "doc_id", "source", "repeat", F.floor(F.col("offset") / (F.col("weight") * block_tokens)).alias("block"), "place", "weight"
        )
    )
