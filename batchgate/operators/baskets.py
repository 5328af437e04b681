"""Products that the same users bought."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Users whose products are not paired one by one. They make at most 2**10 groups of products.
WHOLESALE_USERS = 10


def bought_together(orders: DataFrame, top: int = 5) -> DataFrame:
    """For each product the ``top`` others that most of its buyers also bought: product_id, rank, other_id, n_buyers.

    Every buyer counts once for a pair; ties go to the smaller id. A user who bought n products
    makes n * n pairs, so the users with most products are counted in another way: a bit mask says
    which of them bought a product, and products with equal masks are one group. Two products share
    as many of these users as their masks share bits. The best others by that count alone are
    found between groups, as each group only offers its smallest ids. Any other product in the
    final list shares a further user, so its pair was counted.
    """
    bought = orders.select("user_id", "product_id").distinct().persist()
    try:
        most = [r.user_id for r in bought.groupBy("user_id").count().orderBy(F.desc("count"), "user_id").limit(WHOLESALE_USERS).collect()]
        bits = F.lit(0)
        for k, user in enumerate(most):
            bits = bits + F.when(F.col("user_id") == user, 1 << k).otherwise(0)
        masks = bought.groupBy("product_id").agg(F.sum(bits).alias("mask")).persist()
        masks.count()

        others = bought.where(~F.col("user_id").isin(most)) if most else bought
        pairs = others.alias("a").join(others.alias("b"), "user_id").where("a.product_id < b.product_id")
        paired = pairs.groupBy(F.col("a.product_id").alias("low"), F.col("b.product_id").alias("high")).agg(F.count("*").alias("n"))
        for column in ("low", "high"):
            paired = paired.join(masks.select(F.col("product_id").alias(column), F.col("mask").alias(f"{column}_mask")), column)
        n_buyers = (F.col("n") + F.bit_count(F.col("low_mask").bitwiseAND(F.col("high_mask")))).alias("n_buyers")
        ways = [F.struct(F.col(a).alias("product_id"), F.col(b).alias("other_id")) for a, b in (("low", "high"), ("high", "low"))]
        counted = paired.select(F.explode(F.array(*ways)).alias("pair"), n_buyers).select("pair.*", "n_buyers")
        # A pair that comes after so many others of its product can't be among the first, so only these move on.
        rank = F.row_number().over(Window.partitionBy("product_id").orderBy(F.desc("n_buyers"), "other_id"))
        counted = counted.withColumn("rank", rank).where(F.col("rank") <= top).drop("rank")

        # One more than wanted, as a product isn't its own companion.
        smallest = F.slice(F.array_sort(F.collect_list("product_id")), 1, top + 1)
        spread = masks.where("mask != 0").withColumn("part", F.pmod(F.xxhash64("product_id"), F.lit(1024)))
        parts = spread.groupBy("mask", "part").agg(smallest.alias("ids")).select("mask", F.explode("ids").alias("product_id"))
        groups = parts.groupBy("mask").agg(smallest.alias("ids"))
        offers = groups.alias("a").join(groups.alias("b"), F.col("a.mask").bitwiseAND(F.col("b.mask")) != 0)
        offers = offers.select(
            F.col("a.mask").alias("mask"), F.bit_count(F.col("a.mask").bitwiseAND(F.col("b.mask"))).alias("n_buyers"), F.explode("b.ids").alias("other_id")
        )
        best = F.row_number().over(Window.partitionBy("mask").orderBy(F.desc("n_buyers"), "other_id"))
        offers = offers.withColumn("place", best).where(F.col("place") <= top + 1)
        offered = masks.join(offers, "mask").where("product_id != other_id").select("product_id", "other_id", F.col("n_buyers").cast("long"))

        both = counted.unionByName(offered).groupBy("product_id", "other_id").agg(F.max("n_buyers").alias("n_buyers"))
        found = both.withColumn("rank", rank).where(F.col("rank") <= top)
        return found.select("product_id", "rank", "other_id", "n_buyers").checkpoint()
    finally:
        bought.unpersist()
