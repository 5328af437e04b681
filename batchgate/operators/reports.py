"""Reporting views over the stored tables.

Joins go from the orders fact outwards, and every aggregate that can run
below a join does: orders are summed per user or per product before they
meet the (one row per key) dimension, so the big side shuffles once on its
grouping key with a map-side partial aggregate, which also absorbs hot keys
such as a wholesale buyer. No join is forced to broadcast; AQE broadcasts a
side when its runtime size is under the threshold and splits skewed
partitions otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MONEY_SUM = "decimal(33,2)"
MICROS_PER_DAY = 86_400_000_000


def utc_day(ts: str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / MICROS_PER_DAY).cast("int"))


def line_totals(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Stored orders with their exact line total quantity * price (decimal(23,2))."""
    prices = products.select(F.col("id").alias("product_id"), "price")
    return orders.join(prices, "product_id").withColumn("line_total", F.col("quantity") * F.col("price"))


def users_extended(users: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Spend per stored user, users without orders included.

    total_spent is the exact sum of line totals (0.00 without orders),
    order_count the number of order rows, avg_spent the total divided by the
    count as a double (0.0 without orders).
    """
    per_user = (
        line_totals(orders, products)
        .groupBy("user_id")
        .agg(F.sum("line_total").alias("total_spent"), F.count(F.lit(1)).alias("order_count"))
    )
    return (
        users.select("id", "name", "email")
        .join(per_user.withColumnRenamed("user_id", "id"), "id", "left")
        .select(
            "id",
            "name",
            "email",
            F.coalesce("total_spent", F.lit(0).cast(MONEY_SUM)).cast(MONEY_SUM).alias("total_spent"),
            F.coalesce("order_count", F.lit(0)).cast("long").alias("order_count"),
            F.when(F.col("order_count") > 0, F.col("total_spent").cast("double") / F.col("order_count"))
            .otherwise(F.lit(0.0))
            .alias("avg_spent"),
        )
    )


def orders_extended(users: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Each stored order with buyer name, product name and exact line total."""
    names = users.select(F.col("id").alias("user_id"), F.col("name").alias("user_name"))
    prods = products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"), "price")
    return (
        orders.join(names, "user_id")
        .join(prods, "product_id")
        .select(
            "id",
            "user_id",
            "user_name",
            "product_id",
            "product_name",
            "quantity",
            (F.col("quantity") * F.col("price")).cast("decimal(23,2)").alias("total_price_per_order"),
        )
    )


def top_spenders(spend: DataFrame, n: int = 100) -> DataFrame:
    """The n users with the largest total_spent, ties by smaller id, ranked from 1.

    orderBy + limit plans as a per-partition top-n merged on one task, so only
    n rows per partition move; the rank is then numbered over those n rows.
    """
    top = spend.orderBy(F.col("total_spent").desc(), F.col("id").asc()).limit(n)
    w = Window.orderBy(F.col("total_spent").desc(), F.col("id").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "id", "name", "total_spent", "order_count"
    )


def product_revenue(products: DataFrame, orders: DataFrame) -> DataFrame:
    """Order lines, units and revenue per stored product, never-ordered products included.

    The price is constant per product, so revenue is price * units: orders are
    summed per product first and only the per-product totals meet products.
    """
    per_product = orders.groupBy(F.col("product_id").alias("id")).agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("quantity").alias("units")
    )
    return products.select("id", "name", "price").join(per_product, "id", "left").select(
        "id",
        "name",
        "price",
        F.coalesce("order_count", F.lit(0)).cast("long").alias("order_count"),
        F.coalesce("units", F.lit(0)).cast("long").alias("units"),
        (F.col("price") * F.coalesce("units", F.lit(0)).cast("long")).cast(MONEY_SUM).alias("revenue"),
    )


def daily_revenue(orders: DataFrame, products: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Stored orders, units and revenue per UTC day on which their delivery arrived."""
    per_batch_product = orders.groupBy("batch_id", "product_id").agg(
        F.count(F.lit(1)).alias("n_orders"), F.sum("quantity").alias("units")
    )
    prices = products.select(F.col("id").alias("product_id"), "price")
    per_batch = (
        per_batch_product.join(prices, "product_id")
        .groupBy("batch_id")
        .agg(
            F.sum("n_orders").alias("n_orders"),
            F.sum("units").alias("units"),
            F.sum(F.col("price") * F.col("units")).alias("revenue"),
        )
    )
    days = deliveries.select("batch_id", utc_day("received_at").alias("day"))
    return (
        per_batch.join(days, "batch_id")
        .groupBy("day")
        .agg(
            F.sum("n_orders").cast("long").alias("n_orders"),
            F.sum("units").cast("long").alias("units"),
            F.sum("revenue").cast(MONEY_SUM).alias("revenue"),
        )
    )


def returning_buyers(users: DataFrame, orders: DataFrame, products: DataFrame, deliveries: DataFrame) -> DataFrame:
    """How many users of each starting month ordered in each month, and for how much.

    A user starts in the month (UTC) in which the delivery that brought them arrived: the cohort.
    One row per cohort and month with orders: cohort, month, n_users (all users of the cohort),
    n_buyers, n_orders and revenue.
    """
    months = deliveries.select("batch_id", F.trunc(utc_day("received_at"), "month").alias("month"))
    cohorts = users.join(months, "batch_id").select(F.col("id").alias("user_id"), F.col("month").alias("cohort"))
    # One row per buyer and month meets the users, however many orders a wholesale buyer has.
    bought = (
        line_totals(orders, products).join(months, "batch_id").groupBy("user_id", "month")
        .agg(F.count("*").alias("n_orders"), F.sum("line_total").alias("revenue"))
    )
    sums = bought.join(cohorts, "user_id").groupBy("cohort", "month").agg(
        F.count("*").alias("n_buyers"), F.sum("n_orders").alias("n_orders"), F.sum("revenue").cast(MONEY_SUM).alias("revenue")
    )
    sizes = cohorts.groupBy("cohort").agg(F.count("*").alias("n_users"))
    return sums.join(sizes, "cohort").select("cohort", "month", "n_users", "n_buyers", "n_orders", "revenue")


def users_without_orders(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Stored users that no stored order names."""
    buyers = orders.select(F.col("user_id").alias("id")).distinct()
    return users.join(buyers, "id", "left_anti").select("id", "name", "email", "batch_id")


def view_reconciliation(spend: DataFrame, lines: DataFrame, orders: DataFrame) -> DataFrame:
    """One row cross-checking the two views and the stored orders."""
    money, zero = "decimal(38,2)", F.lit(None)
    parts = (
        spend.select(F.col("total_spent").cast(money).alias("u"), zero.cast(money).alias("l"),
                     F.col("order_count").cast("long").alias("c"), zero.cast("long").alias("o")),
        lines.select(zero.cast(money).alias("u"), F.col("total_price_per_order").cast(money).alias("l"),
                     zero.cast("long").alias("c"), zero.cast("long").alias("o")),
        orders.select(zero.cast(money).alias("u"), zero.cast(money).alias("l"),
                      zero.cast("long").alias("c"), F.lit(1).cast("long").alias("o")),
    )
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).agg(
        F.coalesce(F.sum("u"), F.lit(0)).cast(money).alias("spend_by_user"),
        F.coalesce(F.sum("l"), F.lit(0)).cast(money).alias("spend_by_line"),
        F.coalesce(F.sum("c"), F.lit(0)).cast("long").alias("orders_by_user"),
        F.coalesce(F.sum("o"), F.lit(0)).cast("long").alias("stored_orders"),
    )


def origin_summary(deliveries: DataFrame, statuses: DataFrame) -> DataFrame:
    """Deliveries, loaded and failed batches and stored orders per sending system."""
    return (
        deliveries.select("batch_id", "origin")
        .join(statuses, "batch_id", "left")
        .groupBy("origin")
        .agg(
            F.count(F.lit(1)).alias("n_batches"),
            F.count_if(F.col("status") == "loaded").alias("n_loaded"),
            F.count_if(F.col("status") == "failed").alias("n_failed"),
            F.coalesce(F.sum("n_orders"), F.lit(0)).cast("long").alias("n_orders_stored"),
        )
    )


def batch_summary(deliveries: DataFrame, inputs: DataFrame, checks: DataFrame, statuses: DataFrame) -> DataFrame:
    """One line per delivery: arrival, line counts, validation counts, load outcome."""
    lines = inputs.groupBy("batch_id").agg(
        F.sum("n_lines").alias("n_lines"), F.sum("n_complete").alias("n_complete")
    )
    valid = checks.groupBy("batch_id").agg(F.sum("n_valid").alias("n_valid"))
    return (
        deliveries.select("batch_id", "origin", "received_at")
        .join(lines, "batch_id", "left")
        .join(valid, "batch_id", "left")
        .join(statuses, "batch_id", "left")
        .select(
            "batch_id",
            "origin",
            "received_at",
            F.coalesce("n_lines", F.lit(0)).cast("long").alias("n_lines"),
            F.coalesce("n_complete", F.lit(0)).cast("long").alias("n_complete"),
            F.coalesce("n_valid", F.lit(0)).cast("long").alias("n_valid"),
            "status",
            (F.coalesce("n_users", F.lit(0)) + F.coalesce("n_products", F.lit(0)) + F.coalesce("n_orders", F.lit(0)))
            .cast("long")
            .alias("n_stored"),
        )
    )


def lifetime_spend(users: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Spend of each current user over all deliveries: n_deliveries with an order, order_count and total_spent.

    Orders are first added up per user and delivery, which keeps a wholesale buyer's orders out of one task.
    """
    by_delivery = (
        line_totals(orders, products).groupBy(F.col("user_id").alias("id"), "batch_id")
        .agg(F.count("*").alias("n"), F.sum("line_total").alias("spent"))
    )
    spend = by_delivery.groupBy("id").agg(F.count("*").alias("n_deliveries"), F.sum("n").alias("order_count"), F.sum("spent").alias("total_spent"))
    return users.select("id", "name", "email").join(spend, "id", "left").select(
        "id", "name", "email",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_deliveries", "order_count")],
        F.coalesce("total_spent", F.lit(0)).cast("decimal(33,2)").alias("total_spent"),
    )
