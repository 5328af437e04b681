"""Reporting jobs over the stored tables of the multi-delivery load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from batchgate.operators import approx, baskets, reports
from batchgate.operators.counts import input_counts, validation_counts
from batchgate.operators.load import STORED_PARENTS, load_statuses
from batchgate.operators.store import Store
from batchgate.operators.validate import Validation
from batchgate.plans.warehouse import loaded_store
from batchgate.sources.delivered import read_delivered


def _tables(spark: SparkSession, folder: str) -> tuple[Store, DataFrame, DataFrame, DataFrame]:
    store, _ = loaded_store(spark, folder)
    return store, store.table("users"), store.table("orders"), store.table("products")


def users_extended(spark: SparkSession, folder: str) -> DataFrame:
    """Spend per stored user: exact total, order count and average per order (0 without orders)."""
    _, users, orders, products = _tables(spark, folder)
    return reports.users_extended(users, orders, products)


def orders_extended(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored order with its buyer's name, its product's name and the exact line total."""
    _, users, orders, products = _tables(spark, folder)
    return reports.orders_extended(users, orders, products)


def top_spenders(spark: SparkSession, folder: str) -> DataFrame:
    """The hundred stored users who spent the most, ties by smaller id, ranked from 1."""
    return reports.top_spenders(users_extended(spark, folder), 100)


def product_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines, units and exact revenue per stored product, never-ordered products included."""
    _, _, orders, products = _tables(spark, folder)
    return reports.product_revenue(products, orders)


def daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Stored orders, units and revenue per UTC day on which their delivery arrived."""
    store, delivered = loaded_store(spark, folder)
    return reports.daily_revenue(store.table("orders"), store.table("products"), delivered.deliveries)


def users_without_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Stored users that no stored order names."""
    _, users, orders, _ = _tables(spark, folder)
    return reports.users_without_orders(users, orders)


def view_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """One row cross-checking the spend views against each other and the stored orders."""
    _, users, orders, products = _tables(spark, folder)
    return reports.view_reconciliation(
        reports.users_extended(users, orders, products), reports.orders_extended(users, orders, products), orders
    )


def origin_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries, loaded and failed batches and stored orders per sending system."""
    store, delivered = loaded_store(spark, folder)
    return reports.origin_summary(delivered.deliveries, load_statuses(store, delivered.deliveries))


def batch_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One line per delivery: arrival, line counts, validation counts and load outcome."""
    store, delivered = loaded_store(spark, folder)
    v = Validation(delivered)
    return reports.batch_summary(
        delivered.deliveries, input_counts(v), validation_counts(v), load_statuses(store, delivered.deliveries)
    )


def approx_distinct_emails(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct valid email texts per sending system (null origin is a group)."""
    delivered = read_delivered(spark, folder)
    rows = Validation(delivered).users_valid.join(delivered.deliveries.select("batch_id", "origin"), "batch_id")
    return approx.distinct_per_group(rows, "origin", "email", "n_emails")


def approx_spend_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of spend per stored user."""
    return approx.spend_quantiles(users_extended(spark, folder))


def approx_buyers_per_product(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct buyers per stored product; exact for small counts."""
    _, _, orders, _ = _tables(spark, folder)
    return approx.distinct_per_group(orders, "product_id", "user_id", "n_buyers")


def approx_top_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Buyer id cells carrying more than 1% of all delivered order lines."""
    return approx.heavy_buyers(read_delivered(spark, folder).order_rows, 0.01)


def bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """For each stored product, the five others that most of its buyers also bought."""
    store, _ = loaded_store(spark, folder)
    return baskets.bought_together(store.table("orders"))


def returning_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Buyers, orders and revenue per month, by the month in which their users were first delivered."""
    store, delivered = loaded_store(spark, folder, STORED_PARENTS)
    return reports.returning_buyers(store.table("users"), store.table("orders"), store.table("products"), delivered.deliveries)
