"""Constraint checks over the valid rows of all deliveries taken as one load into empty tables.

Each returns (table_name, constraint_name, row_key, n_rows); an empty result
is a pass. Every check is a filter plus one grouped count or an anti join; no
table data reaches the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchgate.functions import plain_key, price_to_decimal
from batchgate.operators.load import key_counts, rule_violations
from batchgate.operators.validate import Validation, is_complete
from batchgate.plans.validation_jobs import validation
from batchgate.tables import FILES

OUT = ["table_name", "constraint_name", "row_key", "n_rows"]


def _keys(v: Validation) -> DataFrame:
    return key_counts(v.users_valid, v.products_valid, v.orders_valid, []).withColumnRenamed("n", "n_rows")


def _rules(v: Validation) -> DataFrame:
    products = v.products_valid.withColumn("price_decimal", price_to_decimal("price"))
    return rule_violations(v.users_valid, products, [])


def check_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    keys = _keys(validation(spark, folder))
    return keys.filter((F.col("constraint_name") == "primary_key") & (F.col("n_rows") >= 2)).select(*OUT)


def check_unique_email(spark: SparkSession, folder: str) -> DataFrame:
    """Emails that two or more valid user rows carry; only the users' lines are read."""
    emails = validation(spark, folder).users_valid.groupBy(F.col("email").alias("row_key"))
    return (
        emails.agg(F.count(F.lit(1)).alias("n_rows"))
        .filter("n_rows >= 2")
        .select(F.lit("users").alias("table_name"), F.lit("email_unique").alias("constraint_name"), "row_key", "n_rows")
    )


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered lines that would put a null into a stored column, by position."""
    v = validation(spark, folder)
    out = None
    for spec in FILES:
        part = (
            getattr(v, f"{spec.table}_parsed")
            .filter(~is_complete(spec))
            .groupBy("batch_id", "line_no")
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .select(
                F.lit(spec.table).alias("table_name"),
                F.lit("not_null").alias("constraint_name"),
                F.concat_ws(":", F.col("batch_id").cast("string"), F.col("line_no").cast("string")).alias("row_key"),
                "n_rows",
            )
        )
        out = part if out is None else out.unionByName(part)
    return out


def check_length(spark: SparkSession, folder: str) -> DataFrame:
    return _rules(validation(spark, folder)).filter(F.col("constraint_name") == "length_255").select(*OUT)


def check_numeric_fit(spark: SparkSession, folder: str) -> DataFrame:
    return _rules(validation(spark, folder)).filter(F.col("constraint_name") == "numeric_fit").select(*OUT)


def check_predicate(spark: SparkSession, folder: str) -> DataFrame:
    """Prices that store as 0.00 or below, and orders below one unit loaded without the row rules."""
    v = validation(spark, folder)
    prices = _rules(v).filter(F.col("constraint_name") == "price_positive").select(*OUT)
    quantities = (
        v.orders_complete.filter(F.col("quantity") < 1)
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select(
            F.lit("orders").alias("table_name"),
            F.lit("quantity_non_negative").alias("constraint_name"),
            plain_key("id").alias("row_key"),
            "n_rows",
        )
    )
    return prices.unionByName(quantities)


def check_foreign_key(spark: SparkSession, folder: str) -> DataFrame:
    """Orders of at least one unit whose user or product is no valid row of any delivery."""
    v = validation(spark, folder)
    orders = v.orders_min_quantity
    out = None
    for col, parents, name in (
        ("user_id", v.users_valid, "user_fk"),
        ("product_id", v.products_valid, "product_fk"),
    ):
        ids = parents.select(F.col("id").alias(col)).distinct()
        part = (
            orders.join(ids, col, "left_anti")
            .groupBy("id")
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .select(
                F.lit("orders").alias("table_name"),
                F.lit(name).alias("constraint_name"),
                plain_key("id").alias("row_key"),
                "n_rows",
            )
        )
        out = part if out is None else out.unionByName(part)
    return out


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Unique-column check of the users table: its only unique column besides the key is email."""
    return check_unique_email(spark, folder)
