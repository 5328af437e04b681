"""Parsing, validation and count jobs over the delivered row tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchgate.functions import price_to_decimal as to_money
from batchgate.functions import store_text
from batchgate.operators.counts import input_counts as count_inputs
from batchgate.operators.counts import validation_counts as count_validation
from batchgate.operators.validate import Validation
from batchgate.sources.delivered import read_delivered


def validation(spark: SparkSession, folder: str) -> Validation:
    """Validation of every delivered line in the folder, each delivery as its own run."""
    return Validation(read_delivered(spark, folder))


def users_complete(spark: SparkSession, folder: str) -> DataFrame:
    """Users lines whose id parses and whose name and email are present, typed."""
    return validation(spark, folder).users_complete


def products_complete(spark: SparkSession, folder: str) -> DataFrame:
    """Products lines whose id and price parse and whose name is present, typed."""
    return validation(spark, folder).products_complete


def orders_complete(spark: SparkSession, folder: str) -> DataFrame:
    """Orders lines whose four integer cells all parse, typed."""
    return validation(spark, folder).orders_complete


def users_valid(spark: SparkSession, folder: str) -> DataFrame:
    """Complete users whose email has the accepted shape."""
    return validation(spark, folder).users_valid


def users_invalid(spark: SparkSession, folder: str) -> DataFrame:
    """Complete users whose email does not have the accepted shape."""
    return validation(spark, folder).users_invalid


def products_valid(spark: SparkSession, folder: str) -> DataFrame:
    """Complete products priced above zero (tested on the double; NaN passes)."""
    return validation(spark, folder).products_valid


def products_invalid(spark: SparkSession, folder: str) -> DataFrame:
    """Complete products priced zero or below."""
    return validation(spark, folder).products_invalid


def orders_min_quantity(spark: SparkSession, folder: str) -> DataFrame:
    """Complete orders of at least one unit; the others leave validation."""
    return validation(spark, folder).orders_min_quantity


def orders_with_known_user(spark: SparkSession, folder: str) -> DataFrame:
    """Orders of at least one unit whose user is a valid user of the same delivery."""
    return validation(spark, folder).orders_with_known_user


def orders_with_known_product(spark: SparkSession, folder: str) -> DataFrame:
    """Orders of at least one unit whose product is a valid product of the same delivery."""
    return validation(spark, folder).orders_with_known_product


def orders_valid(spark: SparkSession, folder: str) -> DataFrame:
    """Orders of at least one unit with a valid user and product of the same delivery."""
    return validation(spark, folder).orders_valid


def orders_invalid(spark: SparkSession, folder: str) -> DataFrame:
    """Orders of at least one unit rejected for an unknown user or product."""
    return validation(spark, folder).orders_invalid


def row_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The first rule every delivered line fails, or 'valid'."""
    return validation(spark, folder).row_verdicts.drop("cells")


def input_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and complete rows per table and delivery."""
    return count_inputs(validation(spark, folder))


def validation_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Valid and invalid rows per table and delivery."""
    return count_validation(validation(spark, folder))


def price_to_decimal(spark: SparkSession, folder: str) -> DataFrame:
    """Every complete product with its price in the stored two-decimal form."""
    return validation(spark, folder).products_complete.select(
        "id", "batch_id", "line_no", "price", to_money("price").alias("price_decimal")
    )


def conform_types(spark: SparkSession, folder: str) -> DataFrame:
    """Valid products projected to the stored types; prices that cannot be stored are set aside."""
    return (
        validation(spark, folder)
        .products_valid.withColumn("price_decimal", to_money("price"))
        .filter(F.col("price_decimal").isNotNull())
        .select("id", store_text("name").alias("name"), F.col("price_decimal").alias("price"), "batch_id", "line_no")
    )


def drop_incomplete(spark: SparkSession, folder: str) -> DataFrame:
    """Lines dropped because a cell does not parse or is missing: (table_name, batch_id, line_no, cells)."""
    return (
        validation(spark, folder)
        .row_verdicts.filter(F.col("verdict") == "incomplete")
        .select("table_name", "batch_id", "line_no", "cells")
    )
