"""Declarations of the three delivered files and the tables they load into.

Each declaration names the file's cells in column order, which of them are
integers, and the stored column types. Parsing, validation, constraint checks
and the loader all work from these declarations.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


@dataclass(frozen=True)
class FileSpec:
    table: str  # stored table name: users, products, orders
    rows: str  # name of the delivered-row table
    cells: tuple[str, ...]  # file columns in order
    int_cells: tuple[str, ...]  # columns that parse as 32-bit integers
    text_cells: tuple[str, ...]  # columns kept as text (stored up to 255 characters)

    @property
    def header(self) -> str:
        return ",".join(self.cells)

    def text_schema(self) -> StructType:
        """All cells as text, bound by position."""
        return StructType([StructField(c, StringType(), True) for c in self.cells])


USERS = FileSpec("users", "user_rows", ("id", "name", "email"), ("id",), ("name", "email"))
PRODUCTS = FileSpec("products", "product_rows", ("id", "name", "price"), ("id",), ("name",))
ORDERS = FileSpec(
    "orders",
    "order_rows",
    ("id", "user_id", "product_id", "quantity"),
    ("id", "user_id", "product_id", "quantity"),
    (),
)
FILES = (USERS, PRODUCTS, ORDERS)

DELIVERIES_SCHEMA = StructType(
    [
        StructField("batch_id", LongType(), False),
        StructField("origin", StringType(), True),
        StructField("sent_at", TimestampType(), True),
        StructField("received_at", TimestampType(), False),
        StructField("users_file", StringType(), True),
        StructField("products_file", StringType(), True),
        StructField("orders_file", StringType(), True),
    ]
)

# Stored table schemas (batch_id is the partition column of every table).
STORED_SCHEMAS = {
    "users": StructType(
        [
            StructField("id", IntegerType(), False),
            StructField("name", StringType(), False),
            StructField("email", StringType(), False),
            StructField("batch_id", LongType(), False),
        ]
    ),
    "products": StructType(
        [
            StructField("id", IntegerType(), False),
            StructField("name", StringType(), False),
            StructField("price", DecimalType(12, 2), False),
            StructField("batch_id", LongType(), False),
        ]
    ),
    "orders": StructType(
        [
            StructField("id", IntegerType(), False),
            StructField("user_id", IntegerType(), False),
            StructField("product_id", IntegerType(), False),
            StructField("quantity", IntegerType(), False),
            StructField("batch_id", LongType(), False),
        ]
    ),
}

LOG_SCHEMA = StructType(
    [
        StructField("batch_id", LongType(), False),
        StructField("status", StringType(), False),
        StructField("n_users", LongType(), False),
        StructField("n_products", LongType(), False),
        StructField("n_orders", LongType(), False),
        StructField("run_id", StringType(), False),
    ]
)

# Violations recorded for failed deliveries, partitioned by batch_id.
VIOLATION_SCHEMA = StructType(
    [
        StructField("batch_id", LongType(), False),
        StructField("table_name", StringType(), False),
        StructField("constraint_name", StringType(), False),
        StructField("row_key", StringType(), False),
        StructField("n_rows", LongType(), False),
    ]
)
STORED_SCHEMAS["violations"] = VIOLATION_SCHEMA
