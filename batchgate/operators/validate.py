"""Row validation of delivered lines.

Each delivery is validated as its own run, in the loader's order of rules:

1. a line is *incomplete* when a cell of it does not parse (integers, price)
   or a text cell is missing;
2. users need a valid email (``bad_email``), products a price above zero,
   tested on the double before rounding (``bad_price``), orders at least one
   unit (``bad_quantity``; such orders leave validation entirely);
3. orders need a valid user (``unknown_user``) and then a valid product
   (``unknown_product``) of the same delivery.

Every line gets exactly one verdict; valid and invalid sets are filters of the
tagged frames, so the bag laws (complete = valid + invalid) hold by
construction and no bag difference (a whole-row shuffle) is needed.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NullType, StringType

from batchgate.functions import email_is_valid, parse_int_cell, parse_price_cell, whole_number
from batchgate.sources.delivered import Delivered
from batchgate.tables import ORDERS, PRODUCTS, USERS, FileSpec

POSITION = ("batch_id", "line_no")


def parse_rows(rows: DataFrame, spec: FileSpec, keep: tuple[str, ...] = POSITION) -> DataFrame:
    """Typed cells of every delivered line, unparsable cells as null.

    Integer cells become int; the products price becomes double; text cells
    are copied exactly. Columns that are numbers already are converted without
    becoming text. ``cells`` keeps the original cells as text in file order
    for the quarantine; plans that do not read it prune it away.
    """
    cols: list[Column] = []
    for cell in spec.cells:
        is_text = isinstance(rows.schema[cell].dataType, (StringType, NullType))
        if cell in spec.int_cells:
            cols.append((parse_int_cell(cell) if is_text else whole_number(cell)).alias(cell))
        elif spec is PRODUCTS and cell == "price":
            cols.append((parse_price_cell(cell) if is_text else F.col(cell).cast("double")).alias(cell))
        else:
            cols.append(F.col(cell).cast("string"))
    return rows.select(*cols, *keep, F.array(*[F.col(c).cast("string") for c in spec.cells]).alias("cells"))


def ids_beyond_32_bits(rows: DataFrame, spec: FileSpec) -> DataFrame:
    """Violations of typed rows: whole numbers that the stored integers can't hold.

    Text cells have none: a cell that is no 32-bit integer doesn't parse. Rows
    with a null are incomplete and not looked at.
    """
    typed = [c for c in spec.int_cells if not isinstance(rows.schema[c].dataType, (StringType, NullType))]
    wide = [F.when((F.col(c) == F.floor(c)) & F.col(c).try_cast("int").isNull(), F.col(c).cast("string")) for c in typed]
    keys = F.array_compact(F.array(*wide)) if wide else F.array().cast("array<string>")
    return (
        rows.dropna(subset=list(spec.cells))
        .select("batch_id", F.explode(keys).alias("row_key"))
        .groupBy("batch_id", "row_key")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select("batch_id", F.lit(spec.table).alias("table_name"), F.lit("numeric_fit").alias("constraint_name"), "row_key", "n_rows")
    )


def is_complete(spec: FileSpec) -> Column:
    """True when every parsed cell of a line is present."""
    cond = F.lit(True)
    for cell in spec.cells:
        cond = cond & F.col(cell).isNotNull()
    return cond


def complete_rows(rows: DataFrame, spec: FileSpec) -> DataFrame:
    """Lines whose cells all parse, as typed rows; repeats stay repeated."""
    return parse_rows(rows, spec).filter(is_complete(spec)).drop("cells")


def users_complete(user_rows: DataFrame) -> DataFrame:
    return complete_rows(user_rows, USERS)


def products_complete(product_rows: DataFrame) -> DataFrame:
    return complete_rows(product_rows, PRODUCTS)


def orders_complete(order_rows: DataFrame) -> DataFrame:
    return complete_rows(order_rows, ORDERS)


def user_rule() -> Column:
    return email_is_valid("email")


def product_rule() -> Column:
    # NaN orders above every number in Spark, so NaN passes; -Infinity fails.
    return F.col("price") > F.lit(0.0)


def quantity_rule() -> Column:
    return F.col("quantity") >= 1


def parent_keys(valid: DataFrame, as_name: str, flag: str) -> DataFrame:
    """Distinct (batch_id, id) of valid parents, renamed for an order join.

    Distinct keys keep the join from multiplying orders when a parent line is
    repeated; the partial aggregate runs map-side before the shuffle.
    """
    return (
        valid.select("batch_id", F.col("id").alias(as_name))
        .distinct()
        .withColumn(flag, F.lit(True))
    )


def tag_orders(orders_mq: DataFrame, users_valid: DataFrame, products_valid: DataFrame) -> DataFrame:
    """Orders of at least one unit with ``has_user`` and ``has_product`` flags.

    Parents count only within the same delivery. Both joins are equi-joins on
    (batch_id, key); AQE broadcasts the parent keys when they are small at run
    time and splits skewed keys (a wholesale buyer) otherwise.
    """
    users = parent_keys(users_valid, "user_id", "has_user")
    products = parent_keys(products_valid, "product_id", "has_product")
    return (
        orders_mq.join(users, ["batch_id", "user_id"], "left")
        .join(products, ["batch_id", "product_id"], "left")
        .select(
            *orders_mq.columns,
            F.coalesce("has_user", F.lit(False)).alias("has_user"),
            F.coalesce("has_product", F.lit(False)).alias("has_product"),
        )
    )


@dataclass
class Validation:
    """Per-delivery validation of all delivered lines.

    Attributes are DataFrames built on first use; they share the parsed
    frames, so a caller that reads several of them can persist the parsed
    inputs once.
    """

    delivered: Delivered

    @cached_property
    def users_parsed(self) -> DataFrame:
        return parse_rows(self.delivered.user_rows, USERS)

    @cached_property
    def products_parsed(self) -> DataFrame:
        return parse_rows(self.delivered.product_rows, PRODUCTS)

    @cached_property
    def orders_parsed(self) -> DataFrame:
        return parse_rows(self.delivered.order_rows, ORDERS)

    @cached_property
    def users_complete(self) -> DataFrame:
        return self.users_parsed.filter(is_complete(USERS)).drop("cells")

    @cached_property
    def products_complete(self) -> DataFrame:
        return self.products_parsed.filter(is_complete(PRODUCTS)).drop("cells")

    @cached_property
    def orders_complete(self) -> DataFrame:
        return self.orders_parsed.filter(is_complete(ORDERS)).drop("cells")

    @cached_property
    def users_valid(self) -> DataFrame:
        return self.users_complete.filter(user_rule())

    @cached_property
    def users_invalid(self) -> DataFrame:
        return self.users_complete.filter(~user_rule())

    @cached_property
    def products_valid(self) -> DataFrame:
        return self.products_complete.filter(product_rule())

    @cached_property
    def products_invalid(self) -> DataFrame:
        # price is never null here, so the negation is exactly price <= 0
        return self.products_complete.filter(~product_rule())

    @cached_property
    def orders_min_quantity(self) -> DataFrame:
        return self.orders_complete.filter(quantity_rule())

    @cached_property
    def orders_tagged(self) -> DataFrame:
        """Complete orders of at least one unit, with parent flags and original cells."""
        mq = self.orders_parsed.filter(is_complete(ORDERS) & quantity_rule())
        return tag_orders(mq, self.users_valid, self.products_valid)

    def _orders(self, cond: Column) -> DataFrame:
        return self.orders_tagged.filter(cond).select(*ORDERS.cells, *POSITION)

    @cached_property
    def orders_with_known_user(self) -> DataFrame:
        return self._orders(F.col("has_user"))

    @cached_property
    def orders_with_known_product(self) -> DataFrame:
        return self._orders(F.col("has_product"))

    @cached_property
    def orders_valid(self) -> DataFrame:
        return self._orders(F.col("has_user") & F.col("has_product"))

    @cached_property
    def orders_invalid(self) -> DataFrame:
        return self._orders(~(F.col("has_user") & F.col("has_product")))

    def valid(self, spec: FileSpec) -> DataFrame:
        return {"users": self.users_valid, "products": self.products_valid, "orders": self.orders_valid}[
            spec.table
        ]

    # ---------------------------------------------------------------- verdicts

    @cached_property
    def user_verdicts(self) -> DataFrame:
        rows = self.users_parsed
        return rows.select(
            F.lit("users").alias("table_name"),
            *POSITION,
            F.when(~is_complete(USERS), "incomplete")
            .when(~user_rule(), "bad_email")
            .otherwise("valid")
            .alias("verdict"),
            "cells",
        )

    @cached_property
    def product_verdicts(self) -> DataFrame:
        rows = self.products_parsed
        return rows.select(
            F.lit("products").alias("table_name"),
            *POSITION,
            F.when(~is_complete(PRODUCTS), "incomplete")
            .when(~product_rule(), "bad_price")
            .otherwise("valid")
            .alias("verdict"),
            "cells",
        )

    @cached_property
    def order_verdicts(self) -> DataFrame:
        """Verdicts of every order line from one scan.

        All lines meet the parent keys through left joins (lines whose cells
        did not parse carry null keys and match nothing), so the row rules and
        the key rules are decided in the same pass.
        """
        tagged = tag_orders(self.orders_parsed, self.users_valid, self.products_valid)
        return tagged.select(
            F.lit("orders").alias("table_name"),
            *POSITION,
            F.when(~is_complete(ORDERS), "incomplete")
            .when(~quantity_rule(), "bad_quantity")
            .when(~F.col("has_user"), "unknown_user")
            .when(~F.col("has_product"), "unknown_product")
            .otherwise("valid")
            .alias("verdict"),
            "cells",
        )

    @cached_property
    def row_verdicts(self) -> DataFrame:
        """One row per delivered line of all three files, with its verdict and cells."""
        return self.user_verdicts.unionByName(self.product_verdicts).unionByName(self.order_verdicts)
