"""Storing the sound rows of deliveries that failed as a whole.

Taken literally, each failed delivery is tried again in its turn, against what the ones before it
left stored. Most rows need no turn: one that breaks a rule, shares a key within its delivery or has
a key that was stored before is set aside whatever else happens. The others only compete with rows of
other failed deliveries for the same id or email. These settle as whole deliveries do in a load, with
single rows in their place.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchgate.functions import over_length, plain_key, price_to_decimal, store_text
from batchgate.operators.load import KEY, key_rows, arrival_positions, relevant_stored_keys, settle
from batchgate.operators.store import ADDED, TABLES, Store, log_entries, write_attempt
from batchgate.operators.validate import Validation
from batchgate.sources.delivered import Delivered

LINE = ["table_name", "batch_id", "line_no"]
#: Folder of the rows set aside, beside the stored tables.
SET_ASIDE = "set_aside"


def _own_faults(rows: dict[str, DataFrame]) -> DataFrame:
    """Lines whose own text or price can't be stored, with the reason."""

    def broken(table: str, *rules: tuple[Column, str]) -> DataFrame:
        reason = F.coalesce(*[F.when(broken, F.lit(name)) for broken, name in rules])
        return rows[table].select(F.lit(table).alias("table_name"), "batch_id", "line_no", reason.alias("reason")).where("reason is not null")

    price = F.col("price_decimal")
    return broken("users", (over_length("name") | over_length("email"), "length_255")).unionByName(
        broken("products", (over_length("name"), "length_255"), (price.isNull(), "numeric_fit"), (price <= 0, "price_positive"))
    )


def salvage_deliveries(store: Store, delivered: Delivered) -> DataFrame:
    """Store what can be stored of failed deliveries; one row per line judged: table_name, batch_id, line_no, stored.

    Set aside are lines that break a rule; all lines of a delivery that share an id or email; lines
    whose id or email is already stored; and orders whose user or product is not among the lines left
    of their delivery. They are kept under SET_ASIDE with the reason. Lines sent twice count once.
    All deliveries show their rows at the same moment, and none is judged a second time.
    """
    salvaged = store.committed("loaded").select("batch_id")
    failed = store.log().where("status = 'failed'").select("batch_id").join(salvaged, "batch_id", "left_anti")
    batches = arrival_positions(delivered.deliveries).join(failed, "batch_id", "left_semi").checkpoint()
    v = Validation(delivered)

    def lines(valid: DataFrame) -> DataFrame:
        return valid.join(batches.select("batch_id"), "batch_id", "left_semi").dropDuplicates(["batch_id", "line_no"]).persist()

    products = v.products_valid.withColumn("price_decimal", price_to_decimal("price"))
    rows = {"users": lines(v.users_valid), "products": lines(products), "orders": lines(v.orders_valid)}
    line = ["batch_id", "line_no"]
    unique = {table: [("primary_key", plain_key("id"))] for table in TABLES}
    unique["users"].append(("email_unique", F.col("email")))
    keys = reduce(DataFrame.unionByName, [key_rows(rows[t], t, unique[t], line) for t in TABLES]).persist()

    repeated = keys.groupBy("batch_id", *KEY).count().where("count > 1")
    known = relevant_stored_keys(store, keys)
    faults = (
        _own_faults(rows)
        .unionByName(keys.join(repeated, ["batch_id", *KEY], "left_semi").select(*LINE, F.lit("repeated_key").alias("reason")))
        .unionByName(keys.join(known, KEY, "left_semi").select(*LINE, F.lit("stored_key").alias("reason")))
        .groupBy(*LINE).agg(F.min("reason").alias("reason"))
        .checkpoint()
    )

    # Rows take the place of deliveries here: each is decided by its own keys, in the order of its delivery.
    open_keys = keys.join(faults, LINE, "left_anti").join(batches, "batch_id")
    contest = open_keys.where("table_name != 'orders'").select(*KEY, F.struct(*LINE).alias("batch_id"), "pos")
    states = settle(contest, contest.select("batch_id", "pos").distinct().withColumn("state", F.lit("U")))
    left = states.where("state = 'L'").select("batch_id.*")

    def of(table: str, decided: DataFrame) -> DataFrame:
        return rows[table].join(decided.where(F.col("table_name") == table).select(*line), line, "left_semi")

    stored = {"users": of("users", left), "products": of("products", left)}
    orders = rows["orders"].join(faults.where("table_name = 'orders'"), line, "left_anti")
    for table, column in (("users", "user_id"), ("products", "product_id")):
        orders = orders.join(stored[table].select("batch_id", F.col("id").alias(column)), ["batch_id", column], "left_semi")
    orders = orders.join(batches, "batch_id")
    first = orders.groupBy("id").agg(F.min("pos").alias("pos"))
    complete = orders.select(F.lit("orders").alias("table_name"), *line, F.lit("stored_key").alias("late")).checkpoint()
    stored["orders"] = orders.join(first, ["id", "pos"], "left_semi")

    kept = left.unionByName(stored["orders"].select(F.lit("orders").alias("table_name"), *line)).withColumn("stored", F.lit(True))
    every = reduce(DataFrame.unionByName, [rows[t].select(F.lit(t).alias("table_name"), *line) for t in TABLES])
    # Without a fault of its own, an order lacks its user or product, and any other line came after one with its key.
    late = F.when(F.col("table_name") != "orders", "stored_key").otherwise(F.coalesce("late", F.lit("parent_set_aside")))
    judged = (
        every.join(kept, LINE, "left").join(faults, LINE, "left").join(complete, LINE, "left")
        .select(*LINE, F.coalesce("stored", F.lit(False)).alias("stored"), F.coalesce("reason", late).alias("reason"))
        .checkpoint()
    )
    run_id = uuid.uuid4().hex
    try:
        if not batches.isEmpty():
            text = {c: store_text(c) for c in ("name", "email")}
            tables = {
                "users": stored["users"].withColumns(text),
                "products": stored["products"].withColumns({"name": text["name"], "price": F.col("price_decimal")}),
                "orders": stored["orders"],
            }
            for name, table in tables.items():
                store.write(name, table, run_id)
            write_attempt(judged.where("not stored").drop("stored"), store.path(SET_ASIDE), run_id)
            store.commit(log_entries(batches.select("batch_id"), ADDED, run_id, **tables))
    finally:
        for table in (*rows.values(), keys):
            table.unpersist()
    return judged.drop("reason")
