"""Invariants of validation, and one failing delivery per stored constraint."""

import pytest
from pyspark.sql import functions as F

from batchgate.operators.load import load_deliveries, violations
from batchgate.operators.store import Store
from batchgate.operators.validate import Validation
from batchgate.sources.delivered import Delivered, read_delivered
from compare import assert_same_bag


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_invalid_sets_are_bag_differences(spark, data_dir, scale):
    v = Validation(read_delivered(spark, str(data_dir / scale)))
    assert_same_bag(v.users_invalid.collect(), v.users_complete.exceptAll(v.users_valid).collect())
    assert_same_bag(v.products_invalid.collect(), v.products_complete.exceptAll(v.products_valid).collect())
    assert_same_bag(v.orders_invalid.collect(), v.orders_min_quantity.exceptAll(v.orders_valid).collect())


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_every_line_gets_one_verdict(spark, data_dir, scale):
    d = read_delivered(spark, str(data_dir / scale))
    v = Validation(d)
    verdicts = v.row_verdicts.groupBy("table_name").count().collect()
    lines = {"users": d.user_rows.count(), "products": d.product_rows.count(), "orders": d.order_rows.count()}
    assert {r["table_name"]: r["count"] for r in verdicts} == lines
    valid = {r["table_name"]: r["count"] for r in v.row_verdicts.filter("verdict = 'valid'").groupBy("table_name").count().collect()}
    assert valid.get("users", 0) == v.users_valid.count()
    assert valid.get("products", 0) == v.products_valid.count()
    assert valid.get("orders", 0) == v.orders_valid.count()


def _delivered(spark, deliveries, users, products, orders):
    return Delivered(
        spark.createDataFrame(
            [(b, None, None, t, None, None, None) for b, t in deliveries],
            "batch_id long, origin string, sent_at timestamp, received_at string, users_file string, "
            "products_file string, orders_file string",
        ).withColumn("received_at", F.to_timestamp("received_at")),
        spark.createDataFrame(users, "id string, name string, email string, batch_id long, line_no int"),
        spark.createDataFrame(products, "id string, name string, price string, batch_id long, line_no int"),
        spark.createDataFrame(orders, "id string, user_id string, product_id string, quantity string, batch_id long, line_no int"),
    )


def test_each_constraint_fails_only_its_delivery(spark, scratch):
    """One good delivery, then one delivery per broken constraint; rows are made up for the test."""
    good = 1
    days = {b: f"2026-02-0{b} 00:00:00" for b in range(1, 8)}
    users = [("1", "Ann", "ann@x.io", good, 2),
             ("2", "Ben", "ben@x.io", 2, 2), ("2", "Ben", "ben@x.io", 2, 3),          # repeated line: primary key
             ("3", "Cy", "ann@x.io", 3, 2),                                          # email stored by delivery 1
             ("4", "D" * 256, "d@x.io", 4, 2),                                       # name too long
             ("5", "E" + " " * 300, "e@x.io", 5, 2)]                                 # only trailing spaces: cut, loads
    products = [("10", "Pen", "1.50", good, 2),
                ("11", "Dust", "0.004", 6, 2),                                       # stores as 0.00
                ("12", "Gold", "1e10", 7, 2), ("13", "Void", "NaN", 7, 3)]           # do not fit decimal(12,2)
    orders = [("100", "1", "10", "1", good, 2)]
    d = _delivered(spark, list(days.items()), users, products, orders)
    statuses = {r["batch_id"]: r["status"] for r in load_deliveries(spark, d, scratch).collect()}
    assert statuses == {1: "loaded", 2: "failed", 3: "failed", 4: "failed", 5: "loaded", 6: "failed", 7: "failed"}
    store = Store(spark, scratch)
    assert sorted(r["id"] for r in store.table("users").collect()) == [1, 5]
    assert [len(r["name"]) for r in store.table("users").filter("id = 5").collect()] == [255]
    assert sorted(r["id"] for r in store.table("products").collect()) == [10]
    report = {(r["batch_id"], r["constraint_name"], r["row_key"], r["n_rows"]) for r in violations(store).collect()}
    assert report == {
        (2, "primary_key", "2", 2), (2, "email_unique", "ben@x.io", 2), (3, "email_unique", "ann@x.io", 2),
        (4, "length_255", "4", 1), (6, "price_positive", "11", 1), (7, "numeric_fit", "12", 1),
        (7, "numeric_fit", "13", 1),
    }
