"""Loading tables of numbers. The rows are made up."""

from decimal import Decimal

import pytest

from batchgate.operators.load import violations
from batchgate.operators.store import Store
from batchgate.plans.load_jobs import load_tables


def test_numbers_of_any_type_load(spark, scratch):
    users = spark.createDataFrame([(1.0, "Ann", "ann@x.io"), (2.5, "Half", "half@x.io"), (None, "None", "none@x.io")], "id double, name string, email string")
    products = spark.createDataFrame([(Decimal(5), "Pen", Decimal("1.005"))], "id decimal(20,0), name string, price decimal(10,3)")
    orders = spark.createDataFrame([(7, 1, 5, 2)], "id long, user_id long, product_id short, quantity byte")
    assert [r.status for r in load_tables(spark, scratch, users=users, products=products, orders=orders).collect()] == ["loaded"]
    store = Store(spark, scratch)
    assert [r.id for r in store.table("users").collect()] == [1]
    assert [(r.id, r.price) for r in store.table("products").collect()] == [(5, Decimal("1.01"))]
    assert [(r.id, r.user_id, r.product_id, r.quantity) for r in store.table("orders").collect()] == [(7, 1, 5, 2)]


@pytest.mark.parametrize("wide", [3_000_000_000, -(1 << 31) - 1])
def test_an_id_beyond_32_bits_fails_the_load(spark, scratch, wide):
    users = spark.createDataFrame([(1, "Ann", "ann@x.io"), (wide, "Ben", "ben@x.io")], "id long, name string, email string")
    assert [r.status for r in load_tables(spark, scratch, users=users).collect()] == ["failed"]
    store = Store(spark, scratch)
    assert store.table("users").isEmpty()
    assert [(r.constraint_name, r.row_key) for r in violations(store).collect()] == [("numeric_fit", str(wide))]
