"""Jobs on single delivered lines against the plain-Python rules."""

import pytest

import model
from batchgate.plans import validation_jobs
from compare import assert_same_bag
from test_load import records

CELLS = {"users": ("id", "name", "email"), "products": ("id", "name", "price"), "orders": ("id", "user_id", "product_id", "quantity")}
ROWS = {"users": "user_rows", "products": "product_rows", "orders": "order_rows"}


@pytest.fixture(params=["odd", "sf0.01"])
def folder(request, data_dir):
    return str(data_dir / request.param)


def test_incomplete_lines_keep_their_cells(spark, folder):
    complete = {"users": model.users_complete, "products": model.products_complete, "orders": model.orders_complete}
    want = [
        (t, r["batch_id"], r["line_no"], tuple(r[c] for c in CELLS[t]))
        for t, name in ROWS.items() for r in records(folder, name) if not complete[t]([r])
    ]
    got = [(r.table_name, r.batch_id, r.line_no, tuple(r.cells)) for r in validation_jobs.drop_incomplete(spark, folder).collect()]
    assert want
    assert_same_bag(got, want)


def test_products_in_stored_types(spark, folder):
    valid = [p for p in model.products_complete(records(folder, "product_rows")) if model.price_positive(p["price"])]
    want = [
        (p["id"], p["name"] if model.too_long(p["name"]) else model.cut(p["name"]), model.price_decimal(p["price"]), p["batch_id"], p["line_no"])
        for p in valid if model.price_decimal(p["price"]) is not None
    ]
    assert_same_bag(validation_jobs.conform_types(spark, folder).collect(), want)
