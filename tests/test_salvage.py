"""Salvaging failed deliveries against the rules applied to one delivery after the other."""

from collections import Counter

import pytest

import model
from batchgate.operators.load import load_deliveries
from batchgate.operators.salvage import SET_ASIDE, salvage_deliveries
from batchgate.operators.store import Store, committed_rows
from batchgate.sources.delivered import Delivered, read_delivered
from compare import assert_same_bag
from test_load import records

ROW_TABLES = {"users": "user_rows", "products": "product_rows", "orders": "order_rows"}


def salvaged(deliveries, lines):
    """(table, batch_id, line_no, stored) of each valid line of a failed delivery, in turn."""
    statuses, su, sp, so, _ = model.load(deliveries, *lines.values())
    once = [list({(r["batch_id"], r["line_no"]): r for r in rows}.values()) for rows in lines.values()]
    *_, uv, pv, _, ov = model.validate(*once)
    ids = {"users": set(su), "products": set(sp), "orders": set(so)}
    emails, out = {u["email"] for u in su.values()}, []
    for d in sorted(deliveries, key=lambda d: (d["received_at"], d["batch_id"])):
        b = d["batch_id"]
        if statuses[b][0] != "failed":
            continue
        own = {t: [r for r in rows if r["batch_id"] == b] for t, rows in (("users", uv), ("products", pv), ("orders", ov))}
        n = {t: Counter(r["id"] for r in rows) for t, rows in own.items()}
        n_email = Counter(u["email"] for u in own["users"])
        left = {t: [r for r in rows if n[t][r["id"]] == 1 and r["id"] not in ids[t]] for t, rows in own.items()}
        left["users"] = [
            u for u in left["users"]
            if n_email[u["email"]] == 1 and u["email"] not in emails and not model.too_long(u["name"]) and not model.too_long(u["email"])
        ]
        left["products"] = [p for p in left["products"] if not model.too_long(p["name"]) and (model.price_decimal(p["price"]) or 0) > 0]
        parents = {t: {r["id"] for r in left[t]} for t in ("users", "products")}
        left["orders"] = [o for o in left["orders"] if o["user_id"] in parents["users"] and o["product_id"] in parents["products"]]
        for t, rows in own.items():
            kept = {r["line_no"] for r in left[t]}
            out += [(t, b, r["line_no"], r["line_no"] in kept) for r in rows]
            ids[t] |= {r["id"] for r in left[t]}
        emails |= {u["email"] for u in left["users"]}
    return out


def check(spark, delivered, root, expected):
    load_deliveries(spark, delivered, root)
    store = Store(spark, root)
    before = {t: store.table(t).count() for t in ROW_TABLES}
    assert_same_bag(salvage_deliveries(store, delivered).collect(), expected)
    added = Counter(t for t, *_, stored in expected if stored)
    assert {t: store.table(t).count() for t in ROW_TABLES} == {t: before[t] + added[t] for t in ROW_TABLES}
    schema = "table_name string, line_no int, reason string, batch_id long, run_id string"
    aside = committed_rows(store, spark.read.schema(schema).parquet(store.path(SET_ASIDE)))
    assert aside.where("reason is not null").count() == len(expected) - sum(added.values())
    assert salvage_deliveries(store, delivered).isEmpty()
    assert {t: store.table(t).count() for t in ROW_TABLES} == {t: before[t] + added[t] for t in ROW_TABLES}
    return {(r.table_name, r.batch_id, r.line_no): r.reason for r in aside.collect()}


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_salvage_takes_deliveries_in_turn(spark, data_dir, scratch, scale):
    folder = str(data_dir / scale)
    expected = salvaged(records(folder, "deliveries"), {t: records(folder, name) for t, name in ROW_TABLES.items()})
    assert {stored for *_, stored in expected} == {True, False}
    check(spark, read_delivered(spark, folder), scratch, expected)


def test_a_row_set_aside_frees_its_keys_for_later_deliveries(spark, data_dir, scratch):
    """Made-up deliveries, each spoilt by a user with a repeated id; user 1, a@x.y and b@x.y are wanted several times."""
    like = read_delivered(spark, str(data_dir / "sf0.001"))
    times = spark.sql("select id batch_id, timestamp_seconds(id) received_at from range(1, 5)")
    deliveries = [r.asDict() for r in times.collect()]
    people = {1: [("1", "a@x.y")], 2: [("1", "b@x.y")], 3: [("2", "b@x.y")], 4: [("3", "b@x.y"), ("4", "c@x.y")]}
    users, orders = [], []
    for b, rows in people.items():
        spoilt = [(str(90 + b), f"{k}{b}@x.y") for k in "pq"]
        users += [dict(id=i, name="n", email=e, batch_id=b, line_no=k) for k, (i, e) in enumerate(rows + spoilt, 2)]
        # The order id is free until delivery 3, as the buyers before it are not stored or order something else.
        orders.append(dict(id="7" if b > 1 else "6", user_id=rows[-1][0], product_id=str(b), quantity="1", batch_id=b, line_no=2))
    products = [dict(id=str(b), name="p", price="1", batch_id=b, line_no=2) for b in people]
    expected = salvaged(deliveries, {"users": users, "products": products, "orders": orders})
    assert ("users", 3, 2, True) in expected and ("users", 2, 2, False) in expected and ("orders", 3, 2, True) in expected

    def table(rows, model_table):
        return spark.createDataFrame([tuple(r[c] for c in model_table.columns) for r in rows], model_table.schema)

    made = Delivered(times, table(users, like.user_rows), table(products, like.product_rows), table(orders, like.order_rows))
    reasons = check(spark, made, scratch, expected)
    assert reasons["orders", 2, 2] == "parent_set_aside" and reasons["orders", 4, 2] == reasons["users", 2, 2] == "stored_key"
    assert reasons["users", 1, 3] == "repeated_key"
