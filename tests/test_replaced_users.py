"""Users that later deliveries bring again, against a load one delivery at a time."""

from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

import model
from batchgate.operators.addresses import current_users
from batchgate.operators.load import arrival_positions, load_deliveries, violations
from batchgate.operators.store import Store
from batchgate.sources.delivered import Delivered
from test_load import records


def spend(folder):
    _, _, _, uv, pv, omq, _ = model.validate(*(records(folder, n) for n in ("user_rows", "product_rows", "order_rows")))
    users, products, orders = {}, {}, {}
    for d in sorted(records(folder, "deliveries"), key=lambda d: (d["received_at"], d["batch_id"])):
        us, ps, os = ([r for r in rows if r["batch_id"] == d["batch_id"]] for rows in (uv, pv, omq))
        after = users | {u["id"]: (model.cut(u["name"]), model.cut(u["email"])) for u in us}
        known = set(products) | {p["id"] for p in ps}
        os = [o for o in os if o["user_id"] in after and o["product_id"] in known]
        prices = {p["id"]: model.price_decimal(p["price"]) for p in ps}
        good = len({u["id"] for u in us}) == len(us) and max(Counter(e for _, e in after.values()).values(), default=0) < 2
        good &= all(len({r["id"] for r in rows}) == len(rows) and not {r["id"] for r in rows} & set(stored) for rows, stored in ((ps, products), (os, orders)))
        good &= not any(model.too_long(r[c]) for r in us + ps for c in ("name", "email") if c in r)
        if good and all(p is not None and p > 0 for p in prices.values()):
            users, products = after, products | prices
            orders |= {o["id"]: o for o in os}
    found = defaultdict(lambda: [set(), 0, Decimal(0)])
    for o in orders.values():
        own = found[o["user_id"]]
        own[0].add(o["batch_id"])
        own[1] += 1
        own[2] += o["quantity"] * products[o["product_id"]]
    return [(i, name, email, len(found[i][0]), *found[i][1:]) for i, (name, email) in users.items()]


def test_an_email_passes_on_once_it_is_free(spark, scratch):
    # Made-up users. 3 fails: Ann has a@. 4 gives Ann another email, so 5 may use a@, and 6 may not. 7 swaps two.
    users = [
        (1, 1, "Ann", "a@x.io"), (2, 2, "Ben", "b@x.io"), (3, 3, "Cem", "a@x.io"), (4, 1, "Anna", "c@x.io"),
        (5, 3, "Cem", "a@x.io"), (6, 4, "Dan", "a@x.io"), (7, 1, "Anna", "b@x.io"), (7, 2, "Ben", "c@x.io"), (8, 9, "Eva", "e@x.io"), (8, 9, "Eve", "f@x.io"),
    ]
    deliveries = spark.range(1, 9).select(F.col("id").alias("batch_id"), F.timestamp_seconds("id").alias("received_at"))
    rows = spark.createDataFrame([(b, 2, str(i), n, e) for b, i, n, e in users], "batch_id long, line_no int, id string, name string, email string")
    products = spark.createDataFrame([], "batch_id long, line_no int, id string, name string, price string")
    orders = spark.createDataFrame([], "batch_id long, line_no int, id string, user_id string, product_id string, quantity string")

    def load(root, last):
        own = deliveries.where(F.col("batch_id") <= last)
        found = load_deliveries(spark, Delivered(own, rows, products, orders), root, "stored", replace_users=True)
        return {r.batch_id: r.status for r in found.collect()}

    expected = {b: "failed" if b in (3, 6, 8) else "loaded" for b in range(1, 9)}
    assert load(f"{scratch}/once", 8) == expected
    # In two runs, the second looks at what the first one stored.
    load(f"{scratch}/twice", 4)
    assert load(f"{scratch}/twice", 8) == expected
    for root in ("once", "twice"):
        store = Store(spark, f"{scratch}/{root}")
        now = current_users(store.table("users"), arrival_positions(deliveries)).collect()
        assert {(r.id, r.name, r.email) for r in now} == {(1, "Anna", "b@x.io"), (2, "Ben", "c@x.io"), (3, "Cem", "a@x.io")}
        broken = {(r.batch_id, r.constraint_name, r.row_key) for r in violations(store).collect()}
        assert broken == {(3, "email_unique", "a@x.io"), (6, "email_unique", "a@x.io"), (8, "primary_key", "9")}
