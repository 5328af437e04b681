"""Reports against values computed directly from the sequential model at sf0.01."""

from collections import defaultdict
from decimal import Decimal

import pandas as pd
import pytest

import model
from batchgate.plans import load_jobs, report_jobs
from compare import assert_same_bag
from test_load import records, run_model


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="module")
def loaded(folder):
    return run_model(folder)


def test_orders_extended(spark, folder, loaded):
    _, su, sp, so, _ = loaded
    want = [(o["id"], o["user_id"], su[o["user_id"]]["name"], o["product_id"], sp[o["product_id"]]["name"],
             o["quantity"], o["quantity"] * sp[o["product_id"]]["price"]) for o in so.values()]
    assert_same_bag(report_jobs.orders_extended(spark, folder).collect(), want)


def test_product_revenue(spark, folder, loaded):
    _, _, sp, so, _ = loaded
    n, units = defaultdict(int), defaultdict(int)
    for o in so.values():
        n[o["product_id"]] += 1
        units[o["product_id"]] += o["quantity"]
    want = [(p["id"], p["name"], p["price"], n[p["id"]], units[p["id"]], p["price"] * units[p["id"]]) for p in sp.values()]
    assert_same_bag(report_jobs.product_revenue(spark, folder).collect(), want)


def test_daily_revenue(spark, folder, loaded):
    _, _, sp, so, _ = loaded
    days = {d["batch_id"]: pd.Timestamp(d["received_at"]).tz_convert("UTC").date() for d in records(folder, "deliveries")}
    agg = defaultdict(lambda: [0, 0, Decimal(0)])
    for o in so.values():
        a = agg[days[o["batch_id"]]]
        a[0] += 1
        a[1] += o["quantity"]
        a[2] += o["quantity"] * sp[o["product_id"]]["price"]
    assert_same_bag(report_jobs.daily_revenue(spark, folder).collect(), [(d, *v) for d, v in agg.items()])


def test_origin_and_batch_summary(spark, folder, loaded):
    statuses = loaded[0]
    deliveries = records(folder, "deliveries")
    by_origin = defaultdict(lambda: [0, 0, 0, 0])
    for d in deliveries:
        s = statuses[d["batch_id"]]
        a = by_origin[d["origin"]]
        a[0] += 1
        a[1] += s[0] == "loaded"
        a[2] += s[0] == "failed"
        a[3] += s[3]
    assert_same_bag(report_jobs.origin_summary(spark, folder).collect(), [(o, *v) for o, v in by_origin.items()])
    uc, pc, oc, uv, pv, omq, ov = model.validate(records(folder, "user_rows"), records(folder, "product_rows"),
                                                 records(folder, "order_rows"))
    lines = defaultdict(int)
    for t in ("user_rows", "product_rows", "order_rows"):
        for r in records(folder, t):
            lines[r["batch_id"]] += 1
    complete, valid = defaultdict(int), defaultdict(int)
    for r in uc + pc + oc:
        complete[r["batch_id"]] += 1
    for r in uv + pv + ov:
        valid[r["batch_id"]] += 1
    want = [(d["batch_id"], d["origin"], d["received_at"], lines[d["batch_id"]], complete[d["batch_id"]],
             valid[d["batch_id"]], statuses[d["batch_id"]][0], sum(statuses[d["batch_id"]][1:])) for d in deliveries]
    assert_same_bag(report_jobs.batch_summary(spark, folder).collect(), want)


def test_load_run_judges_each_delivery_alone(spark, folder):
    users, products, orders = (records(folder, n) for n in ("user_rows", "product_rows", "order_rows"))
    uc, pc, oc, uv, pv, omq, ov = model.validate(users, products, orders)
    valid_orders = {id(o) for o in ov}
    want = []
    for d in records(folder, "deliveries"):
        b = d["batch_id"]
        statuses, *_ = model.load([d], [u for u in users if u["batch_id"] == b], [p for p in products if p["batch_id"] == b],
                                  [o for o in orders if o["batch_id"] == b])
        s = statuses[b]
        for i, (table, comp, val, inval) in enumerate((
            ("users", uc, uv, [u for u in uc if not model.email_ok(u["email"])]),
            ("products", pc, pv, [p for p in pc if not model.price_positive(p["price"])]),
            ("orders", oc, ov, [o for o in omq if id(o) not in valid_orders]),
        )):
            n_valid = sum(r["batch_id"] == b for r in val)
            want.append((b, table, sum(r["batch_id"] == b for r in comp), n_valid,
                         sum(r["batch_id"] == b for r in inval), s[1 + i]))
    assert_same_bag(load_jobs.load_run(spark, folder).collect(), want)


def test_returning_buyers(spark, folder):
    _, su, sp, so, _ = run_model(folder, known_parents=True)
    months = {d["batch_id"]: pd.Timestamp(d["received_at"]).tz_convert("UTC").date().replace(day=1) for d in records(folder, "deliveries")}
    started, found = defaultdict(set), defaultdict(list)
    for u in su.values():
        started[months[u["batch_id"]]].add(u["id"])
    for o in so.values():
        found[months[su[o["user_id"]]["batch_id"]], months[o["batch_id"]]].append(o)
    want = [
        (c, m, len(started[c]), len({o["user_id"] for o in os}), len(os), sum(o["quantity"] * sp[o["product_id"]]["price"] for o in os))
        for (c, m), os in found.items()
    ]
    assert any(c != m for c, m, *_ in want)
    assert_same_bag(report_jobs.returning_buyers(spark, folder).collect(), want)
