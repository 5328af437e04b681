"""Reports over the stored tables: against the model and the laws that tie them together."""

from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from batchgate.plans import report_jobs
from compare import assert_same_bag
from test_load import run_model


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def odd(request, data_dir):
    return str(data_dir / request.param)


def test_users_extended_matches_model(spark, odd):
    _, su, sp, so, _ = run_model(odd)
    total, count = defaultdict(Decimal), defaultdict(int)
    for o in so.values():
        total[o["user_id"]] += o["quantity"] * sp[o["product_id"]]["price"]
        count[o["user_id"]] += 1
    want = [
        (u["id"], u["name"], u["email"], total[u["id"]], count[u["id"]],
         float(total[u["id"]]) / count[u["id"]] if count[u["id"]] else 0.0)
        for u in su.values()
    ]
    assert_same_bag(report_jobs.users_extended(spark, odd).collect(), want, "users_extended")


def test_view_laws(spark, odd):
    r = report_jobs.view_reconciliation(spark, odd).collect()[0]
    assert r["spend_by_user"] == r["spend_by_line"]
    assert r["orders_by_user"] == r["stored_orders"]
    revenue = report_jobs.product_revenue(spark, odd).agg(F.sum("revenue")).collect()[0][0]
    assert (revenue or 0) == r["spend_by_user"]
    daily = report_jobs.daily_revenue(spark, odd).agg(F.sum("revenue"), F.sum("n_orders")).collect()[0]
    assert (daily[0] or 0) == r["spend_by_user"] and (daily[1] or 0) == r["stored_orders"]
    spend = report_jobs.users_extended(spark, odd)
    no_orders = sorted(x["id"] for x in spend.filter("order_count = 0").collect())
    assert no_orders == sorted(x["id"] for x in report_jobs.users_without_orders(spark, odd).collect())


def test_top_spenders_order(spark, odd):
    top = report_jobs.top_spenders(spark, odd).collect()
    spend = report_jobs.users_extended(spark, odd).collect()
    want = sorted(spend, key=lambda x: (-x["total_spent"], x["id"]))[:100]
    assert [(t["rank"], t["id"]) for t in top] == [(i + 1, w["id"]) for i, w in enumerate(want)]


def test_approximate_counts_within_bounds(spark, odd):
    from batchgate.operators.validate import Validation
    from batchgate.sources.delivered import read_delivered

    d = read_delivered(spark, odd)
    exact = {r[0]: r[1] for r in Validation(d).users_valid.join(d.deliveries, "batch_id")
             .groupBy("origin").agg(F.count_distinct("email")).collect()}
    est = {r[0]: r[1] for r in report_jobs.approx_distinct_emails(spark, odd).collect()}
    assert est.keys() == exact.keys()
    for k, v in exact.items():
        assert abs(est[k] - v) <= (0 if v < 100 else 0.05 * v)
    buyers = report_jobs.approx_buyers_per_product(spark, odd).collect()
    orders = report_jobs.users_extended(spark, odd)  # loads the store
    del orders
    from batchgate.plans.load_jobs import stored_orders

    ex = {r[0]: r[1] for r in stored_orders(spark, odd).groupBy("product_id").agg(F.count_distinct("user_id")).collect()}
    for pid, n in buyers:
        assert abs(n - ex[pid]) <= (0 if ex[pid] < 100 else 0.05 * ex[pid])


def test_spend_quantiles_within_rank_bound(spark, odd):
    values = sorted(float(r["total_spent"]) for r in report_jobs.users_extended(spark, odd).collect())
    n = len(values)
    import math

    for q, v in report_jobs.approx_spend_quantiles(spark, odd).collect():
        target = math.ceil(q * n)
        positions = [i + 1 for i, x in enumerate(values) if x == v]
        assert any(abs(p - target) <= 0.01 * n for p in positions), (q, v)
