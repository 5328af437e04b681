"""The distributed load against a sequential model, plus restart and repeat behaviour."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

import model
from batchgate.operators import store as store_module
from batchgate.operators.load import load_deliveries, violations
from batchgate.operators.store import Store, materialise
from batchgate.plans.load_jobs import recheck
from batchgate.sources.delivered import read_delivered
from compare import assert_same_bag


def records(folder, name):
    df = pd.read_parquet(f"{folder}/{name}.parquet").astype(object)
    return df.where(df.notna(), None).to_dict("records")


def run_model(folder, known_parents=False):
    return model.load(*(records(folder, n) for n in ("deliveries", "user_rows", "product_rows", "order_rows")),
                      known_parents=known_parents)


def check_against_model(spark, folder, root, parents):
    statuses, su, sp, so, viol = run_model(folder, parents != "same_batch")
    got = load_deliveries(spark, read_delivered(spark, folder), root, parents=parents).collect()
    assert_same_bag(got, [(b, *s) for b, s in statuses.items()], "statuses")
    store = Store(spark, root)
    assert_same_bag(store.table("users").collect(), [tuple(u.values()) for u in su.values()], "users")
    assert_same_bag(store.table("products").collect(), [tuple(p.values()) for p in sp.values()], "products")
    assert_same_bag(store.table("orders").collect(), [tuple(o.values()) for o in so.values()], "orders")
    return store, viol


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_load_matches_sequential_model(spark, data_dir, scratch, scale):
    store, viol = check_against_model(spark, str(data_dir / scale), scratch, "same_batch")
    assert_same_bag(violations(store).collect(), viol, "violations")


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_load_with_stored_parents_matches_model(spark, data_dir, scratch, scale):
    check_against_model(spark, str(data_dir / scale), scratch, "stored")


def test_second_run_is_a_no_op(spark, data_dir, scratch):
    folder = str(data_dir / "sf0.001")
    d = read_delivered(spark, folder)
    first = load_deliveries(spark, d, scratch).collect()
    files_before = Store(spark, scratch).raw("orders").count()
    second = load_deliveries(spark, d, scratch).collect()
    assert_same_bag(second, first)
    assert Store(spark, scratch).raw("orders").count() == files_before
    assert Store(spark, scratch).log().count() == d.deliveries.count()


@pytest.mark.parametrize("stop_after", [0, 1, 2, 3])
def test_restart_after_stop_ends_as_uninterrupted(spark, data_dir, scratch, monkeypatch, stop_after):
    folder = str(data_dir / "odd")
    d = read_delivered(spark, folder)
    original = store_module.Store.write
    calls = {"n": 0}

    def stopping(self, name, *args):
        if calls["n"] >= stop_after:
            raise KeyboardInterrupt("stopped")
        calls["n"] += 1
        return original(self, name, *args)

    monkeypatch.setattr(store_module.Store, "write", stopping)
    with pytest.raises(KeyboardInterrupt):
        load_deliveries(spark, d, scratch)
    store = Store(spark, scratch)
    # nothing is visible before the log commits
    assert store.table("users").count() == 0
    monkeypatch.setattr(store_module.Store, "write", original)
    check_against_model(spark, folder, scratch, "same_batch")


def test_repeat_of_every_delivery_is_refused_without_change(spark, data_dir, scratch):
    folder = str(data_dir / "odd")
    d = read_delivered(spark, folder)
    statuses = {r["batch_id"]: r for r in load_deliveries(spark, d, scratch).collect()}
    store = Store(spark, scratch)
    before = {t: sorted(store.table(t).collect()) for t in ("users", "products", "orders")}
    again = {r["batch_id"]: r["status"] for r in recheck(spark, d, store).collect()}
    for b, s in statuses.items():
        stored_rows = s["n_users"] + s["n_products"] + s["n_orders"]
        if stored_rows > 0 or s["status"] == "failed":
            assert again[b] == "failed"
        else:
            assert again[b] == "loaded"
    assert before == {t: sorted(store.table(t).collect()) for t in ("users", "products", "orders")}


def test_hand_made_deliveries(spark, scratch):
    """Small deliveries with clashes between them; values are made up for the test."""
    deliveries = spark.createDataFrame(
        [(1, "t", None, "2026-01-01 00:00:00", None, None, None), (2, "t", None, "2026-01-02 00:00:00", None, None, None),
         (3, "t", None, "2026-01-03 00:00:00", None, None, None), (4, "t", None, "2026-01-01 12:00:00", None, None, None)],
        "batch_id long, origin string, sent_at timestamp, received_at string, users_file string, products_file string, "
        "orders_file string",
    ).withColumn("received_at", F.to_timestamp("received_at"))
    users = spark.createDataFrame(
        [("1", "Ann", "ann@x.io", 1, 2), ("2", "Ben", "ben@x.io", 4, 2), ("1", "Ann2", "ann2@x.io", 2, 2),
         ("3", "Cy", "ben@x.io", 3, 2), ("5", "Di", "di@x.io", 3, 3)],
        "id string, name string, email string, batch_id long, line_no int",
    )
    products = spark.createDataFrame(
        [("10", "Pen", "1.005", 1, 2), ("11", "Ink", "0.004", 4, 2), ("12", "Pad", "2", 3, 2)],
        "id string, name string, price string, batch_id long, line_no int",
    )
    orders = spark.createDataFrame(
        [("100", "1", "10", "2", 1, 2), ("101", "5", "12", "1", 3, 2), ("102", "2", "11", "1", 4, 2)],
        "id string, user_id string, product_id string, quantity string, batch_id long, line_no int",
    )
    from batchgate.sources.delivered import Delivered

    got = load_deliveries(spark, Delivered(deliveries, users, products, orders), scratch).collect()
    # 1 loads; 4 (arrives second) fails on a price storing as 0.00; 2 repeats user 1 stored by 1;
    # 3 takes ben@x.io, which only failed delivery 4 carried, so it loads
    assert_same_bag(got, [(1, "loaded", 1, 1, 1), (4, "failed", 0, 0, 0), (2, "failed", 0, 0, 0),
                          (3, "loaded", 2, 1, 1)])
    rep = violations(Store(spark, scratch)).collect()
    assert_same_bag(rep, [(4, "products", "price_positive", "11", 1), (2, "users", "primary_key", "1", 2)])


def test_conditional_orders_hand_made(spark, scratch):
    """Orders whose parents come from earlier deliveries; values are made up for the test."""
    from batchgate.sources.delivered import Delivered

    dl = [(1, "2026-01-01 00:00:00"), (2, "2026-01-02 00:00:00"), (3, "2026-01-03 00:00:00"),
          (4, "2026-01-01 06:00:00"), (5, "2026-01-04 00:00:00")]
    users = [("1", "Ann", "ann@x.io", 1, 2), ("2", "Ben", "ben@x.io", 2, 2), ("1", "Ann", "ann@y.io", 3, 2),
             ("7", "x" * 300, "gil@x.io", 4, 2), ("8", "Hal", "hal@x.io", 5, 2)]
    products = [("10", "Pen", "1.50", 1, 2), ("11", "Ink", "2", 2, 2), ("12", "Pad", "3", 4, 2)]
    orders = [
        ("100", "1", "10", "1", 2, 2),   # needs user 1 and product 10 from delivery 1
        ("100", "2", "11", "1", 2, 3),   # same id, own parents: the pair fails delivery 2 once the first is valid
        ("200", "7", "12", "1", 5, 2),   # parents only in delivery 4, which fails: invalid
        ("201", "1", "10", "2", 5, 3),   # parents stored by delivery 1: valid
        ("202", "8", "11", "1", 5, 4),   # product 11 only in delivery 2, which fails: invalid
    ]
    deliveries = spark.createDataFrame(
        [(b, None, None, t, None, None, None) for b, t in dl],
        "batch_id long, origin string, sent_at timestamp, received_at string, users_file string, "
        "products_file string, orders_file string",
    ).withColumn("received_at", F.to_timestamp("received_at"))
    d = Delivered(
        deliveries,
        spark.createDataFrame(users, "id string, name string, email string, batch_id long, line_no int"),
        spark.createDataFrame(products, "id string, name string, price string, batch_id long, line_no int"),
        spark.createDataFrame(orders, "id string, user_id string, product_id string, quantity string, batch_id long, line_no int"),
    )
    import datetime as dt

    recs = [dict(batch_id=b, received_at=dt.datetime.fromisoformat(t)) for b, t in dl]
    cols = {"u": ("id", "name", "email", "batch_id", "line_no"), "p": ("id", "name", "price", "batch_id", "line_no"),
            "o": ("id", "user_id", "product_id", "quantity", "batch_id", "line_no")}
    statuses, *_ = model.load(recs, [dict(zip(cols["u"], r)) for r in users], [dict(zip(cols["p"], r)) for r in products],
                              [dict(zip(cols["o"], r)) for r in orders], known_parents=True)
    got = load_deliveries(spark, d, scratch, parents="stored").collect()
    assert_same_bag(got, [(b, *s) for b, s in statuses.items()])
    assert statuses[2][0] == "failed" and statuses[5] == ("loaded", 1, 0, 1)


def test_small_tables_between_steps_take_few_tasks(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        kept = materialise(spark.range(100).groupBy("id").count())
        assert kept.rdd.getNumPartitions() <= 8 and kept.count() == 100
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
