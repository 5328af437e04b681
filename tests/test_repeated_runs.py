"""What a second run must keep from the first. The files and rows are made up for the tests."""

from datetime import datetime
from decimal import Decimal
from pathlib import Path
from batchgate.operators.load import load_deliveries
from batchgate.operators.store import Store
from batchgate.plans.load_jobs import jdbc_append, load_landing_folder, load_tables, run_loader
from batchgate.sources.delivered import read_delivered

DELIVERIES = (
    "batch_id long, origin string, sent_at timestamp, received_at timestamp, "
    "users_file string, products_file string, orders_file string"
)


def write_files(folder: Path, n: int) -> list[str]:
    folder.mkdir(exist_ok=True)
    texts = {
        f"u{n}.csv": f"id,name,email\n{n},Ann,a{n}@example.com\n",
        f"p{n}.csv": f"id,name,price\n{n},Pen,1.5\n",
        f"o{n}.csv": f"id,user_id,product_id,quantity\n{n},{n},{n},2\n",
    }
    for name, text in texts.items():
        (folder / name).write_text(text)
    return [str(folder / name) for name in texts]


def delivery(n: int) -> tuple:
    day = datetime(2024, 1, n)
    return (n, "shop", day, day, f"u{n}.csv", f"p{n}.csv", f"o{n}.csv")


def test_each_loader_run_stores_its_own_files(spark, scratch):
    for n in (1, 2):
        counts = run_loader(spark, *write_files(Path(scratch) / "in", n), f"{scratch}/store").collect()
        assert {(r.table_name, r.n_loaded) for r in counts} == {("users", 1), ("products", 1), ("orders", 1)}
    assert sorted(r.id for r in Store(spark, f"{scratch}/store").table("users").collect()) == [1, 2]


def test_tables_load_one_by_one(spark, scratch):
    root = f"{scratch}/store"
    users = spark.createDataFrame([(1, "Ann", "ann@example.com"), (2, "Ben", "ben@example.com")], "id long, name string, email string")
    products = spark.createDataFrame([(10, "Pen", 10.0), (20, "Ink", 15.555)], "id int, name string, price double")
    orders = spark.createDataFrame(
        [(100, 1, 10, 2, "a"), (200, 2, 20, 1, "b"), (300, 9, 20, 1, "no such user")],
        "id int, user_id int, product_id int, quantity int, note string",
    )
    for tables in ({"users": users}, {"products": products}, {"orders": orders}):
        assert [r.status for r in load_tables(spark, root, **tables).collect()] == ["loaded"]
    store = Store(spark, root)
    assert sorted(r.email for r in store.table("users").collect()) == ["ann@example.com", "ben@example.com"]
    assert sorted(r.price for r in store.table("products").collect()) == [Decimal("10.00"), Decimal("15.56")]
    assert sorted((r.id, r.user_id, r.quantity) for r in store.table("orders").collect()) == [(100, 1, 2), (200, 2, 1)]
    assert load_tables(spark, root, users=users.limit(0)).isEmpty()
    assert store.log().count() == 3
    assert [r.status for r in load_tables(spark, root, users=users).collect()] == ["failed"]  # the ids are taken


def test_a_delivery_waits_for_all_its_files(spark, scratch):
    landing = Path(scratch) / "in"
    write_files(landing, 1)
    (landing / "u2.csv").write_text("id,name,email\n2,Ben,b@example.com\n")
    deliveries = spark.createDataFrame([delivery(1), delivery(2)], DELIVERIES)
    load_landing_folder(spark, str(landing), deliveries, f"{scratch}/store")
    store = Store(spark, f"{scratch}/store")
    assert [r.id for r in store.table("orders").collect()] == [1]
    write_files(landing, 2)
    load_landing_folder(spark, str(landing), deliveries, f"{scratch}/store")
    assert sorted(r.id for r in store.table("orders").collect()) == [1, 2]


def test_a_second_database_append_adds_to_the_first(spark, data_dir):
    url = "jdbc:derby:memory:appended_twice;create=true"
    driver = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    first, second = (
        {r.table_name: r.n_rows for r in jdbc_append(spark, str(data_dir / "sf0.001"), url, driver).collect()}
        for _ in range(2)
    )
    assert first == second
    assert spark.read.jdbc(url, "users", properties=driver).count() == 2 * first["users"]


def test_a_load_leaves_nothing_cached(spark, data_dir, scratch):
    spark.catalog.clearCache()
    load_deliveries(spark, read_delivered(spark, str(data_dir / "sf0.001")), f"{scratch}/store")
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()
