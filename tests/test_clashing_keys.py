"""Which keys a load looks at again. The rows are made up for the tests."""

from batchgate.operators.load import KEY, clashing_keys, unique_keys
from batchgate.operators.store import together


def test_only_keys_in_several_rows_are_kept(spark):
    users = spark.createDataFrame([(1, 1, "a@x.org"), (1, 2, "b@x.org"), (2, 2, "c@x.org")], "batch_id long, id int, email string")
    products = spark.createDataFrame([(1, 1), (1, 1)], "batch_id long, id int")
    orders = spark.createDataFrame([(1, 1), (2, 3)], "batch_id long, id int")
    clashing, stored = clashing_keys(unique_keys(users, products, orders, ["batch_id"]), None)
    assert {tuple(r) for r in clashing.select(*KEY).collect()} == {("users", "primary_key", "2"), ("products", "primary_key", "1")}
    assert stored.isEmpty()


def test_users_who_may_come_again_only_clash_within_a_delivery(spark):
    none = spark.createDataFrame([], "batch_id long, table_name string, constraint_name string, row_key string")
    rows = [(1, "users", "primary_key", "1"), (2, "users", "primary_key", "1"), (2, "users", "primary_key", "5"), (2, "users", "primary_key", "5")]
    clashing, _ = clashing_keys(none, None, spark.createDataFrame(rows, none.schema))
    assert [r.row_key for r in clashing.collect()] == ["5"]


def test_steps_run_together_return_in_their_order(spark):
    assert together(lambda: spark.range(3).count(), lambda: "b") == [3, "b"]
