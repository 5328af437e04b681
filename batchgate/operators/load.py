"""Load deliveries in arrival order, each all-or-nothing under the stored constraints.

A delivery fails when its valid rows, together with the rows already stored,
repeat an id within a table or an email, carry text longer than 255
characters (trailing spaces aside), or carry a price that does not store as a
positive two-decimal number. A failed delivery stores nothing.

Taken literally this is a loop over deliveries, each depending on what the
ones before it stored. Here it is one pass over the rows plus a small
fixpoint over delivery states:

* every check that involves one delivery and the rows stored before this run
  (repeats inside the delivery, clashes with stored keys, text length, price)
  is computed for all pending deliveries at once;
* most keys occur once and are not stored yet. They are counted and go no further;
* deliveries that passed those checks can only still fail on a key that an
  earlier delivery of this run stores. Only keys held by two or more such
  deliveries matter; on them the states settle in rounds: a delivery fails as
  soon as an earlier holder of one of its keys is loaded, and loads once every
  earlier holder of each of its keys has failed. Each round decides at least
  the earliest undecided delivery, and works on the shared keys only;
* the rows of all loaded deliveries are appended in one job per table under
  this attempt's run_id, the violations of failed deliveries are recorded,
  and the log commits them.

Loaded deliveries never share a key, so restarting after any interruption
re-derives the same states for the deliveries that are not yet in the log;
the new attempt writes under a new run_id and nothing is overwritten.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchgate.functions import over_length, plain_key, price_to_decimal, store_text
from batchgate.operators.addresses import contested, current_users, taken_emails
from batchgate.operators.parents import settle_with_parents, split_orders
from batchgate.operators.store import TABLES, Store, materialise, together
from batchgate.operators.validate import Validation
from batchgate.sources.delivered import Delivered
from batchgate.tables import VIOLATION_SCHEMA

log = logging.getLogger(__name__)

KEY = ["table_name", "constraint_name", "row_key"]
SAME_BATCH = "same_batch"
STORED_PARENTS = "stored"

def arrival_positions(deliveries: DataFrame) -> DataFrame:
    """(batch_id, pos): pos orders deliveries by received_at, then batch_id.

    A struct compares field by field, so no global sort or dense rank is
    needed to order deliveries.
    """
    return deliveries.select("batch_id", F.struct("received_at", "batch_id").alias("pos"))


@dataclass
class Candidates:
    """Valid rows of the deliveries being loaded, in stored form."""

    users: DataFrame  # batch_id, id, name, email
    products: DataFrame  # batch_id, id, name, price (double), price_decimal
    orders: DataFrame  # batch_id, id, user_id, product_id, quantity

    def materialised(self) -> Candidates:
        return Candidates(*together(*[lambda df=df: materialise(df) for df in (self.users, self.products, self.orders)]))

    def keys(self) -> DataFrame:
        return unique_keys(self.users, self.products, self.orders, ["batch_id"])


def stored_parent_flags(orders: DataFrame, positions: DataFrame, store: Store) -> DataFrame:
    """Add has_stored_user / has_stored_product: the parent is stored by an earlier delivery.

    A stored delivery that ``positions`` doesn't list came with an earlier run, so it is earlier.
    """
    out = orders.join(positions, "batch_id")
    for table, col, flag in (("users", "user_id", "has_stored_user"), ("products", "product_id", "has_stored_product")):
        # A user who was delivered again has several rows; the first one counts.
        parents = (
            store.table(table)
            .select(F.col("id").alias(col), "batch_id")
            .join(positions.withColumnRenamed("pos", "parent_pos"), "batch_id", "left")
            .groupBy(col)
            .agg(F.min("parent_pos").alias("parent_pos"), F.max(F.col("parent_pos").isNull()).alias("unlisted"))
        )
        earlier = F.col("unlisted") | (F.col("parent_pos") < F.col("pos"))
        out = out.join(parents, col, "left").withColumn(flag, F.coalesce(earlier, F.lit(False))).drop("parent_pos", "unlisted")
    return out.drop("pos")


def candidates(v: Validation, positions: DataFrame, store: Store | None, parents: str) -> Candidates:
    users = v.users_valid.select("batch_id", "id", "name", "email")
    products = v.products_valid.select(
        "batch_id", "id", "name", "price", price_to_decimal("price").alias("price_decimal")
    )
    if parents == SAME_BATCH or store is None:
        orders = v.orders_valid
    else:
        orders = stored_parent_flags(v.orders_tagged, positions, store).filter(
            (F.col("has_user") | F.col("has_stored_user")) & (F.col("has_product") | F.col("has_stored_product"))
        )
    orders = orders.select("batch_id", "id", "user_id", "product_id", "quantity")
    return Candidates(users, products, orders)


def key_rows(df: DataFrame, table: str, keys: list[tuple[str, Column]], by: list[str]) -> DataFrame:
    """One row per unique key a row carries: (by..., table_name, constraint_name, row_key)."""
    structs = [
        F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("constraint_name"), k.alias("row_key"))
        for c, k in keys
    ]
    return df.select(*by, F.explode(F.array(*structs)).alias("k")).select(*by, "k.*")


def table_keys(df: DataFrame, table: str, by: list[str]) -> DataFrame:
    """The unique keys of a table's rows: their ids, and the emails of users."""
    keys = [("primary_key", plain_key("id"))]
    if table == "users":
        keys.append(("email_unique", F.col("email")))
    return key_rows(df, table, keys, by)


def unique_keys(users: DataFrame, products: DataFrame, orders: DataFrame, by: list[str]) -> DataFrame:
    """The unique keys of all rows, by one narrow pass over the three tables."""
    return table_keys(users, "users", by).unionByName(table_keys(products, "products", by)).unionByName(table_keys(orders, "orders", by))


def count_keys(keys: DataFrame, by: list[str]) -> DataFrame:
    return keys.groupBy(*by, *KEY).agg(F.count(F.lit(1)).alias("n"))


def key_counts(users: DataFrame, products: DataFrame, orders: DataFrame, by: list[str]) -> DataFrame:
    """Rows per unique key (ids of each table, user emails), grouped by ``by``: one shuffle, combined map-side."""
    return count_keys(unique_keys(users, products, orders, by), by)


def stored_keys(store: Store) -> DataFrame:
    """Unique keys of the stored tables; the loader keeps each one stored once."""
    found = no_stored_keys(store.spark)
    held = [name for name in TABLES if store.holds(name)]
    if held:
        attempts = store.committed()
        for name in held:
            found = found.unionByName(table_keys(store.table(name, attempts), name, []).withColumn("n_stored", F.lit(1).cast("long")))
    return found


def no_stored_keys(spark: SparkSession) -> DataFrame:
    # With the limit, Spark knows that there are no rows, and leaves out the joins with them.
    return spark.createDataFrame([], "table_name string, constraint_name string, row_key string, n_stored long").limit(0)


def clashing_keys(keys: DataFrame, store: Store | None, own: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The keys that several rows carry or that are stored already, and the stored ones with n_stored.

    ``own`` are further keys, which only clash where one delivery has them twice.
    """
    if store is None or not any(store.holds(name) for name in TABLES):
        stored = no_stored_keys(keys.sparkSession)
    else:
        stored = materialise(relevant_stored_keys(store, keys))
    several = count_keys(keys, []).filter("n >= 2").select(*KEY).unionByName(stored.select(*KEY))
    if own is not None:
        several = several.unionByName(count_keys(own, ["batch_id"]).filter("n >= 2").select(*KEY))
    return materialise(several.distinct()), stored


def holders(keys: DataFrame, clashing: DataFrame, batches: DataFrame) -> DataFrame:
    """Who carries the clashing keys, and in how many rows: batch_id, KEY, n, pos."""
    return count_keys(keys.join(clashing, KEY, "left_semi"), ["batch_id"]).join(batches, "batch_id")


def relevant_stored_keys(store: Store, holds: DataFrame) -> DataFrame:
    """Stored keys that this run's rows also carry.

    The run's keys are the build side of a semi join, so while a run is small
    (a stream micro-batch, a day of deliveries) AQE broadcasts them and the
    stored key columns are filtered where they are scanned instead of being
    shuffled; a large first load falls back to a sort-merge join.
    """
    return stored_keys(store).join(holds.select(*KEY), KEY, "left_semi")


def rule_violations(users: DataFrame, products: DataFrame, by: list[str]) -> DataFrame:
    """Length, positive-price and numeric-fit violations: rows that cannot be stored."""

    def grouped(df: DataFrame, cond: Column, table: str, constraint: str) -> DataFrame:
        return (
            df.filter(cond)
            .groupBy(*by, "id")
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .select(
                *by,
                F.lit(table).alias("table_name"),
                F.lit(constraint).alias("constraint_name"),
                plain_key("id").alias("row_key"),
                "n_rows",
            )
        )

    return (
        grouped(users, over_length("name") | over_length("email"), "users", "length_255")
        .unionByName(grouped(products, over_length("name"), "products", "length_255"))
        .unionByName(grouped(products, F.col("price_decimal") <= 0, "products", "price_positive"))
        .unionByName(grouped(products, F.col("price_decimal").isNull(), "products", "numeric_fit"))
    )


def all_violations(users: DataFrame, products: DataFrame, known: DataFrame | None) -> DataFrame:
    """Rule violations of the rows, and those the caller knows of."""
    found = rule_violations(users, products, ["batch_id"])
    return found if known is None else found.unionByName(known)


def settle(holds: DataFrame, states: DataFrame) -> DataFrame:
    """Decide undecided deliveries against each other; returns (batch_id, pos, state).

    ``holds`` has one row per (delivery, key); ``states`` one row per delivery
    with state 'U' (undecided), 'L' or 'F'. Only keys held by two or more
    live deliveries are carried into the rounds. The state table (one row per
    delivery) is checkpointed each round, which keeps every round's plan small.
    """
    if states.filter(F.col("state") != "F").limit(2).count() < 2:
        return states.withColumn("state", F.when(F.col("state") == "U", "L").otherwise(F.col("state")))
    live = holds.join(states.filter(F.col("state") != "F").select("batch_id"), "batch_id", "left_semi")
    shared = live.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n_batches")).filter("n_batches >= 2").select(*KEY)
    kx = materialise(live.join(shared, KEY, "left_semi").select(*KEY, "batch_id", "pos"))
    involved = kx.select("batch_id").distinct().withColumn("involved", F.lit(True))
    st = materialise(
        states.join(involved, "batch_id", "left").select(
            "batch_id",
            "pos",
            F.when((F.col("state") == "U") & F.col("involved").isNull(), "L").otherwise(F.col("state")).alias("state"),
        ),
    )
    rounds = 0
    while st.filter(F.col("state") == "U").limit(1).count() > 0:
        rounds += 1
        ks = kx.join(st.select("batch_id", "state"), "batch_id")
        per_key = ks.groupBy(*KEY).agg(
            F.min(F.when(F.col("state") == "L", F.col("pos"))).alias("min_l"),
            F.min(F.when(F.col("state") == "U", F.col("pos"))).alias("min_u"),
        )
        per_batch = (
            ks.filter(F.col("state") == "U")
            .join(per_key, KEY)
            .groupBy("batch_id")
            .agg(
                F.max(F.coalesce(F.col("min_l") < F.col("pos"), F.lit(False)).cast("int")).alias("blocked"),
                F.min((F.col("min_u") == F.col("pos")).cast("int")).alias("clear"),
            )
        )
        st = materialise(
            st.join(per_batch, "batch_id", "left").select(
                "batch_id",
                "pos",
                F.when(F.col("state") != "U", F.col("state"))
                .when(F.col("blocked") == 1, "F")
                .when(F.col("clear") == 1, "L")
                .otherwise("U")
                .alias("state"),
            ),
        )
    log.info("deliveries settled in %d rounds", rounds)
    return st


def violations_at_turn(
    holds: DataFrame, stored: DataFrame, states: DataFrame, rules: DataFrame
) -> DataFrame:
    """Every violation of each failed delivery against the rows stored at its turn.

    Rows stored at a delivery's turn are those stored before the run plus
    those of earlier deliveries of the run that loaded; loaded deliveries are
    key-disjoint, so each key has at most one loaded holder.
    """
    failed = states.filter(F.col("state") == "F").select("batch_id")
    loaded = states.filter(F.col("state") == "L").select("batch_id")
    loaded_keys = holds.join(loaded, "batch_id", "left_semi").select(
        *KEY, F.col("pos").alias("pos_l"), F.col("n").alias("n_l")
    )
    keys = (
        holds.join(failed, "batch_id", "left_semi")
        .join(stored, KEY, "left")
        .join(loaded_keys, KEY, "left")
        .withColumn(
            "n_rows",
            F.col("n")
            + F.coalesce("n_stored", F.lit(0))
            + F.when(F.col("pos_l") < F.col("pos"), F.col("n_l")).otherwise(0),
        )
        .filter(F.col("n_rows") >= 2)
        .select("batch_id", *KEY, F.col("n_rows").cast("long"))
    )
    return keys.unionByName(rules.join(failed, "batch_id", "left_semi"))


def _restrict(delivered: Delivered, batches: DataFrame) -> Delivered:
    ids = batches.select("batch_id")
    return Delivered(
        deliveries=delivered.deliveries.join(ids, "batch_id", "left_semi"),
        user_rows=delivered.user_rows.join(ids, "batch_id", "left_semi"),
        product_rows=delivered.product_rows.join(ids, "batch_id", "left_semi"),
        order_rows=delivered.order_rows.join(ids, "batch_id", "left_semi"),
    )


@dataclass
class Evaluation:
    """Decided states of a set of deliveries and what produced them."""

    validation: Validation
    candidates: Candidates
    holds: DataFrame
    stored: DataFrame
    rules: DataFrame
    states: DataFrame  # batch_id, pos, state ('L' or 'F')
    replaced_emails: DataFrame | None = None  # contested users, where deliveries may replace users

    def violations(self) -> DataFrame:
        if self.replaced_emails is not None:
            failed = self.states.filter(F.col("state") == "F").select("batch_id")
            own = self.holds.filter((F.col("table_name") == "users") & (F.col("n") >= 2)).join(failed, "batch_id", "left_semi")
            others = self.holds.filter(F.col("table_name") != "users")
            return (
                violations_at_turn(others, self.stored, self.states, self.rules)
                .unionByName(own.select("batch_id", *KEY, F.col("n").alias("n_rows")))
                .unionByName(taken_emails(self.replaced_emails, self.states))
                .groupBy("batch_id", *KEY).agg(F.max("n_rows").alias("n_rows"))
            )
        return violations_at_turn(self.holds, self.stored, self.states, self.rules)

    def log_rows(self, run_id: str) -> DataFrame:
        c = self.candidates
        tables = {"users": c.users, "products": c.products, "orders": c.orders}
        rows = [df.select("batch_id", *[F.lit(int(t == name)).alias(f"n_{t}") for t in TABLES]) for name, df in tables.items()]
        counts = reduce(DataFrame.unionByName, rows).groupBy("batch_id").agg(*[F.sum(f"n_{t}").alias(f"n_{t}") for t in TABLES])
        return (
            self.states.join(counts, "batch_id", "left")
            .select(
                "batch_id",
                F.when(F.col("state") == "L", "loaded").otherwise("failed").alias("status"),
                *[
                    F.when(F.col("state") == "L", F.coalesce(n, F.lit(0))).otherwise(0).cast("long").alias(n)
                    for n in ("n_users", "n_products", "n_orders")
                ],
                F.lit(run_id).alias("run_id"),
            )
        )


def initial_states(batches: DataFrame, holds: DataFrame, stored: DataFrame, rules: DataFrame) -> DataFrame:
    """(batch_id, pos, state): 'F' for deliveries that fail on their own, else 'U'.

    A delivery fails on its own when a key repeats inside it or clashes with
    a key stored before this run, or when a row breaks a rule (length,
    price); only the others can still clash with each other.
    """
    repeated = holds.filter("n >= 2").select("batch_id")
    taken = holds.join(stored.select(*KEY), KEY, "left_semi").select("batch_id")
    failed = repeated.unionByName(taken).unionByName(rules.select("batch_id")).distinct().withColumn("bad", F.lit(True))
    return batches.join(failed, "batch_id", "left").select(
        "batch_id", "pos", F.when(F.col("bad"), "F").otherwise("U").alias("state")
    )


def evaluate(
    delivered: Delivered,
    store: Store | None,
    batches: DataFrame,
    parents: str = SAME_BATCH,
    isolated: bool = False,
    known_violations: DataFrame | None = None,
    replace_users: bool = False,
) -> Evaluation:
    """Decide the deliveries in ``batches`` (batch_id, pos) against ``store``.

    With ``isolated`` every delivery is judged alone, as if loaded into empty
    tables (``store`` may then be None). Otherwise deliveries of the set that
    clash are settled in arrival order. ``known_violations`` (the columns of the
    violations table) fail their deliveries beside what is found here.
    """
    if parents == STORED_PARENTS and store is not None and not isolated:
        return _evaluate_stored_parents(delivered, store, batches, known_violations, replace_users)
    v = Validation(_restrict(delivered, batches))
    c = candidates(v, arrival_positions(delivered.deliveries), store, parents)
    return evaluate_candidates(v, c, store, batches, isolated, known_violations)


def evaluate_candidates(
    v: Validation,
    c: Candidates,
    store: Store | None,
    batches: DataFrame,
    isolated: bool = False,
    known_violations: DataFrame | None = None,
) -> Evaluation:
    """Decide deliveries whose valid rows are ``c``; ``evaluate`` says how."""
    c = c.materialised()
    rules = all_violations(c.users, c.products, known_violations)
    if isolated and store is not None:
        # Every delivery may clash with all that is stored, so nothing is set apart first.
        holds, stored = count_keys(c.keys(), ["batch_id"]).join(batches, "batch_id"), stored_keys(store)
    else:
        (clashing, stored), rules = together(lambda: clashing_keys(c.keys(), store), lambda: materialise(rules))
        holds = materialise(holders(c.keys(), clashing, batches))
    first = materialise(initial_states(batches, holds, stored, rules))
    if isolated:
        states = first.select("batch_id", "pos", F.when(F.col("state") == "U", "L").otherwise("F").alias("state"))
    else:
        states = settle(holds.select(*KEY, "batch_id", "pos"), first)
    return Evaluation(v, c, holds, stored, rules, states)


def _evaluate_stored_parents(
    delivered: Delivered,
    store: Store,
    batches: DataFrame,
    known_violations: DataFrame | None = None,
    replace_users: bool = False,
) -> Evaluation:
    """``evaluate`` when orders may name parents stored by earlier deliveries."""
    positions = arrival_positions(delivered.deliveries)
    v = Validation(_restrict(delivered, batches))
    users, products = together(
        lambda: materialise(v.users_valid.select("batch_id", "id", "name", "email")),
        lambda: materialise(
            v.products_valid.select("batch_id", "id", "name", "price", price_to_decimal("price").alias("price_decimal"))
        ),
    )
    flags = stored_parent_flags(v.orders_tagged, positions, store)
    cond = split_orders(users, products, batches, flags, materialise)
    possible_orders = cond.fixed_orders.unionByName(cond.orders.select(*cond.fixed_orders.columns))
    keys, own = unique_keys(users, products, possible_orders, ["batch_id"]), None
    if replace_users:
        # A user who may be replaced only clashes within a delivery, and by the email.
        own = table_keys(users, "users", ["batch_id"])
        keys = table_keys(products, "products", ["batch_id"]).unionByName(table_keys(possible_orders, "orders", ["batch_id"]))

    def contested_emails() -> DataFrame | None:
        if not replace_users:
            return None
        rows = users.select("batch_id", "id", "email").join(batches, "batch_id")
        return materialise(contested(rows, current_users(store.table("users"), positions)))

    (clashing, stored), rules, emails = together(
        lambda: clashing_keys(keys, store, own),
        lambda: materialise(all_violations(users, products, known_violations)),
        contested_emails,
    )
    fixed_holds = materialise(holders(unique_keys(users, products, cond.fixed_orders, ["batch_id"]), clashing, batches))
    across = fixed_holds.filter(F.col("table_name") != "users") if replace_users else fixed_holds
    first = materialise(initial_states(batches, fixed_holds, stored, rules))
    stored_ids = stored.filter("table_name = 'orders'").select(F.col("row_key").cast("int").alias("id"))
    states, valid_conditional = settle_with_parents(
        across.select(*KEY, "batch_id", "pos"), first, cond, stored_ids, materialise, emails
    )
    c = Candidates(users, products, materialise(cond.fixed_orders.unionByName(valid_conditional)))
    return Evaluation(v, c, materialise(holders(c.keys(), clashing, batches)), stored, rules, states, emails)


def stored_form(e: Evaluation) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Rows of the loaded deliveries as they are stored: text cut, price as money."""
    c = e.candidates
    loaded = e.states.filter(F.col("state") == "L").select("batch_id")
    users = c.users.join(loaded, "batch_id", "left_semi").select(
        "id", store_text("name").alias("name"), store_text("email").alias("email"), "batch_id")
    products = c.products.join(loaded, "batch_id", "left_semi").select(
        "id", store_text("name").alias("name"), F.col("price_decimal").alias("price"), "batch_id")
    orders = c.orders.join(loaded, "batch_id", "left_semi")
    return users, products, orders


def load_once(
    spark: SparkSession,
    delivered: Delivered,
    store: Store,
    batches: DataFrame,
    parents: str,
    run_id: str,
    isolated: bool = False,
    before_commit: Callable[[Evaluation, str], None] | None = None,
    known_violations: DataFrame | None = None,
    replace_users: bool = False,
) -> None:
    """Decide, write and commit the deliveries in ``batches`` (batch_id, pos).

    ``before_commit`` may write side outputs of the same attempt (keyed by
    batch_id and run_id); they become visible with the commit.
    """
    e = evaluate(delivered, None if isolated else store, batches, parents, isolated, known_violations, replace_users)
    users, products, orders = stored_form(e)
    tables = {"users": users, "products": products, "orders": orders, "violations": e.violations()}
    together(*[lambda name=name, rows=rows: store.write(name, rows, run_id) for name, rows in tables.items()])
    if before_commit is not None:
        before_commit(e, run_id)
    store.commit(e.log_rows(run_id))


def load_deliveries(
    spark: SparkSession,
    delivered: Delivered,
    root: str,
    parents: str = SAME_BATCH,
    run_id: str | None = None,
    isolated: bool = False,
    before_commit: Callable[[Evaluation, str], None] | None = None,
    known_violations: DataFrame | None = None,
    replace_users: bool = False,
) -> DataFrame:
    """Load every delivery not yet in the log; return one status row per delivery.

    ``parents`` is ``"same_batch"`` (an order's user and product must be
    valid rows of its own delivery) or ``"stored"`` (they may also be stored
    by an earlier delivery). Deliveries already in the log are skipped, so the
    call resumes an interrupted load and is a no-op on a finished one. With
    ``isolated`` each delivery is judged as its own run into empty tables
    (the deliveries' keys must then not overlap for the stored tables to
    stay consistent, as with one delivery per root). ``known_violations`` fail
    their deliveries beside what the checks find.

    With ``replace_users`` (and stored parents) a delivery may bring a user again,
    whose name and email then replace the ones before. Emails must be unique among
    the users as they stand afterwards. The users table keeps the rows of all loaded
    deliveries; ``current_users`` gives the latest of each.
    """
    if replace_users and parents != STORED_PARENTS:
        raise ValueError("users can only be replaced where orders may name stored ones")
    store = Store(spark, root)
    store.create_log()
    run_id = run_id or uuid.uuid4().hex
    positions = arrival_positions(delivered.deliveries)
    pending = positions.join(store.log().select("batch_id"), "batch_id", "left_anti").persist()
    try:
        if pending.count() > 0:
            load_once(spark, delivered, store, pending, parents, run_id, isolated, before_commit, known_violations, replace_users)
    finally:
        pending.unpersist()
    return load_statuses(store, delivered.deliveries)


def load_statuses(store: Store, deliveries: DataFrame) -> DataFrame:
    """(batch_id, status, n_users, n_products, n_orders) for every delivery in the log."""
    return store.log().join(deliveries.select("batch_id"), "batch_id", "left_semi").select(
        "batch_id", "status", "n_users", "n_products", "n_orders"
    )


def violations(store: Store) -> DataFrame:
    """Violations recorded for failed deliveries (batch_id, table_name, constraint_name, row_key, n_rows)."""
    return store.table("violations").select(*VIOLATION_SCHEMA.fieldNames())
