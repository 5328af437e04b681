"""Settling deliveries whose orders may name parents stored by earlier deliveries.

With ``parents="stored"`` an order is valid when its user (and likewise its
product) is a valid row of its own delivery, or is stored by an earlier
delivery: before this run, or by an earlier delivery of this run that loads.
The last case makes an order *conditional*: whether it is valid depends on
whether the earlier holder of its parent loads, and a conditional order that
turns valid can in turn make its own delivery fail (a repeated order id).

The fixpoint of ``load.settle`` is extended with those conditional orders.
Each round resolves the conditional orders whose parents' earlier holders are
all decided, then decides deliveries as before, counting an order id as held
only where its order is valid. Everything in the rounds is small: keys shared
between deliveries, conditional orders and the holders of their parents. The
delivered rows are read once.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchgate.functions import plain_key
from batchgate.operators.addresses import email_states
from batchgate.operators.store import together

log = logging.getLogger(__name__)

ORDER_COLS = ["batch_id", "id", "user_id", "product_id", "quantity"]
KEY = ["table_name", "constraint_name", "row_key"]


@dataclass
class Conditional:
    fixed_orders: DataFrame  # orders valid whatever this run decides: batch_id, id, user_id, product_id, quantity
    orders: DataFrame  # conditional orders, row level, with pos, need_user, need_product
    user_holders: DataFrame  # pending valid users: batch_id, pos, id
    product_holders: DataFrame  # pending valid products: batch_id, pos, id


def split_orders(users: DataFrame, products: DataFrame, batches: DataFrame, stored_flags: DataFrame, materialise) -> Conditional:
    """Split orders of at least one unit into fixed-valid, conditional and (dropped) invalid.

    ``stored_flags`` is ``orders_tagged`` with has_stored_user and
    has_stored_product: the parent is stored by an earlier delivery. The orders
    meet their parents once, in one stored table that both parts are read from.
    """
    user_holders = users.select("batch_id", "id").distinct().join(batches, "batch_id")
    product_holders = products.select("batch_id", "id").distinct().join(batches, "batch_id")
    first_user = user_holders.groupBy(F.col("id").alias("user_id")).agg(F.min("pos").alias("first_user_pos"))
    first_product = product_holders.groupBy(F.col("id").alias("product_id")).agg(F.min("pos").alias("first_product_pos"))
    o = (
        stored_flags.join(batches, "batch_id")
        .join(first_user, "user_id", "left")
        .join(first_product, "product_id", "left")
        .withColumn("need_user", ~(F.col("has_user") | F.col("has_stored_user")))
        .withColumn("need_product", ~(F.col("has_product") | F.col("has_stored_product")))
    )
    possible_user = ~F.col("need_user") | F.coalesce(F.col("first_user_pos") < F.col("pos"), F.lit(False))
    possible_product = ~F.col("need_product") | F.coalesce(F.col("first_product_pos") < F.col("pos"), F.lit(False))
    possible = materialise(o.filter(possible_user & possible_product).select(*ORDER_COLS, "pos", "need_user", "need_product"))
    fixed = possible.filter(~F.col("need_user") & ~F.col("need_product")).select(*ORDER_COLS)
    conditional = possible.filter(F.col("need_user") | F.col("need_product"))
    return Conditional(fixed, conditional, user_holders, product_holders)


def _parent_state(holders: DataFrame, st: DataFrame, col: str, prefix: str) -> DataFrame:
    """Per parent id: earliest loaded and earliest undecided holder positions."""
    return (
        holders.join(st.select("batch_id", "state"), "batch_id")
        .groupBy(F.col("id").alias(col))
        .agg(
            F.min(F.when(F.col("state") == "L", F.col("pos"))).alias(f"{prefix}_min_l"),
            F.min(F.when(F.col("state") == "U", F.col("pos"))).alias(f"{prefix}_min_u"),
        )
    )


def resolve(orders: DataFrame, st: DataFrame, user_holders: DataFrame, product_holders: DataFrame) -> DataFrame:
    """Add ``co_state`` to conditional orders: 'valid', 'invalid' or 'open' (not yet decidable)."""
    o = (
        orders.join(_parent_state(user_holders, st, "user_id", "u"), "user_id", "left")
        .join(_parent_state(product_holders, st, "product_id", "p"), "product_id", "left")
    )

    def before(c: str) -> Column:
        return F.coalesce(F.col(c) < F.col("pos"), F.lit(False))

    avail_u = ~F.col("need_user") | before("u_min_l")
    avail_p = ~F.col("need_product") | before("p_min_l")
    lost_u = F.col("need_user") & ~before("u_min_l") & ~before("u_min_u")
    lost_p = F.col("need_product") & ~before("p_min_l") & ~before("p_min_u")
    return o.withColumn(
        "co_state", F.when(avail_u & avail_p, "valid").when(lost_u | lost_p, "invalid").otherwise("open")
    ).drop("u_min_l", "u_min_u", "p_min_l", "p_min_u")


def settle_with_parents(
    holds: DataFrame,
    states: DataFrame,
    cond: Conditional,
    stored_order_ids: DataFrame,
    materialise,
    emails: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Decide undecided deliveries when orders may depend on earlier deliveries' parents.

    ``holds``: (table_name, constraint_name, row_key, batch_id, pos) of fixed
    rows; ``states``: (batch_id, pos, state) with 'U' or 'F';
    ``stored_order_ids``: distinct ids of orders stored before this run;
    ``emails``: the contested users, where deliveries may replace users.
    Returns the final states and the conditional order rows that are valid.
    """
    live_ids = states.filter(F.col("state") != "F").select("batch_id")
    co = cond.orders.join(live_ids, "batch_id", "left_semi")
    fixed_per_id = cond.fixed_orders.groupBy("batch_id", "id").agg(F.count(F.lit(1)).alias("n_fixed"))
    co_rows = materialise(
        co.groupBy("batch_id", "pos", "id", "user_id", "product_id", "need_user", "need_product")
        .agg(F.count(F.lit(1)).alias("n"))
        .join(fixed_per_id, ["batch_id", "id"], "left")
        .join(stored_order_ids.withColumn("in_stored", F.lit(True)), "id", "left")
        .select("*", F.coalesce("n_fixed", F.lit(0)).alias("n_fixed_same"),
                F.coalesce("in_stored", F.lit(False)).alias("id_stored"))
        .drop("n_fixed", "in_stored"),
    )
    users = cond.user_holders.join(live_ids, "batch_id", "left_semi").join(
        co_rows.filter("need_user").select(F.col("user_id").alias("id")).distinct(), "id", "left_semi")
    products = cond.product_holders.join(live_ids, "batch_id", "left_semi").join(
        co_rows.filter("need_product").select(F.col("product_id").alias("id")).distinct(), "id", "left_semi")

    fixed = holds.join(live_ids, "batch_id", "left_semi").select(*KEY, "batch_id", "pos", F.lit(False).alias("maybe"))
    maybe = co_rows.select(
        F.lit("orders").alias("table_name"), F.lit("primary_key").alias("constraint_name"),
        plain_key("id").alias("row_key"), "batch_id", "pos", F.lit(True).alias("maybe"),
    ).distinct()
    every = fixed.unionByName(maybe)
    holders = every.groupBy(*KEY).agg(F.min("batch_id").alias("one"), F.max("batch_id").alias("other"))
    shared = holders.filter("one != other").select(*KEY)
    kx, user_holders, product_holders = together(
        lambda: materialise(every.join(shared, KEY, "left_semi")), lambda: materialise(users), lambda: materialise(products)
    )

    involved = kx.select("batch_id").unionByName(co_rows.select("batch_id"))
    if emails is not None:
        involved = involved.unionByName(emails.select("batch_id"))
    involved = involved.distinct().withColumn("involved", F.lit(True))
    st = materialise(
        states.join(involved, "batch_id", "left").select(
            "batch_id", "pos",
            F.when((F.col("state") == "U") & F.col("involved").isNull(), "L").otherwise(F.col("state")).alias("state"),
        ),
    )
    rounds = 0
    while st.filter(F.col("state") == "U").limit(1).count() > 0:
        rounds += 1
        undecided_or_loaded = st.filter(F.col("state") != "F").select("batch_id", "state")
        resolved = resolve(co_rows.join(undecided_or_loaded, "batch_id"), st, user_holders, product_holders)
        valid_ids = resolved.filter(F.col("co_state") == "valid").groupBy("batch_id", "id").agg(
            F.sum("n").alias("n_valid"), F.first("n_fixed_same").alias("n_fixed_same"),
            F.first("id_stored").alias("id_stored"),
        )
        open_batches = resolved.filter(F.col("co_state") == "open").select("batch_id").distinct()
        valid_keys = valid_ids.select("batch_id", plain_key("id").alias("row_key"), F.lit(True).alias("valid_co"))

        ks = (
            kx.join(st.select("batch_id", "state"), "batch_id")
            .join(valid_keys.withColumn("table_name", F.lit("orders")), ["batch_id", "table_name", "row_key"], "left")
            .withColumn("effective", ~F.col("maybe") | F.coalesce("valid_co", F.lit(False)))
        )
        per_key = ks.groupBy(*KEY).agg(
            F.min(F.when((F.col("state") == "L") & F.col("effective"), F.col("pos"))).alias("min_l"),
            F.min(F.when(F.col("state") == "U", F.col("pos"))).alias("min_u"),
        )
        mine = ks.filter(F.col("state") == "U").join(per_key, KEY)
        by_key = mine.groupBy("batch_id").agg(
            F.max((F.col("effective") & F.coalesce(F.col("min_l") < F.col("pos"), F.lit(False))).cast("int")).alias("blocked"),
            F.min((F.col("min_u") == F.col("pos")).cast("int")).alias("clear"),
        )
        own_orders = valid_ids.filter(
            F.col("id_stored") | (F.col("n_valid") + F.col("n_fixed_same") >= 2)
        ).select("batch_id").distinct().withColumn("bad_order", F.lit(True))
        if emails is None:
            known = st.withColumns({"email_taken": F.lit(False), "email_open": F.lit(False)})
        else:
            known = st.join(email_states(emails, st), "batch_id", "left").fillna(False, ["email_taken", "email_open"])
        st = materialise(
            known.join(by_key, "batch_id", "left")
            .join(own_orders, "batch_id", "left")
            .join(open_batches.withColumn("open", F.lit(True)), "batch_id", "left")
            .select(
                "batch_id", "pos",
                F.when(F.col("state") != "U", F.col("state"))
                .when((F.col("blocked") == 1) | F.col("bad_order").isNotNull() | F.col("email_taken"), "F")
                .when((F.coalesce(F.col("clear"), F.lit(1)) == 1) & F.col("open").isNull() & ~F.col("email_open"), "L")
                .otherwise("U")
                .alias("state"),
            ),
        )
    log.info("deliveries with conditional orders settled in %d rounds", rounds)
    final = resolve(cond.orders.join(st.filter(F.col("state") != "F").select("batch_id"), "batch_id", "left_semi"),
                    st, user_holders, product_holders)
    valid_rows = final.filter(F.col("co_state") == "valid").select(*ORDER_COLS)
    return st, valid_rows
