"""Load jobs: the multi-delivery load, the stored tables, repeats and one-off runs."""

from __future__ import annotations

import time
from collections.abc import Mapping
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchgate.operators.counts import input_counts, validation_counts
from batchgate.operators.load import (
    SAME_BATCH,
    STORED_PARENTS,
    arrival_positions,
    evaluate,
    load_deliveries,
    load_statuses,
    violations,
)
from batchgate.operators.store import Store
from batchgate.operators.validate import Validation, ids_beyond_32_bits
from batchgate.plans.warehouse import fresh_dir, loaded_store
from batchgate.sources.csv_files import attach_batches, read_text_cells
from batchgate.sources.delivered import Delivered, read_delivered
from batchgate.tables import FILES

#: The columns of a delivery made here. received_at is filled in when it starts.
_DELIVERY = (
    "batch_id long, origin string, sent_at timestamp, received_at timestamp, "
    "users_file string, products_file string, orders_file string"
)


def load_all_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivery loaded in arrival order, orders needing parents of their own delivery."""
    store, delivered = loaded_store(spark, folder, SAME_BATCH)
    return load_statuses(store, delivered.deliveries)


def load_batches_known_parents(spark: SparkSession, folder: str) -> DataFrame:
    """As load_all_batches, but orders may name users and products stored by earlier deliveries."""
    store, delivered = loaded_store(spark, folder, STORED_PARENTS)
    return load_statuses(store, delivered.deliveries)


def stored_users(spark: SparkSession, folder: str) -> DataFrame:
    """The stored users table: every valid user of every loaded delivery."""
    return loaded_store(spark, folder)[0].table("users")


def stored_products(spark: SparkSession, folder: str) -> DataFrame:
    """The stored products table, prices in the stored two-decimal form."""
    return loaded_store(spark, folder)[0].table("products")


def stored_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The stored orders table."""
    return loaded_store(spark, folder)[0].table("orders")


def constraint_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every violation that failed a delivery, against the rows stored at its turn."""
    return violations(loaded_store(spark, folder)[0])


def recheck(spark: SparkSession, delivered: Delivered, store: Store) -> DataFrame:
    """Status of loading each delivery again, alone, against the stored tables.

    A repeat that fails writes nothing and a repeat without valid rows stores
    nothing, so every repeat sees the same stored tables and all of them are
    judged at once, without writing.
    """
    batches = arrival_positions(delivered.deliveries)
    states = evaluate(delivered, store, batches, SAME_BATCH, isolated=True).states
    return states.select("batch_id", F.when(F.col("state") == "L", "loaded").otherwise("failed").alias("status"))


def reload_same_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Second attempt at every delivery after the full load; stored tables must not change."""
    store, delivered = loaded_store(spark, folder)
    before = {t: store.table(t).count() for t in ("users", "products", "orders")}
    out = recheck(spark, delivered, store)
    after = {t: store.table(t).count() for t in ("users", "products", "orders")}
    if before != after:
        raise RuntimeError(f"stored tables changed by a repeated load: {before} -> {after}")
    return out


def load_run(spark: SparkSession, folder: str) -> DataFrame:
    """Each delivery as its own run into empty tables: complete, valid, invalid and loaded rows."""
    delivered = read_delivered(spark, folder)
    root = fresh_dir(spark, "runs")
    statuses = load_deliveries(spark, delivered, root, isolated=True)
    v = Validation(delivered)
    tables = delivered.deliveries.select(
        "batch_id", F.explode(F.array(*[F.lit(s.table) for s in FILES])).alias("table_name")
    )
    loaded = statuses.select(
        "batch_id",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(s.table).alias("table_name"), F.col(f"n_{s.table}").alias("n_loaded"))
                    for s in FILES
                ]
            )
        ).alias("t"),
    ).select("batch_id", "t.table_name", "t.n_loaded")
    return (
        tables.join(input_counts(v).select("table_name", "batch_id", "n_complete"), ["batch_id", "table_name"], "left")
        .join(validation_counts(v), ["batch_id", "table_name"], "left")
        .join(loaded, ["batch_id", "table_name"], "left")
        .select(
            "batch_id",
            "table_name",
            *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_complete", "n_valid", "n_invalid", "n_loaded")],
        )
    )


def _delivery_now(spark: SparkSession, batch_id: int, *files: str | None) -> DataFrame:
    """One delivery, received now, with the names of its three files."""
    return spark.createDataFrame([(batch_id, None, None, None, *files)], _DELIVERY).withColumn(
        "received_at", F.current_timestamp()
    )


def load_tables(
    spark: SparkSession,
    root: str,
    *,
    users: DataFrame | None = None,
    products: DataFrame | None = None,
    orders: DataFrame | None = None,
    batch_id: int | None = None,
) -> DataFrame:
    """Load DataFrames that the caller already has, together as one delivery.

    They have the columns of the delivered files (others are ignored) and pass
    the same rules. Numbers of any type are taken as they are, text by the rules
    for cells. An id or quantity that needs more than 32 bits fails the load.
    Orders may name users and products of the same call or of earlier ones, so
    the tables can also be loaded one by one. If there is no row at all, nothing
    is stored or logged. Every call is a delivery of its own; give a ``batch_id``
    to make a repeated call load nothing twice. Returns the delivery's status
    row, if it has one.
    """
    if batch_id is None:
        batch_id = time.time_ns()
    given = {"users": users, "products": products, "orders": orders}
    deliveries = _delivery_now(spark, batch_id, None, None, None)
    if all(df is None or df.isEmpty() for df in given.values()):
        store = Store(spark, root)
        store.create_log()
        return load_statuses(store, deliveries)
    rows, too_wide = {}, None
    for spec in FILES:
        df = given[spec.table]
        if df is None:
            df = spark.createDataFrame([], spec.text_schema())
        rows[spec.rows] = df.select(
            F.lit(batch_id).cast("long").alias("batch_id"), F.lit(None).cast("int").alias("line_no"), *spec.cells
        )
        found = ids_beyond_32_bits(rows[spec.rows], spec)
        too_wide = found if too_wide is None else too_wide.unionByName(found)
    return load_deliveries(spark, Delivered(deliveries=deliveries, **rows), root, STORED_PARENTS, known_violations=too_wide)


def run_loader(
    spark: SparkSession,
    users_path: str,
    products_path: str,
    orders_path: str,
    root: str,
    *,
    batch_id: int | None = None,
    create_tables: bool = True,
    views_script: str | None = None,
    csv_options: Mapping[str, str] | None = None,
) -> DataFrame:
    """One loader run on one delivery's three files.

    Reads the files with the fixed schemas, validates users and products and
    then orders against them, checks every stored constraint, and writes the
    three tables all-or-nothing under ``root``. Missing tables are created
    first when ``create_tables`` is set (a load creates them regardless);
    with ``views_script`` the reporting views are published afterwards. Every
    run is a delivery of its own; give a ``batch_id`` to make a repeated run of
    the same delivery load nothing twice. ``csv_options`` go to Spark's CSV reader.
    Returns (table_name, n_complete, n_valid, n_invalid, n_loaded).
    """
    if batch_id is None:
        batch_id = time.time_ns()
    store = Store(spark, root)
    if create_tables:
        store.create()
    deliveries = _delivery_now(spark, batch_id, *[PurePosixPath(p).name for p in (users_path, products_path, orders_path)])
    rows = {}
    for spec, path in zip(FILES, (users_path, products_path, orders_path)):
        cells = read_text_cells(spark, path, spec, csv_options).withColumn("batch_id", F.lit(batch_id).cast("long"))
        rows[spec.rows] = cells.drop("file_name").withColumn("line_no", F.lit(None).cast("int"))
    delivered = Delivered(deliveries=deliveries, **rows)
    statuses = load_deliveries(spark, delivered, root)
    if views_script is not None:
        from batchgate.plans.view_jobs import publish_views_from

        publish_views_from(spark, store, views_script)
    v = Validation(delivered)
    loaded = statuses.select(
        F.explode(
            F.array(*[F.struct(F.lit(s.table).alias("table_name"), F.col(f"n_{s.table}").alias("n_loaded")) for s in FILES])
        ).alias("t")
    ).select("t.*")
    return (
        input_counts(v).select("table_name", "n_complete")
        .join(validation_counts(v).select("table_name", "n_valid", "n_invalid"), "table_name", "full")
        .join(loaded, "table_name", "full")
        .select("table_name", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                                for c in ("n_complete", "n_valid", "n_invalid", "n_loaded")])
    )


def load_landing_folder(
    spark: SparkSession, landing: str, deliveries: DataFrame, root: str, csv_options: Mapping[str, str] | None = None
) -> DataFrame:
    """Load delivered CSV files found in a landing folder.

    Exactly the files that a delivery lists are read, whatever their names; a
    null file name means that the delivery has no such file. A delivery stays
    pending, without a row in the log, until all its files have landed.
    Deliveries already in the store's log are skipped, so a file is loaded once
    however often the job runs. ``csv_options`` go to Spark's CSV reader.
    """
    folder = landing.rstrip("/")
    columns = ("users_file", "products_file", "orders_file")
    landed = spark.read.format("binaryFile").load(folder).select(F.col("_metadata.file_name").alias("file"))
    listed = deliveries.select("batch_id", F.explode(F.array(*columns)).alias("file")).where("file is not null")
    missing = listed.join(landed, "file", "left_anti").select("batch_id")
    complete = deliveries.join(missing, "batch_id", "left_anti")
    # Spark's reader wants the paths: three names for each delivery that is not loaded yet.
    store = Store(spark, root)
    store.create_log()
    names = complete.join(store.log().select("batch_id"), "batch_id", "left_anti").select(*columns).collect()
    rows = {}
    for spec, column in zip(FILES, columns):
        paths = sorted({f"{folder}/{r[column]}" for r in names if r[column] is not None})
        if paths:
            cells = read_text_cells(spark, paths, spec, csv_options)
        else:
            cells = spark.createDataFrame([], ", ".join(f"{c} string" for c in (*spec.cells, "file_name")))
        rows[spec.rows] = attach_batches(cells, complete, column).withColumn("line_no", F.lit(None).cast("int"))
    return load_deliveries(spark, Delivered(deliveries=complete, **rows), root)


__all__ = [
    "constraint_report",
    "load_all_batches",
    "load_batches_known_parents",
    "load_landing_folder",
    "load_run",
    "load_tables",
    "reload_same_batch",
    "run_loader",
    "stored_orders",
    "stored_products",
    "stored_users",
]


def jdbc_append(
    spark: SparkSession,
    folder: str,
    url: str | None = None,
    properties: dict[str, str] | None = None,
    connections: int = 8,
) -> DataFrame:
    """Append the stored tables to database tables users, products and orders.

    ``url`` names the database; without one an embedded in-memory Derby
    database inside this Spark application is used, which only this process
    sees (a local check of the delivery path, not a deployment target).
    Missing tables are created, existing ones keep their rows. At most
    ``connections`` tasks write at a time. Returns (table_name, n_rows) with
    the rows appended, confirmed by counting the database tables before and
    after. Appends are per partition, not atomic.
    """
    import uuid

    from batchgate.sources.jdbc import append_table

    store, _ = loaded_store(spark, folder)
    if url is None:
        url = f"jdbc:derby:memory:batchgate_{uuid.uuid4().hex[:8]};create=true"
        properties = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver", **(properties or {})}
    props = dict(properties or {})
    counts = []
    for name in ("users", "products", "orders"):
        append_table(store.table(name).limit(0), url, name, props)  # creates a missing table
        before = spark.read.jdbc(url, name, properties=props).count()
        sent = append_table(store.table(name), url, name, props, partitions=connections)
        added = spark.read.jdbc(url, name, properties=props).count() - before
        if added < sent:
            raise RuntimeError(f"{name}: {sent} rows appended but only {added} found")
        counts.append((name, sent))
    return spark.createDataFrame(counts, "table_name string, n_rows long")


def create_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Create missing stored tables and leave existing ones alone; (table_name, n_rows) after.

    Run against the store of this folder's load, the tables already exist and
    keep their rows: creation never empties a table.
    """
    store, _ = loaded_store(spark, folder)
    store.create()
    return _table_sizes(spark, store)


def _table_sizes(spark: SparkSession, store: Store) -> DataFrame:
    parts = [
        store.table(name).agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows")
        for name in ("users", "products", "orders")
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def load_users(spark: SparkSession, folder: str) -> DataFrame:
    """Users appended by the load (committed deliveries only)."""
    return stored_users(spark, folder)


def load_products(spark: SparkSession, folder: str) -> DataFrame:
    """Products appended by the load, price in the stored two-decimal form."""
    return stored_products(spark, folder)


def load_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders appended by the load; their users and products were appended with them."""
    return stored_orders(spark, folder)


def load_all_or_nothing(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome per delivery of the all-or-nothing load (same as load_all_batches)."""
    return load_all_batches(spark, folder)


def loaded_counts(spark: SparkSession, folder: str) -> DataFrame:
    """(table_name, n_rows): rows inserted per table by the load, from the load log."""
    store, delivered = loaded_store(spark, folder)
    totals = load_statuses(store, delivered.deliveries).agg(
        *[F.coalesce(F.sum(f"n_{s.table}"), F.lit(0)).cast("long").alias(s.table) for s in FILES]
    )
    return totals.select(
        F.explode(F.array(*[F.struct(F.lit(s.table).alias("table_name"), F.col(s.table).alias("n_rows")) for s in FILES]))
        .alias("t")
    ).select("t.table_name", "t.n_rows")


def pipeline_end_to_end(spark: SparkSession, folder: str) -> DataFrame:
    """Create tables, read, validate, load every delivery, publish the views; report per table.

    (table_name, n_lines, n_complete, n_valid, n_invalid, n_loaded) summed over deliveries.
    """
    from batchgate.plans.view_jobs import REPORTING_VIEWS, publish_views_from

    delivered = read_delivered(spark, folder)
    root = fresh_dir(spark, "pipeline")
    store = Store(spark, root)
    store.create()
    statuses = load_deliveries(spark, delivered, root)
    publish_views_from(spark, store, str(REPORTING_VIEWS))
    v = Validation(delivered)
    loaded = statuses.agg(*[F.sum(f"n_{s.table}").alias(s.table) for s in FILES]).select(
        F.explode(F.array(*[F.struct(F.lit(s.table).alias("table_name"), F.col(s.table).alias("n_loaded")) for s in FILES]))
        .alias("t")
    ).select("t.table_name", "t.n_loaded")
    lines = input_counts(v).groupBy("table_name").agg(F.sum("n_lines").alias("n_lines"), F.sum("n_complete").alias("n_complete"))
    checks = validation_counts(v).groupBy("table_name").agg(F.sum("n_valid").alias("n_valid"), F.sum("n_invalid").alias("n_invalid"))
    return (
        lines.join(checks, "table_name", "full")
        .join(loaded, "table_name", "full")
        .select(
            "table_name",
            *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_lines", "n_complete", "n_valid", "n_invalid", "n_loaded")],
        )
    )
