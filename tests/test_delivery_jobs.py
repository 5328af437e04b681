"""Round trips and totals for the delivery jobs: JDBC, quarantine, end-to-end pipeline."""

import uuid

import pytest
from pyspark.sql import functions as F

from batchgate.operators.store import Store
from batchgate.plans import load_jobs, validation_jobs
from batchgate.plans.warehouse import loaded_store


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "sf0.01")


def test_jdbc_job_counts(spark, folder):
    got = {r["table_name"]: r["n_rows"] for r in load_jobs.jdbc_append(spark, folder).collect()}
    store, _ = loaded_store(spark, folder)
    assert got == {t: store.table(t).count() for t in ("users", "products", "orders")}


def test_pipeline_totals_match_parts(spark, folder, scratch):
    got = {r["table_name"]: tuple(r[1:]) for r in load_jobs.pipeline_end_to_end(spark, folder).collect()}
    inputs = validation_jobs.input_counts(spark, folder).groupBy("table_name").agg(F.sum("n_lines"), F.sum("n_complete"))
    checks = validation_jobs.validation_counts(spark, folder).groupBy("table_name").agg(F.sum("n_valid"), F.sum("n_invalid"))
    loaded = {r["table_name"]: r["n_rows"] for r in load_jobs.loaded_counts(spark, folder).collect()}
    i = {r[0]: (r[1], r[2]) for r in inputs.collect()}
    c = {r[0]: (r[1], r[2]) for r in checks.collect()}
    assert got == {t: (*i[t], *c[t], loaded[t]) for t in ("users", "products", "orders")}
    assert spark.table("orders_extended").count() == loaded["orders"]


def test_create_tables_keeps_rows(spark, folder):
    store, _ = loaded_store(spark, folder)
    before = {t: store.table(t).count() for t in ("users", "products", "orders")}
    got = {r["table_name"]: r["n_rows"] for r in load_jobs.create_tables(spark, folder).collect()}
    assert got == before
    assert Store(spark, store.root).exists()
