"""Stored tables guarded by a load log; nothing is ever overwritten or deleted.

Layout under a root folder::

    users/batch_id=<B>/run_id=<R>/...      products/...      orders/...
    violations/batch_id=<B>/run_id=<R>/... load_log/

Parquet has no multi-table transaction, so the log is the commit point. Every
load attempt has its own ``run_id``: it appends its deliveries' rows under
``batch_id=<B>/run_id=<R>`` and appends one log row per decided delivery last.
Readers semi-join every table with the log on (batch_id, run_id), so they
see committed attempts only. An interrupted attempt leaves files under its
own run_id that no log row names; they stay invisible and are never reused,
so the store is append-only and a restart never has to delete anything.

The log's statuses say what a row does:

* ``loaded`` and ``failed`` decide a delivery;
* ``added`` shows more rows of a delivery, stored after it was loaded;
* ``withdrawn`` hides what the delivery stored under that run_id. A delivery
  without a deciding row that still counts is pending again.

One write appends all log rows of a change as one file, so readers see all of
it or nothing. If two applications load the same delivery at the same time, both
store the same rows, and only those of the smaller run_id are read.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from batchgate.tables import LOG_SCHEMA, STORED_SCHEMAS

TABLES = ("users", "products", "orders")
ADDED, WITHDRAWN = "added", "withdrawn"
ATTEMPT = ["batch_id", "run_id"]
T = TypeVar("T")


def with_run_id(schema: StructType) -> StructType:
    return StructType([*schema.fields, StructField("run_id", StringType(), False)])


@dataclass(frozen=True)
class Store:
    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def _exists(self, name: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.path(name))
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(path)

    def holds(self, name: str) -> bool:
        """True when rows of some delivery were written.

        Spark learns a table's partition columns from its folders. A table read
        before it has any would break once a load writes its first rows.
        """
        if not self._exists(name):
            return False
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.path(name))
        entries = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).listStatusIterator(path)
        while entries.hasNext():
            if entries.next().getPath().getName().startswith(f"{ATTEMPT[0]}="):
                return True
        return False

    def exists(self) -> bool:
        """True when the log exists."""
        return self._exists("load_log")

    def create_log(self) -> None:
        """Create the log when it is missing; tables appear with their first rows."""
        if not self.exists():
            self.spark.createDataFrame([], LOG_SCHEMA).write.mode("ignore").parquet(self.path("load_log"))

    def create(self) -> None:
        """Create missing tables and the log, leaving existing ones alone."""
        for name in (*TABLES, "violations"):
            if not self._exists(name):
                self.spark.createDataFrame([], with_run_id(STORED_SCHEMAS[name])).write.mode("ignore").partitionBy(
                    *ATTEMPT
                ).parquet(self.path(name))
        self.create_log()

    def _entries(self) -> DataFrame:
        """The log's rows whose attempt was not withdrawn."""
        entries = self.spark.read.schema(LOG_SCHEMA).parquet(self.path("load_log"))
        withdrawn = entries.filter(F.col("status") == WITHDRAWN).select(*ATTEMPT)
        return entries.join(withdrawn, ATTEMPT, "left_anti")

    def log(self) -> DataFrame:
        """Every decided delivery: batch_id, status, stored row counts, run_id."""
        decided = self._entries().filter(F.col("status").isin("loaded", "failed"))
        first = decided.groupBy("batch_id").agg(F.min_by(F.struct(*LOG_SCHEMA.fieldNames()), "run_id").alias("entry"))
        return first.select("entry.*")

    def committed(self, status: str | None = "loaded") -> DataFrame:
        """(batch_id, run_id) of committed attempts, of one status or all; what was added counts as loaded."""
        log = self.log().select(*ATTEMPT, "status")
        if status == "failed":
            return log.filter(F.col("status") == status).select(*ATTEMPT)
        added = self._entries().filter(F.col("status") == ADDED).select(*ATTEMPT)
        if status is not None:
            log = log.filter(F.col("status") == status)
        return log.select(*ATTEMPT).unionByName(added)

    def raw(self, name: str) -> DataFrame:
        """Every written row with its run_id, committed or not (empty before the first write)."""
        schema = with_run_id(STORED_SCHEMAS[name])
        if not self.holds(name):
            # With the limit, Spark knows that there are no rows, and leaves out the joins with them.
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(self.path(name))

    def table(self, name: str, attempts: DataFrame | None = None) -> DataFrame:
        """Rows of committed deliveries only. Who reads several tables can pass the ``committed`` attempts."""
        if attempts is None:
            attempts = self.committed("failed" if name == "violations" else "loaded")
        return self.raw(name).join(attempts, ATTEMPT, "left_semi").select(
            *STORED_SCHEMAS[name].fieldNames()
        )

    def write(self, name: str, rows: DataFrame, run_id: str) -> None:
        """Append whole deliveries of one table under this attempt's run_id.

        REBALANCE lets AQE cut a delivery that holds a large share of the rows
        into several files and merge small deliveries into one task.
        """
        (
            rows.select(*STORED_SCHEMAS[name].fieldNames())
            .withColumn("run_id", F.lit(run_id))
            .hint("rebalance", "batch_id")
            .write.mode("append")
            .partitionBy(*ATTEMPT)
            .parquet(self.path(name))
        )

    def commit(self, log_rows: DataFrame) -> None:
        """Append log rows, a few for each delivery, as one file; what they name becomes visible when it lands."""
        log_rows.select(*LOG_SCHEMA.fieldNames()).coalesce(1).write.mode("append").parquet(self.path("load_log"))


def together(*steps: Callable[[], T]) -> list[T]:
    """The results of steps that don't need each other, run at the same time.

    A step on few rows keeps one core busy, and mostly waits for Spark to plan and start it.
    """
    inherit = inheritable_thread_target(SparkSession.active())
    with ThreadPoolExecutor(len(steps)) as pool:
        return [running.result() for running in [pool.submit(inherit(step)) for step in steps]]


def materialise(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write a table that several others build on below the checkpoint folder, and read it back.

    Its plan runs once, in one job, and the plans that build on it stay small. The files
    tell Spark the table's size, so small tables take few tasks and are broadcast in joins.
    It is read back in the session ``spark``, or else in that of ``df``.
    """
    spark = spark or df.sparkSession
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("batchgate needs a checkpoint folder: set spark.checkpoint.dir or call setCheckpointDir")
    path = f"{folder}/load-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def write_attempt(rows: DataFrame, path: str, run_id: str) -> None:
    """Append side-output rows of whole deliveries under an attempt's run_id.

    Read them back through ``committed_rows`` so only committed attempts show.
    """
    rows.withColumn("run_id", F.lit(run_id)).write.mode("append").partitionBy(*ATTEMPT).parquet(path)


def committed_rows(store: Store, rows: DataFrame) -> DataFrame:
    """Side-output rows (with batch_id, run_id) of attempts the load log committed."""
    return rows.join(store.committed(None), ATTEMPT, "left_semi").drop("run_id")


def log_entries(deliveries: DataFrame, status: str, run_id: str, **tables: DataFrame) -> DataFrame:
    """Log rows of one run for ``deliveries`` (batch_id), with how many rows of each table they store."""
    counted = deliveries.select("batch_id", *[F.lit(0).alias(f"n_{t}") for t in TABLES])
    for name, rows in tables.items():
        counted = counted.unionByName(rows.select("batch_id", *[F.lit(int(t == name)).alias(f"n_{t}") for t in TABLES]))
    sums = [F.sum(f"n_{t}").alias(f"n_{t}") for t in TABLES]
    return counted.groupBy("batch_id").agg(*sums).withColumns({"status": F.lit(status), "run_id": F.lit(run_id)})
