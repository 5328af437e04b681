"""Where jobs keep what they write, and the shared loaded store.

Jobs write under the folder named by the session's ``spark.checkpoint.dir``,
which on a cluster is a shared, durable folder; nothing is written to a
machine-local temporary folder. Loads are idempotent (deliveries in the load
log are skipped), so jobs that report on the same input share one loaded store,
those of later applications too: the first job loads, the others find every
delivery decided and only read.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

from batchgate.operators.load import SAME_BATCH, load_deliveries
from batchgate.operators.store import Store
from batchgate.sources.delivered import Delivered, read_delivered
from batchgate.tables import FILES


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under spark.checkpoint.dir that later applications find again."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for batchgate's tables")
    return "/".join([base.rstrip("/"), "batchgate", *parts])


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, empty folder for one run."""
    return shared_dir(spark, spark.sparkContext.applicationId, f"{name}-{uuid.uuid4().hex[:12]}")


def input_fingerprint(spark: SparkSession, folder: str) -> str:
    """Hash of the delivered tables' paths, sizes and modification times."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    h = hashlib.sha256(folder.encode())
    for name in ("deliveries", *[s.rows for s in FILES]):
        path = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{name}.parquet")
        fs = path.getFileSystem(conf)
        for st in fs.listStatus(path):
            h.update(f"{st.getPath()}|{st.getLen()}|{st.getModificationTime()}".encode())
    return h.hexdigest()[:16]


def loaded_store(spark: SparkSession, folder: str, parents: str = SAME_BATCH) -> tuple[Store, Delivered]:
    """The store holding every delivery of ``folder`` loaded in arrival order."""
    delivered = read_delivered(spark, folder)
    root = shared_dir(spark, f"store-{parents}-{input_fingerprint(spark, folder)}")
    load_deliveries(spark, delivered, root, parents=parents)
    return Store(spark, root), delivered
