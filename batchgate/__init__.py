"""batchgate: validated batch ingestion and reporting on Spark.

Shops deliver users, products and orders files in batches. batchgate parses
the delivered cells, separates valid rows from rejects, checks the stored
constraints as distributed jobs, loads each delivery all-or-nothing into
append-only parquet tables guarded by a load log, and builds the reporting
views over what was stored. Every stage is a DataFrame plan; nothing passes
through the Spark driver but counts and small per-delivery state tables.

Main entry points::

    from batchgate import read_delivered, load_deliveries, Store, Validation, reports
"""

from batchgate.operators import reports
from batchgate.operators.load import load_deliveries, load_statuses, violations
from batchgate.operators.store import Store
from batchgate.operators.validate import Validation
from batchgate.sources.delivered import Delivered, read_delivered

__all__ = [
    "Delivered",
    "Store",
    "Validation",
    "load_deliveries",
    "load_statuses",
    "read_delivered",
    "reports",
    "violations",
]
