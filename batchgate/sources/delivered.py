"""The delivered inputs: one row per delivery plus the lines of its three files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from batchgate.tables import FILES, FileSpec


@dataclass(frozen=True)
class Delivered:
    """Deliveries and the lines of their users, products and orders files.

    Row tables hold every data line as text, with ``batch_id`` and ``line_no``
    saying where it came from. Nothing in them has been checked.
    """

    deliveries: DataFrame
    user_rows: DataFrame
    product_rows: DataFrame
    order_rows: DataFrame

    def rows(self, spec: FileSpec) -> DataFrame:
        return getattr(self, spec.rows)


def read_delivered(spark: SparkSession, folder: str) -> Delivered:
    """Read the four delivered tables stored as parquet under ``folder``."""

    def table(name: str) -> DataFrame:
        return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")

    return Delivered(
        deliveries=table("deliveries"),
        **{spec.rows: table(spec.rows) for spec in FILES},
    )
