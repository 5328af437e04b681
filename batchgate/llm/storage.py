"""Intermediate tables in the shared folder that the session names."""

from __future__ import annotations

from pyspark.sql import DataFrame

from batchgate.plans.warehouse import fresh_dir


#: Narrow rows that one task writes without trouble.
TASK_ROWS = 200_000


def stored(df: DataFrame, name: str, rows: int | None = None) -> DataFrame:
    """Write a table below spark.checkpoint.dir and read it back.

    This cuts lineage durably: a lost executor costs only its running tasks,
    and the planner knows the table's size when it picks a join. ``rows`` is an upper
    bound of a narrow table's rows, where it is known: a small table is then
    written by few tasks, however many partitions a shuffle has.
    """
    if rows is not None:
        df = df.coalesce(1 + rows // TASK_ROWS)
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
