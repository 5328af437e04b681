"""Aggregates that may be approximate, with stated error bounds.

Distinct counts are exact for every group: values are first reduced to one row
for each group and value, on the map side too, and then counted, so a large
group is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_per_group(df: DataFrame, group: str, value: str, out: str) -> DataFrame:
    """Distinct ``value`` per ``group``. Null group keys form their own group; null values are not counted."""
    return df.select(group, value).distinct().groupBy(group).agg(F.count(value).cast("long").alias(out))


def spend_quantiles(spend: DataFrame, qs: tuple[float, ...] = (0.5, 0.9, 0.99)) -> DataFrame:
    """Approximate quantiles of total_spent as (q, value) rows.

    percentile_approx with accuracy 10,000 keeps the rank error under 0.01% of
    the rows and returns a value that occurs in the data.
    """
    arr = spend.agg(
        F.percentile_approx(F.col("total_spent").cast("double"), list(qs), 10_000).alias("v")
    )
    rows = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("v").alias("value"))
    return arr.select(F.explode(rows).alias("r")).select(
        F.col("r.q").alias("q"), F.col("r.value").cast("double").alias("value")
    )


def heavy_buyers(order_rows: DataFrame, share: float = 0.01) -> DataFrame:
    """Buyer id cells carrying more than ``share`` of all order lines.

    Lines are counted per cell text with a map-side partial aggregate, which
    keeps one counter per distinct cell per partition whatever the skew; the
    counts are exact, which is within any error bound.
    """
    n_total = order_rows.count()
    return (
        order_rows.filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("n_lines"))
        .filter(F.col("n_lines") > F.lit(n_total * share))
    )
