"""Approximate aggregates for dashboards that can trade a bounded error for speed.

Distinct counts use HyperLogLog++ sketches and percentiles use Greenwald-Khanna
summaries, both merged map-side, so neither needs a shuffle of raw values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera.functions.dates import OPEN_END
from tessera.sources import read_table

SALARY_PERCENTILES = (0.25, 0.5, 0.75, 0.9, 0.99)


def approx_daily_customers(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Per order date: estimated distinct customers (relative standard deviation
    ``rsd``) and the exact number of lines."""
    lines = read_table(spark, root, "pizza_orders")
    return lines.groupBy(F.to_date("order_time").alias("order_date")).agg(
        F.approx_count_distinct("customer_id", rsd).alias("customers"), F.count(F.lit(1)).alias("lines"))


def approx_salary_percentiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles of current salaries; the rank error is at most
    1 / ``accuracy`` of the row count."""
    sal = read_table(spark, root, "salary").filter(F.col("to_date") == F.lit(OPEN_END))
    ps = list(SALARY_PERCENTILES)
    q = sal.agg(F.percentile_approx("amount", ps, accuracy).alias("q"))
    return q.select(F.inline(F.arrays_zip(F.array(*[F.lit(p) for p in ps]).alias("p"), F.col("q").alias("amount"))))
