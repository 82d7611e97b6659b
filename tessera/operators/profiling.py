"""Profiling operators for any DataFrame and column.

Each returns a small DataFrame that describes its input. All are single aggregation
passes (or a grouping followed by a bounded re-aggregation), with map-side partial
aggregation, so a heavily repeated value costs one row per task before the shuffle.

Exact medians and modes use Spark's exact ``percentile`` and ``mode`` aggregates,
which hold one entry per distinct value of a group; use :mod:`tessera.operators.quantiles`
for equal-count buckets and ranks over a whole column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F

from tessera.functions.numeric import pct_half_up, ratio_half_up


def distinct_counts(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """One row per column: all rows, non-NULL rows and exact distinct non-NULL values."""
    cols = list(cols or df.columns)
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for c in cols:
        aggs += [F.count(c).alias(f"__nn_{c}"), F.count_distinct(c).alias(f"__nd_{c}")]
    wide = df.agg(*aggs)
    per_col = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"__nn_{c}").alias("non_null"),
                                 F.col(f"__nd_{c}").alias("distinct_values")) for c in cols])
    return (wide.select(F.col("__rows").alias("rows"), F.inline(per_col))
                .select("column_name", "rows", "non_null", "distinct_values"))


def value_frequencies(df: DataFrame, cols: Sequence[str], name: str = "rows") -> DataFrame:
    """Rows per value (or value combination); NULL is a value of its own."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(name))


def frequency_shares(df: DataFrame, cols: Sequence[str], name: str = "rows", scale: int = 2) -> DataFrame:
    """Rows per value combination, the grand total and the percentage share rounded
    half-up. The grand total is a sum over the grouped result (one row per
    combination), not over the input."""
    per = value_frequencies(df, cols, name)
    per = per.withColumn("total", F.sum(name).over(Window.partitionBy(F.lit(0))).cast("bigint"))
    return per.withColumn("pct", pct_half_up(name, "total", scale, f"decimal(9,{scale})"))


def rows_and_entities(df: DataFrame, by: Sequence[str], entity: str) -> DataFrame:
    """Rows and distinct entities per value of ``by``."""
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(entity).alias("entities"))


def duplicate_rows(df: DataFrame, min_count: int = 1, name: str = "copies") -> DataFrame:
    """Each distinct whole row with its number of occurrences, keeping those that occur
    at least ``min_count`` times (NULLs compare equal)."""
    return (df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(name)).filter(F.col(name) >= min_count))


def duplicate_summary(df: DataFrame) -> DataFrame:
    """One row: all rows, distinct whole rows and the repeats between them."""
    g = duplicate_rows(df, 1, "__n")
    return (g.agg(F.sum("__n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
             .withColumn("repeats", F.col("rows") - F.col("distinct_rows")))


def central_tendency(df: DataFrame, x: str, by: Sequence[str] = ()) -> DataFrame:
    """Mean, exact linearly interpolated median and mode (lowest value on a tie)."""
    return df.filter(F.col(x).isNotNull()).groupBy(*by).agg(
        F.avg(x).alias("mean"), F.percentile(x, 0.5).alias("median"), F.mode(x, deterministic=True).alias("mode"))


def value_range(df: DataFrame, x: str, by: Sequence[str] = ()) -> DataFrame:
    """Minimum, maximum and their difference."""
    return (df.groupBy(*by).agg(F.min(x).alias("min_value"), F.max(x).alias("max_value"))
              .withColumn("range_value", F.col("max_value") - F.col("min_value")))


def summary_stats(df: DataFrame, x: str, by: Sequence[str] = (), scale: int = 2) -> DataFrame:
    """Count, min, max, mean, median, mode, sample standard deviation and variance of an
    integer column per group. Mean and variance are exact ratios of integer sums rounded
    half-up; the median interpolates linearly; deviation and variance are NULL for one
    value."""
    v = df.filter(F.col(x).isNotNull())
    w = F.col(x).cast("decimal(38,0)")
    agg = v.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.min(x).alias("min_value"), F.max(x).alias("max_value"),
        F.sum(w).alias("__s"), F.sum(w * w).alias("__ss"), F.percentile(x, 0.5).alias("__med"),
        F.mode(x, deterministic=True).alias("mode"), F.stddev_samp(x).alias("__sd"))
    n = F.col("n").cast("decimal(38,0)")
    return agg.select(
        *by, "n", "min_value", "max_value",
        ratio_half_up("__s", "n", scale, f"decimal(18,{scale})").alias("mean"),
        F.round(F.col("__med").cast("decimal(38,6)"), scale).cast(f"decimal(18,{scale})").alias("median"),
        "mode",
        F.round("__sd", scale).cast(f"decimal(18,{scale})").alias("stddev"),
        ratio_half_up(n * F.col("__ss") - F.col("__s") * F.col("__s"), F.when(F.col("n") > 1, n * (n - 1)),
                      scale, f"decimal(24,{scale})").alias("variance"))


def trim_outliers(df: DataFrame, x: str, lo, hi) -> DataFrame:
    """Rows with ``lo < x < hi`` (both bounds strict)."""
    return df.filter((F.col(x) > lo) & (F.col(x) < hi))
