"""Exact order statistics without a whole-table window.

A window with no partition key sorts the whole table in one task. Here values are
first reduced to a histogram (value, count); the histogram is cut into ranges at
approximate split points (which only affect balance, never the answer); running
counts are taken inside each range and the broadcast totals of earlier ranges are
added. Each value then knows the exact span of positions it occupies in sorted order,
and buckets, ranks and percentiles follow from positions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from tessera.session import materialize


def value_positions(df: DataFrame, value: str, ranges: int = 64, descending: bool = False) -> DataFrame:
    """Histogram of ``value`` with exact positions.

    Returns ``value, cnt, first_pos, last_pos`` where positions are 0-based in ascending
    (or descending) order over all non-NULL rows, plus ``n_total``.
    """
    v = F.col(value)
    # Read for the split points, the totals and the result, but counted once.
    hist = materialize(df.filter(v.isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("cnt")))
    # Approximate split points of the distinct values, a bounded list of at most `ranges`.
    splits = sorted(set(x for x in hist.approxQuantile(value, [i / ranges for i in range(1, ranges)], 0.01)
                        if x is not None))
    # Range of a value: the number of split points below it (above it when descending),
    # as a plain sum of comparisons so the expression needs no lambda.
    range_id = F.lit(0)
    for s in splits:
        range_id = range_id + F.when((F.lit(s) > v) if descending else (F.lit(s) < v), 1).otherwise(0)
    hist = hist.withColumn("__range", range_id)
    order = v.desc() if descending else v.asc()
    within = Window.partitionBy("__range").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    hist = hist.withColumn("__before", F.coalesce(F.sum("cnt").over(within), F.lit(0)))
    # One row per range: a bounded side, safe to broadcast.
    totals = hist.groupBy("__range").agg(F.sum("cnt").alias("__range_n"))
    offsets = (totals.withColumn("__offset", F.coalesce(F.sum("__range_n").over(
                    Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
                     .withColumn("n_total", F.sum("__range_n").over(Window.partitionBy(F.lit(1))))
                     .select("__range", "__offset", "n_total"))
    out = (hist.join(F.broadcast(offsets), "__range")
               .withColumn("first_pos", F.col("__offset") + F.col("__before"))
               .withColumn("last_pos", F.col("first_pos") + F.col("cnt") - 1)
               .select(value, "cnt", "first_pos", "last_pos", "n_total"))
    return out


def _bucket_of(pos, n, b):
    """1-based bucket of a 0-based position when n rows go into b equal-count buckets:
    the first n mod b buckets hold n div b + 1 rows."""
    q = F.floor(n / b)
    r = n - q * b
    big = r * (q + 1)
    return (F.when(pos < big, F.floor(pos / (q + 1)))
             .otherwise(r + F.floor((pos - big) / F.when(q > 0, q)))).cast("int") + 1


def bucket_bounds(n, b, bucket):
    """0-based first and last position of a 1-based bucket."""
    q = F.floor(n / b)
    r = n - q * b
    k = bucket - 1
    start = F.when(k < r, k * (q + 1)).otherwise(r * (q + 1) + (k - r) * q)
    size = F.when(k < r, q + 1).otherwise(q)
    return start, start + size - 1, size


def equal_count_buckets(df: DataFrame, value: str, n_buckets: int = 100) -> DataFrame:
    """Cut the sorted values into ``n_buckets`` consecutive equal-count buckets.

    Returns one row per non-empty bucket: ``bucket, floor, ceiling, size``. Equal values
    may straddle two buckets, exactly as a sorted ``ntile`` would place them.
    """
    pos = value_positions(df, value)
    n = F.col("n_total")
    b = F.lit(n_buckets)
    spans = (pos.withColumn("__b0", _bucket_of(F.col("first_pos"), n, b))
                .withColumn("__b1", _bucket_of(F.col("last_pos"), n, b))
                .withColumn("bucket", F.explode(F.sequence("__b0", "__b1"))))
    agg = spans.groupBy("bucket", "n_total").agg(F.min(value).alias("floor"), F.max(value).alias("ceiling"))
    _, _, size = bucket_bounds(n, b, F.col("bucket"))
    return agg.select("bucket", "floor", "ceiling", size.cast("bigint").alias("size"))
