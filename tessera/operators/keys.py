"""Key and join diagnostics over any pair of DataFrames.

Each diagnostic reduces the inputs to per-key counts first (map-side partial
aggregation), so a hot key costs one row per task before the shuffle and the joins
that follow run over distinct keys, never over raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F


def key_counts(df: DataFrame, keys: Sequence[str], name: str = "n") -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def heaviest_keys(df: DataFrame, key: str, n: int = 10, count_name: str = "rows") -> DataFrame:
    """The ``n`` keys with the most rows (ties by key ascending). A global top-n, planned
    as a per-partition top-n followed by one small merge."""
    return (key_counts(df, [key], count_name).orderBy(F.col(count_name).desc(), F.col(key).asc()).limit(n))


def key_multiplicity(df: DataFrame, key: str) -> DataFrame:
    """How many keys have 1, 2, ... rows."""
    per = key_counts(df, [key], "rows_per_key")
    return per.groupBy("rows_per_key").agg(F.count(F.lit(1)).alias("keys"))


def key_overlap_counts(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Distinct non-NULL keys only on the left, only on the right, and on both sides.

    Both sides are reduced to distinct keys tagged with their side and unioned, so one
    aggregation answers all three counts without a join.
    """
    l = left.select(F.col(key).alias("k")).filter(F.col("k").isNotNull()).distinct().withColumn("side", F.lit(1))
    r = right.select(F.col(key).alias("k")).filter(F.col("k").isNotNull()).distinct().withColumn("side", F.lit(2))
    per = l.unionByName(r).groupBy("k").agg(F.sum("side").alias("sides"))
    return per.agg(F.count_if(F.col("sides") == 1).alias("left_only"),
                   F.count_if(F.col("sides") == 2).alias("right_only"),
                   F.count_if(F.col("sides") == 3).alias("both"))


def orphan_rows_of(df: DataFrame, other: DataFrame, key: str, other_key: str | None = None) -> DataFrame:
    """Whole rows of ``df`` whose key matches no row of ``other`` (an anti join; repeats
    stay separate rows)."""
    other_key = other_key or key
    return df.join(other.select(F.col(other_key).alias(key)).distinct(), key, "left_anti").select(*df.columns)


def compare_join_kinds(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Rows and distinct keys a left join and an inner join would yield, computed from
    per-key counts: a key with a rows on the left and b on the right yields a*b rows in
    both joins, and a rows in the left join when b is 0."""
    lc = key_counts(left, [key], "a")
    rc = key_counts(right.filter(F.col(key).isNotNull()), [key], "b")
    j = lc.join(rc, key, "left")
    matched = F.col("b").isNotNull()
    agg = j.agg(
        F.sum(F.when(matched, F.col("a") * F.col("b")).otherwise(F.col("a"))).alias("left_rows"),
        F.count(F.col(key)).alias("left_keys"),
        F.coalesce(F.sum(F.when(matched, F.col("a") * F.col("b"))), F.lit(0)).alias("inner_rows"),
        F.count_if(matched).alias("inner_keys"))
    return agg.select(F.explode(F.array(
        F.struct(F.lit("left").alias("join_kind"), F.col("left_rows").cast("bigint").alias("rows"),
                 F.col("left_keys").cast("bigint").alias("keys")),
        F.struct(F.lit("inner").alias("join_kind"), F.col("inner_rows").cast("bigint").alias("rows"),
                 F.col("inner_keys").cast("bigint").alias("keys")))).alias("r")).select("r.*")


def unique_key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values (NULL keys skipped) that occur more than once, with their copies."""
    nonnull = df
    for k in keys:
        nonnull = nonnull.filter(F.col(k).isNotNull())
    return key_counts(nonnull, keys, "copies").filter(F.col("copies") > 1)


def bridge_degrees(bridge: DataFrame, a: str, b: str, a_label: str, b_label: str,
                   all_a: DataFrame | None = None) -> DataFrame:
    """Distribution of distinct partners in a many-to-many bridge, in both directions.
    ``all_a`` (distinct ``a`` values) lets entities without any partner count as degree 0."""
    pairs = bridge.select(a, b).filter(F.col(a).isNotNull() & F.col(b).isNotNull()).distinct()
    deg_a = pairs.groupBy(a).agg(F.count(F.lit(1)).alias("degree"))
    if all_a is not None:
        deg_a = all_a.select(a).distinct().join(deg_a, a, "left").withColumn("degree", F.coalesce("degree", F.lit(0)))
    deg_b = pairs.groupBy(b).agg(F.count(F.lit(1)).alias("degree"))
    da = deg_a.groupBy("degree").agg(F.count(F.lit(1)).alias("entities")).withColumn("side", F.lit(a_label))
    db = deg_b.groupBy("degree").agg(F.count(F.lit(1)).alias("entities")).withColumn("side", F.lit(b_label))
    return da.unionByName(db).select("side", F.col("degree").cast("bigint").alias("degree"), "entities")
