"""Ranking operators.

Top-k per group is a window with a rank filter, which Spark plans as a
``WindowGroupLimit`` that drops rows before the shuffle's sort completes. A global
"keep the rows equal to the maximum" is an aggregate joined back, never a
whole-table window (which would run in one task).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F


def top_k_per_group(df: DataFrame, by: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank", ties: str = "row_number") -> DataFrame:
    """Keep the first ``k`` rows of each group in ``order``.

    ``ties='row_number'`` gives exactly k (order must be total for a stable answer);
    ``'rank'`` and ``'dense_rank'`` keep ties.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    fn = {"row_number": F.row_number, "rank": F.rank, "dense_rank": F.dense_rank}[ties]
    return df.withColumn(rank_col, fn().over(w)).filter(F.col(rank_col) <= k)


def keep_max(df: DataFrame, value: str) -> DataFrame:
    """Rows whose ``value`` equals the overall maximum; all ties kept.

    The maximum is a one-row aggregate, so broadcasting it is safe at any scale.
    """
    top = df.agg(F.max(value).alias("__max"))
    return (df.join(F.broadcast(top), F.col(value) == F.col("__max"), "inner").drop("__max"))


def keep_max_per_group(df: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """Rows whose ``value`` equals the maximum within their group; all ties kept."""
    w = Window.partitionBy(*by)
    return (df.withColumn("__max", F.max(value).over(w))
              .filter(F.col(value) == F.col("__max")).drop("__max"))
