"""Operators for effective-dated histories and time-ordered events.

A history row holds a value that is valid for ``[from, to)``; the open (current) row
carries an ``open_end`` marker as its end. All windows here are partitioned by the
entity key, so each sorts one entity's versions. Joins pair periods through an
equality key plus an overlap test, never through a product of whole tables.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from tessera.functions.dates import OPEN_END
from tessera.functions.numeric import pct_half_up


def current_rows(history: DataFrame, to_col: str = "to_date", open_end: dt.date = OPEN_END) -> DataFrame:
    """Rows that are still open."""
    return history.filter(F.col(to_col) == F.lit(open_end))


def entity_versions(history: DataFrame, key: str, order_col: str = "from_date", n: int | None = None,
                    rank_col: str = "version_rank") -> DataFrame:
    """Each entity's versions numbered newest first; with ``n`` only the newest n
    (planned as a per-partition group limit before the final sort)."""
    w = Window.partitionBy(key).orderBy(F.col(order_col).desc())
    out = history.withColumn(rank_col, F.row_number().over(w).cast("int"))
    return out.filter(F.col(rank_col) <= n) if n else out


def period_changes(history: DataFrame, key: str, value: str, order_col: str = "from_date",
                   scale: int = 2) -> DataFrame:
    """Adds ``previous_<value>`` (the version just before, NULL for the first) and
    ``pct_change``: 100 * change / previous value, rounded half-up, the old value being
    the divisor."""
    prev = F.lag(value).over(Window.partitionBy(key).orderBy(order_col))
    out = history.withColumn(f"previous_{value}", prev)
    return out.withColumn("pct_change", pct_half_up(F.col(value) - F.col(f"previous_{value}"), f"previous_{value}",
                                                    scale, f"decimal(12,{scale})"))


def previous_value(history: DataFrame, key: str, value: str, order_col: str = "from_date",
                   to_col: str = "to_date", open_end: dt.date = OPEN_END) -> DataFrame:
    """Per entity: the anchor version (the open one, else the latest), the version
    just before it and whether the entity has no open version. The previous value is
    taken before any filtering, so it is the true predecessor."""
    by = Window.partitionBy(key)
    v = (history.withColumn("__prev", F.lag(value).over(by.orderBy(order_col)))
                .withColumn("__open", F.col(to_col) == F.lit(open_end))
                .withColumn("__any_open", F.max("__open").over(by))
                .withColumn("__rn", F.row_number().over(by.orderBy(F.col(order_col).desc()))))
    ref = v.filter(F.when(F.col("__any_open"), F.col("__open")).otherwise(F.col("__rn") == 1))
    return ref.select(key, F.col(value).alias(f"last_{value}"), F.col("__prev").alias(f"previous_{value}"),
                      (~F.col("__any_open")).alias("has_left"))


def intersect_periods(left: DataFrame, right: DataFrame, on: Sequence[str], payload: Sequence[str],
                      lo: str = "lo", hi: str = "hi", f: str = "f", t: str = "t") -> DataFrame:
    """Joins running slices ``[lo, hi)`` of ``left`` with the periods ``[f, t)`` of
    ``right`` that overlap them on the ``on`` keys and narrows each slice to the
    intersection. Periods that merely touch give nothing."""
    j = left.join(right, list(on)).filter((F.col(f) < F.col(hi)) & (F.col(lo) < F.col(t)))
    return (j.withColumn(lo, F.greatest(lo, f)).withColumn(hi, F.least(hi, t))
             .select(*left.columns, *payload))


def asof_rows(events: DataFrame, anchors: DataFrame, key: str, time: Column, anchor: Column,
              forward: bool = True) -> DataFrame:
    """For each key, the event rows at the earliest ``time >= anchor`` (forward) or the
    latest ``time < anchor`` (backward); all rows tied at that time are kept.

    The chosen time per key is an aggregate joined back on (key, time), so no window
    sorts a whole key's events; callers with very hot keys should pass events already
    reduced to (key, time, ...) counts.
    """
    joined = events.join(anchors, key)
    cond = (time >= anchor) if forward else (time < anchor)
    cand = joined.filter(cond).withColumn("__t", time)
    pick = cand.groupBy(key).agg((F.min("__t") if forward else F.max("__t")).alias("__t"))
    return cand.join(pick, [key, "__t"]).drop("__t")
