"""Turning arrays of ids into arrays of names from a dimension table."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tessera.session import materialize


def lookup_names(df: DataFrame, ids: str, dim: DataFrame, key: str, value: str, out: str, keep_id: bool = False) -> DataFrame:
    """Adds ``out``: the names of the ids in ``df[ids]``, in array order and with repeats,
    skipping ids missing from ``dim``. With ``keep_id`` the elements are
    ``struct(id, name)``.

    Each distinct list is named once, by an ordinary join with ``dim``. The named lists are
    stored, so Spark knows their true size when it joins them back to the rows.
    """
    lists = df.select(F.col(ids).alias("__ids")).filter(F.size("__ids") > 0).distinct()
    names = dim.select(F.col(key).alias("__id"), F.col(value).alias("__name"))
    element = F.struct(F.col("__id").alias("id"), F.col("__name").alias("name")) if keep_id else F.col("__name")
    named = (lists.select("__ids", F.posexplode("__ids").alias("__pos", "__id")).join(names, "__id")
             .groupBy("__ids").agg(F.array_sort(F.collect_list(F.struct("__pos", element.alias("v")))).alias("__found"))
             .select("__ids", F.transform("__found", lambda s: s["v"]).alias(out)))
    named = materialize(named)
    nothing = F.array().cast(named.schema[out].dataType)
    return (df.join(named, df[ids] == named["__ids"], "left").drop("__ids").withColumn(out, F.coalesce(out, nothing)))
