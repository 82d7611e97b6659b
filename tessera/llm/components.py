"""Connected components of a link table, and a fixed-size filter for rows worth joining."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F

from tessera.session import Stages, materialize

# Bits of the filter in `worth_joining`: 512 KB, whatever the size of the data.
FILTER_BITS = 1 << 22


def spanning_links(adjacent: np.ndarray) -> list[tuple[int, int]]:
    """Links (member, first member) that hold the same components together as ``adjacent``."""
    left = np.ones(len(adjacent), bool)
    out = []
    for root in range(len(adjacent)):
        if not left[root]:
            continue
        reached = np.zeros(len(adjacent), bool)
        reached[root] = True
        front = reached
        while front.any():
            front = adjacent[front].any(axis=0) & ~reached
            reached |= front
        left &= ~reached
        out += [(int(i), root) for i in np.flatnonzero(reached) if i != root]
    return out


def connected_components(links: DataFrame, stages: Stages) -> DataFrame:
    """``node``, ``root`` (the smallest node reachable) for every node of ``links``, which
    has the columns ``a`` and ``b``.

    Links are rewired until each points to its component's smallest node: first the larger
    neighbours of every node to its smallest neighbour, then the smaller ones. The number
    of rounds grows with the logarithm of a component's size. Each round is a written
    table, so that a lost executor costs one round.
    """
    links = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .filter("a != b").distinct(), stages)
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .unionByName(least.select("a", F.col("m").alias("b"))).filter("a != b").distinct())
        links = materialize(small, stages)
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())


def worth_joining(key: Column, wanted: DataFrame, column: str) -> Column:
    """True for every key found in ``wanted[column]`` and for few others: a filter to put
    before the shuffle of a join with ``wanted``. It is a bitmap of fixed size; with very
    many keys it lets more rows pass, and the join still decides."""
    bit = lambda c: F.pmod(F.xxhash64(c), F.lit(FILTER_BITS))
    spark = wanted.sparkSession
    words = (wanted.select(bit(F.col(column)).alias("bit"))
             .groupBy(F.shiftright("bit", 6).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("bits")))
    dense = (spark.range(FILTER_BITS // 64).withColumnRenamed("id", "word").join(words, "word", "left")
             .agg(F.array_sort(F.collect_list(F.struct("word", F.coalesce("bits", F.lit(0).cast("long")).alias("bits")))).alias("all"))
             .select(F.col("all")["bits"].alias("bitmap")))
    word = F.get(dense.scalar(), F.shiftright(bit(key), 6).cast("int"))
    return F.getbit(word, bit(key).bitwiseAND(F.lit(63)).cast("int")) == 1
