"""Whitening embedding vectors: along each principal direction they get variance 1.

Entries are read on a grid of whole numbers, so that sums over all rows are exact in any
order. Blocks of centred rows are reduced by QR to one small triangular matrix, whose singular
values and right singular vectors (see ``bidiagonal``) give variances and directions without
forming a covariance matrix, which would halve the digits. Each task keeps one triangular
matrix, whatever the number of its rows.

Defined results for odd input: vectors that are null, empty, or hold null or non-finite
entries are left out, as are those whose length is not the commonest one (of equally common
lengths, the greater); entries beyond ``LARGEST`` steps of the grid count as that many;
directions without variance to rounding have no component, so a table of equal vectors gives
no rows; repeated rows count each.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera.llm.bidiagonal import principal_directions
from tessera.llm.common import read_corpus
from tessera.session import Stages, materialize

COMPONENTS = 8
GRID = 1024
ORIGIN = 100000
LARGEST = 1 << 31
# Tasks that merge the triangular matrices of all partitions.
MERGING_TASKS = 16


def complete_vectors(vectors: DataFrame) -> DataFrame:
    """The rows whose ``embedding`` can be used, of the commonest length."""
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    complete = vectors.filter(F.size("embedding") > 0).filter(finite)
    common = complete.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return complete.filter(F.size("embedding") == (common["length"] if common else 0))


def _on_grid(column: pa.Array) -> np.ndarray:
    """The vectors of a batch as rows of whole numbers."""
    entries = column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)
    return np.clip(np.floor(GRID * entries), -LARGEST, LARGEST).astype(np.int64) + ORIGIN


def _blocks(batches: Iterator[pa.RecordBatch], name: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        if batch.num_rows:
            yield batch, _on_grid(batch.column(name))


def _sums(vectors: DataFrame) -> tuple[int, np.ndarray]:
    """The number of vectors and the exact sum of each dimension."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, x in _blocks(batches, "embedding"):
            yield pa.RecordBatch.from_arrays([pa.array([len(x)], pa.int64()), pa.array([x.sum(axis=0)], pa.list_(pa.int64()))], ["n", "sums"])

    per_block = vectors.select("embedding").mapInArrow(add, "n long, sums array<long>")
    rows = (per_block.select("n", F.posexplode("sums").alias("dimension", "sum"))
            .groupBy("dimension").agg(F.sum("n").alias("n"), F.sum("sum").alias("sum")).orderBy("dimension").collect())
    return (rows[0]["n"] if rows else 0), np.array([r["sum"] for r in rows], np.int64)


def _triangle(vectors: DataFrame, mean: np.ndarray) -> np.ndarray:
    """R of the QR factorisation of all centred rows."""
    size = len(mean)

    def merge(blocks: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        triangle = np.zeros((0, size))
        for block in blocks:
            triangle = np.linalg.qr(np.vstack([triangle, block]), mode="r")
        if len(triangle):
            yield pa.RecordBatch.from_arrays([pa.array([triangle.tobytes()], pa.binary())], ["triangle"])

    read = lambda value: np.frombuffer(value).reshape(-1, size)
    reduce_rows = lambda batches: merge(x - mean for _, x in _blocks(batches, "embedding"))
    reduce_triangles = lambda batches: merge(read(v.as_py()) for batch in batches for v in batch.column(0))
    triangles = vectors.select("embedding").mapInArrow(reduce_rows, "triangle binary")
    for tasks in (MERGING_TASKS, 1):
        triangles = triangles.repartition(tasks).mapInArrow(reduce_triangles, "triangle binary")
    whole = np.vstack([read(r["triangle"]) for r in triangles.collect()])
    return np.linalg.qr(np.vstack([whole, np.zeros((size, size))]), mode="r")


def whiten(vectors: DataFrame, stages: Stages, components: int = COMPONENTS) -> tuple[DataFrame, np.ndarray]:
    """``vec_id``, ``whitened`` (an array with an entry for each component) and ``deviation``,
    the squared distance of n times the vector from the sum of all, in steps of the grid; and
    the share of all variance that each component explains."""
    vectors = complete_vectors(vectors)
    n, sums = _sums(vectors)
    mean = sums / max(n, 1)
    variances, directions = principal_directions(_triangle(vectors, mean) / np.sqrt(n), components) if n else (np.zeros(0), np.zeros((0, 0)))
    kept = directions.shape[1]
    scaled = directions / np.sqrt(variances[:kept])
    exact_sums = sums.astype(object)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, x in _blocks(batches, "embedding"):
            # Python's whole numbers: the squares outgrow 64 bits in large tables.
            deviation = ((n * x.astype(object) - exact_sums) ** 2).sum(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array(list((x - mean) @ scaled), pa.list_(pa.float64())), pa.array([str(d) for d in deviation])],
                ["vec_id", "whitened", "deviation"])

    whitened = vectors.select(F.col("vec_id").cast("long"), "embedding").mapInArrow(project, "vec_id long, whitened array<double>, deviation string")
    explained = variances[:kept] / variances.sum() if kept else np.zeros(0)
    return materialize(whitened.withColumn("n", F.lit(n).cast("long")), stages), explained


def identity_error(whitened: DataFrame, components: int) -> float:
    """The largest difference of the covariance of ``whitened`` from the identity."""
    if not components:
        return 0.0
    pairs = list(combinations_with_replacement(range(components), 2))
    found = whitened.agg(*[F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) for i, j in pairs]).first()
    return max(abs(c - (i == j)) for c, (i, j) in zip(found, pairs))


def whitening_report(spark: SparkSession, root: str) -> DataFrame:
    """Per vector and component: the whitened entry, with the share of variance explained and
    the error of the whole. A ``deviation`` beyond 64 bits is null."""
    whitened, explained = whiten(read_corpus(spark, root, "embeddings"), Stages(spark))
    error = identity_error(whitened, len(explained))
    shares = F.array(*[F.lit(float(share)) for share in explained]).cast("array<double>")
    return (whitened.select("vec_id", "n", F.expr("try_cast(deviation as bigint)").alias("deviation"), F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "whitened",
                    F.get(shares, F.col("at")).alias("explained"), F.lit(error).alias("identity_error")))
