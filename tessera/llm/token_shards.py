"""Writing token ids in training order.

Texts become one stream of token ids, cut into sequences of equal length. A keyed Feistel
permutation gives each sequence its slot in the training order: it shuffles all sequences
of the corpus without sorting by random numbers, and the same key gives the same order.
Numbers outside the range are permuted again until they fall inside (cycle walking), so
slots are dense.

A shard holds a fixed range of slots, one record of fixed size after the other, so slot s
stands at byte ``(s % SHARD_SEQUENCES) * record_bytes(length)`` of shard
``s // SHARD_SEQUENCES``. Training reads shards in order and resumes anywhere with one seek.
A record is the ids as little-endian 16-bit numbers and a line feed.

Defined results for odd input: null and empty texts add nothing; repeated rows are written
each; the last sequence of an input partition is padded with end-of-text ids.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tessera.llm.common import read_corpus
from tessera.llm.tokens import END_OF_TEXT, encode, load_encoder, vocabulary_path
from tessera.session import Stages, scratch_path

SEQUENCE_TOKENS = 1024
SHARD_SEQUENCES = 8192
KEY = 20240607
_ROUNDS = 4


def record_bytes(length: int = SEQUENCE_TOKENS) -> int:
    return 2 * length + 1


def permute(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """The place of each index under a keyed permutation of ``range(size)``."""
    half = np.uint64(max(1, (max(size - 1, 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)
    out = index.astype(np.uint64)
    walking = np.ones(len(out), bool)
    while walking.any():
        left, right = out[walking] >> half, out[walking] & mask
        for i in range(_ROUNDS):
            x = (right + np.uint64((key + i * 0x9E3779B97F4A7C15) % (1 << 64))) * np.uint64(0xBF58476D1CE4E5B9)
            x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
            left, right = right, left ^ ((x ^ (x >> np.uint64(32))) & mask)
        out[walking] = (left << half) | right
        walking[walking] = out[walking] >= size
    return out.astype(np.int64)


def _slots(index: Column, size: int, key: int) -> Column:
    return F.pandas_udf(lambda i: pd.Series(permute(i.to_numpy(), size, key)), "long")(index)


def cut_sequences(documents: DataFrame, vocabulary: str, length: int) -> DataFrame:
    """Rows of ``part``, ``number`` (from 0 in each part), ``doc_ids`` and ``tokens``."""
    with open(vocabulary, "rb") as file:
        ranks = documents.sparkSession.sparkContext.broadcast(file.read())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(ranks.value)
        part, number = TaskContext.get().partitionId(), 0
        buffer: list[int] = []
        held: list = []  # documents with tokens in the buffer, and where each ends

        def rows(n: int) -> pa.RecordBatch:
            nonlocal number, held
            ids, first = [], 0
            for i in range(n):  # documents that overlap [i * length, (i + 1) * length)
                last = first
                while last < len(held) - 1 and held[last][1] < (i + 1) * length:
                    last += 1
                ids.append([d for d, _ in held[first:last + 1]])
                first = last + (held[last][1] <= (i + 1) * length)
            tokens = np.array(buffer[:n * length], "<u2").reshape(n, length)
            del buffer[:n * length]
            held = [(d, end - n * length) for d, end in held if end > n * length]
            number += n
            return pa.RecordBatch.from_arrays(
                [pa.array([part] * n, pa.int32()), pa.array(range(number - n, number), pa.int64()),
                 pa.array(ids, pa.list_(pa.int64())), pa.array([t.tobytes() for t in tokens], pa.binary())],
                ["part", "number", "doc_ids", "tokens"])

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                if tokens := encode(encoder, text.as_py()):
                    buffer += tokens
                    buffer.append(END_OF_TEXT)
                    held.append((doc_id, len(buffer)))
                    if len(buffer) >= 256 * length:
                        yield rows(len(buffer) // length)
        if buffer:
            buffer += [END_OF_TEXT] * (-len(buffer) % length)
            yield rows(len(buffer) // length)

    return documents.select("doc_id", "text").mapInArrow(cut, "part int, number long, doc_ids array<long>, tokens binary")


# Sequences are stored before they are shuffled. Compressed many at a time they take a quarter less
# room than one by one, as texts share passages.
_STORED = {"compression": "zstd", "parquet.compression.codec.zstd.level": "9", "parquet.page.size": str(4 << 20)}


def _packed(tokens: Column) -> Column:
    """Sequences compressed one by one, for the shuffle."""
    return F.pandas_udf(lambda t: t.map(zlib.compress), "binary")(tokens)


def _unpacked(tokens: Column) -> Column:
    return F.pandas_udf(lambda t: t.map(zlib.decompress), "binary")(tokens)


def write_shards(documents: DataFrame, vocabulary: str, path: str, stages: Stages, length: int = SEQUENCE_TOKENS,
                 shard_sequences: int = SHARD_SEQUENCES, key: int = KEY) -> DataFrame:
    """Writes the shards below ``path``, as files in the order of their names, and returns
    their index: ``slot``, ``shard``, ``offset`` (bytes), ``doc_ids``."""
    stored = scratch_path(documents.sparkSession, "stages")
    cut_sequences(documents, vocabulary, length).write.options(**_STORED).parquet(stored)
    stages.paths.append(stored)
    sequences = documents.sparkSession.read.parquet(stored)
    # Sequences are numbered through: one row for each input partition holds what precedes it.
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = sequences.groupBy("part").agg(F.count("*").alias("n")).select("part", F.coalesce(before, F.lit(0)).alias("before"))
    size = sequences.count()
    placed = (sequences.join(F.broadcast(parts), "part")
              .withColumn("slot", _slots(F.col("before") + F.col("number"), size, key))
              .withColumn("shard", F.floor(F.col("slot") / shard_sequences).cast("int")))
    (placed.select("shard", "slot", _packed(F.col("tokens")).alias("tokens")).repartitionById(max(1, -(-size // shard_sequences)), F.col("shard"))
     .sortWithinPartitions("slot").select(_unpacked(F.col("tokens")).cast("string").alias("value")).write.text(path))
    return placed.select("slot", "shard", ((F.col("slot") % shard_sequences) * record_bytes(length)).alias("offset"), "doc_ids")


def read_records(shard: bytes, length: int = SEQUENCE_TOKENS) -> np.ndarray:
    """The sequences in (a part of) a shard, one row each."""
    return np.frombuffer(shard, np.dtype([("tokens", "<u2", length), ("end", "u1")]))["tokens"]


def shard_report(spark: SparkSession, root: str, vocabulary: str | None = None, path: str | None = None) -> DataFrame:
    """Writes all documents as shards and returns where each sequence stands."""
    return write_shards(read_corpus(spark, root, "documents"), vocabulary or vocabulary_path(),
                        path or scratch_path(spark, "token_shards"), Stages(spark))
