"""Packing documents into training sequences by vector best fit.

A sequence has three capacities: tokens, documents, and attention cost (the sum of squared
piece lengths). Pieces are placed from the longest to the shortest, each in the open sequence
that fits it most tightly under all three: by the norm of what would be left, or by the dot
product of what is left with what the piece needs. A document is cut only if it is longer than
a sequence; its pieces are full but for the first.

Pieces of equal length are alike, so the plan is made from the histogram of lengths, which has
at most one entry per token of a sequence. The plan is a short list of runs ("ranks r to s of
length n go to sequences a to b"), in which each piece then looks up its place. All documents
are thus packed as one set, without bringing their pieces together.

Defined results for odd input: null and empty texts are documents of the end token alone;
repeated rows are packed each; ``doc_id`` is carried as it is, null included; strings of
special tokens in a text are ordinary text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tessera.llm.common import read_corpus
from tessera.llm.tokens import encode, load_encoder, vocabulary_path
from tessera.session import Stages, materialize

SEQUENCE_TOKENS = 1024
END_ID = 2


class Capacity(NamedTuple):
    """What one sequence holds. By default only the tokens can bind: no more documents and no
    greater attention cost fit into as many tokens."""

    tokens: int = SEQUENCE_TOKENS
    documents: int = SEQUENCE_TOKENS
    attention: int = SEQUENCE_TOKENS ** 2


class Runs(NamedTuple):
    """A packing plan. Of the pieces of ``length``, those ranked from ``rank`` on go ``each``
    at a time to the sequences from ``sequence`` on, starting at ``offset``."""

    length: np.ndarray
    rank: np.ndarray
    each: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray


def plan_runs(lengths: list[int], counts: list[int], capacity: Capacity = Capacity(), rule: str = "norm",
              weights: tuple[float, float, float] = (1.0, 1.0, 1.0)) -> Runs:
    """Plans ``counts[i]`` pieces of ``lengths[i]``. ``rule`` is "norm" or "dot"; ``weights``
    are those of the three capacities in it."""
    if rule not in ("norm", "dot"):
        raise ValueError(f"unknown rule: {rule}")
    full = np.array(capacity, np.int64)
    scale = np.sqrt(np.array(weights)) / full
    # Open sequences in groups of equal history: what each has left, the first one, how many.
    left, first, many = np.zeros((0, 3), np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    opened, runs = 0, []
    for length, count in sorted(zip(lengths, counts), reverse=True):
        need = np.array([length, 1, length * length], np.int64)
        if (need > full).any():
            raise ValueError(f"no sequence holds a piece of {length} tokens")
        rank = 0
        while rank < count:
            fitting = np.flatnonzero((left >= need).all(axis=1))
            if len(fitting):
                rest = left[fitting] * scale
                score = ((rest - need * scale) ** 2).sum(axis=1) if rule == "norm" else rest @ (need * scale)
                group = fitting[score.argmin()]
            else:
                group, new = len(left), -(-(count - rank) // int((full // need).min()))
                left, first, many = np.vstack([left, full]), np.append(first, opened), np.append(many, new)
                opened += new
            each = min(int((left[group] // need).min()), count - rank)
            used = min(int(many[group]), (count - rank) // each)
            runs.append((length, rank, each, first[group], full[0] - left[group, 0]))
            rank += each * used
            if used < many[group]:  # the others of the group stay as they are
                left, first, many = np.vstack([left, left[group]]), np.append(first, first[group] + used), np.append(many, many[group] - used)
            left[group] -= need * each
            many[group] = used
        open_ = (left > 0).all(axis=1)
        left, first, many = left[open_], first[open_], many[open_]
    return Runs(*np.array(sorted(runs), np.int64).reshape(-1, 5).T)


def cut_pieces(documents: DataFrame, vocabulary: str, length: int, end_id: int) -> DataFrame:
    """Rows of ``doc_id``, ``piece`` (from 0), ``start``, ``length``, ``tokens`` (ids as
    little-endian 32-bit numbers), and ``part`` and ``number``: the input partition and the
    place among its pieces of equal length."""
    with open(vocabulary, "rb") as file:
        ranks = documents.sparkSession.sparkContext.broadcast(file.read())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(ranks.value)
        part = TaskContext.get().partitionId()
        seen = [0] * (length + 1)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.array(encode(encoder, text.as_py()) + [end_id], "<u4")
                start, piece = 0, 0
                while start < len(ids):
                    size = (len(ids) - start) % length or length
                    rows.append((doc_id, piece, start, size, ids[start:start + size].tobytes(), part, seen[size]))
                    seen[size] += 1
                    start, piece = start + size, piece + 1
            columns = zip(*rows) if rows else [[]] * 7
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    names = ["doc_id", "piece", "start", "length", "tokens", "part", "number"]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64()]
    return (documents.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(cut, "doc_id long, piece int, start long, length long, tokens binary, part int, number long"))


def pack_sequences(documents: DataFrame, vocabulary: str, stages: Stages, capacity: Capacity = Capacity(),
                   rule: str = "norm", end_id: int = END_ID) -> DataFrame:
    """One row per piece: ``doc_id``, ``piece``, ``start``, ``length``, ``tokens``, and its
    place: ``sequence_id`` and ``offset``."""
    longest = min(capacity.tokens, int(capacity.attention ** 0.5))
    pieces = materialize(cut_pieces(documents, vocabulary, longest, end_id), stages)
    # Pieces of equal length are ranked through all partitions: a row for each partition and
    # length holds the number of those before.
    before = F.sum("n").over(Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = materialize(pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
                        .select("length", "part", "n", F.coalesce(before, F.lit(0)).alias("before")), stages)
    histogram = parts.groupBy("length").agg(F.sum("n").alias("n")).collect()
    runs = plan_runs([r["length"] for r in histogram], [r["n"] for r in histogram], capacity, rule)

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        length, rank = length.to_numpy(), rank.to_numpy()
        # Runs are sorted by length and rank.
        key = lambda lengths, ranks: (lengths << 44) + ranks
        run = np.searchsorted(key(runs.length, runs.rank), key(length, rank), "right") - 1
        sequence, at = np.divmod(rank - runs.rank[run], runs.each[run])
        return pd.DataFrame({"sequence_id": runs.sequence[run] + sequence, "offset": runs.offset[run] + at * length})

    return (pieces.join(parts.drop("n"), ["length", "part"])
            .withColumn("place", place("length", F.col("before") + F.col("number")))
            .select("doc_id", "piece", "start", "length", "tokens", "place.*"))


def join_sequences(packed: DataFrame) -> DataFrame:
    """The sequences themselves: ``sequence_id``, ``doc_ids`` and ``tokens``."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "tokens")))
    tokens = F.aggregate("pieces", F.lit(b""), lambda all_, p: F.concat(all_, p["tokens"]))
    return packed.groupBy("sequence_id").agg(pieces.alias("pieces")).select(
        "sequence_id", F.col("pieces")["doc_id"].alias("doc_ids"), tokens.alias("tokens"))


def sequence_report(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Where each piece of each document stands, with a checksum of its tokens."""
    packed = pack_sequences(read_corpus(spark, root, "documents"), vocabulary or vocabulary_path(), Stages(spark))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32"), "sequence_id", "offset")
