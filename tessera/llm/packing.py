"""Packing documents into training batches through optimal length buckets.

Documents are cut into segments of at most ``max_length`` tokens. All segments of a bucket
are padded to its longest length. Dynamic programming over the histogram of all lengths
chooses the bucket boundaries that need the least padding; the histogram has at most
``max_length`` entries, however many documents there are. Inside a bucket, segments fill
batches of at most ``batch_tokens`` padded tokens.

Buckets are dealt to tasks in groups of about ``GROUP_ROWS`` segments, so one bucket may
hold most of the corpus; only the last batch of a group can be short.

Defined results for odd input: null and empty texts have no tokens and no segment; repeated
rows are packed each; ``doc_id`` is carried as it is, null included.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tessera.llm.common import read_corpus
from tessera.llm.tokens import encode, load_encoder, vocabulary_path
from tessera.session import Stages, materialize

MAX_LENGTH = 8192
BATCH_TOKENS = 65536
BUCKETS = 16
GROUP_ROWS = 2000


def best_boundaries(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """The at most ``buckets`` boundaries (the last is the greatest length) that minimise
    the padded total of ``counts[i]`` segments of ``lengths[i]``, in rising order."""
    n = len(lengths)
    if not n:
        return []
    below = np.concatenate([[0], np.cumsum(counts)]).astype(np.float64)
    # cost[j]: least padded total of the first j lengths with the buckets so far
    cost = np.concatenate([[0.0], lengths * below[1:]])
    choice = [np.zeros(n + 1, np.int64)]
    for _ in range(min(buckets, n) - 1):
        better, start = cost.copy(), np.zeros(n + 1, np.int64)
        for j in range(1, n + 1):
            totals = cost[:j] + lengths[j - 1] * (below[j] - below[:j])
            start[j] = totals.argmin()
            better[j] = totals[start[j]]
        cost = better
        choice.append(start)
    out, j = [], n
    for start in reversed(choice):
        if j:
            out.append(int(lengths[j - 1]))
            j = start[j]
    return out[::-1]


def count_tokens(texts: DataFrame, vocabulary: str) -> DataFrame:
    """Replaces ``text`` by its number of tokens, ``n_tokens``."""
    with open(vocabulary, "rb") as file:
        ranks = texts.sparkSession.sparkContext.broadcast(file.read())

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = load_encoder(ranks.value)
        for batch in batches:
            yield pd.Series([len(encode(encoder, text)) for text in batch], dtype="int64")

    return texts.withColumn("n_tokens", count("text")).drop("text")


def pack(documents: DataFrame, vocabulary: str, stages: Stages, max_length: int = MAX_LENGTH,
         batch_tokens: int = BATCH_TOKENS, buckets: int = BUCKETS) -> DataFrame:
    """One row per segment: ``doc_id``, ``segment`` (from 0), ``start`` (its first token),
    ``n_tokens``, ``bucket_length`` (what it is padded to) and ``batch_id``."""
    if batch_tokens < max_length:
        raise ValueError("a batch must hold the longest segment")
    counted = materialize(count_tokens(documents.select("doc_id", "text"), vocabulary), stages)
    segment = F.explode(F.sequence(F.lit(0), F.ceil(F.col("n_tokens") / max_length).cast("int") - 1))
    segments = (counted.filter("n_tokens > 0").select("doc_id", F.col("n_tokens").alias("total"), segment.alias("segment"))
                .withColumn("start", F.col("segment").cast("long") * max_length)
                .withColumn("n_tokens", F.least(F.col("total") - F.col("start"), F.lit(max_length).cast("long"))).drop("total"))
    histogram = sorted(segments.groupBy("n_tokens").count().collect())
    lengths = np.array([r[0] for r in histogram], np.int64)
    counts = np.array([r[1] for r in histogram], np.int64)
    boundaries = best_boundaries(lengths, counts, buckets)
    if not boundaries:
        boundaries = [max_length]
    # For each bucket its boundary, the segments a batch holds, and the groups it is dealt to.
    of = np.searchsorted(boundaries, lengths)
    groups = [max(1, -(-int(counts[of == b].sum()) // GROUP_ROWS)) for b in range(len(boundaries))]
    per_bucket = lambda values: F.array(*[F.lit(int(v)).cast("long") for v in values])[F.col("bucket")]
    bucket = F.size(F.filter(F.array(*[F.lit(b) for b in boundaries]), lambda b: b < F.col("n_tokens")))
    dealt = (segments.withColumn("bucket", bucket)
             .withColumn("group", F.pmod(F.xxhash64("doc_id", "segment", "n_tokens", F.spark_partition_id()), per_bucket(groups))))
    place = F.row_number().over(Window.partitionBy("bucket", "group").orderBy("n_tokens", "doc_id", "segment")) - 1
    batch = F.floor(place / per_bucket(batch_tokens // b for b in boundaries)).cast("long")
    return (dealt.withColumn("batch", batch)
            .select("doc_id", "segment", "start", "n_tokens", per_bucket(boundaries).alias("bucket_length"),
                    (F.shiftleft(F.col("bucket").cast("long"), 52) + F.shiftleft(F.col("group"), 12) + F.col("batch")).alias("batch_id")))


def packing_report(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """The packing plan of all documents."""
    return pack(read_corpus(spark, root, "documents"), vocabulary or vocabulary_path(), Stages(spark))
