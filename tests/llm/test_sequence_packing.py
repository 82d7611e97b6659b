"""Packing documents into sequences, compared with the tokenizer itself and with a plain count."""

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tessera.llm.sequence_packing import Capacity, Runs, join_sequences, pack_sequences, plan_runs, sequence_report
from tessera.llm.tokens import vocabulary_path
from tessera.session import Stages


def placed(runs: Runs, counts: dict[int, int]) -> dict[int, list[tuple[int, int]]]:
    """The (offset, length) of each piece by sequence, written out piece by piece."""
    out = defaultdict(list)
    for i, length in enumerate(runs.length):
        last = i + 1 == len(runs.length) or runs.length[i + 1] != length
        for rank in range(runs.rank[i], counts[length] if last else runs.rank[i + 1]):
            sequence, at = divmod(rank - runs.rank[i], runs.each[i])
            out[int(runs.sequence[i] + sequence)].append((int(runs.offset[i] + at * length), int(length)))
    return out


@pytest.mark.parametrize("rule", ["norm", "dot"])
@pytest.mark.parametrize("capacity", [Capacity(), Capacity(1024, 3), Capacity(1024, 64, 300_000)])
def test_every_sequence_keeps_all_capacities(rule, capacity):
    lengths = np.random.default_rng(5).integers(1, 500, 3000)
    counts = Counter(int(n) for n in lengths)
    sequences = placed(plan_runs(list(counts), list(counts.values()), capacity, rule), counts)
    assert Counter(n for pieces in sequences.values() for _, n in pieces) == counts
    for pieces in sequences.values():
        pieces.sort()
        assert [at for at, _ in pieces] == [sum(n for _, n in pieces[:i]) for i in range(len(pieces))]
        assert sum(n for _, n in pieces) <= capacity.tokens and len(pieces) <= capacity.documents
        assert sum(n * n for _, n in pieces) <= capacity.attention


def test_sequences_are_nearly_full():
    lengths = np.random.default_rng(6).gamma(2, 150, 5000).astype(int).clip(1, 1024)
    counts = Counter(int(n) for n in lengths)
    sequences = placed(plan_runs(list(counts), list(counts.values())), counts)
    assert len(sequences) <= -(-int(lengths.sum()) // 1024) + 2


def test_the_plan_does_not_grow_with_the_number_of_documents():
    lengths, counts = list(range(1, 1025)), [1_000_000_007] * 1024
    assert len(plan_runs(lengths, counts).length) < 10_000


def test_a_piece_that_fits_nowhere_is_an_error():
    with pytest.raises(ValueError):
        plan_runs([100], [1], Capacity(1024, 8, 5000))


TEXTS = [None, "", "One short text.", "One short text.", "<|endoftext|> as a word", "Grün ça 漢字 " * 40, "word " * 5000, "x" * 1022, "a b" * 512]


def test_report_agrees_with_the_tokenizer(spark, tmp_path):
    rows = [(i, t, "en", "s", 0) for i, t in enumerate(TEXTS)]
    (spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
     .repartition(3).write.parquet(str(tmp_path / "documents.parquet")))
    found = sorted(sequence_report(spark, str(tmp_path)).collect())
    tokenizer = Tokenizer.from_file(os.path.join(os.path.dirname(vocabulary_path()), "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    want = []
    for i, text in enumerate(TEXTS):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        sizes = [1024] * (len(ids) // 1024)
        if len(ids) % 1024:
            sizes.insert(0, len(ids) % 1024)
        start = 0
        for piece, size in enumerate(sizes):
            want.append((i, piece, start, size, zlib.crc32(np.array(ids[start:start + size], "<u4").tobytes())))
            start += size
    assert [tuple(r)[:5] for r in found] == want
    ends = defaultdict(int)
    for r in sorted(found, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends[r["sequence_id"]]
        ends[r["sequence_id"]] += r["length"]
    assert max(ends.values()) <= 1024


def test_sequences_can_be_put_together(spark):
    # A second column named like one of the result is left aside.
    documents = spark.createDataFrame([(1, "a b c", 9), (None, "d e", 9), (3, None, 9)], "doc_id long, text string, length int")
    packed = pack_sequences(documents, vocabulary_path(), Stages(spark))
    (only,) = join_sequences(packed).collect()
    assert len(only["tokens"]) == 4 * packed.agg({"length": "sum"}).first()[0]
    assert set(only["doc_ids"]) == {1, None, 3}


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert pack_sequences(empty, vocabulary_path(), Stages(spark)).count() == 0
