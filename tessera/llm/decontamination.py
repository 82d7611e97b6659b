"""Benchmark decontamination: finds test questions and answers inside documents.

Every run of ten consecutive words of a benchmark item is a window (an item of fewer
words is one window by itself). All windows go into one Aho-Corasick automaton, which
reads each document once, so the cost does not depend on the number of items. Words are
compared without case and punctuation; matches are mapped back to the original text.

The automaton lives in the memory of each Python worker. ``WINDOWS_PER_AUTOMATON``
bounds it: a larger benchmark is split into several automata, each reading the documents
in turn, and the matches are united.

Defined results for odd input: a null or empty text has no words and no hits; items
without words match nothing; repeated items and documents each count; ``doc_id`` is
carried as it is, null included.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera.llm.common import read_corpus

WINDOW_WORDS = 10
# About 65 trie nodes a window: some 150 MB for a full automaton.
WINDOWS_PER_AUTOMATON = 50_000

# Digits, small letters and every byte of a non-ASCII character belong to words.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
              for b in range(256))
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words_of(text: str | None) -> list[bytes]:
    """The words of a text as lower-case UTF-8."""
    return text.encode("utf-8", "surrogatepass").translate(_FOLD).split() if text else []


def _framed(words: list[bytes]) -> str:
    """Words between single spaces, one character per byte, so that a match of a framed
    window begins and ends at word borders."""
    return (b" " + b" ".join(words) + b" ").decode("latin-1")


def _windows(items: Iterator, width: int) -> dict[str, tuple[int, set[int]]]:
    """Framed window -> (its number of words, ids of the items that hold it)."""
    found: dict[str, tuple[int, set[int]]] = {}
    for item_id, text in items:
        words = words_of(text)
        for i in range(max(1, len(words) - width + 1)):
            part = words[i:i + width]
            if part:  # passages of items without an id count as hits, but name no item
                found.setdefault(_framed(part), (len(part), set()))[1].update([] if item_id is None else [item_id])
    return found


def _automaton(windows: dict[str, tuple[int, set[int]]]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for window, found in windows.items():
        automaton.add_word(window, found)
    automaton.make_automaton()
    return automaton


def _scan(text: str | None, automaton: ahocorasick.Automaton) -> tuple[int, list, list]:
    """Number of words, covered word ranges [first, end) without overlap, ids found."""
    words = words_of(text)
    if not words or not len(automaton):
        return len(words), [], []
    ids: set[int] = set()
    ranges: list[list[int]] = []
    ends = None
    for at, (n, found) in automaton.iter(_framed(words)):
        if ends is None:
            ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
        last = int(np.searchsorted(ends, at))
        ids |= found
        ranges.append([last - n + 1, last + 1])
    return len(words), _united(ranges), sorted(ids)


def _united(ranges: list) -> list[list[int]]:
    out: list[list[int]] = []
    for a, b in sorted(map(list, ranges)):
        if out and a <= out[-1][1]:
            out[-1][1] = max(out[-1][1], b)
        else:
            out.append([a, b])
    return out


_SCANNED = "n_words long, ranges array<array<int>>, items array<long>"


def _scanner(shared):
    @F.pandas_udf(_SCANNED)
    def scan(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        automaton = _automaton(shared.value)
        for batch in texts:
            yield pd.DataFrame([_scan(t, automaton) for t in batch], columns=["n_words", "ranges", "items"])
    return scan


def _character_spans(texts: pd.Series, ranges: pd.Series) -> pd.Series:
    """Word ranges as character offsets of the original text."""
    def spans(text, found):
        if found is None or not len(found):
            return []
        at = [m.span() for m in _WORD.finditer(text)]
        return [{"start": at[a][0], "end": at[b - 1][1]} for a, b in _united(found)]
    return pd.Series([spans(t, r) for t, r in zip(texts, ranges)])


def find_passages(documents: DataFrame, benchmark: DataFrame, text: str = "text", width: int = WINDOW_WORDS) -> DataFrame:
    """Adds ``contamination`` to every document: ``n_words``, ``n_hit`` (words inside a
    benchmark window), ``items`` (ids of items with a window here) and ``ranges`` (the
    covered word ranges). One pass over the documents, without a shuffle."""
    rows = benchmark.select("item_id", "text").toLocalIterator()
    windows = list(_windows(rows, width).items())
    blocks = [dict(windows[i:i + WINDOWS_PER_AUTOMATON])
              for i in range(0, max(1, len(windows)), WINDOWS_PER_AUTOMATON)]
    context = documents.sparkSession.sparkContext
    parts = [f"__scan{i}" for i in range(len(blocks))]
    out = documents.select("*", *[_scanner(context.broadcast(b))(F.col(text)).alias(p) for b, p in zip(blocks, parts)])
    ranges = F.array_sort(F.concat(*[F.col(p)["ranges"] for p in parts]))
    # Ranges in order of their start: count what each adds beyond the furthest end so far.
    covered = F.aggregate(
        ranges, F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n")),
        lambda s, r: F.struct(F.greatest(s["end"], r[1]).alias("end"),
                              (s["n"] + F.greatest(F.lit(0), r[1] - F.greatest(s["end"], r[0]))).alias("n")),
        lambda s: s["n"])
    return out.select(
        *[documents[c] for c in documents.columns],
        F.struct(F.col(parts[0])["n_words"].alias("n_words"), covered.alias("n_hit"),
                 F.array_distinct(F.concat(*[F.col(p)["items"] for p in parts])).alias("items"),
                 ranges.alias("ranges")).alias("contamination"))


def passage_offsets(found: DataFrame, text: str = "text") -> DataFrame:
    """Adds ``passages`` to the result of :func:`find_passages`: the character offsets of
    benchmark passages in the original text, for cutting or showing them."""
    spans = F.pandas_udf(_character_spans, "array<struct<start: int, end: int>>")
    return found.withColumn("passages", spans(F.col(text), F.col("contamination")["ranges"]))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """The documents that hold no benchmark window, with their columns unchanged."""
    found = find_passages(documents, benchmark, width=width)
    return found.filter(F.col("contamination")["n_hit"] == 0).select(*documents.columns)


def contamination_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its words, how many lie in benchmark passages, the number of items
    found, a digest of their ids, and whether the document is contaminated."""
    found = find_passages(read_corpus(spark, root, "documents").select("doc_id", "text"),
                          read_corpus(spark, root, "benchmark"))
    c = F.col("contamination")
    ids = F.array_join(F.sort_array(F.transform(c["items"], lambda i: i.cast("string"))), ",")
    return found.select("doc_id", c["n_words"].alias("n_words"), c["n_hit"].alias("n_hit"),
                        F.size(c["items"]).cast("long").alias("n_items"), F.sha2(ids, 256).alias("items_sha256"),
                        (c["n_hit"] > 0).alias("contaminated"))
