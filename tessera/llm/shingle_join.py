"""Similarity join of documents on word shingles, with partition signatures.

Two documents link when the Jaccard similarity of their sets of five-word shingles is at
least 0.8. Such sets differ in few shingles, at most D for their sizes. The shingle domain
is split into more than D parts; D differences can touch only D parts, so at least one
part holds the same shingles in both sets. A signature names the content of one part, and
each set gives the signatures of its first parts, as many as are needed for D + 1 that are
not empty. Linked sets therefore always share a signature: no link is lost, and sets that
only share a passage rarely meet.

Sets of equal size band are compared; a set near the border of its band also gives
signatures for the band pair. Exact copies have one set and are treated as one. Groups that
share a signature are compared inside tasks by short sketches, which rule out most pairs for
certain; the families that remain are compared by their whole sets. Large groups are cut
into blocks, and tasks return the few links that hold a component together, never all pairs. Texts are hashed in 64 bits.

Defined results for odd input: documents without words link with nothing; a document of
fewer than five words is one shingle; rows that repeat a ``doc_id`` each take part; a
component's id is its smallest ``doc_id``, nulls aside.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera.llm.common import read_corpus
from tessera.llm.components import connected_components, spanning_links, worth_joining
from tessera.session import Stages, materialize

SHINGLE_WORDS = 5
# Link when LINK_DEN * intersection >= LINK_NUM * union.
LINK_NUM, LINK_DEN = 80, 100
# Documents in a block; a task compares two blocks.
BLOCK = 1000
# Columns of the incidence matrix held at once.
_COLUMNS = 8192

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_BASE = 0x9E3779B97F4A7C15
_POWERS = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2**64."""
    if not _POWERS or len(_POWERS["up"]) < n:
        size = max(n, 1 << 16)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            powers = np.full(size, base, np.uint64)
            powers[0] = 1
            _POWERS[name] = np.cumprod(powers, dtype=np.uint64)
    return _POWERS["up"], _POWERS["down"]


def _mix(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values evenly."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str | None, width: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's word shingles."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass").translate(_LOWER), np.uint8) if text else np.empty(0, np.uint8)
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = (data != 32) & ((data < 9) | (data > 13))
    edges = np.diff(inside)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    if not len(starts):
        return np.empty(0, np.uint64)
    up, down = _powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)], out=sums[1:])
    words = _mix((sums[ends] - sums[starts]) * down[starts])
    width = min(width, len(words))
    out = np.zeros(len(words) - width + 1, np.uint64)
    for i in range(width):
        out = out * np.uint64(_BASE) + words[i:len(words) - width + 1 + i]
    return np.unique(_mix(out))


def set_id(hashes: np.ndarray) -> int:
    """A 63-bit name of a set; equal sets have equal names."""
    return int(_mix(np.array([np.sum(_mix(hashes), dtype=np.uint64) + np.uint64(len(hashes))], np.uint64))[0] >> np.uint64(1))


def _most_differences(a: int, b: int) -> int:
    """The most elements by which linked sets of these sizes can differ."""
    return (LINK_DEN - LINK_NUM) * (a + b) // (LINK_DEN + LINK_NUM)


def signatures(hashes: np.ndarray) -> np.ndarray:
    """The part signatures of a set, for its size band and the borders it is near."""
    n = len(hashes)
    if not n:
        return np.empty(0, np.int64)
    low = 1 << (n.bit_length() - 1)
    partner = n * LINK_DEN // LINK_NUM  # the largest set that can link
    smallest = -(-n * LINK_NUM // LINK_DEN)
    bands = [(2 * low, _most_differences(2 * low - 1, 2 * low - 1), _most_differences(n, min(partner, 2 * low - 1)))]
    for border in (low, 2 * low):  # pairs with one set below the border and one from it on
        widest = (border - 1) * LINK_DEN // LINK_NUM
        if (n >= border and smallest < border) or (n < border <= partner):
            bands.append((2 * border + 1, _most_differences(border - 1, widest), _most_differences(n, partner if n < border else border - 1)))
    found = []
    for band, most, own in bands:
        parts = (most + 1) * 13 // 10 + (most > 0)
        part = (_mix(hashes + np.uint64(band)) % np.uint64(parts)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        filled, first = np.unique(part[order], return_index=True)
        content = np.add.reduceat(_mix(hashes[order] ^ np.uint64(_BASE)), first)
        if len(filled) <= own:  # too few parts hold anything: the empty ones count as well
            empty = np.setdiff1d(np.arange(parts), filled)
            filled, content = np.concatenate([filled, empty]), np.concatenate([content, np.zeros(len(empty), np.uint64)])
        else:
            filled, content = filled[:own + 1], content[:own + 1]
        found.append(_mix(content + _mix(filled.astype(np.uint64) * np.uint64(1 << 20) + np.uint64(band))))
    return np.concatenate(found).view(np.int64)


def _texts(batch: pa.RecordBatch, at: int) -> Iterator[str | None]:
    return (x.as_py() for x in batch.column(at))


def sketch(hashes: np.ndarray) -> bytes:
    """One bit for about each shingle: whether an odd number of them fall on it. Two sketches
    never differ in more bits than their sets differ in shingles."""
    size = max(8, 1 << len(hashes).bit_length())
    return np.packbits(np.bincount((hashes % np.uint64(size)).astype(np.int64), minlength=size).astype(np.uint8) & 1, bitorder="little").tobytes()


def _folded(bits: int, size: int, to: int) -> int:
    """The sketch of ``size`` bits that its set would have with ``to`` bits."""
    while size > to:
        size //= 2
        bits = (bits >> size) ^ (bits & ((1 << size) - 1))
    return bits


def may_link(sketches: list[bytes], sizes: np.ndarray) -> np.ndarray:
    """Which of these sets may link, as a square matrix; never wrongly false."""
    width = min(map(len, sketches))
    bits = [_folded(int.from_bytes(s, "little"), 8 * len(s), 8 * width) for s in sketches]
    if len(bits) == 2:
        close = (bits[0] ^ bits[1]).bit_count() <= _most_differences(int(sizes[0]), int(sizes[1]))
        return np.array([[False, close], [close, False]])
    signs = np.unpackbits(np.frombuffer(b"".join(b.to_bytes(width, "little") for b in bits), np.uint8).reshape(len(bits), width), axis=1)
    signs = signs.astype(np.float32) * 2 - 1
    close = (8 * width - signs @ signs.T) / 2 <= _most_differences(sizes[:, None], sizes[None, :])
    np.fill_diagonal(close, False)
    return close


def _name_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, sizes, sketches = [], [], []
        for text in _texts(batch, 1):
            hashes = shingles(text)
            sizes.append(len(hashes))
            ids.append(set_id(hashes) if len(hashes) else None)
            sketches.append(sketch(hashes) if len(hashes) else None)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()),
                                          pa.array(sketches, pa.binary())], ["doc_id", "node", "n_shingles", "sketch"])


def _sign_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Signature rows; copies within a task give them once."""
    done: set[int] = set()
    for batch in batches:
        nodes, found, pending = [], [], 0
        for text in _texts(batch, 0):
            hashes = shingles(text)
            node = set_id(hashes)
            if not len(hashes) or node in done:
                continue
            done.add(node)
            found.append(signatures(hashes))
            nodes.append(np.full(len(found[-1]), node))
            pending += len(found[-1])
            if pending > 200_000:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found)), pa.array(np.concatenate(nodes))], ["signature", "node"])
                nodes, found, pending = [], [], 0
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found)), pa.array(np.concatenate(nodes))], ["signature", "node"])


def _shared_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows in order of signature and node, the groups of two or more different nodes,
    cut into blocks. Groups of one block are named after their members, so that the many
    signatures which the same documents share give one group. Holds one block at a time."""
    def rows(group, block, nodes):
        return pa.RecordBatch.from_arrays([pa.array(group, pa.int64()), pa.array(block, pa.int32()), pa.array(nodes, pa.int64())],
                                          ["group", "block", "node"])

    kept_s, kept_n = np.empty(0, np.int64), np.empty(0, np.int64)
    large: tuple[int, int] | None = None  # signature and next block of a group that fills several

    def finished(s, n, last: bool):
        nonlocal large
        first = np.flatnonzero(np.r_[True, s[1:] != s[:-1]]) if len(s) else np.empty(0, np.int64)
        size = np.diff(np.r_[first, len(s)])
        rest = len(s) if last or not len(s) else first[-1]
        out = []
        if len(first) and large and s[0] != large[0]:
            large = None
        for i in np.flatnonzero((size > BLOCK) | ((first == 0) & (large is not None))):
            a, b = first[i], first[i] + size[i]
            block = large[1] if large and s[a] == large[0] else 0
            end = b if last or i < len(first) - 1 else a + (b - a) // BLOCK * BLOCK
            if end > a:
                out.append(rows(np.full(end - a, s[a]), block + np.arange(end - a) // BLOCK, n[a:end]))
                large = (s[a], block + -(-(end - a) // BLOCK))
            size[i] = 0
            if i == len(first) - 1:
                rest = end
        small = (size > 1) & (first < rest)
        if small.any():
            member = np.repeat(small, np.diff(np.r_[first, len(s)]))
            sizes = size[small]
            starts = np.r_[0, np.cumsum(sizes)[:-1]]
            names = _mix(np.add.reduceat(_mix(n[member].view(np.uint64)), starts)).view(np.int64)
            out.append(rows(np.repeat(names, sizes), np.zeros(sizes.sum(), np.int32), n[member]))
        return out, s[rest:], n[rest:]

    for batch in batches:
        s = np.concatenate([kept_s, batch.column(0).to_numpy()])
        n = np.concatenate([kept_n, batch.column(1).to_numpy()])
        new = np.r_[True, (s[1:] != s[:-1]) | (n[1:] != n[:-1])] if len(s) else np.empty(0, bool)
        out, kept_s, kept_n = finished(s[new], n[new], False)
        yield from out
    yield from finished(kept_s, kept_n, True)[0]


def _set_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingles(t) for t in _texts(batch, 0)]
        yield pa.RecordBatch.from_arrays([pa.array([set_id(s) for s in sets], pa.int64()),
                                          pa.array([s.tobytes() for s in sets], pa.binary())], ["node", "hashes"])


def linked(sets: list[np.ndarray]) -> np.ndarray:
    """Which of these sets link, as a square matrix; exact."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, element, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[element] > 1
    owner, element = owner[shared], element[shared]
    common = np.zeros((len(sets), len(sets)))
    if len(element):
        order = np.argsort(element, kind="stable")
        owner, element = owner[order], np.unique(element[order], return_inverse=True)[1]
        for a in range(0, element[-1] + 1, _COLUMNS):
            lo, hi = np.searchsorted(element, [a, a + _COLUMNS])
            incidence = np.zeros((len(sets), min(_COLUMNS, element[-1] + 1 - a)), np.float32)
            incidence[owner[lo:hi], element[lo:hi] - a] = 1
            common += incidence @ incidence.T
    union = sizes[:, None] + sizes[None, :] - common
    return LINK_DEN * common >= LINK_NUM * union


def _links_in_cells(cells: DataFrame, graph: Callable[[pd.DataFrame], np.ndarray]) -> DataFrame:
    """Links ``a``, ``b`` that hold together what ``graph`` connects among the nodes of each
    ``cell``. ``graph`` gets the rows after ``cell`` and ``node`` as arrays. Most cells are
    pairs, too small for a grouped function call each, so tasks go through sorted rows."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = None
        for batch in itertools.chain(batches, [None]):
            rows = kept if batch is None else batch if kept is None else pd.concat([kept, batch], ignore_index=True)
            if rows is None or not len(rows):
                continue
            cell, node, *columns = (rows[c].to_numpy() for c in rows)
            first = np.flatnonzero(np.r_[True, cell[1:] != cell[:-1]])
            ends = np.r_[first[1:], len(cell)] if batch is None else first[1:]
            links = []
            for a, b in zip(first.tolist(), ends.tolist()):
                if b - a > 1:
                    links += [(node[a + i], node[a + j]) for i, j in spanning_links(graph(*[c[a:b] for c in columns]))]
            if links:
                yield pd.DataFrame(links, columns=["a", "b"])
            kept = rows.iloc[first[-1]:].reset_index(drop=True)
    return cells.repartition("cell").sortWithinPartitions("cell").mapInPandas(run, "a long, b long")


def _in_blocks(members: DataFrame, group: str) -> DataFrame:
    """Rows of ``cell`` and ``node`` in which every two nodes of a group meet. A group of
    several blocks has a cell for every pair of blocks."""
    blocks = members.groupBy(group).agg((F.max("block") + 1).alias("blocks"))
    other = F.explode(F.when(F.col("blocks") == 1, F.array(F.lit(0)))
                      .otherwise(F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda j: j != F.col("block"))))
    return (members.join(blocks, group).select(group, "node", "block", other.alias("other"))
            .select(F.xxhash64(group, F.least("block", "other"), F.greatest("block", "other")).alias("cell"), "node"))


def similar_documents(documents: DataFrame, stages: Stages) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``documents``."""
    texts = documents.select("doc_id", "text")
    named = materialize(texts.mapInArrow(_name_sets, "doc_id long, node long, n_shingles long, sketch binary"), stages)
    signed = texts.filter("doc_id is not null").select("text").mapInArrow(_sign_sets, "signature long, node long")
    members = materialize(signed.repartition("signature").sortWithinPartitions("signature", "node")
                          .mapInArrow(_shared_groups, "group long, block int, node long").distinct(), stages)
    sketches = named.filter("node is not null").select("node", "n_shingles", "sketch").dropDuplicates(["node"])
    plausible = _links_in_cells(_in_blocks(members, "group").join(sketches, "node").select("cell", "node", "sketch", "n_shingles"),
                                lambda sketch, n: may_link(list(sketch), n))
    # Links lie within the components of the plausible ones, so each set is sent once.
    families = connected_components(plausible, stages)
    blocks = families.groupBy("root").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    families = materialize(families.join(blocks, "root").select("root", "node", F.pmod(F.hash("node"), F.col("blocks")).alias("block")), stages)

    # One text for each set that is to be compared.
    first = named.filter("doc_id is not null and node is not null").groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    needed = materialize(families.select("node").join(first, "node").select("doc_id").distinct(), stages)
    sets = (texts.filter(worth_joining(F.col("doc_id"), needed, "doc_id")).join(needed, "doc_id", "left_semi").select("text")
            .mapInArrow(_set_rows, "node long, hashes binary").dropDuplicates(["node"]))
    links = _links_in_cells(_in_blocks(families, "root").join(sets, "node").select("cell", "node", "hashes"),
                            lambda hashes: linked([np.frombuffer(h, np.uint64) for h in hashes]))
    roots = connected_components(links, stages)
    smallest = roots.join(first, "node").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    joined = roots.join(smallest, "root").select("node", "component_id")
    components = (first.join(joined, "node", "left")
                  .select("node", F.coalesce("component_id", "doc_id").alias("component_id")))
    return (named.drop("sketch").join(components, "node", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")))


def one_per_group(documents: DataFrame, stages: Stages) -> DataFrame:
    """The documents without near copies: of each component the one with the smallest id
    stays, with its columns unchanged. Rows that repeat this id stay too."""
    found = similar_documents(documents, stages).filter("doc_id != component_id").select("doc_id").distinct()
    return documents.join(found, "doc_id", "left_anti").select(*documents.columns)


def similarity_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document: the size of its shingle set and the id of its group of near copies."""
    return similar_documents(read_corpus(spark, root, "documents"), Stages(spark))
