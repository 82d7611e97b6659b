"""A trie of conversations: which openings they share, and what a cache of them would save.

Conversations are sequences of turns (role and text). Each different opening is a node. The
distinct sequences are sorted and dealt to tasks as ranges, so a task holds neighbours in the
trie, and an opening that a third of all conversations share is spread over many tasks. Each
task gives its turns dense ids and packs its part of the trie into a double array: the child of
a node by turn t stands at ``BASE[node] + t``, and ``CHECK`` there names the node.

Nodes on the way to the first or last sequence of a task may have members in other tasks too.
Only these are merged over all tasks; every other node is whole where it is.

Turns travel as two 64-bit hashes and a length, not as texts. The ids of the conversations that
end at a node are hashed in blocks of bounded size, one after the other.

Defined results for odd input: null roles and texts are empty; turns come by number, nulls
first, those of equal number by role and hash; rows without a conversation id are left out;
repeated rows are turns of their own; a conversation without turns is a member of the root only.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tessera.llm.common import read_corpus
from tessera.session import Stages, materialize

# Turns that one task packs, on average.
SHARD_TURNS = 100_000
# Conversation ids that are joined to one string at a time.
ID_BLOCK = 1 << 16
GROUP = 100
MOST_SHARED = 5

_NODE = ("shard int, node long, depth long, edge string, key string, parent_key string, at_edge boolean, n_convs long, conv_id long, "
         "parent_conv_id long, n_children long, n_leaves long, saved_tokens long, n_chars long, ends_sha256 string")


def turn_lists(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``turns``, its turns in order as structs of two hashes and a length."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct(F.col("turn").isNotNull(), "turn", role.alias("role"), F.xxhash64(F.lit(1), role, text).alias("a"),
                    F.xxhash64(F.lit(2), role, text).alias("b"), F.length(text).alias("n_chars"))
    return (turns.filter("conv_id is not null").select("conv_id", turn.alias("turn")).groupBy("conv_id")
            .agg(F.array_sort(F.collect_list("turn")).alias("turns"))
            .select("conv_id", F.transform("turns", lambda t: F.struct(t["a"], t["b"], t["n_chars"])).alias("turns")))


def share_openings(conversations: DataFrame) -> DataFrame:
    """Gives each conversation the opening of the first one of its hundred: 0 to 5 turns, by a
    checksum of its id, in place of as many of its own."""
    shared = (F.crc32(F.col("conv_id").cast("string")) % (MOST_SHARED + 1)).cast("int")
    openings = (conversations.filter(F.col("conv_id") % GROUP == 0)
                .select(F.col("conv_id").alias("opener"), F.slice("turns", 1, MOST_SHARED).alias("opening")))
    own = F.slice("turns", shared + 1, F.greatest(F.size("turns"), F.lit(1)))
    opening = F.slice(F.coalesce("opening", F.slice("turns", 1, 0)), F.lit(1), shared)
    return (conversations.withColumn("opener", F.col("conv_id") - F.col("conv_id") % GROUP).join(openings, "opener", "left")
            .select("conv_id", F.concat(opening, own).alias("turns")))


def _distinct_sequences(conversations: DataFrame) -> DataFrame:
    """``turns``, and for blocks of the conversations with just these their number, the least
    id, and all ids as text in numerical order."""
    return (conversations.groupBy("turns", F.floor(F.col("conv_id") / ID_BLOCK).alias("block"))
            .agg(F.sort_array(F.collect_list("conv_id")).alias("ids"))
            .select("turns", "block", F.size("ids").cast("long").alias("n"), F.col("ids")[0].alias("first"),
                    F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids")))


def pack_double_array(codes: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """``BASE``, ``CHECK`` (-1 where free) and for each depth the slots of the nodes at which
    the sequences of ``codes`` stand; sequences that have ended are left out of a depth.

    The root has slot 0. Nodes are packed depth by depth, those with most children first; a
    node with one child takes any free slot for it.
    """
    lengths = np.array([len(c) for c in codes])
    base, check = np.zeros(1024, np.int64), np.full(1024, -1, np.int64)
    check[0] = 0
    state, alive, depths = np.zeros(len(codes), np.int64), np.arange(len(codes)), [np.zeros(len(codes), np.int64)]
    free = slot = 1  # no slot before ``free`` is free; siblings are placed from ``slot`` on

    def reach(last: int) -> None:
        nonlocal base, check
        if last >= len(check):
            base, check = np.append(base, np.zeros(last, np.int64)), np.append(check, np.full(last, -1, np.int64))

    while True:
        depth = len(depths) - 1
        going = lengths[alive] > depth
        alive, state = alive[going], state[going]
        if not len(alive):
            return base, check, depths
        code = np.array([codes[i][depth] for i in alive])
        edges = np.unique(np.stack([state, code], axis=1), axis=0)
        parents, starts, fans = np.unique(edges[:, 0], return_index=True, return_counts=True)
        for i in np.flatnonzero(fans > 1)[np.argsort(-fans[fans > 1], kind="stable")]:
            children = edges[starts[i]:starts[i] + fans[i], 1]
            while True:  # the next place where all children find a free slot
                wanted = slot - children[0] + children
                reach(int(wanted[-1]))
                if (check[wanted] < 0).all():
                    break
                slot += 1
            base[parents[i]] = slot - children[0]
            check[wanted] = parents[i]
        single = np.flatnonzero(fans == 1)
        span, slots = 64, []
        while len(slots) < len(single):
            span *= 2
            reach(free + span)
            slots = free + np.flatnonzero(check[free:free + span] < 0)[:len(single)]
        if len(single):
            base[parents[single]] = slots - edges[starts[single], 1]
            check[slots] = parents[single]
            free = int(slots[-1]) + 1
        state = base[state] + code
        depths.append(state)


def _trie_of(shard: int, turns: list[np.ndarray], n: np.ndarray, first: np.ndarray, ends: list[str]) -> pd.DataFrame:
    """The nodes of one shard's sequences, which are distinct and sorted."""
    lengths = np.array([len(t) for t in turns])
    every = np.concatenate(turns) if lengths.sum() else np.zeros((0, 3), np.int64)
    _, chosen, dense = np.unique(every[:, :2], axis=0, return_index=True, return_inverse=True)
    codes = np.split(dense.reshape(-1), np.cumsum(lengths)[:-1])
    base, check, depths = pack_double_array(codes)

    size = len(check)
    n_convs, conv_id, chars, depth_of = np.zeros(size, np.int64), np.full(size, np.iinfo(np.int64).max), np.zeros(size, np.int64), np.zeros(size, np.int64)
    ends_at, alive, levels = {}, np.arange(len(turns)), []
    for depth, state in enumerate(depths):
        alive = alive[lengths[alive] >= depth]
        np.add.at(n_convs, state, n[alive])
        np.minimum.at(conv_id, state, first[alive])
        depth_of[state] = depth
        if depth:
            chars[state] = every[chosen[[codes[i][depth - 1] for i in alive]], 2]
        ends_at.update((int(s), ends[i]) for s, i in zip(state, alive) if lengths[i] == depth)
        levels.append(np.unique(state))

    # The way to the first and to the last sequence: these nodes may go on in other shards.
    edge, key = {0: ""}, {0: ""}
    for name, i in (("first", 0), ("last", len(turns) - 1)):
        node, path = 0, b""
        for depth in range(lengths[i]):
            node = int(base[node] + codes[i][depth])
            path = hashlib.blake2b(path + turns[i][depth, :2].tobytes(), digest_size=16).digest()
            edge[node], key[node] = ("" if node in edge else name), path.hex()
    at_edge = np.zeros(size, bool)
    at_edge[list(edge)] = True

    # Sums over subtrees, from the deepest nodes up. Edge nodes are summed later, over all
    # shards: here they only gather what hangs on them.
    children, leaves, saved = np.zeros(size, np.int64), np.zeros(size, np.int64), np.zeros(size, np.int64)
    for nodes in reversed(levels):
        whole = nodes[~at_edge[nodes]]
        leaves[whole] += children[whole] == 0
        saved[whole] += (n_convs[whole] - 1) * chars[whole]
        for total, value in ((children, 1), (leaves, leaves[whole]), (saved, saved[whole])):
            np.add.at(total, check[whole], value)

    nodes = np.flatnonzero(check >= 0)
    parents = check[nodes]
    return pd.DataFrame({
        "shard": shard, "node": nodes, "depth": depth_of[nodes], "edge": [edge.get(v) for v in nodes.tolist()],
        "key": [key.get(v) for v in nodes.tolist()], "parent_key": [key.get(v) if u else None for u, v in zip(nodes.tolist(), parents.tolist())],
        "at_edge": at_edge[nodes], "n_convs": n_convs[nodes], "conv_id": conv_id[nodes], "parent_conv_id": conv_id[parents],
        "n_children": children[nodes], "n_leaves": leaves[nodes], "saved_tokens": saved[nodes], "n_chars": chars[nodes],
        "ends_sha256": [ends_at.get(v) for v in nodes.tolist()]})


def _pack_shard(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Packs the sequences of a partition, which come sorted, in blocks of their members."""
    turns, n, first, ends, last = [], [], [], [], None
    for batch in batches:
        for path, count, least, ids in zip(batch["path"], batch["n"], batch["first"], batch["ids"]):
            if path == last:
                n[-1] += count
                first[-1] = min(first[-1], least)
                ends[-1].update(b",")
            else:
                turns.append(np.frombuffer(path, ">i8").astype(np.int64).reshape(-1, 3))
                n.append(count)
                first.append(least)
                ends.append(hashlib.sha256())
                last = path
            ends[-1].update(ids.encode())
    if turns:
        yield _trie_of(TaskContext.get().partitionId(), turns, np.array(n), np.array(first), [e.hexdigest() for e in ends])


def _merge_edges(nodes: DataFrame, stages: Stages) -> DataFrame:
    """The nodes that may have members in several shards, with their totals over all of them
    and ``shards``, those in which they stand."""
    edges = nodes.filter("at_edge")
    merged = edges.groupBy("key").agg(
        F.max("parent_key").alias("parent_key"), F.max("depth").alias("depth"), F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id"),
        F.max("n_chars").alias("n_chars"), F.max("ends_sha256").alias("ends_sha256"), F.min("shard").alias("owner"), F.sum("n_children").alias("others"))
    below = merged.filter("parent_key is not null").groupBy(F.col("parent_key").alias("key")).agg(F.count("*").alias("edge_children"))
    merged = materialize(merged.join(below, "key", "left").withColumn("n_children", F.col("others") + F.coalesce("edge_children", F.lit(0))), stages)
    # One of its shards counts a node itself. Below a node lie, in each shard, the deeper nodes
    # on the same way, and on both ways if it stands before they part.
    itself = F.col("shard") == F.col("owner")
    counted = edges.select("shard", "key", "edge", "n_leaves", "saved_tokens").join(
        merged.select("key", "owner", "depth", "n_convs", "n_chars", "n_children"), "key").select(
        "shard", "key", "edge", "depth",
        (F.col("n_leaves") + (itself & (F.col("n_children") == 0)).cast("long")).alias("leaves"),
        (F.col("saved_tokens") + F.when(itself, (F.col("n_convs") - 1) * F.col("n_chars")).otherwise(0)).alias("saved"))
    deeper = lambda *by: Window.partitionBy(*by).orderBy(F.desc("depth")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    below = lambda c: F.when(F.col("edge") == "", F.sum(c).over(deeper("shard"))).otherwise(F.sum(c).over(deeper("shard", "edge")))
    totals = (counted.select("key", below("leaves").alias("leaves"), below("saved").alias("saved"))
              .groupBy("key").agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens")))
    parents = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    return merged.join(totals, "key").join(parents, "parent_key", "left")


def build_trie(conversations: DataFrame, stages: Stages, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """The nodes of the trie of ``conversations`` (``conv_id``, ``turns``), one row each."""
    # Big-endian bytes without a sign sort as the numbers they are made of.
    path = F.aggregate("turns", F.lit(b""), lambda all_, t: F.concat(all_, *[F.unhex(F.lpad(F.hex(t[c].cast("long")), 16, "0")) for c in ("a", "b", "n_chars")]))
    sequences = materialize(_distinct_sequences(conversations).withColumn("path", path).drop("turns"), stages)
    turns = sequences.agg(F.sum(F.length("path") / 24)).first()[0] or 0
    nodes = materialize(sequences.repartitionByRange(int(turns // shard_turns) + 1, "path").sortWithinPartitions("path", "block")
                        .mapInPandas(_pack_shard, _NODE), stages)
    merged = materialize(_merge_edges(nodes, stages), stages)

    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    whole = nodes.filter("not at_edge")
    # A node below an edge node learns its parent's least member from the merged totals, shard
    # by shard, so that the many children of a common opening are not sent to one task.
    in_shards = nodes.filter("at_edge").select("shard", "key").join(merged.select("key", "conv_id"), "key").select(
        "shard", F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    below_edges = whole.filter("parent_key is not null").drop("parent_conv_id").join(in_shards, ["shard", "parent_key"])
    found = (whole.filter("parent_key is null").select(columns).unionByName(below_edges.select(columns)).unionByName(merged.select(columns)))
    return found.withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)))


def trie_report(spark: SparkSession, root: str) -> DataFrame:
    """The trie of all conversations after those of each hundred share openings."""
    stages = Stages(spark)
    lists = materialize(turn_lists(read_corpus(spark, root, "conversations")), stages)
    return build_trie(share_openings(lists), stages)
