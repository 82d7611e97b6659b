"""The trie of conversations, compared with a dictionary of all openings. The turns are made up
for the tests."""

import hashlib
import random
import zlib

import pytest

from tessera.llm.prefix_trie import build_trie, trie_report, turn_lists
from tessera.session import Stages

SCHEMA = "conv_id long, turn long, role string, text string"


def trie_of(conversations: dict[int, tuple]) -> list[tuple]:
    members, children = {}, {}
    for c, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append(c)
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    leaves, saved, out = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        below = children.get(node, [])
        leaves[node] = sum(leaves[b] for b in below) or 1
        saved[node] = sum(saved[b] for b in below) + ((len(members[node]) - 1) * len(node[-1][1]) if node else 0)
        ends = ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
        out.append((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(below),
                    leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=repr)


def made_up(seed: int, n: int) -> list[tuple]:
    """Turns of ``n`` conversations from few texts, so that many openings are shared."""
    rng = random.Random(seed)
    rows = []
    for c in range(n):
        for turn in range(rng.randrange(1, 9)):
            rows.append((c * 7, turn, rng.choice(["user", "assistant", None]) if turn > 2 else "user", rng.choice(["hello", "yes", "no", "", None, "a longer answer"])))
    return rows


def by_turn(rows: list[tuple]) -> dict[int, tuple]:
    out = {}
    for c, _, role, text in sorted(rows, key=lambda r: (r[0], r[1])):
        out.setdefault(c, []).append((role or "", text or ""))
    return {c: tuple(turns) for c, turns in out.items()}


@pytest.mark.parametrize("shard_turns", [100_000, 60, 4])
def test_shards_make_no_difference(spark, shard_turns):
    rows = made_up(1, 120) + [(5000 + i, t, "user", "copy") for i in range(40) for t in range(3)] + [(9999, t, "user", "long") for t in range(150)]
    found = build_trie(turn_lists(spark.createDataFrame(rows, SCHEMA)), Stages(spark), shard_turns).collect()
    assert sorted([tuple(r) for r in found], key=repr) == trie_of(by_turn(rows))


def test_report_shares_openings(spark, tmp_path):
    rows = made_up(2, 60)
    spark.createDataFrame(rows + [(None, 0, "user", "no conversation")], SCHEMA).repartition(3).write.parquet(str(tmp_path / "conversations.parquet"))
    own = by_turn(rows)
    shared = {c: zlib.crc32(str(c).encode()) % 6 for c in own}
    rebuilt = {c: own.get(c - c % 100, ())[:shared[c]] + turns[shared[c]:] for c, turns in own.items()}
    assert () in rebuilt.values()
    assert sorted([tuple(r) for r in trie_report(spark, str(tmp_path)).collect()], key=repr) == trie_of(rebuilt)


def test_turns_without_a_number_come_first(spark):
    rows = [(1, 0, "user", "second"), (1, None, "user", "first one"), (1, 0, "user", "second"), (1, 1, None, None)]
    (found,) = turn_lists(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [t["n_chars"] for t in found["turns"]] == [9, 6, 6, 0]


def test_no_conversations(spark):
    assert build_trie(turn_lists(spark.createDataFrame([], SCHEMA)), Stages(spark)).collect() == []
