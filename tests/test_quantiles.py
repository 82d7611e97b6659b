"""Equal-count buckets and in-bucket ranks against a brute-force sort, on tiny, tied and
NULL-holding inputs built here."""

import random

import pytest

from tessera.operators.quantiles import equal_count_buckets
from tessera.plans.profiles import tail_ranks_of


def brute_buckets(values, n):
    vals = sorted(v for v in values if v is not None)
    N = len(vals)
    q, r = divmod(N, n)
    out, pos = [], 0
    for b in range(1, n + 1):
        size = q + 1 if b <= r else q
        if size == 0:
            continue
        chunk = vals[pos:pos + size]
        pos += size
        out.append((b, chunk[0], chunk[-1], size))
    return out


def brute_tail(values, n):
    vals = sorted(v for v in values if v is not None)
    N = len(vals)
    q, r = divmod(N, n)
    sizes = [q + 1 if b <= r else q for b in range(1, n + 1)]
    top = vals[sum(sizes[:-1]):]
    top = sorted(top, reverse=True)
    out = []
    for i, v in enumerate(top):
        rnk = 1 + sum(1 for x in top if x > v)
        dense = 1 + len({x for x in top if x > v})
        out.append((i + 1, v, rnk, dense))
    return out


CASES = [
    ([5], 100), ([1, 1, 1, 1], 3), ([3, 1, 2, None, 2, 2, 9], 4), (list(range(250)), 100),
    ([random.Random(7).randint(0, 20) for _ in range(1013)], 100), ([7] * 40 + [1] * 3, 10),
]


@pytest.mark.parametrize("values,n", CASES)
def test_buckets_match_sorted_cut(spark, values, n):
    df = spark.createDataFrame([(v,) for v in values], "x long")
    got = sorted(tuple(r) for r in equal_count_buckets(df, "x", n).collect())
    assert got == brute_buckets(values, n)


@pytest.mark.parametrize("values,n", CASES)
def test_tail_ranks_match_brute_force(spark, values, n):
    df = spark.createDataFrame([(v,) for v in values], "x long")
    got = tail_ranks_of(df, "x", n).orderBy("row_no").collect()
    want = brute_tail(values, n)
    # Equal values take consecutive row numbers in either order, so compare per row number.
    assert [(r.row_no, r.x, r.rnk, r.dense_rnk) for r in got] == want


def test_tail_ranks_first_query_of_a_fresh_session(data_root):
    """Runs as the first query of a new Spark process, where a lambda-based range
    expression once failed to bind."""
    import os
    import subprocess
    import sys
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    code = ("import sys; sys.path.insert(0, %r)\n"
            "from pyspark.sql import SparkSession\n"
            "spark = SparkSession.builder.master('local[4]').config('spark.ui.enabled', 'false')"
            ".config('spark.sql.shuffle.partitions', '8').getOrCreate()\n"
            "from tessera.plans import profiles\n"
            "print(profiles.tail_ranks(spark, %r).count())\n") % (repo, data_root)
    out = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, timeout=600)
    assert out.returncode == 0, out.stderr[-2000:]
    assert int(out.stdout.strip().splitlines()[-1]) > 0
