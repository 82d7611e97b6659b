"""Generic operators against brute-force Python on small rows built here (NULLs,
repeats and ties included)."""

import datetime as dt
import statistics
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from tessera.operators import history as H
from tessera.operators import keys as K
from tessera.operators import profiling as P
from tessera.operators.ranking import keep_max, top_k_per_group

ROWS = [(1, "a", 10), (1, "a", 10), (2, "b", None), (3, None, 7), (3, "b", 7), (4, "c", 12), (4, "c", 3)]
SCHEMA = "k long, s string, x long"


def test_distinct_counts_and_duplicates(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = {r.column_name: (r.rows, r.non_null, r.distinct_values) for r in P.distinct_counts(df).collect()}
    assert got == {"k": (7, 7, 4), "s": (7, 6, 3), "x": (7, 6, 4)}
    summ = P.duplicate_summary(df).first()
    assert (summ.rows, summ.distinct_rows, summ.repeats) == (7, 6, 1)
    dups = P.duplicate_rows(df, 2).collect()
    assert [(r.k, r.s, r.x, r.copies) for r in dups] == [(1, "a", 10, 2)]


def test_frequencies_and_shares(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = {r.s: (r.rows, r.total, r.pct) for r in P.frequency_shares(df, ["s"]).collect()}
    assert got == {"a": (2, 7, Decimal("28.57")), "b": (2, 7, Decimal("28.57")), None: (1, 7, Decimal("14.29")),
                   "c": (2, 7, Decimal("28.57"))}
    ent = {r.s: (r.rows, r.entities) for r in P.rows_and_entities(df, ["s"], "k").collect()}
    assert ent["b"] == (2, 2) and ent["a"] == (2, 1)


def test_summary_stats_brute_force(spark):
    vals = [5, 1, 3, 3, 9, 9, 2, None]
    df = spark.createDataFrame([(v,) for v in vals], "x long")
    r = P.summary_stats(df, "x").first()
    xs = [v for v in vals if v is not None]
    assert r.n == len(xs) and r.min_value == 1 and r.max_value == 9
    assert r.mean == Decimal(str(round(sum(xs) / len(xs) + 1e-12, 2)))
    assert r.median == Decimal("3.00") and r.mode == 3
    assert r.variance == Decimal(str(round(statistics.variance(xs), 2)))
    assert float(r.stddev) == round(statistics.stdev(xs), 2)
    single = P.summary_stats(spark.createDataFrame([(4,)], "x long"), "x").first()
    assert single.stddev is None and single.variance is None
    rng = P.value_range(df, "x").first()
    assert (rng.min_value, rng.max_value, rng.range_value) == (1, 9, 8)
    assert P.trim_outliers(df, "x", 1, 9).count() == 4


def test_keys(spark):
    left = spark.createDataFrame([(1,), (1,), (2,), (None,), (5,)], "k long")
    right = spark.createDataFrame([(1,), (3,), (3,), (5,)], "k long")
    ov = K.key_overlap_counts(left, right, "k").first()
    assert (ov.left_only, ov.right_only, ov.both) == (1, 1, 2)
    kinds = {r.join_kind: (r.rows, r.keys) for r in K.compare_join_kinds(left, right, "k").collect()}
    assert kinds == {"left": (5, 3), "inner": (3, 2)}
    assert sorted(r.k for r in K.orphan_rows_of(left, right, "k").collect() if r.k is not None) == [2]
    mult = {r.rows_per_key: r.keys for r in K.key_multiplicity(left, "k").collect()}
    assert mult == {2: 1, 1: 3}


def test_ranking(spark):
    df = spark.createDataFrame([(1, 5), (1, 7), (1, 7), (2, 1), (3, 7)], "g long, v long")
    assert sorted((r.g, r.v) for r in keep_max(df, "v").collect()) == [(1, 7), (1, 7), (3, 7)]
    top = top_k_per_group(df, ["g"], [F.col("v").desc()], 1, ties="rank")
    assert sorted((r.g, r.v) for r in top.collect()) == [(1, 7), (1, 7), (2, 1), (3, 7)]


def test_history_operators(spark):
    d = dt.date
    hist = spark.createDataFrame([
        (1, 100, d(2000, 1, 1), d(2001, 1, 1)), (1, 90, d(2001, 1, 1), d(2002, 1, 1)),
        (1, 99, d(2002, 1, 1), d(9999, 1, 1)), (2, 50, d(2000, 1, 1), d(2003, 1, 1)),
        (2, 55, d(2003, 1, 1), d(2004, 1, 1)), (3, 70, d(2000, 6, 1), d(9999, 1, 1))],
        "e long, amount long, from_date date, to_date date")
    assert H.current_rows(hist).count() == 2
    ch = {(r.e, r.from_date): (r.previous_amount, r.pct_change) for r in H.period_changes(hist, "e", "amount").collect()}
    assert ch[(1, d(2001, 1, 1))] == (100, Decimal("-10.00")) and ch[(1, d(2002, 1, 1))] == (90, Decimal("10.00"))
    assert ch[(3, d(2000, 6, 1))] == (None, None)
    prev = {r.e: (r.last_amount, r.previous_amount, r.has_left) for r in H.previous_value(hist, "e", "amount").collect()}
    assert prev == {1: (99, 90, False), 2: (55, 50, True), 3: (70, None, False)}
    latest = H.entity_versions(hist, "e", n=2).filter("e = 1").orderBy("version_rank").collect()
    assert [r.amount for r in latest] == [99, 90]
    periods = spark.createDataFrame([(1, "x", d(2000, 6, 1), d(2001, 1, 1)), (1, "y", d(2001, 1, 1), d(9999, 1, 1))],
                                    "e long, tag string, f date, t date")
    sl = hist.select("e", "amount", F.col("from_date").alias("lo"), F.col("to_date").alias("hi"))
    cut = sorted((r.e, r.amount, r.tag, r.lo, r.hi) for r in H.intersect_periods(sl, periods, ["e"], ["tag"]).collect())
    assert cut == [(1, 90, "y", d(2001, 1, 1), d(2002, 1, 1)), (1, 99, "y", d(2002, 1, 1), d(9999, 1, 1)),
                   (1, 100, "x", d(2000, 6, 1), d(2001, 1, 1))]


def test_asof_rows_keep_ties(spark):
    d = dt.date
    ev = spark.createDataFrame([(1, d(2021, 1, 5), "a"), (1, d(2021, 1, 5), "b"), (1, d(2021, 1, 9), "c"),
                                (2, d(2021, 1, 1), "d"), (2, d(2021, 1, 3), "e")], "k long, t date, v string")
    an = spark.createDataFrame([(1, d(2021, 1, 5)), (2, d(2021, 1, 4))], "k long, at date")
    fwd = sorted((r.k, r.v) for r in H.asof_rows(ev, an, "k", F.col("t"), F.col("at"), True).collect())
    back = sorted((r.k, r.v) for r in H.asof_rows(ev, an, "k", F.col("t"), F.col("at"), False).collect())
    assert fwd == [(1, "a"), (1, "b")]
    assert back == [(2, "e")]
    assert Counter(fwd)


def test_overall_pickup_lag_and_unweighted_standing(spark, data_root):
    from tessera.plans import delivery, rentals
    per = delivery.pickup_lag_by_runner(spark, data_root).collect()
    overall = delivery.pickup_lag_by_runner(spark, data_root, by=()).first()
    assert overall.orders == sum(r.orders for r in per)
    inter = rentals.enrich_rentals(spark, data_root)
    aff = rentals.affinity(inter)
    summ = rentals.customer_summary(aff)
    w = {(r.category, r.rentals): r.percentile for r in rentals.standing(aff, summ).collect()}
    u = {(r.category, r.rentals): r.percentile for r in rentals.standing(aff, summ, weighted=False).collect()}
    assert set(w) == set(u) and all(1 <= v <= 100 for v in u.values())
