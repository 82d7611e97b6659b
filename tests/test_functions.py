"""Cleaning expressions on small rows built here, including odd spellings."""

import datetime as dt
import decimal

from pyspark.sql import functions as F

from tessera.functions import id_list, is_none_text, leading_decimal, leading_int, none_to_null, title_words
from tessera.functions import numeric as N
from tessera.functions.dates import period_start, shift_years


def test_none_spellings(spark):
    df = spark.createDataFrame([(None,), ("",), ("  null ",), ("NaN",), ("NULL",), ("x",), (" 0 ",)], "t string")
    got = [r[0] for r in df.select(is_none_text("t")).collect()]
    assert got == [True, True, True, True, True, False, False]
    assert [r[0] for r in df.select(none_to_null("t")).collect()] == [None, None, None, None, None, "x", "0"]


def test_leading_numbers(spark):
    df = spark.createDataFrame([("8.7km",), ("8.7 km",), (" 20KM",), ("13",), ("null",), ("",), (None,), ("km",)],
                               "t string")
    got = [r[0] for r in df.select(leading_decimal("t")).collect()]
    assert got == [decimal.Decimal("8.70"), decimal.Decimal("8.70"), decimal.Decimal("20.00"),
                   decimal.Decimal("13.00"), None, None, None, None]
    dur = spark.createDataFrame([("25mins",), ("25 minutes",), ("25 minute",), ("25",), ("NaN",), ("min",)], "t string")
    assert [r[0] for r in dur.select(leading_int("t")).collect()] == [25, 25, 25, 25, None, None]


def test_id_lists(spark):
    rows = [("2, 6",), ("2,6",), (" 4 , 7 ",), ("3,,",), ("null",), ("NaN",), ("",), (None,), ("1, x, 99, 1",), ("2.5, 3",)]
    df = spark.createDataFrame(rows, "t string")
    got = [r[0] for r in df.select(id_list("t")).collect()]
    assert got == [[2, 6], [2, 6], [4, 7], [3], [], [], [], [], [1, 99, 1], [3]]


def test_title_words(spark):
    df = spark.createDataFrame([("ACADEMY DINOSAUR",), ("o'neil bro-ther",)], "t string")
    assert [r[0] for r in df.select(title_words("t")).collect()] == ["Academy Dinosaur", "O'neil Bro-ther"]


def test_date_helpers(spark):
    df = spark.createDataFrame([(dt.date(2000, 2, 29),), (dt.date(9999, 1, 1),), (dt.date(1985, 6, 1),)], "d date")
    got = [r[0] for r in df.select(shift_years("d", 18)).collect()]
    assert got == [dt.date(2018, 2, 28), dt.date(9999, 1, 1), dt.date(2003, 6, 1)]
    days = spark.createDataFrame([(dt.date(2021, 1, 1),), (dt.date(2021, 1, 7),), (dt.date(2021, 1, 8),),
                                  (dt.date(2020, 12, 31),)], "d date")
    got = [r[0] for r in days.select(period_start("d", dt.date(2021, 1, 1))).collect()]
    assert got == [dt.date(2021, 1, 1), dt.date(2021, 1, 1), dt.date(2021, 1, 8), dt.date(2020, 12, 25)]


def test_exact_rounding(spark):
    from tessera.functions.numeric import ratio_half_even, ratio_half_up
    df = spark.createDataFrame([(1, 8), (201, 200), (-201, 200), (5, 2), (7, 2), (2, 3), (1, 0)], "a long, b long")
    up = [r[0] for r in df.select(ratio_half_up("a", "b", 2, "decimal(12,2)")).collect()]
    assert [str(x) if x is not None else None for x in up] == ["0.13", "1.01", "-1.01", "2.50", "3.50", "0.67", None]
    even = [r[0] for r in df.select(ratio_half_even("a", "b", 0, "bigint")).collect()]
    assert even[3:6] == [2, 4, 1]
    assert F is not None


def _py_id_list(text):
    """The id-list rule in plain Python, as the model the Spark expression must match."""
    import re as _re
    if text is None or text.strip().lower() in ("", "null", "nan"):
        return []
    out = []
    for tok in text.split(","):
        tok = tok.strip(" ")
        if _re.fullmatch(r"[+-]?[0-9]+", tok) and -2**31 <= int(tok) < 2**31:
            out.append(int(tok))
    return out


def test_id_list_matches_python_model(spark):
    from hypothesis import given, settings, strategies as st, HealthCheck
    pieces = st.sampled_from(["1", "2", " 3", "4 ", "12", "007", "-5", "+6", "x", "2.5", "", " ", "null", "NaN",
                              "99", "99999999999"])
    texts = st.one_of(st.none(), st.lists(pieces, max_size=6).map(", ".join), st.lists(pieces, max_size=6).map(",".join))

    @settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
    @given(st.lists(texts, min_size=30, max_size=60))
    def check(batch):
        df = spark.createDataFrame([(t,) for t in batch], "t string")
        got = [r[0] for r in df.select(id_list("t")).collect()]
        assert got == [_py_id_list(t) for t in batch]

    check()


def test_ratios_are_exact_for_large_divisors(spark):
    import random
    random.seed(5)
    pairs = [(5_000_000, 10_000_001), (1, 2), (3, 2), (0, 7)]
    for _ in range(300):
        d = random.randrange(1, 10 ** 12)
        n = d // 2 + d * random.randrange(50)
        pairs += [(n, d), (max(0, n - 1), d), (n + 1, d)]
    df = spark.createDataFrame(pairs, "n long, d long").select("n", "d", N.ratio_half_up("n", "d").alias("up"), N.ratio_half_even("n", "d").alias("even"))
    for n, d, up, even in df.collect():
        q, r = divmod(n, d)
        assert up == q + (2 * r >= d), (n, d)
        assert even == q + (2 * r > d or (2 * r == d and q % 2 == 1)), (n, d)
