"""Laws that hold whatever the data: payments stay inside their segment, bucket sizes
differ by at most one, and results do not depend on how the input files are split."""

import os
import random

import pytest
from hypothesis import HealthCheck, given, settings, strategies as st
from pyspark.sql import functions as F

from tessera.operators.quantiles import equal_count_buckets
from tessera.plans import delivery, loyalty, subscriptions
from tessera.sources import SCHEMAS
from tests.compare import spark_rows


def test_payments_stay_inside_segments(spark, data_root):
    import datetime as dt
    ev = subscriptions.events(spark.read.parquet(os.path.join(data_root, "subscriptions.parquet")))
    segs = subscriptions.segments(ev, dt.date(2020, 12, 31))
    pays = subscriptions.payment_schedule(segs)
    joined = pays.join(segs, ["customer_id", "plan_id", "start_date"])
    assert joined.filter((F.col("payment_date") < F.col("start_date")) |
                         (F.col("payment_date") > F.col("end_date"))).count() == 0
    assert pays.count() == joined.count()
    ledger = subscriptions.payment_ledger(spark, data_root)
    per = ledger.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"), F.max("payment_order").alias("m"))
    assert per.filter(F.col("n") != F.col("m")).count() == 0


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.integers(min_value=-5, max_value=40), min_size=1, max_size=300), st.integers(1, 30))
def test_bucket_sizes_differ_by_at_most_one(spark, values, n):
    df = spark.createDataFrame([(v,) for v in values], "x long")
    rows = equal_count_buckets(df, "x", n).collect()
    sizes = [r.size for r in rows]
    assert sum(sizes) == len(values)
    assert max(sizes) - min(sizes) <= 1
    ordered = sorted(rows, key=lambda r: r.bucket)
    assert all(a.ceiling <= b.floor for a, b in zip(ordered, ordered[1:]))


@pytest.fixture(scope="module")
def resplit_root(spark, data_root, tmp_path_factory):
    """The same tables written again as several shuffled files each."""
    root = str(tmp_path_factory.mktemp("resplit"))
    for name in ("pizza_orders", "runner_orders", "pizza_menu", "toppings", "subscriptions", "plans"):
        df = spark.read.schema(SCHEMAS[name]).parquet(os.path.join(data_root, f"{name}.parquet"))
        df.withColumn("__r", F.rand(random.Random(3).randint(0, 99))).repartition(7, "__r").drop("__r") \
          .write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize("fn", [delivery.clean_order_lines, delivery.ingredient_lists, delivery.order_line_labels,
                                delivery.delivery_report, loyalty.favourite_items, subscriptions.payment_ledger,
                                subscriptions.plan_transitions],
                         ids=lambda f: f.__name__)
def test_results_do_not_depend_on_file_split(spark, data_root, resplit_root, fn):
    assert spark_rows(fn(spark, data_root)) == spark_rows(fn(spark, resplit_root))
