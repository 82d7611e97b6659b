"""Streams read the raw tables in several micro-batches, stop, and resume from their
checkpoint; the final tables must equal the batch results with nothing lost or counted
twice."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tessera.streaming import feeds


def _landing(spark, src_root, name, dest, parts):
    df = spark.read.parquet(os.path.join(src_root, f"{name}.parquet"))
    # Split the table into `parts` files that arrive one by one, in file order.
    n = df.count()
    ordered = df.withColumn("__i", F.monotonically_increasing_id())
    ids = sorted(r[0] for r in ordered.select("__i").collect())
    cuts = [ids[i * n // parts] for i in range(parts)] + [ids[-1] + 1]
    paths = []
    for k in range(parts):
        p = os.path.join(dest, f"part{k}")
        ordered.filter((F.col("__i") >= cuts[k]) & (F.col("__i") < cuts[k + 1])).drop("__i").coalesce(1) \
            .write.parquet(p)
        paths.append(p)
    return paths


def _move(paths, landing, upto):
    os.makedirs(landing, exist_ok=True)
    for k, p in enumerate(paths[:upto]):
        for f in os.listdir(p):
            if f.endswith(".parquet") and not os.path.exists(os.path.join(landing, f"{k}-{f}")):
                os.link(os.path.join(p, f), os.path.join(landing, f"{k}-{f}"))


@pytest.fixture(scope="module")
def small_root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def _equal(a, b):
    def rows(df):
        return sorted((tuple(r) for r in df.collect()), key=repr)
    return rows(a) == rows(b.select(*a.columns))


@pytest.mark.parametrize("name,table,keys,schema,maintain,batch", [
    ("runner_orders", "kpis", ["runner_id"], feeds.RUNNER_KPI_SCHEMA, feeds.maintain_runner_kpis, "kpis"),
    ("subscriptions", "plan", ["customer_id"], feeds.CURRENT_PLAN_SCHEMA, feeds.maintain_current_plan, "plan"),
    ("pizza_orders", "hourly", ["window_start"], feeds.HOURLY_SCHEMA, feeds.maintain_hourly_items, "hourly"),
])
def test_stream_restart_equals_batch(spark, small_root, tmp_path, name, table, keys, schema, maintain, batch):
    paths = _landing(spark, small_root, name, str(tmp_path / "parts"), 4)
    landing, out, ckpt = str(tmp_path / "landing"), str(tmp_path / "table"), str(tmp_path / "ckpt")
    _move(paths, landing, 2)
    maintain(spark, landing, out, ckpt, files_per_trigger=1)
    _move(paths, landing, 4)
    maintain(spark, landing, out, ckpt, files_per_trigger=1)
    got = (feeds.read_hourly_items(spark, out) if table == "hourly" else feeds.read_upserts(spark, out, keys, schema))
    direct = {"kpis": feeds.stream_runner_kpis, "plan": feeds.stream_current_plan,
              "hourly": feeds.stream_hourly_items}[batch](spark, small_root, str(tmp_path / "one-go"))
    assert got.count() > 0
    assert _equal(got.select(*direct.columns), direct)


def test_affinity_stream_restart(spark, small_root, tmp_path):
    paths = _landing(spark, small_root, "rental", str(tmp_path / "parts"), 3)
    landing, out, ckpt = str(tmp_path / "landing"), str(tmp_path / "table"), str(tmp_path / "ckpt")
    _move(paths, landing, 1)
    feeds.maintain_category_affinity(spark, landing, small_root, out, ckpt, files_per_trigger=1)
    _move(paths, landing, 3)
    feeds.maintain_category_affinity(spark, landing, small_root, out, ckpt, files_per_trigger=1)
    got = feeds.read_upserts(spark, out, ["customer_id", "category"], feeds.AFFINITY_SCHEMA)
    from tessera.plans.rentals import category_affinity
    assert _equal(got, category_affinity(spark, small_root))


def test_hourly_items_count_lines_months_late(spark, tmp_path):
    """Files come in any order, some lines months after others of their hour and order."""
    hour = dt.datetime(2023, 5, 1, 10)
    files = [[(1, hour), (2, hour)], [(3, dt.datetime(2023, 9, 1, 8))], [(1, hour), (4, hour)]]
    landing, table, checkpoint = (str(tmp_path / x) for x in ("landing", "table", "checkpoint"))
    for lines in files:
        rows = [(order, 7, 1, None, None, at + dt.timedelta(minutes=5)) for order, at in lines]
        spark.createDataFrame(rows, feeds.SCHEMAS["pizza_orders"]).coalesce(1).write.mode("append").parquet(landing)
        feeds.maintain_hourly_items(spark, landing, table, checkpoint)
    feeds.write_finished_hours(spark, table, dt.datetime(2023, 6, 1), str(tmp_path / "finished"))
    end = hour + dt.timedelta(hours=1)
    assert [tuple(r) for r in spark.read.parquet(str(tmp_path / "finished")).collect()] == [(hour, end, 4, 3)]
