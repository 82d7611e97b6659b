"""Jobs that write tables: reruns add nothing, snapshots stay stale until refreshed,
publishing stops on key violations, merges are idempotent."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tessera.plans import delivery, rentals, workforce


def test_ratings_append_is_idempotent(spark, data_root, tmp_path):
    table = str(tmp_path / "ratings")
    first = delivery.append_ratings(spark, data_root, table, seed=42)
    again = delivery.append_ratings(spark, data_root, table, seed=42)
    stored = spark.read.parquet(table)
    assert first > 0 and again == 0
    assert stored.count() == stored.select("order_id").distinct().count() == first
    counts = [r["count"] for r in stored.groupBy("rating").count().collect()]
    assert len(counts) == 5 and min(counts) > 0.15 * first


def test_ratings_do_not_depend_on_partitioning(spark, data_root):
    a = delivery.assign_ratings(spark, data_root).repartition(3)
    b = delivery.assign_ratings(spark, data_root).repartition(11, "order_id")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_apply_changes_closes_open_rows_once(spark):
    # A made-up salary history and change batch.
    hist = spark.createDataFrame([
        (1, 100, dt.date(2000, 1, 1), dt.date(2001, 1, 1)), (1, 110, dt.date(2001, 1, 1), dt.date(9999, 1, 1)),
        (2, 200, dt.date(2000, 5, 1), dt.date(9999, 1, 1)), (3, 300, dt.date(2000, 1, 1), dt.date(2001, 1, 1))],
        "employee_id long, amount long, from_date date, to_date date")
    changes = spark.createDataFrame([(1, 120, dt.date(2002, 9, 1)), (2, 210, dt.date(2002, 9, 1))],
                                    "employee_id long, amount long, effective_date date")
    once = workforce.apply_changes(hist, changes)
    twice = workforce.apply_changes(once, changes)
    rows = sorted(tuple(r) for r in once.collect())
    assert rows == sorted([
        (1, 100, dt.date(2000, 1, 1), dt.date(2001, 1, 1)), (1, 110, dt.date(2001, 1, 1), dt.date(2002, 9, 1)),
        (1, 120, dt.date(2002, 9, 1), dt.date(9999, 1, 1)), (2, 200, dt.date(2000, 5, 1), dt.date(2002, 9, 1)),
        (2, 210, dt.date(2002, 9, 1), dt.date(9999, 1, 1)), (3, 300, dt.date(2000, 1, 1), dt.date(2001, 1, 1))])
    assert sorted(tuple(r) for r in twice.collect()) == rows


def test_several_changes_for_one_employee_follow_each_other(spark):
    # A made-up salary history; the change of 1999 comes before the open row.
    end = dt.date(9999, 1, 1)
    hist = spark.createDataFrame([(1, 100, dt.date(2000, 1, 1), end)], "employee_id long, amount long, from_date date, to_date date")
    changes = spark.createDataFrame([(1, 120, dt.date(2002, 9, 1)), (1, 110, dt.date(2001, 9, 1)), (1, 90, dt.date(1999, 1, 1))],
                                    "employee_id long, amount long, effective_date date")
    once = workforce.apply_changes(hist, changes)
    expected = [(1, 100, dt.date(2000, 1, 1), dt.date(2001, 9, 1)), (1, 110, dt.date(2001, 9, 1), dt.date(2002, 9, 1)),
                (1, 120, dt.date(2002, 9, 1), end)]
    assert sorted(tuple(r) for r in once.collect()) == expected
    assert sorted(tuple(r) for r in workforce.apply_changes(once, changes).collect()) == expected
    assert [r.amount for r in workforce.back_dated_changes(hist, changes).collect()] == [90]


def test_sentences_below_at_and_above_the_average(spark):
    first = spark.createDataFrame([(1, "Action", 5, -2, 60), (2, "Action", 7, 0, 40), (3, "Action", 9, 2, 10)],
                                  "customer_id long, category string, rentals long, excess long, percentile int")
    second = spark.createDataFrame([], "customer_id long, category string, rentals long, share_pct int")
    actor = spark.createDataFrame([(1, "ANN", "LEE", 3, 2)], "customer_id long, first_name string, last_name string, rentals long, films long")
    texts = {r.customer_id: r for r in rentals.insight_texts(first, second, actor).collect()}
    assert [" ".join(texts[i].insight_cat_1.split(", ")[1].split()[:3]) for i in (1, 2, 3)] == ["2 fewer than", "as many as", "2 more than"]
    assert texts[1].insight_actor == "You rented 2 films featuring Ann Lee."


def test_snapshot_is_stale_until_refreshed(spark, tmp_path):
    src = str(tmp_path / "src")
    spark.createDataFrame([(1,)], "x int").write.parquet(src)
    snap_path = str(tmp_path / "snap")
    snap = workforce.refresh_snapshot(spark.read.parquet(src).withColumn("y", F.col("x") * 2), snap_path)
    spark.createDataFrame([(5,)], "x int").write.mode("append").parquet(src)
    assert snap.count() == 1
    fresh = workforce.refresh_snapshot(spark.read.parquet(src).withColumn("y", F.col("x") * 2), snap_path)
    assert fresh.count() == 2


def test_publish_workforce_writes_three_tables(spark, data_root, tmp_path):
    paths = workforce.publish_workforce(spark, data_root, str(tmp_path / "pub"))
    assert set(paths) == {"employee", "salary", "job_history"}
    sal = spark.read.parquet(paths["salary"])
    assert sal.count() == spark.read.parquet(os.path.join(data_root, "salary.parquet")).count()
    assert sal.filter(F.col("to_date") == F.lit(dt.date(9999, 1, 1))).count() > 0


def test_publish_workforce_stops_on_key_violation(spark, data_root, tmp_path):
    # Made-up input: the employee table with one row repeated, which breaks its key.
    bad = str(tmp_path / "bad")
    for t in ("salary", "job_history"):
        spark.read.parquet(os.path.join(data_root, f"{t}.parquet")).write.parquet(f"{bad}/{t}.parquet")
    emp = spark.read.parquet(os.path.join(data_root, "employee.parquet"))
    emp.unionByName(emp.limit(1)).write.parquet(f"{bad}/employee.parquet")
    with pytest.raises(workforce.KeyViolationError):
        workforce.publish_workforce(spark, bad, str(tmp_path / "out"))
    assert spark.read.parquet(str(tmp_path / "out" / "key_violations")).count() == 1


def test_clean_deliveries_quarantine(spark, tmp_path):
    # Made-up courier rows: one unreadable distance, one unreadable pickup time, one repeat.
    root = str(tmp_path / "raw")
    rows = [(1, 10, "2021-01-01 10:00:00", "8.7km", "25 mins", None),
            (1, 10, "2021-01-01 10:00:00", "8.7km", "25 mins", None),
            (2, 10, "null", "null", "null", "Customer Cancellation"),
            (3, 11, "2021-01-02 11:00:00", "far", "20", ""),
            (4, 11, "yesterday", "5", "20", "NaN")]
    spark.createDataFrame(rows, "order_id long, runner_id long, pickup_time string, distance string, "
                                "duration string, cancellation string").write.parquet(f"{root}/runner_orders.parquet")
    out = delivery.publish_clean_deliveries(spark, root, str(tmp_path / "out"))
    clean = spark.read.parquet(out["deliveries"])
    quarantine = spark.read.parquet(out["quarantine"])
    assert sorted(r.order_id for r in clean.collect()) == [1, 2]
    assert sorted((r.order_id, r.reason) for r in quarantine.collect()) == [
        (3, "unreadable distance"), (4, "unreadable pickup_time")]
    assert {r.order_id: r.delivered for r in clean.collect()} == {1: True, 2: False}


def test_run_campaign_writes_outputs(spark, data_root, tmp_path):
    root = data_root
    res = rentals.run_campaign(spark, root, str(tmp_path / "campaign"))
    table = spark.read.parquet(res["paths"]["campaign"])
    assert table.count() > 0 and len(table.columns) == 16
    assert table.select("customer_id").distinct().count() == table.count()
    assert set(res["coverage"]["rental_inventory"]) == {"left_only", "right_only", "both"}


def test_run_campaign_removes_its_stage_folders(spark, data_root, tmp_path):
    from tessera.session import checkpoint_root
    stage_root = os.path.join(checkpoint_root(spark), "stages")
    before = set(os.listdir(stage_root)) if os.path.isdir(stage_root) else set()
    rentals.run_campaign(spark, data_root, str(tmp_path / "c"))
    after = set(os.listdir(stage_root)) if os.path.isdir(stage_root) else set()
    assert after <= before


def test_cli_report_and_ledger(spark, data_root, tmp_path):
    from tessera import cli
    out = str(tmp_path / "recs")
    cli.main(["report", "subscriptions.churn_rate", "--root", data_root, "--out", out])
    assert spark.read.parquet(out).count() == 1
    res = cli.main(["ledger", "--root", data_root, "--out", str(tmp_path / "l")])
    assert spark.read.parquet(res["ledger"]).count() > 0


def test_drilldown_by_category_only(spark, data_root):
    by_film = rentals.customer_drilldown(spark, data_root)
    by_cat = rentals.customer_drilldown(spark, data_root, by_film=False)
    total = lambda df: sum(r.rentals for r in df.collect())
    assert total(by_film) == total(by_cat) and by_cat.count() <= by_film.count()


def test_checkpoint_folder_comes_from_the_session(spark):
    from tessera.session import checkpoint_root, materialize
    root = checkpoint_root(spark)
    assert root.rstrip("/") in (spark.sparkContext.getCheckpointDir() or "").rstrip("/") or \
        (spark.sparkContext.getConf().get("spark.checkpoint.dir") or "").rstrip("/") == root
    stage = materialize(spark.range(3))
    assert stage.count() == 3
    from urllib.parse import urlparse
    files = [urlparse(str(f)).path for f in stage._jdf.inputFiles()]
    assert files and all(os.path.realpath(f).startswith(os.path.realpath(urlparse(root).path)) for f in files)
