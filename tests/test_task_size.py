"""Reports that hold their rows in several joins and sorts take more tasks for more rows."""

import datetime as dt

from pyspark.sql import functions as F

from tessera import session
from tessera.plans import rentals, workforce


def _tasks(df):
    """The tasks that return rows; the test session shuffles to 8 unless told otherwise."""
    return df.select(F.spark_partition_id()).distinct().count()


def test_favourite_actors_take_more_tasks_for_more_rentals(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 10)
    inter = spark.range(400).select(F.col("id").alias("rental_id"), (F.col("id") % 200).alias("customer_id"), (F.col("id") % 2).alias("film_id"),
                                    F.lit(dt.datetime(2020, 1, 1)).alias("rental_date"))
    # Values in SQL have a known size, as stored tables do.
    bridge = spark.sql("SELECT * FROM VALUES (0L, 1L), (1L, 1L), (1L, 2L) AS t(film_id, actor_id)")
    names = spark.sql("SELECT * FROM VALUES (1L, 'B', 'B'), (2L, 'A', 'A') AS t(actor_id, first_name, last_name)")
    tops = rentals.top_actor_from(inter, bridge, names)
    assert _tasks(tops) > 8
    assert {(r.customer_id, r.actor_id, r.rentals) for r in tops.collect()} == {(c, 1 + c % 2, 2) for c in range(200)}


def _careers(spark):
    """Employees, salaries and job histories of 200 people with one version each."""
    day, end = dt.date(2010, 1, 1), dt.date(9999, 1, 1)
    ids = spark.range(200)
    emp = ids.select("id", F.lit("A").alias("first_name"), F.col("id").cast("string").alias("last_name"), F.lit("F").alias("gender"),
                     F.lit(dt.date(1980, 1, 1)).alias("birth_date"), F.lit(day).alias("hire_date"))
    period = [F.lit(day).alias("from_date"), F.lit(end).alias("to_date")]
    sal = ids.select(F.col("id").alias("employee_id"), F.lit(100).alias("amount"), *period)
    held = lambda rows, kind, value: rows.select(F.col("id").alias("employee_id"), F.lit(kind).alias("kind"), F.lit(value).alias("value"), *period)
    jh = held(ids, "title", "Clerk").union(held(ids, "department", "d1")).union(held(ids.filter("id = 7"), "manager", "d1"))
    return emp, sal, jh


def test_history_report_takes_more_tasks_for_more_versions(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 10)
    report = workforce.history_report_from(*_careers(spark))
    assert _tasks(report) > 8
    rows = report.collect()
    assert sorted(r.employee_id for r in rows) == list(range(200))
    assert {(r.event_no, r.manager_id, r.manager_name, r.title_benchmark) for r in rows} == {(1, 7, "A 7", 100)}


def test_history_report_joins_slices_with_what_is_known_of_employees_once(spark):
    """Where no side is small enough to be sent to all tasks, each join holds the slices in one more sort."""
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        plan = workforce.history_report_from(*_careers(spark))._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.set(threshold, before)
    # Titles, departments, their managers, employees and managers' names.
    assert plan.count("SortMergeJoin") == 5


def test_slices_and_snapshot_take_more_tasks_for_more_versions(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 10)
    for name, table in zip(("employee", "salary", "job_history"), _careers(spark)):
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    for report in (workforce.intersect_histories, workforce.current_employee_snapshot):
        rows = report(spark, str(tmp_path))
        assert _tasks(rows) > 8
        assert sorted(r.employee_id for r in rows.select("employee_id").collect()) == list(range(200))
