"""Retention, turnover, membership and record checks on a few rows made up for this test. All
expected rows were worked out by hand."""

import datetime as dt

import pytest

from tessera.plans import delivery, loyalty, subscriptions, workforce
from tessera.sources.publish import publish_table
from tests.test_loyalty_golden import MENU, rows

D = dt.date


def test_retention_counts_checkpoints_at_month_ends(spark):
    log = [
        # Paid from 31 January on; gone on 29 February, which is the first checkpoint; back on 1 April.
        (1, 1, D(2024, 1, 31)), (1, 4, D(2024, 2, 29)), (1, 2, D(2024, 4, 1)),
        # A trial that becomes a plan the same day, twice in the log.
        (2, 0, D(2024, 1, 10)), (2, 3, D(2024, 1, 10)), (2, 3, D(2024, 1, 10)),
        # The last event of the log: it covers January up to its third month.
        (3, 0, D(2024, 4, 30)),
    ]
    found = subscriptions.retention(spark.createDataFrame(log, "customer_id long, plan_id int, start_date date"))
    assert [(str(m), k, n, r, str(p)) for m, k, n, r, p in rows(found, *found.columns)] == [
        ("2024-01-01", 1, 2, 1, "50.0"), ("2024-01-01", 2, 2, 1, "50.0"), ("2024-01-01", 3, 2, 2, "100.0")]


JOBS = "employee_id long, kind string, value string, from_date date, to_date date"
OPEN = D(9999, 1, 1)


def test_turnover_tells_moves_from_new_and_lost_staff(spark):
    history = spark.createDataFrame([
        (1, "department", "a", D(2017, 5, 1), D(2018, 12, 31)), (1, "department", "b", D(2018, 12, 31), OPEN),
        (2, "department", "a", D(2018, 3, 1), D(2018, 9, 1)),
        (3, "department", "b", D(2020, 8, 2), OPEN),  # after the report's date
        (4, "department", "b", D(2018, 1, 1), D(2018, 1, 1)),  # never there
        (5, "title", "a", D(2018, 1, 1), OPEN)], JOBS)
    found = workforce.turnover(history)
    assert found.columns == ["department_id", "year", "opening", "joined", "moved_in", "moved_out", "departed", "closing"]
    assert rows(found, *found.columns) == [
        ("a", 2017, 0, 1, 0, 0, 0, 1), ("a", 2018, 1, 1, 0, 1, 1, 0),
        ("b", 2018, 0, 0, 1, 0, 0, 1), ("b", 2019, 1, 0, 0, 0, 0, 1), ("b", 2020, 1, 0, 0, 0, 0, 1)]


def test_positions_last_whole_months(spark):
    raw = spark.createDataFrame([
        (1, "title", "Clerk", D(1999, 1, 31), D(1999, 2, 28)), (1, "title", "Editor", D(1999, 2, 28), D(2000, 4, 28)),
        (1, "title", "Head", D(2000, 4, 28), OPEN), (1, "department", "d1", D(1999, 1, 31), OPEN), (1, "manager", "d1", D(2000, 1, 1), OPEN)], JOBS)
    assert rows(workforce.positions(raw), "kind", "position_no", "value", "start_date", "end_date", "months") == [
        ("department", 1, "d1", D(2017, 1, 31), OPEN, 42),
        ("title", 1, "Head", D(2018, 4, 28), OPEN, 27),
        ("title", 2, "Editor", D(2017, 2, 28), D(2018, 4, 28), 14),
        ("title", 3, "Clerk", D(2017, 1, 31), D(2017, 2, 28), 0)]


LINES = "order_id long, customer_id long, pizza_id int, order_time timestamp_ntz"


def lines(spark, sold):
    at = lambda day, hour=19: dt.datetime.combine(day, dt.time(hour))
    return spark.createDataFrame([(i, c, p, at(day)) for i, (c, day, p) in enumerate(sold)], LINES)


def test_membership_needs_both_windows(spark):
    menu = spark.createDataFrame(MENU, "pizza_id int, pizza_name string, toppings string, price int")
    joined = D(2023, 5, 10)
    sold = [(9, D(2023, 5, 1), 4), (9, D(2023, 5, 20), 4),  # the first and last day on record
            (1, D(2023, 5, 4), 6), (1, D(2023, 5, 5), 6), (1, joined, 5), (1, joined, 5), (1, D(2023, 5, 14), 6), (1, D(2023, 5, 15), 6),
            (2, D(2023, 5, 9), 4), (3, D(2023, 5, 6), 4), (4, D(2023, 5, 2), 99)]
    members = spark.createDataFrame([(1, joined), (2, joined), (3, D(2023, 5, 5)), (4, joined), (5, joined)], "customer_id long, join_date date")
    found = loyalty.membership_effect(lines(spark, sold), menu, members, days=5)
    # Customer 3's window begins before the first day; 4 and 5 bought nothing on the menu.
    assert rows(found, *found.columns) == [(D(2023, 5, 1), 2, 2, 2, 11 + 7, 18 + 11, 1)]


def test_readers_keep_the_version_they_began_with(spark, tmp_path):
    menu = spark.createDataFrame(MENU, "pizza_id int, pizza_name string, toppings string, price int")
    members = spark.createDataFrame([(1, D(2023, 5, 10))], "customer_id long, join_date date")
    sold = [(1, D(2023, 5, 9), 4), (1, D(2023, 5, 10), 4), (2, D(2023, 5, 10), 5), (2, D(2023, 5, 10), 99)]
    sales = loyalty.readable_sales(lines(spark, sold), menu, members)
    assert rows(sales, "customer_id", "sale_date", "pizza_name", "is_member") == [
        (1, D(2023, 5, 9), "margherita", False), (1, D(2023, 5, 10), "margherita", True), (2, D(2023, 5, 10), "diavola", False)]
    publish_table(sales, "sales_for_readers", str(tmp_path))
    try:
        reader = spark.table("sales_for_readers")
        publish_table(sales.filter("customer_id = 1"), "sales_for_readers", str(tmp_path))
        assert reader.count() == 3 and spark.table("sales_for_readers").count() == 2
        failing = sales.withColumn("price", (sales.price / (sales.price - 7)).cast("int"))
        with pytest.raises(Exception):
            publish_table(failing, "sales_for_readers", str(tmp_path))
        with pytest.raises(ValueError):
            publish_table(sales.drop("price"), "sales_for_readers", str(tmp_path))
        assert spark.table("sales_for_readers").count() == 2
    finally:
        spark.sql("DROP TABLE sales_for_readers")


def test_each_broken_record_is_named(spark):
    noon = dt.datetime(2023, 5, 1, 12)
    ordered = [(1, 7, 1, noon), (1, 7, 1, noon), (2, 7, 1, noon), (3, 7, 1, noon), (3, 8, 1, noon - dt.timedelta(hours=1)),
               (4, 7, 1, noon), (5, 7, 1, noon)]
    courier = [(1, 1, "2023-05-01 12:10:00", "5 km", "20 mins", None), (1, 1, "2023-05-01 12:10:00", "5 km", "20 mins", None),
               (3, 1, "2023-05-01 11:30:00", "null", "soon", ""), (4, 1, "2023-05-01 11:00:00", None, None, "Customer Cancellation"),
               (5, 1, "later", "3", " NaN ", "null"), (6, 1, "null", "3", "3", None)]
    found = delivery.broken_records(spark.createDataFrame(ordered, LINES), spark.createDataFrame(
        courier, "order_id long, runner_id long, pickup_time string, distance string, duration string, cancellation string"))
    assert rows(found, "order_id", "problem") == [
        (2, "no courier row"), (3, "delivered without distance"), (3, "several customers"), (3, "several order times"),
        (4, "cancelled with pickup"), (4, "pickup before order"), (5, "delivered without duration"),
        (6, "delivered without pickup"), (6, "no order lines")]
