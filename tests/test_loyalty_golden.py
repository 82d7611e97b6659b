"""The loyalty reports on a small pizzeria, made up for this test. All expected rows were
worked out by hand from the sales below."""

import datetime as dt

import pytest

from tessera.plans import loyalty
from tessera.sources import read_table

MENU = [(4, "margherita", "", 7), (5, "diavola", "", 9), (6, "calzone", "", 11)]
VISITS = [  # customer, date, pizzas
    (21, dt.date(2022, 3, 3), [4]),
    (21, dt.date(2022, 3, 8), [5, 5]),
    (21, dt.date(2022, 3, 20), [6]),
    (22, dt.date(2022, 3, 5), [6]),
    (22, dt.date(2022, 3, 12), [5, 5, 6]),
    (23, dt.date(2022, 3, 2), [4, 4, 6]),
    (23, dt.date(2022, 4, 2), [5]),
]
MEMBERS = [(21, dt.date(2022, 3, 8)), (23, dt.date(2022, 3, 10))]


@pytest.fixture(scope="module")
def pizzeria(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("pizzeria"))
    lines = [(number, customer, pizza, None, None, dt.datetime.combine(day, dt.time(19)))
             for number, (customer, day, pizzas) in enumerate(VISITS) for pizza in pizzas]
    spark.createDataFrame(lines, "order_id long, customer_id long, pizza_id int, exclusions string, extras string, "
                                 "order_time timestamp_ntz").write.parquet(f"{root}/pizza_orders.parquet")
    spark.createDataFrame(MENU, "pizza_id int, pizza_name string, toppings string, price int").write.parquet(f"{root}/pizza_menu.parquet")
    return root


def rows(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_customers(spark, pizzeria):
    assert rows(loyalty.customer_spend(spark, pizzeria), "customer_id", "spend") == [(21, 36), (22, 40), (23, 34)]
    assert rows(loyalty.visit_days(spark, pizzeria), "customer_id", "days") == [(21, 3), (22, 2), (23, 2)]
    assert rows(loyalty.first_purchases(spark, pizzeria), "customer_id", "pizza_name") == [
        (21, "margherita"), (22, "calzone"), (23, "calzone"), (23, "margherita")]


def test_products(spark, pizzeria):
    assert rows(loyalty.best_sellers(spark, pizzeria), "pizza_name", "items") == [("diavola", 5)]
    assert rows(loyalty.favourite_items(spark, pizzeria), "customer_id", "pizza_name", "items") == [
        (21, "diavola", 2), (22, "calzone", 2), (22, "diavola", 2), (23, "margherita", 2)]


def test_points(spark, pizzeria):
    # Customer 22: two calzoni at 11, and two diavole at 9 counted double.
    assert rows(loyalty.loyalty_points(spark, pizzeria, bonus=5), "customer_id", "points") == [(21, 540), (22, 580), (23, 430)]


def test_members(spark, pizzeria):
    tables = [read_table(spark, pizzeria, name) for name in ("pizza_orders", "pizza_menu")]
    members = spark.createDataFrame(MEMBERS, "customer_id long, join_date date")
    sale = ("customer_id", "sale_date", "pizza_name")
    assert rows(loyalty.first_after_joining(*tables, members), *sale) == [
        (21, dt.date(2022, 3, 8), "diavola"), (21, dt.date(2022, 3, 8), "diavola"), (23, dt.date(2022, 4, 2), "diavola")]
    assert rows(loyalty.last_before_joining(*tables, members), *sale) == [
        (21, dt.date(2022, 3, 3), "margherita"), (23, dt.date(2022, 3, 2), "calzone"),
        (23, dt.date(2022, 3, 2), "margherita"), (23, dt.date(2022, 3, 2), "margherita")]
    assert rows(loyalty.pre_membership_totals(*tables, members), "customer_id", "products", "spend") == [(21, 1, 7), (23, 2, 25)]
    # Double points from 8 to 14 March for customer 21; customer 23 buys only the bonus pizza later.
    points = loyalty.promo_window_points(*tables, members, bonus=5, until=dt.date(2022, 4, 30))
    assert rows(points, "customer_id", "points") == [(21, 540), (23, 430)]
