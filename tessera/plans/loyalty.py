"""Customer loyalty: spend, visits, favourites and points earned on menu sales.

A sale is an order line whose pizza is on the menu; identical lines are separate
sales. Members (customer, join date) come from outside this module, so that any
membership source can drive the member reports.

Scale notes: sales are reduced to (customer, date, pizza, count) before any window
or join with members, so the hot corporate customer costs one aggregated row per day
and pizza rather than one row per line; per-line outputs are expanded again from the
counts only at the end.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tessera.operators import keep_max, keep_max_per_group
from tessera.operators.history import asof_rows
from tessera.sources import read_table


def dated_sales(lines: DataFrame, menu: DataFrame) -> DataFrame:
    """Sales with their date, pizza name and price."""
    return (lines.join(menu.select("pizza_id", "pizza_name", "price"), "pizza_id")
                 .withColumn("sale_date", F.to_date("order_time")))


def daily_counts(lines: DataFrame, menu: DataFrame) -> DataFrame:
    """(customer, sale_date, pizza) with the number of sales; the reduced form of sales."""
    known = lines.join(menu.select("pizza_id"), "pizza_id", "left_semi")
    counts = (known.groupBy("customer_id", F.to_date("order_time").alias("sale_date"), "pizza_id")
                   .agg(F.count(F.lit(1)).alias("n")))
    return counts.join(menu.select("pizza_id", "pizza_name", "price"), "pizza_id")


def _lines_menu(spark: SparkSession, root: str):
    return read_table(spark, root, "pizza_orders"), read_table(spark, root, "pizza_menu")


def customer_spend(spark: SparkSession, root: str) -> DataFrame:
    """Total spent per customer at menu prices."""
    lines, menu = _lines_menu(spark, root)
    return spend_per_customer(lines, menu)


def spend_per_customer(lines: DataFrame, menu: DataFrame) -> DataFrame:
    per = lines.groupBy("customer_id", "pizza_id").agg(F.count(F.lit(1)).alias("n"))
    return (per.join(menu.select("pizza_id", "price"), "pizza_id")
               .groupBy("customer_id").agg(F.sum(F.col("n") * F.col("price")).cast("bigint").alias("spend")))


CUSTOMER_SPEND_SQL = """
SELECT o.customer_id, CAST(sum(m.price) AS BIGINT) AS spend
FROM pizza_orders o JOIN pizza_menu m USING (pizza_id) GROUP BY 1
"""


def visit_days(spark: SparkSession, root: str) -> DataFrame:
    """Distinct order dates per customer, any line counted."""
    lines = read_table(spark, root, "pizza_orders")
    return lines.groupBy("customer_id").agg(F.count_distinct(F.to_date("order_time")).alias("days"))


VISIT_DAYS_SQL = """
SELECT customer_id, count(DISTINCT CAST(order_time AS DATE)) AS days FROM pizza_orders GROUP BY 1
"""


def first_purchases(spark: SparkSession, root: str) -> DataFrame:
    """The distinct pizzas each customer bought on their first sale date."""
    lines, menu = _lines_menu(spark, root)
    daily = daily_counts(lines, menu)
    w = Window.partitionBy("customer_id")
    first = daily.withColumn("first_date", F.min("sale_date").over(w)).filter(F.col("sale_date") == F.col("first_date"))
    return first.select("customer_id", "first_date", "pizza_id", "pizza_name")


FIRST_PURCHASES_SQL = """
WITH s AS (SELECT o.customer_id, CAST(o.order_time AS DATE) AS d, o.pizza_id, m.pizza_name
           FROM pizza_orders o JOIN pizza_menu m USING (pizza_id)),
f AS (SELECT customer_id, min(d) AS first_date FROM s GROUP BY 1)
SELECT DISTINCT s.customer_id, f.first_date, s.pizza_id, s.pizza_name
FROM s JOIN f ON s.customer_id = f.customer_id AND s.d = f.first_date
"""


def best_sellers(spark: SparkSession, root: str) -> DataFrame:
    """The most-bought pizza(s) overall and the count; ties kept."""
    lines, menu = _lines_menu(spark, root)
    per = lines.groupBy("pizza_id").agg(F.count(F.lit(1)).alias("items"))
    per = per.join(menu.select("pizza_id", "pizza_name"), "pizza_id")
    return keep_max(per, "items").select("pizza_id", "pizza_name", "items")


BEST_SELLERS_SQL = """
WITH c AS (SELECT o.pizza_id, m.pizza_name, count(*) AS items
           FROM pizza_orders o JOIN pizza_menu m USING (pizza_id) GROUP BY 1, 2)
SELECT * FROM c WHERE items = (SELECT max(items) FROM c)
"""


def favourite_items(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's most-bought pizza(s); ties kept."""
    lines, menu = _lines_menu(spark, root)
    per = (lines.join(menu.select("pizza_id"), "pizza_id", "left_semi")
                .groupBy("customer_id", "pizza_id").agg(F.count(F.lit(1)).alias("items")))
    top = keep_max_per_group(per, ["customer_id"], "items")
    return top.join(menu.select("pizza_id", "pizza_name"), "pizza_id").select(
        "customer_id", "pizza_id", "pizza_name", "items")


FAVOURITE_ITEMS_SQL = """
WITH c AS (SELECT o.customer_id, o.pizza_id, m.pizza_name, count(*) AS items
           FROM pizza_orders o JOIN pizza_menu m USING (pizza_id) GROUP BY 1, 2, 3)
SELECT * FROM c WHERE items = (SELECT max(items) FROM c c2 WHERE c2.customer_id = c.customer_id)
"""


def loyalty_points(spark: SparkSession, root: str, bonus: int = 1, rate: int = 10, factor: int = 2) -> DataFrame:
    """Points per customer: ``rate`` per currency unit, times ``factor`` on the bonus pizza."""
    lines, menu = _lines_menu(spark, root)
    per = lines.groupBy("customer_id", "pizza_id").agg(F.count(F.lit(1)).alias("n"))
    j = per.join(menu.select("pizza_id", "price"), "pizza_id")
    pts = F.col("n") * F.col("price") * rate * F.when(F.col("pizza_id") == bonus, factor).otherwise(1)
    return j.groupBy("customer_id").agg(F.sum(pts).cast("bigint").alias("points"))


LOYALTY_POINTS_SQL = """
SELECT o.customer_id, CAST(sum(m.price * 10 * CASE WHEN o.pizza_id = 1 THEN 2 ELSE 1 END) AS BIGINT) AS points
FROM pizza_orders o JOIN pizza_menu m USING (pizza_id) GROUP BY 1
"""

# ---------------------------------------------------------------- member reports
# ``members`` holds one row per member: customer_id, join_date.


def _expand(df: DataFrame) -> DataFrame:
    """One row per sale again from a counted row (identical sales give identical rows)."""
    return df.withColumn("__i", F.explode(F.sequence(F.lit(1), F.col("n").cast("int")))).drop("__i", "n")


def first_after_joining(lines: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Per member, the sales on their earliest sale date on or after joining."""
    first = asof_rows(daily_counts(lines, menu), members, "customer_id", F.col("sale_date"), F.col("join_date"), True)
    return _expand(first.select("customer_id", "join_date", "sale_date", "pizza_id", "pizza_name", "n"))


def last_before_joining(lines: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Per member, the sales on their latest sale date strictly before joining."""
    last = asof_rows(daily_counts(lines, menu), members, "customer_id", F.col("sale_date"), F.col("join_date"), False)
    return _expand(last.select("customer_id", "join_date", "sale_date", "pizza_id", "pizza_name", "n"))


def pre_membership_totals(lines: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Per member: distinct pizzas, sales and spend strictly before joining."""
    daily = daily_counts(lines, menu).join(members, "customer_id").filter(F.col("sale_date") < F.col("join_date"))
    return daily.groupBy("customer_id").agg(
        F.count_distinct("pizza_id").alias("products"), F.sum("n").cast("bigint").alias("items"),
        F.sum(F.col("n") * F.col("price")).cast("bigint").alias("spend"))


def promo_window_points(lines: DataFrame, menu: DataFrame, members: DataFrame, bonus: int = 1,
                        until: dt.date = dt.date(2021, 1, 31), rate: int = 10, factor: int = 2,
                        days: int = 7) -> DataFrame:
    """Members' points up to ``until``: every sale doubles from the join date through
    ``days - 1`` days after it, the bonus pizza always doubles, doubling never stacks,
    and sales before joining still earn."""
    daily = (daily_counts(lines, menu).filter(F.col("sale_date") <= F.lit(until))
             .join(members, "customer_id"))
    in_window = (F.col("sale_date") >= F.col("join_date")) & (F.col("sale_date") <= F.date_add("join_date", days - 1))
    mult = F.when(in_window | (F.col("pizza_id") == bonus), factor).otherwise(1)
    return daily.groupBy("customer_id").agg(
        F.sum(F.col("n") * F.col("price") * rate * mult).cast("bigint").alias("points"))


def membership_effect(lines: DataFrame, menu: DataFrame, members: DataFrame, days: int = 90) -> DataFrame:
    """Visits and spending of members in the ``days`` days before they joined and from that day
    on, per month of joining. Members whose windows reach beyond the days on record are left
    out, as are those without a sale in either."""
    daily = daily_counts(lines, menu)
    # One row: the first and last day with a sale of any customer.
    known = lines.join(menu.select("pizza_id"), "pizza_id", "left_semi").agg(
        F.to_date(F.min("order_time")).alias("first_day"), F.to_date(F.max("order_time")).alias("last_day"))
    observed = (members.crossJoin(F.broadcast(known))
                .filter((F.date_sub("join_date", days) >= F.col("first_day")) & (F.date_add("join_date", days - 1) <= F.col("last_day")))
                .select("customer_id", "join_date"))
    since = F.datediff("sale_date", "join_date")
    after = F.col("since") >= 0
    per_day = (daily.join(observed, "customer_id").withColumn("since", since)
               .filter((F.col("since") >= -days) & (F.col("since") < days))
               .groupBy("customer_id", "join_date", "since").agg(F.sum(F.col("n") * F.col("price")).alias("spend")))
    spent = lambda side: F.coalesce(F.sum(F.when(side, F.col("spend"))), F.lit(0))
    per_member = per_day.groupBy("customer_id", "join_date").agg(
        F.count_if(~after).alias("visits_before"), F.count_if(after).alias("visits_after"),
        spent(~after).alias("spend_before"), spent(after).alias("spend_after"))
    total = lambda c: F.sum(c).cast("bigint").alias(c)
    return per_member.groupBy(F.trunc("join_date", "month").alias("join_month")).agg(
        F.count("*").alias("members"), total("visits_before"), total("visits_after"), total("spend_before"), total("spend_after"),
        F.count_if(F.col("spend_after") > F.col("spend_before")).alias("spent_more"))


def readable_sales(lines: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """One row per sale with product, price and whether the customer was a member that day."""
    sales = dated_sales(lines, menu).join(members.select("customer_id", "join_date"), "customer_id", "left")
    return sales.select("order_id", "customer_id", "sale_date", "pizza_id", "pizza_name", "price", "join_date",
                        F.coalesce(F.col("sale_date") >= F.col("join_date"), F.lit(False)).alias("is_member"))
