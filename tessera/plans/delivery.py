"""Food delivery: order lines, courier hand-offs, menu and toppings.

Raw order lines carry hand-typed topping-id lists; courier rows carry text times,
distances and durations with unit suffixes and several spellings of "no value". Lines
are parsed once into ``array<int>`` columns, courier rows into typed columns, and every
report is a plan over those.

A line is one item: identical lines are separate items. An order is delivered when its
courier row has no cancellation (NULL, or a spelling of "no value").

Scale notes: the one hot customer (a corporate account) is only ever aggregated with
map-side partial aggregation, never collected; per-order windows are bounded by the
order size; menu and toppings are fixed dimensions that the planner broadcasts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tessera.functions import id_list, is_none_text, leading_decimal, leading_int, none_to_null, period_start
from tessera.functions.numeric import ratio_half_up
from tessera.operators import keep_max
from tessera.operators.lookup import lookup_names
from tessera.plans.sqlbits import (
    clean_text_sql, id_list_sql, leading_decimal_sql, leading_int_sql, none_sql, ratio_half_up_sql,
)
from tessera.sources import read_table

# --------------------------------------------------------------------------- cleaning


def parse_lines(raw: DataFrame) -> DataFrame:
    """Order lines with parsed ``exclusions`` and ``extras`` arrays (no numbering)."""
    return raw.select(
        "order_id", "customer_id", "pizza_id",
        id_list("exclusions").alias("exclusions"), id_list("extras").alias("extras"), "order_time",
    )


def number_lines(parsed: DataFrame) -> DataFrame:
    """Adds ``line_no`` 1..n within each order, ordered by pizza_id (NULL first), exclusions,
    extras; customer and order time break remaining ties (they only differ when an order
    id was reused). Identical lines are interchangeable, so the numbering is stable."""
    w = Window.partitionBy("order_id").orderBy(
        F.col("pizza_id").asc_nulls_first(), F.col("exclusions").asc(), F.col("extras").asc(),
        F.col("customer_id").asc(), F.col("order_time").asc())
    return parsed.withColumn("line_no", F.row_number().over(w)).select(
        "order_id", "line_no", "customer_id", "pizza_id", "exclusions", "extras", "order_time")


def clean_lines(raw: DataFrame) -> DataFrame:
    return number_lines(parse_lines(raw))


def _once(raw: DataFrame) -> DataFrame:
    """Courier rows with exact repeats removed. Rows that share an order id are copies,
    so whole-row distinct (a hash aggregation) leaves one row per order."""
    return raw.distinct()


def _parsed_runner(raw: DataFrame) -> DataFrame:
    return raw.select(
        "order_id", "runner_id",
        F.col("pickup_time").alias("raw_pickup_time"), F.col("distance").alias("raw_distance"),
        F.col("duration").alias("raw_duration"), F.col("cancellation").alias("raw_cancellation"),
        none_to_null("pickup_time").try_cast("timestamp_ntz").alias("pickup_time"),
        leading_decimal("distance").alias("distance_km"),
        leading_int("duration").alias("duration_min"),
        none_to_null("cancellation").alias("cancellation"),
    )


def _unreadable_reason(p: DataFrame) -> Column:
    return (F.when(~is_none_text("raw_pickup_time") & F.col("pickup_time").isNull(), F.lit("unreadable pickup_time"))
             .when(~is_none_text("raw_distance") & F.col("distance_km").isNull(), F.lit("unreadable distance"))
             .when(~is_none_text("raw_duration") & F.col("duration_min").isNull(), F.lit("unreadable duration")))


def deliveries(raw: DataFrame) -> DataFrame:
    """One typed row per order handed to a courier.

    Rows with equal ``order_id`` are copies, so removing exact repeats leaves one row
    per order.
    Rows whose pickup, distance or duration is present but unreadable are left out
    (see :func:`quarantined_deliveries`).
    """
    p = _parsed_runner(_once(raw))
    return (p.filter(_unreadable_reason(p).isNull())
             .select("order_id", "runner_id", "pickup_time", "distance_km", "duration_min", "cancellation",
                     F.col("cancellation").isNull().alias("delivered")))


def parsed_deliveries(raw: DataFrame) -> DataFrame:
    """Like :func:`deliveries` but keeps every order; unreadable values become NULL."""
    p = _parsed_runner(_once(raw))
    return p.select("order_id", "runner_id", "pickup_time", "distance_km", "duration_min", "cancellation",
                    F.col("cancellation").isNull().alias("delivered"))


def quarantined_deliveries(raw: DataFrame) -> DataFrame:
    """Courier rows that cannot be read, with the raw values and a reason."""
    p = _parsed_runner(_once(raw))
    return (p.withColumn("reason", _unreadable_reason(p)).filter(F.col("reason").isNotNull())
             .select("order_id", "runner_id", F.col("raw_pickup_time").alias("pickup_time"),
                     F.col("raw_distance").alias("distance"), F.col("raw_duration").alias("duration"),
                     F.col("raw_cancellation").alias("cancellation"), "reason"))


def broken_records(raw_lines: DataFrame, raw_runner: DataFrame) -> DataFrame:
    """One row per order and problem: its order lines and its courier row are missing or
    contradict each other. Both sides are one row per order when they meet, so a single full
    join finds every problem. Values that cannot be read are present, and are not compared."""
    lines = raw_lines.groupBy("order_id").agg(
        F.min("customer_id").alias("customer"), F.max("customer_id").alias("other_customer"),
        F.min("order_time").alias("ordered"), F.max("order_time").alias("last_ordered"))
    courier = _parsed_runner(_once(raw_runner)).withColumn("delivered", F.col("cancellation").isNull())
    missing = lambda c: F.col("delivered") & is_none_text(f"raw_{c}")
    problems = {
        "no courier row": F.col("delivered").isNull(),
        "no order lines": F.col("ordered").isNull(),
        "several customers": F.col("customer") != F.col("other_customer"),
        "several order times": F.col("ordered") != F.col("last_ordered"),
        "pickup before order": F.col("pickup_time") < F.col("ordered"),
        "delivered without pickup": missing("pickup_time"),
        "delivered without distance": missing("distance"),
        "delivered without duration": missing("duration"),
        "cancelled with pickup": ~F.col("delivered") & ~is_none_text("raw_pickup_time"),
    }
    named = F.array_compact(F.array(*[F.when(applies, F.lit(name)) for name, applies in problems.items()]))
    return lines.join(courier, "order_id", "full").select("order_id", F.explode(named).alias("problem")).distinct()


def delivery_exceptions(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose courier row and order lines are missing or contradict each other."""
    return broken_records(*_tables(spark, root, "pizza_orders", "runner_orders"))


DELIVERY_EXCEPTIONS_SQL = f"""
WITH l AS (SELECT order_id, count(DISTINCT customer_id) AS c, count(DISTINCT order_time) AS t, min(order_time) AS ordered
           FROM pizza_orders GROUP BY 1),
r AS (SELECT order_id, {none_sql('cancellation')} AS delivered, {none_sql('pickup_time')} AS no_pickup, {none_sql('distance')} AS no_distance,
             {none_sql('duration')} AS no_duration, TRY_CAST({clean_text_sql('pickup_time')} AS TIMESTAMP) AS pickup
      FROM (SELECT DISTINCT * FROM runner_orders))
SELECT order_id, 'no courier row' AS problem FROM l WHERE order_id NOT IN (SELECT order_id FROM r)
UNION SELECT order_id, 'no order lines' FROM r WHERE order_id NOT IN (SELECT order_id FROM l)
UNION SELECT order_id, 'several customers' FROM l WHERE c > 1
UNION SELECT order_id, 'several order times' FROM l WHERE t > 1
UNION SELECT order_id, 'pickup before order' FROM l JOIN r USING (order_id) WHERE pickup < ordered
UNION SELECT order_id, 'delivered without pickup' FROM r WHERE delivered AND no_pickup
UNION SELECT order_id, 'delivered without distance' FROM r WHERE delivered AND no_distance
UNION SELECT order_id, 'delivered without duration' FROM r WHERE delivered AND no_duration
UNION SELECT order_id, 'cancelled with pickup' FROM r WHERE NOT delivered AND NOT no_pickup
"""


def delivered_orders(raw_runner: DataFrame) -> DataFrame:
    """Distinct ids of delivered orders (cancellation is a spelling of "no value")."""
    return (raw_runner.filter(is_none_text("cancellation")).select("order_id").distinct())


def delivered_lines(lines: DataFrame, raw_runner: DataFrame) -> DataFrame:
    """Lines of delivered orders; a semi join, so repeated courier rows never multiply lines."""
    return lines.join(delivered_orders(raw_runner), "order_id", "left_semi")


def sales(lines: DataFrame, menu: DataFrame) -> DataFrame:
    """Lines whose pizza is on the menu, with its name and price (fixed dimension)."""
    return lines.join(menu.select("pizza_id", "pizza_name", "price"), "pizza_id", "inner")


def _tables(spark: SparkSession, root: str, *names: str):
    return [read_table(spark, root, n) for n in names]


# ------------------------------------------------------------------ cleaning reports

def clean_delivery_orders(spark: SparkSession, root: str) -> DataFrame:
    """One typed, de-duplicated row per courier order, with a delivered flag."""
    return deliveries(read_table(spark, root, "runner_orders"))


def publish_clean_deliveries(spark: SparkSession, root: str, out: str) -> dict[str, str]:
    """Writes the cleaned courier table and its quarantine below ``out``, replacing both."""
    raw = read_table(spark, root, "runner_orders")
    paths = {"deliveries": f"{out}/deliveries", "quarantine": f"{out}/deliveries_quarantine"}
    deliveries(raw).write.mode("overwrite").parquet(paths["deliveries"])
    quarantined_deliveries(raw).write.mode("overwrite").parquet(paths["quarantine"])
    return paths


def clean_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Typed order lines with parsed topping-id lists and a stable line number per order."""
    return clean_lines(read_table(spark, root, "pizza_orders"))


def publish_clean_lines(spark: SparkSession, root: str, out: str) -> str:
    path = f"{out}/order_lines"
    clean_order_lines(spark, root).write.mode("overwrite").parquet(path)
    return path


CLEAN_DELIVERY_ORDERS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM runner_orders),
p AS (
  SELECT order_id, runner_id,
         pickup_time AS raw_p, distance AS raw_d, duration AS raw_u,
         TRY_CAST({clean_text_sql('pickup_time')} AS TIMESTAMP) AS pickup_time,
         {leading_decimal_sql('distance')} AS distance_km,
         {leading_int_sql('duration')} AS duration_min,
         {clean_text_sql('cancellation')} AS cancellation
  FROM d)
SELECT order_id, runner_id, pickup_time, distance_km, duration_min, cancellation,
       cancellation IS NULL AS delivered
FROM p
WHERE NOT ((NOT {none_sql('raw_p')} AND pickup_time IS NULL)
        OR (NOT {none_sql('raw_d')} AND distance_km IS NULL)
        OR (NOT {none_sql('raw_u')} AND duration_min IS NULL))
"""

CLEAN_ORDER_LINES_SQL = f"""
WITH p AS (
  SELECT order_id, customer_id, pizza_id, {id_list_sql('exclusions')} AS exclusions,
         {id_list_sql('extras')} AS extras, order_time FROM pizza_orders)
SELECT order_id,
       CAST(row_number() OVER (PARTITION BY order_id ORDER BY pizza_id ASC NULLS FIRST, exclusions, extras, customer_id, order_time) AS INTEGER) AS line_no,
       customer_id, pizza_id, exclusions, extras, order_time
FROM p
"""

# -------------------------------------------------------------------------- volumes


def order_counts(spark: SparkSession, root: str) -> DataFrame:
    """Ordered items (lines) and distinct orders."""
    lines = read_table(spark, root, "pizza_orders")
    return lines.agg(F.count(F.lit(1)).alias("items"), F.count_distinct("order_id").alias("orders"))


ORDER_COUNTS_SQL = "SELECT count(*) AS items, count(DISTINCT order_id) AS orders FROM pizza_orders"


def volume_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Ordered items per hour of the day."""
    lines = read_table(spark, root, "pizza_orders")
    return (lines.groupBy(F.hour("order_time").cast("int").alias("hour"))
                 .agg(F.count(F.lit(1)).alias("items")))


VOLUME_BY_HOUR_SQL = """
SELECT CAST(hour(order_time) AS INTEGER) AS hour, count(*) AS items FROM pizza_orders GROUP BY 1
"""


def volume_by_weekday(spark: SparkSession, root: str) -> DataFrame:
    """Ordered items per weekday, Sunday numbered 0, with the upper-case English name."""
    lines = read_table(spark, root, "pizza_orders")
    per_day = lines.groupBy(F.to_date("order_time").alias("d")).agg(F.count(F.lit(1)).alias("n"))
    return (per_day.groupBy((F.dayofweek("d") - 1).cast("int").alias("weekday"),
                            F.upper(F.date_format("d", "EEEE")).alias("day_name"))
                   .agg(F.sum("n").cast("bigint").alias("items")))


VOLUME_BY_WEEKDAY_SQL = """
SELECT CAST(dayofweek(order_time) AS INTEGER) AS weekday, upper(dayname(order_time)) AS day_name,
       count(*) AS items
FROM pizza_orders GROUP BY 1, 2
"""

# ------------------------------------------------------------------------- couriers


def deliveries_per_runner(spark: SparkSession, root: str) -> DataFrame:
    """Per courier: orders handled, orders delivered and whole-percent success rate."""
    runner = _once(read_table(spark, root, "runner_orders"))
    agg = (runner.groupBy("runner_id")
                 .agg(F.count_distinct("order_id").alias("orders"),
                      F.count_distinct(F.when(is_none_text("cancellation"), F.col("order_id"))).alias("delivered")))
    return agg.withColumn("success_pct", F.expr("CAST((100 * delivered) div orders AS BIGINT)"))


DELIVERIES_PER_RUNNER_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM runner_orders)
SELECT runner_id, count(DISTINCT order_id) AS orders,
       count(DISTINCT CASE WHEN {none_sql('cancellation')} THEN order_id END) AS delivered,
       CAST((100 * count(DISTINCT CASE WHEN {none_sql('cancellation')} THEN order_id END)) // count(DISTINCT order_id) AS BIGINT) AS success_pct
FROM d GROUP BY runner_id
"""


def delivery_speeds(spark: SparkSession, root: str) -> DataFrame:
    """Average speed of every picked-up order in km/h, with courier and pickup hour."""
    d = parsed_deliveries(read_table(spark, root, "runner_orders")).filter(F.col("pickup_time").isNotNull())
    return d.select("order_id", "runner_id", F.hour("pickup_time").cast("int").alias("pickup_hour"),
                    _speed(F.col("distance_km"), F.col("duration_min")).alias("speed_kmh"))


def _speed(distance_km: Column, duration_min: Column) -> Column:
    """km / minutes * 60, rounded half-up to 2 places; NULL for a missing or zero duration."""
    cents = (distance_km * 100).cast("bigint")
    return ratio_half_up(cents * 60, F.when(duration_min != 0, duration_min.cast("bigint") * 100), 2,
                         out="decimal(12,2)")


def _speed_sql(d: str, u: str) -> str:
    return ratio_half_up_sql(f"CAST({d} * 100 AS BIGINT) * 60", f"(CASE WHEN {u} <> 0 THEN {u} * 100 END)",
                             2, out="DECIMAL(12,2)")


_DELIVERIES_CTE = f"""
d AS (
  SELECT DISTINCT order_id, runner_id,
         TRY_CAST({clean_text_sql('pickup_time')} AS TIMESTAMP) AS pickup_time,
         {leading_decimal_sql('distance')} AS distance_km,
         {leading_int_sql('duration')} AS duration_min,
         {clean_text_sql('cancellation')} AS cancellation
  FROM runner_orders)"""

DELIVERY_SPEEDS_SQL = f"""
WITH {_DELIVERIES_CTE}
SELECT order_id, runner_id, CAST(hour(pickup_time) AS INTEGER) AS pickup_hour,
       {_speed_sql('distance_km', 'duration_min')} AS speed_kmh
FROM d WHERE pickup_time IS NOT NULL
"""


def duration_spread(spark: SparkSession, root: str) -> DataFrame:
    """Longest minus shortest delivery duration."""
    runner = read_table(spark, root, "runner_orders")
    d = runner.select(leading_int("duration").alias("m")).filter(F.col("m").isNotNull())
    return (d.agg(F.min("m").alias("min_min"), F.max("m").alias("max_min"))
             .withColumn("spread_min", (F.col("max_min") - F.col("min_min")).cast("int")))


DURATION_SPREAD_SQL = f"""
SELECT min(m) AS min_min, max(m) AS max_min, CAST(max(m) - min(m) AS INTEGER) AS spread_min
FROM (SELECT {leading_int_sql('duration')} AS m FROM runner_orders) WHERE m IS NOT NULL
"""


def _order_heads(lines: DataFrame) -> DataFrame:
    """One row per order: customer, order time and its number of lines."""
    return lines.groupBy("order_id").agg(
        F.min("customer_id").alias("customer_id"), F.min("order_time").alias("order_time"),
        F.count(F.lit(1)).alias("items"))


def prep_time_by_order(spark: SparkSession, root: str) -> DataFrame:
    """Per picked-up order with lines: items and whole-minute pickup lag."""
    lines, runner = _tables(spark, root, "pizza_orders", "runner_orders")
    d = parsed_deliveries(runner).filter(F.col("pickup_time").isNotNull())
    heads = _order_heads(lines)
    return (heads.join(d, "order_id")
                 .select("order_id", "items",
                         F.timestamp_diff("MINUTE", "order_time", "pickup_time").cast("bigint").alias("lag_min")))


_HEADS_CTE = """
h AS (SELECT order_id, min(customer_id) AS customer_id, min(order_time) AS order_time, count(*) AS items
      FROM pizza_orders GROUP BY order_id)"""

PREP_TIME_BY_ORDER_SQL = f"""
WITH {_DELIVERIES_CTE}, {_HEADS_CTE}
SELECT h.order_id, h.items, CAST(((epoch_us(d.pickup_time) - epoch_us(h.order_time)) // 60000000) AS BIGINT) AS lag_min
FROM h JOIN d USING (order_id) WHERE d.pickup_time IS NOT NULL
"""


def pickup_lag_by_runner(spark: SparkSession, root: str, by: tuple[str, ...] = ("runner_id",)) -> DataFrame:
    """Mean whole minutes from order to pickup, each order once, to 3 places, per value
    of ``by`` (courier by default; ``by=()`` gives the overall mean)."""
    lines, runner = _tables(spark, root, "pizza_orders", "runner_orders")
    d = parsed_deliveries(runner).filter(F.col("pickup_time").isNotNull())
    heads = lines.groupBy("order_id").agg(F.min("order_time").alias("order_time"),
                                          F.min("customer_id").alias("customer_id"))
    lag = F.timestamp_diff("MINUTE", "order_time", "pickup_time")
    per = (heads.join(d, "order_id").groupBy(*by)
                .agg(F.sum(lag).alias("s"), F.count(F.lit(1)).alias("orders")))
    return per.select(*by, ratio_half_up("s", "orders", 3, out="decimal(12,3)").alias("avg_lag_min"), "orders")


PICKUP_LAG_BY_RUNNER_SQL = f"""
WITH {_DELIVERIES_CTE}, {_HEADS_CTE},
j AS (SELECT d.runner_id, ((epoch_us(d.pickup_time) - epoch_us(h.order_time)) // 60000000) AS lag
      FROM h JOIN d USING (order_id) WHERE d.pickup_time IS NOT NULL)
SELECT runner_id, {ratio_half_up_sql('sum(lag)', 'count(*)', 3, out='DECIMAL(12,3)')} AS avg_lag_min,
       count(*) AS orders
FROM j GROUP BY runner_id
"""


def average_distance_by_customer(spark: SparkSession, root: str) -> DataFrame:
    """Mean delivery distance per customer, each order once, to one decimal."""
    lines, runner = _tables(spark, root, "pizza_orders", "runner_orders")
    d = parsed_deliveries(runner).filter(F.col("distance_km").isNotNull()).select("order_id", "distance_km")
    orders = lines.select("order_id", "customer_id").distinct()
    per = (orders.join(d, "order_id").groupBy("customer_id")
                 .agg(F.sum((F.col("distance_km") * 100).cast("bigint")).alias("cents"),
                      F.count(F.lit(1)).alias("n")))
    return per.select("customer_id",
                      ratio_half_up("cents", F.col("n") * 100, 1, out="decimal(9,1)").alias("avg_km"))


AVERAGE_DISTANCE_BY_CUSTOMER_SQL = f"""
WITH {_DELIVERIES_CTE},
o AS (SELECT DISTINCT order_id, customer_id FROM pizza_orders),
j AS (SELECT o.customer_id, CAST(d.distance_km * 100 AS BIGINT) AS cents
      FROM o JOIN d USING (order_id) WHERE d.distance_km IS NOT NULL)
SELECT customer_id, {ratio_half_up_sql('sum(cents)', 'count(*) * 100', 1, out='DECIMAL(9,1)')} AS avg_km
FROM j GROUP BY customer_id
"""

# --------------------------------------------------------------------- per pizza


def customer_pizza_counts(spark: SparkSession, root: str) -> DataFrame:
    """Ordered items per customer and menu pizza, delivered or not."""
    lines, menu = _tables(spark, root, "pizza_orders", "pizza_menu")
    per = lines.groupBy("customer_id", "pizza_id").agg(F.count(F.lit(1)).alias("items"))
    return per.join(menu.select("pizza_id", "pizza_name"), "pizza_id").select(
        "customer_id", "pizza_id", "pizza_name", "items")


CUSTOMER_PIZZA_COUNTS_SQL = """
SELECT o.customer_id, o.pizza_id, m.pizza_name, count(*) AS items
FROM pizza_orders o JOIN pizza_menu m USING (pizza_id)
GROUP BY 1, 2, 3
"""


def customer_pizza_matrix(spark: SparkSession, root: str, pizza_ids: list[int] | None = None) -> DataFrame:
    """Items per customer with one zero-filled column ``pizza_<id>`` per menu pizza.

    The column list comes from the menu (a fixed dimension, read once);
    counting is one aggregation pass with a conditional count per column.
    """
    lines, menu = _tables(spark, root, "pizza_orders", "pizza_menu")
    if pizza_ids is None:
        ids = menu.select("pizza_id").orderBy("pizza_id").collect()
        pizza_ids = [r.pizza_id for r in ids]
    known = lines.join(menu.select("pizza_id"), "pizza_id", "left_semi")
    return known.groupBy("customer_id").agg(*[
        F.count(F.when(F.col("pizza_id") == k, F.lit(1))).alias(f"pizza_{k}") for k in pizza_ids])


CUSTOMER_PIZZA_MATRIX_SQL = "SELECT customer_id, " + ", ".join(
    f"count(*) FILTER (WHERE pizza_id = {k}) AS pizza_{k}" for k in range(1, 11)) + """
FROM pizza_orders WHERE pizza_id IN (SELECT pizza_id FROM pizza_menu) GROUP BY customer_id
"""


def delivered_by_pizza(spark: SparkSession, root: str) -> DataFrame:
    """Delivered items per menu pizza."""
    lines, runner, menu = _tables(spark, root, "pizza_orders", "runner_orders", "pizza_menu")
    per = delivered_lines(lines, runner).groupBy("pizza_id").agg(F.count(F.lit(1)).alias("items"))
    return per.join(menu.select("pizza_id", "pizza_name"), "pizza_id").select(
        "pizza_id", "pizza_name", "items")


_DELIVERED_IDS = f"(SELECT order_id FROM runner_orders WHERE {none_sql('cancellation')})"

DELIVERED_BY_PIZZA_SQL = f"""
SELECT o.pizza_id, m.pizza_name, count(*) AS items
FROM pizza_orders o JOIN pizza_menu m USING (pizza_id)
WHERE o.order_id IN {_DELIVERED_IDS}
GROUP BY 1, 2
"""


def largest_delivered_orders(spark: SparkSession, root: str) -> DataFrame:
    """The delivered order(s) with the most lines; ties kept."""
    lines, runner = _tables(spark, root, "pizza_orders", "runner_orders")
    per = delivered_lines(lines, runner).groupBy("order_id").agg(F.count(F.lit(1)).alias("items"))
    return keep_max(per, "items")


LARGEST_DELIVERED_ORDERS_SQL = f"""
WITH c AS (SELECT order_id, count(*) AS items FROM pizza_orders WHERE order_id IN {_DELIVERED_IDS} GROUP BY 1)
SELECT order_id, items FROM c WHERE items = (SELECT max(items) FROM c)
"""


def modification_split(spark: SparkSession, root: str) -> DataFrame:
    """Per customer: delivered items with at least one change, and without any."""
    lines, runner = _tables(spark, root, "pizza_orders", "runner_orders")
    dl = parse_lines(delivered_lines(lines, runner))
    changed = (F.size("exclusions") > 0) | (F.size("extras") > 0)
    return dl.groupBy("customer_id").agg(F.count_if(changed).alias("changed"),
                                         F.count_if(~changed).alias("unchanged"))


_PARSED_CTE = f"""
pl AS (SELECT order_id, customer_id, pizza_id, {id_list_sql('exclusions')} AS exclusions,
              {id_list_sql('extras')} AS extras, order_time FROM pizza_orders)"""

MODIFICATION_SPLIT_SQL = f"""
WITH {_PARSED_CTE}
SELECT customer_id,
       count(*) FILTER (WHERE len(exclusions) > 0 OR len(extras) > 0) AS changed,
       count(*) FILTER (WHERE NOT (len(exclusions) > 0 OR len(extras) > 0)) AS unchanged
FROM pl WHERE order_id IN {_DELIVERED_IDS} GROUP BY customer_id
"""


def doubly_modified_lines(spark: SparkSession, root: str) -> DataFrame:
    """Delivered items with both exclusions and extras."""
    lines, runner = _tables(spark, root, "pizza_orders", "runner_orders")
    dl = parse_lines(delivered_lines(lines, runner))
    return dl.agg(F.count_if((F.size("exclusions") > 0) & (F.size("extras") > 0)).alias("lines"))


DOUBLY_MODIFIED_LINES_SQL = f"""
WITH {_PARSED_CTE}
SELECT count(*) FILTER (WHERE len(exclusions) > 0 AND len(extras) > 0) AS lines
FROM pl WHERE order_id IN {_DELIVERED_IDS}
"""

# ------------------------------------------------------------------ recipes, toppings


def _recipes(menu: DataFrame) -> DataFrame:
    return menu.select("pizza_id", "pizza_name", "price", id_list("toppings").alias("recipe"))


def recipe_ingredients(spark: SparkSession, root: str) -> DataFrame:
    """Each pizza's recipe as topping names in recipe order; NULL for an empty recipe."""
    menu, tops = _tables(spark, root, "pizza_menu", "toppings")
    named = lookup_names(_recipes(menu), "recipe", tops, "topping_id", "topping_name", "names")
    joined = F.array_join("names", ", ")
    return named.select("pizza_id", "pizza_name", F.when(F.size("names") > 0, joined).alias("ingredients"))


RECIPE_INGREDIENTS_SQL = f"""
WITH r AS (SELECT pizza_id, pizza_name, {id_list_sql('toppings')} AS ids FROM pizza_menu),
e AS (SELECT pizza_id, unnest(ids) AS id, generate_subscripts(ids, 1) AS pos FROM r),
n AS (SELECT e.pizza_id, string_agg(t.topping_name, ', ' ORDER BY e.pos) AS ingredients
      FROM e JOIN toppings t ON t.topping_id = e.id GROUP BY e.pizza_id)
SELECT r.pizza_id, r.pizza_name, n.ingredients FROM r LEFT JOIN n USING (pizza_id)
"""


def topping_modification_counts(spark: SparkSession, root: str) -> DataFrame:
    """How often each topping is added as an extra and removed as an exclusion."""
    lines, tops = _tables(spark, root, "pizza_orders", "toppings")
    p = parse_lines(lines)
    ex = p.select(F.explode("extras").alias("topping_id"), F.lit(1).alias("is_extra"))
    rm = p.select(F.explode("exclusions").alias("topping_id"), F.lit(0).alias("is_extra"))
    counts = (ex.unionByName(rm).groupBy("topping_id")
                .agg(F.count_if(F.col("is_extra") == 1).alias("extras"),
                     F.count_if(F.col("is_extra") == 0).alias("exclusions")))
    return (tops.join(counts, "topping_id", "left")
                .select("topping_id", "topping_name", F.coalesce("extras", F.lit(0)).alias("extras"),
                        F.coalesce("exclusions", F.lit(0)).alias("exclusions")))


TOPPING_MODIFICATION_COUNTS_SQL = f"""
WITH {_PARSED_CTE},
x AS (SELECT unnest(extras) AS id, 1 AS is_extra FROM pl UNION ALL SELECT unnest(exclusions), 0 FROM pl),
c AS (SELECT id, count(*) FILTER (WHERE is_extra = 1) AS extras, count(*) FILTER (WHERE is_extra = 0) AS exclusions
      FROM x GROUP BY id)
SELECT t.topping_id, t.topping_name, coalesce(c.extras, 0) AS extras, coalesce(c.exclusions, 0) AS exclusions
FROM toppings t LEFT JOIN c ON c.id = t.topping_id
"""


def order_line_labels(spark: SparkSession, root: str) -> DataFrame:
    """A readable label per order line: name, then ' - Exclude ...' and ' - Extra ...'."""
    lines, menu, tops = _tables(spark, root, "pizza_orders", "pizza_menu", "toppings")
    numbered = clean_lines(lines).join(menu.select("pizza_id", "pizza_name"), "pizza_id")
    named = lookup_names(numbered, "exclusions", tops, "topping_id", "topping_name", "excl_names")
    named = lookup_names(named, "extras", tops, "topping_id", "topping_name", "extra_names")
    part = lambda prefix, c: F.when(F.size(c) > 0, F.concat(F.lit(prefix), F.array_join(c, ", "))).otherwise(F.lit(""))
    return named.select("order_id", "line_no",
                        F.concat("pizza_name", part(" - Exclude ", "excl_names"),
                                 part(" - Extra ", "extra_names")).alias("label"))


def effective_ingredients(lines: DataFrame, menu: DataFrame) -> DataFrame:
    """Adds ``effective``: the recipe's ids as a set, minus every excluded id, plus each
    extra occurrence (a bag). Lines must carry parsed ``exclusions`` and ``extras``."""
    rec = _recipes(menu).select("pizza_id", "pizza_name", "recipe")
    return (lines.join(rec, "pizza_id")
                 .withColumn("effective", F.concat(F.array_except(F.array_distinct("recipe"), "exclusions"), "extras")))


def ingredient_lists(spark: SparkSession, root: str) -> DataFrame:
    """Per line: 'Name: 2x a, b, ...' with ingredients sorted by lower-cased name."""
    lines, menu, tops = _tables(spark, root, "pizza_orders", "pizza_menu", "toppings")
    eff = effective_ingredients(clean_lines(lines), menu)
    named = lookup_names(eff.withColumn("distinct_ids", F.array_distinct("effective")),
                         "distinct_ids", tops, "topping_id", "topping_name", "entries", keep_id=True)
    entries = F.transform("entries", lambda e: F.struct(
        F.lower(e["name"]).alias("k"), e["id"].alias("id"), e["name"].alias("name"),
        (F.size("effective") - F.size(F.array_remove("effective", e["id"]))).alias("n")))
    text = F.array_join(F.transform(F.array_sort(entries), lambda e: F.when(
        e["n"] > 1, F.concat(e["n"].cast("string"), F.lit("x "), e["name"])).otherwise(e["name"])), ", ")
    return named.select("order_id", "line_no", F.concat("pizza_name", F.lit(": "), text).alias("ingredients"))


def ingredient_usage(spark: SparkSession, root: str) -> DataFrame:
    """Total quantity of each topping used in delivered items; unused toppings have 0.

    Delivered lines are first reduced to distinct (pizza, exclusions, extras) with a
    count, so the list arithmetic runs once per distinct line shape.
    """
    lines, runner, menu, tops = _tables(spark, root, "pizza_orders", "runner_orders", "pizza_menu", "toppings")
    shapes = (parse_lines(delivered_lines(lines, runner))
              .groupBy("pizza_id", "exclusions", "extras").agg(F.count(F.lit(1)).alias("n")))
    eff = effective_ingredients(shapes, menu)
    used = (eff.select(F.explode("effective").alias("topping_id"), "n")
               .groupBy("topping_id").agg(F.sum("n").alias("quantity")))
    return (tops.join(used, "topping_id", "left")
                .select("topping_id", "topping_name", F.coalesce("quantity", F.lit(0)).cast("bigint").alias("quantity")))


INGREDIENT_USAGE_SQL = f"""
WITH {_PARSED_CTE},
r AS (SELECT pizza_id, list_distinct({id_list_sql('toppings')}) AS recipe FROM pizza_menu),
e AS (SELECT list_concat(list_filter(r.recipe, lambda x: NOT list_contains(pl.exclusions, x)), pl.extras) AS eff
      FROM pl JOIN r USING (pizza_id) WHERE pl.order_id IN {_DELIVERED_IDS}),
u AS (SELECT unnest(eff) AS id FROM e),
c AS (SELECT id, count(*) AS quantity FROM u GROUP BY id)
SELECT t.topping_id, t.topping_name, coalesce(c.quantity, 0) AS quantity
FROM toppings t LEFT JOIN c ON c.id = t.topping_id
"""

# -------------------------------------------------------------------------- money


def revenue_by_pizza(spark: SparkSession, root: str, fee: int = 1) -> DataFrame:
    """Delivered revenue per pizza at menu prices, with and without a fee per extra."""
    lines, runner, menu = _tables(spark, root, "pizza_orders", "runner_orders", "pizza_menu")
    dl = parse_lines(delivered_lines(lines, runner))
    per = dl.groupBy("pizza_id").agg(F.count(F.lit(1)).alias("items"), F.sum(F.size("extras")).alias("n_extras"))
    j = per.join(menu.select("pizza_id", "price"), "pizza_id")
    revenue = F.col("items") * F.col("price")
    return j.select("pizza_id", "items", revenue.cast("bigint").alias("revenue"),
                    (revenue + F.lit(fee) * F.col("n_extras")).cast("bigint").alias("revenue_with_extras"))


REVENUE_BY_PIZZA_SQL = f"""
WITH {_PARSED_CTE}
SELECT pl.pizza_id, count(*) AS items, CAST(count(*) * any_value(m.price) AS BIGINT) AS revenue,
       CAST(count(*) * any_value(m.price) + sum(len(pl.extras)) AS BIGINT) AS revenue_with_extras
FROM pl JOIN pizza_menu m USING (pizza_id)
WHERE pl.order_id IN {_DELIVERED_IDS}
GROUP BY pl.pizza_id
"""


def net_revenue(spark: SparkSession, root: str, per_km: str = "0.30") -> DataFrame:
    """Delivered revenue at menu prices less courier pay per km, once per delivered order.

    Money is exact decimal: courier pay is rounded half-up to cents and the net is
    revenue minus that rounded pay. Revenue parts and distance parts are unioned and
    summed in one aggregation, so no join of the two totals is needed.
    """
    lines, runner, menu = _tables(spark, root, "pizza_orders", "runner_orders", "pizza_menu")
    d = parsed_deliveries(runner).filter("delivered")
    dl = lines.join(d.select("order_id"), "order_id", "left_semi")
    rev_parts = (dl.join(menu.select("pizza_id", "price"), "pizza_id")
                   .select(F.col("price").cast("decimal(18,2)").alias("rev"), F.lit(None).cast("decimal(9,2)").alias("km")))
    km_parts = (d.join(lines.select("order_id"), "order_id", "left_semi")
                 .select(F.lit(None).cast("decimal(18,2)").alias("rev"), F.col("distance_km").alias("km")))
    tot = rev_parts.unionByName(km_parts).agg(
        F.coalesce(F.sum("rev"), F.lit(0)).cast("decimal(18,2)").alias("revenue"),
        (F.coalesce(F.sum("km"), F.lit(0)) * F.lit(per_km).cast("decimal(9,2)")).cast("decimal(18,2)").alias("courier_pay"))
    return tot.select("revenue", "courier_pay", (F.col("revenue") - F.col("courier_pay")).cast("decimal(18,2)").alias("net"))


NET_REVENUE_SQL = f"""
WITH {_DELIVERIES_CTE},
dd AS (SELECT * FROM d WHERE cancellation IS NULL),
rev AS (SELECT CAST(coalesce(sum(m.price), 0) AS DECIMAL(18,2)) AS revenue
        FROM pizza_orders o JOIN pizza_menu m USING (pizza_id) WHERE o.order_id IN (SELECT order_id FROM dd)),
pay AS (SELECT CAST(coalesce(sum(distance_km), 0) * CAST(0.30 AS DECIMAL(9,2)) AS DECIMAL(18,2)) AS courier_pay
        FROM dd WHERE order_id IN (SELECT order_id FROM pizza_orders))
SELECT revenue, courier_pay, CAST(revenue - courier_pay AS DECIMAL(18,2)) AS net FROM rev, pay
"""

# ------------------------------------------------------------------------ ratings

RATING_SCHEMA = "order_id BIGINT, rating INT"


def rate_orders(delivered: DataFrame, seed: int) -> DataFrame:
    """A repeatable 1-5 rating per order that depends only on ``seed`` and ``order_id``:
    the first 8 hex digits of ``md5('<seed>:<order_id>')`` modulo 5, plus 1."""
    h = F.conv(F.substring(F.md5(F.concat_ws(":", F.lit(str(seed)), F.col("order_id").cast("string"))), 1, 8), 16, 10)
    return delivered.select("order_id", (F.pmod(h.cast("bigint"), F.lit(5)) + 1).cast("int").alias("rating"))


def assign_ratings(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """One repeatable rating per delivered order (cancelled orders get none)."""
    runner = read_table(spark, root, "runner_orders")
    return rate_orders(delivered_orders(runner), seed)


ASSIGN_RATINGS_SQL = f"""
SELECT order_id,
       CAST(1 + (CAST(('0x' || substr(md5('42:' || CAST(order_id AS VARCHAR)), 1, 8)) AS BIGINT) % 5) AS INTEGER) AS rating
FROM (SELECT DISTINCT order_id FROM runner_orders WHERE {none_sql('cancellation')})
"""


def append_ratings(spark: SparkSession, root: str, table_path: str, seed: int = 42) -> int:
    """Appends ratings for delivered orders that the ratings table at ``table_path`` does
    not hold yet. Rerunning (or restarting after a stop) adds no duplicate rows, because
    only orders absent from the table are written and ratings depend on seed and order
    alone. Returns the number of rows appended."""
    fresh = assign_ratings(spark, root, seed)
    try:
        existing = spark.read.schema(RATING_SCHEMA).parquet(table_path)
        fresh = fresh.join(existing.select("order_id"), "order_id", "left_anti")
    except Exception as err:  # the table does not exist yet
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
    fresh = fresh.persist()
    n = fresh.count()
    if n:
        fresh.write.mode("append").parquet(table_path)
    fresh.unpersist()
    return n


def delivery_report(spark: SparkSession, root: str, ratings: DataFrame | None = None, seed: int = 42) -> DataFrame:
    """Per delivered, picked-up order with lines: customer, courier, rating, times, lag,
    duration, speed and items."""
    lines, runner = _tables(spark, root, "pizza_orders", "runner_orders")
    d = deliveries(runner).filter(F.col("delivered") & F.col("pickup_time").isNotNull())
    if ratings is None:
        ratings = rate_orders(d.select("order_id"), seed)
    heads = _order_heads(lines)
    j = heads.join(d, "order_id").join(ratings, "order_id", "left")
    return j.select(
        "order_id", "customer_id", "runner_id", "rating", "order_time", "pickup_time",
        F.timestamp_diff("MINUTE", "order_time", "pickup_time").cast("bigint").alias("lag_min"),
        "duration_min", _speed(F.col("distance_km"), F.col("duration_min")).alias("speed_kmh"), "items")


def publish_delivery_report(spark: SparkSession, root: str, out: str, seed: int = 42) -> str:
    path = f"{out}/delivery_report"
    delivery_report(spark, root, seed=seed).write.mode("overwrite").parquet(path)
    return path


DELIVERY_REPORT_SQL = f"""
WITH {_DELIVERIES_CTE}, {_HEADS_CTE}
SELECT h.order_id, h.customer_id, d.runner_id,
       CAST(1 + (CAST(('0x' || substr(md5('42:' || CAST(h.order_id AS VARCHAR)), 1, 8)) AS BIGINT) % 5) AS INTEGER) AS rating,
       h.order_time, d.pickup_time, CAST(((epoch_us(d.pickup_time) - epoch_us(h.order_time)) // 60000000) AS BIGINT) AS lag_min,
       d.duration_min, {_speed_sql('d.distance_km', 'd.duration_min')} AS speed_kmh, h.items
FROM h JOIN d USING (order_id)
WHERE d.cancellation IS NULL AND d.pickup_time IS NOT NULL
  AND NOT (d.distance_km IS NULL AND d.order_id IN (SELECT order_id FROM runner_orders WHERE NOT {none_sql('distance')}))
  AND NOT (d.duration_min IS NULL AND d.order_id IN (SELECT order_id FROM runner_orders WHERE NOT {none_sql('duration')}))
"""

# ----------------------------------------------------------------- courier signups


def signups_by_week(registrations: DataFrame, anchor: dt.date = dt.date(2021, 1, 1)) -> DataFrame:
    """Couriers starting per seven-day period counted from ``anchor`` (also before it).

    ``registrations`` holds ``runner_id`` and ``registration_date``.
    """
    return (registrations.groupBy(period_start("registration_date", anchor).alias("week_start"))
                         .agg(F.count_distinct("runner_id").alias("runners")))


_NUMBERED_CTE = f"""
{_PARSED_CTE.strip()},
nl AS (SELECT pl.*, row_number() OVER (PARTITION BY order_id ORDER BY pizza_id ASC NULLS FIRST, exclusions, extras,
                                       customer_id, order_time) AS line_no FROM pl),
ml AS (SELECT nl.*, m.pizza_name, m.toppings FROM nl JOIN pizza_menu m USING (pizza_id))"""

ORDER_LINE_LABELS_SQL = f"""
WITH {_NUMBERED_CTE},
ex AS (SELECT order_id, line_no, unnest(exclusions) AS id, generate_subscripts(exclusions, 1) AS pos FROM ml),
exn AS (SELECT ex.order_id, ex.line_no, string_agg(t.topping_name, ', ' ORDER BY ex.pos) AS names
        FROM ex JOIN toppings t ON t.topping_id = ex.id GROUP BY 1, 2),
xt AS (SELECT order_id, line_no, unnest(extras) AS id, generate_subscripts(extras, 1) AS pos FROM ml),
xtn AS (SELECT xt.order_id, xt.line_no, string_agg(t.topping_name, ', ' ORDER BY xt.pos) AS names
        FROM xt JOIN toppings t ON t.topping_id = xt.id GROUP BY 1, 2)
SELECT ml.order_id, CAST(ml.line_no AS INTEGER) AS line_no,
       ml.pizza_name || coalesce(' - Exclude ' || exn.names, '') || coalesce(' - Extra ' || xtn.names, '') AS label
FROM ml LEFT JOIN exn USING (order_id, line_no) LEFT JOIN xtn USING (order_id, line_no)
"""

INGREDIENT_LISTS_SQL = f"""
WITH {_NUMBERED_CTE},
ef AS (SELECT order_id, line_no, pizza_name,
              list_concat(list_filter(list_distinct({id_list_sql('toppings')}), lambda x: NOT list_contains(exclusions, x)),
                          extras) AS eff FROM ml),
u AS (SELECT order_id, line_no, unnest(eff) AS id FROM ef),
c AS (SELECT u.order_id, u.line_no, t.topping_id, t.topping_name, count(*) AS n
      FROM u JOIN toppings t ON t.topping_id = u.id GROUP BY 1, 2, 3, 4),
s AS (SELECT order_id, line_no,
             string_agg(CASE WHEN n > 1 THEN CAST(n AS VARCHAR) || 'x ' || topping_name ELSE topping_name END, ', '
                        ORDER BY lower(topping_name), topping_id) AS txt FROM c GROUP BY 1, 2)
SELECT ef.order_id, CAST(ef.line_no AS INTEGER) AS line_no, ef.pizza_name || ': ' || coalesce(s.txt, '') AS ingredients
FROM ef LEFT JOIN s USING (order_id, line_no)
"""


def runner_speed_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per courier over picked-up orders with a distance and a non-zero duration: the
    number of such orders, the distance-weighted average speed (total km over total
    hours, half-up to 2 places) and the slowest and fastest order speed."""
    d = parsed_deliveries(read_table(spark, root, "runner_orders")).filter(
        F.col("pickup_time").isNotNull() & F.col("distance_km").isNotNull() & (F.col("duration_min") > 0))
    per = d.withColumn("speed", _speed(F.col("distance_km"), F.col("duration_min")))
    agg = per.groupBy("runner_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum((F.col("distance_km") * 100).cast("bigint")).alias("__cents"),
        F.sum("duration_min").alias("__minutes"), F.min("speed").alias("min_speed_kmh"),
        F.max("speed").alias("max_speed_kmh"))
    return agg.select("runner_id", "orders",
                      ratio_half_up(F.col("__cents") * 60, F.col("__minutes") * 100, 2, "decimal(12,2)").alias("avg_speed_kmh"),
                      "min_speed_kmh", "max_speed_kmh")


RUNNER_SPEED_SUMMARY_SQL = f"""
WITH {_DELIVERIES_CTE},
v AS (SELECT runner_id, distance_km, duration_min, {_speed_sql('distance_km', 'duration_min')} AS speed
      FROM d WHERE pickup_time IS NOT NULL AND distance_km IS NOT NULL AND duration_min > 0)
SELECT runner_id, count(*) AS orders,
       {ratio_half_up_sql('sum(CAST(distance_km * 100 AS BIGINT)) * 60', 'sum(duration_min) * 100', 2, out='DECIMAL(12,2)')} AS avg_speed_kmh,
       min(speed) AS min_speed_kmh, max(speed) AS max_speed_kmh
FROM v GROUP BY runner_id
"""
