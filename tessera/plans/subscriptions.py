"""Meal-plan subscriptions: a plan-change log where a state lasts until the customer's
next event.

Plans: 0 trial, 1 basic monthly, 2 pro monthly, 3 pro annual, 4 churn. Exact repeat
events count once. A customer's events are ordered by start date, then plan id, which
is a total order once repeats are gone.

Scale notes: every per-customer window holds one customer's events (a few per
customer; even a customer with a large share of events is bounded by the dates in the
log, because repeats collapse first). Conversion durations are aggregated without
emitting event pairs where a closed form exists, and over distinct dates otherwise.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tessera.functions.numeric import pct_half_up, ratio_half_even
from tessera.plans.sqlbits import ratio_half_up_sql
from tessera.sources import read_table

TRIAL, BASIC, PRO, ANNUAL, CHURN = 0, 1, 2, 3, 4
PAID = (BASIC, PRO, ANNUAL)
# Credit given when a basic monthly payment is followed by an upgrade payment.
UPGRADE_CREDIT = "9.90"

def _by_customer():
    return Window.partitionBy("customer_id").orderBy("start_date", "plan_id")


def events(log: DataFrame) -> DataFrame:
    """The log with exact repeat rows removed."""
    return log.select("customer_id", "plan_id", "start_date").distinct()


def _events(spark: SparkSession, root: str, until: dt.date | None = None) -> DataFrame:
    e = events(read_table(spark, root, "subscriptions"))
    return e.filter(F.col("start_date") <= F.lit(until)) if until else e


def with_next(ev: DataFrame) -> DataFrame:
    """Adds the customer's next event: ``next_plan_id`` and ``next_start``."""
    return (ev.withColumn("next_plan_id", F.lead("plan_id").over(_by_customer()))
              .withColumn("next_start", F.lead("start_date").over(_by_customer())))


def subscriber_count(spark: SparkSession, root: str) -> DataFrame:
    """Distinct customers ever seen in the log."""
    log = read_table(spark, root, "subscriptions")
    return log.agg(F.count_distinct("customer_id").alias("customers"))


SUBSCRIBER_COUNT_SQL = "SELECT count(DISTINCT customer_id) AS customers FROM subscriptions"


def monthly_trial_starts(spark: SparkSession, root: str, plan: int = TRIAL) -> DataFrame:
    """Starts of one plan per calendar month."""
    e = _events(spark, root).filter(F.col("plan_id") == plan)
    return e.groupBy(F.trunc("start_date", "month").alias("month_start")).agg(F.count(F.lit(1)).alias("trials"))


MONTHLY_TRIAL_STARTS_SQL = """
SELECT CAST(date_trunc('month', start_date) AS DATE) AS month_start, count(*) AS trials
FROM (SELECT DISTINCT * FROM subscriptions) WHERE plan_id = 0 GROUP BY 1
"""


def plan_events_after(spark: SparkSession, root: str, after: dt.date = dt.date(2020, 12, 31)) -> DataFrame:
    """Events per plan strictly after a date, with the plan name."""
    plans = read_table(spark, root, "plans")
    per = _events(spark, root).filter(F.col("start_date") > F.lit(after)).groupBy("plan_id").agg(
        F.count(F.lit(1)).alias("events"))
    return per.join(plans.select("plan_id", "plan_name"), "plan_id").select(
        "plan_id", "plan_name", "events")


PLAN_EVENTS_AFTER_SQL = """
SELECT e.plan_id, p.plan_name, count(*) AS events
FROM (SELECT DISTINCT * FROM subscriptions) e JOIN plans p USING (plan_id)
WHERE e.start_date > DATE '2020-12-31' GROUP BY 1, 2
"""


def churn_rate(spark: SparkSession, root: str) -> DataFrame:
    """Churn events and their percentage of all distinct customers, to one place."""
    e = _events(spark, root)
    agg = e.agg(F.count_distinct("customer_id").alias("customers"),
                F.count_if(F.col("plan_id") == CHURN).alias("churn_events"))
    return agg.withColumn("churn_pct", pct_half_up("churn_events", "customers", 1, "decimal(9,1)"))


CHURN_RATE_SQL = f"""
WITH e AS (SELECT DISTINCT * FROM subscriptions),
a AS (SELECT count(DISTINCT customer_id) AS customers, count(*) FILTER (WHERE plan_id = 4) AS churn_events FROM e)
SELECT customers, churn_events, {ratio_half_up_sql('churn_events', 'customers', 1, 100, 'DECIMAL(9,1)')} AS churn_pct FROM a
"""


def _nth(ev: DataFrame) -> DataFrame:
    return ev.withColumn("n", F.row_number().over(_by_customer()))


def immediate_churn(spark: SparkSession, root: str) -> DataFrame:
    """Customers whose second event is churn, as a share of those with a second event."""
    second = _nth(_events(spark, root)).filter(F.col("n") == 2)
    agg = second.agg(F.count(F.lit(1)).alias("with_second"), F.count_if(F.col("plan_id") == CHURN).alias("churned"))
    return agg.withColumn("churn_pct", pct_half_up("churned", "with_second", 1, "decimal(9,1)"))


_NTH_CTE = """
e AS (SELECT DISTINCT * FROM subscriptions),
r AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY start_date, plan_id) AS n FROM e)"""

IMMEDIATE_CHURN_SQL = f"""
WITH {_NTH_CTE},
a AS (SELECT count(*) AS with_second, count(*) FILTER (WHERE plan_id = 4) AS churned FROM r WHERE n = 2)
SELECT with_second, churned, {ratio_half_up_sql('churned', 'with_second', 1, 100, 'DECIMAL(9,1)')} AS churn_pct FROM a
"""


def _mix(per_plan: DataFrame, plans: DataFrame, pct: Column) -> DataFrame:
    """Adds the plan name and a share of the total; the total is a sum over at most one
    row per plan, so the unpartitioned window is bounded by the plan catalogue."""
    total = F.sum("customers").over(Window.partitionBy(F.lit(0)))
    return (per_plan.withColumn("__total", total).withColumn("pct", pct)
                    .join(plans.select("plan_id", "plan_name"), "plan_id")
                    .select("plan_id", "plan_name", "customers", "pct"))


def nth_plan_mix(spark: SparkSession, root: str, n: int = 2) -> DataFrame:
    """Plan mix at each customer's n-th event: customers and whole percentage per plan."""
    plans = read_table(spark, root, "plans")
    nth = _nth(_events(spark, root)).filter(F.col("n") == n)
    per = nth.groupBy("plan_id").agg(F.count(F.lit(1)).alias("customers"))
    return _mix(per, plans, pct_half_up("customers", "__total", 0, "bigint"))


NTH_PLAN_MIX_SQL = f"""
WITH {_NTH_CTE},
c AS (SELECT plan_id, count(*) AS customers FROM r WHERE n = 2 GROUP BY 1)
SELECT c.plan_id, p.plan_name, c.customers,
       {ratio_half_up_sql('c.customers', '(SELECT sum(customers) FROM c)', 0, 100, 'BIGINT')} AS pct
FROM c JOIN plans p USING (plan_id)
"""


def plan_mix_as_of(spark: SparkSession, root: str, as_of: dt.date = dt.date(2020, 12, 31)) -> DataFrame:
    """Each customer's plan on a date (latest event on or before it, the higher plan on a
    tie), summarised per plan with a percentage to one place."""
    plans = read_table(spark, root, "plans")
    e = _events(spark, root, as_of)
    cur = e.groupBy("customer_id").agg(F.max_by("plan_id", F.struct("start_date", "plan_id")).alias("plan_id"))
    per = cur.groupBy("plan_id").agg(F.count(F.lit(1)).alias("customers"))
    return _mix(per, plans, pct_half_up("customers", "__total", 1, "decimal(9,1)"))


PLAN_MIX_AS_OF_SQL = f"""
WITH e AS (SELECT DISTINCT * FROM subscriptions WHERE start_date <= DATE '2020-12-31'),
cur AS (SELECT customer_id, arg_max(plan_id, start_date * 10 + plan_id) AS plan_id
        FROM (SELECT customer_id, plan_id, (start_date - DATE '1970-01-01') AS start_date FROM e) GROUP BY 1),
c AS (SELECT plan_id, count(*) AS customers FROM cur GROUP BY 1)
SELECT c.plan_id, p.plan_name, c.customers,
       {ratio_half_up_sql('c.customers', '(SELECT sum(customers) FROM c)', 1, 100, 'DECIMAL(9,1)')} AS pct
FROM c JOIN plans p USING (plan_id)
"""


def _months_until(start: Column, day: Column) -> Column:
    """The least number of months after ``start`` (clamped to month ends) that reaches ``day``."""
    months = (F.year(day) - F.year(start)) * 12 + F.month(day) - F.month(start)
    return F.when(F.add_months(start, months) >= day, months).otherwise(months + 1)


def retention(log: DataFrame) -> DataFrame:
    """Per month of first subscription and number of months after it, the customers and those
    then on a paid plan, while the log covers the whole cohort.

    Each plan lasts from one number of months to another. Only the two ends are written, as
    +1 and -1; running sums over a cohort's months give the customers retained, so a long
    subscription costs no more rows than a short one.
    """
    ev = with_next(events(log)).withColumn("first_date", F.min("start_date").over(Window.partitionBy("customer_id")))
    cohort = F.trunc("first_date", "month").alias("cohort_month")
    first = F.col("first_date")
    steps = (ev.filter(F.col("plan_id").isin(*PAID))
             .select(cohort, F.greatest(_months_until(first, F.col("start_date")), F.lit(1)).alias("since"),
                     F.when(F.col("next_start").isNotNull(), F.greatest(_months_until(first, F.col("next_start")), F.lit(1))).alias("until"))
             .select("cohort_month", F.inline(F.array(F.struct(F.col("since").alias("months_after"), F.lit(1).alias("step")),
                                                      F.struct(F.col("until").alias("months_after"), F.lit(-1).alias("step")))))
             .filter("months_after is not null").groupBy("cohort_month", "months_after").agg(F.sum("step").alias("step")))
    cohorts = (log.groupBy("customer_id").agg(F.min("start_date").alias("first_date"))
               .groupBy(cohort).agg(F.count("*").alias("customers")))
    # One row: the last day that the log covers.
    covered = _months_until(F.last_day("cohort_month"), F.date_add("last_date", 1)) - 1
    months = (cohorts.crossJoin(F.broadcast(log.agg(F.max("start_date").alias("last_date"))))
              .withColumn("covered", covered).filter("covered >= 1")
              .select("cohort_month", "customers", F.explode(F.sequence(F.lit(1), "covered")).alias("months_after")))
    so_far = F.sum(F.coalesce("step", F.lit(0))).over(Window.partitionBy("cohort_month").orderBy("months_after"))
    return (months.join(steps, ["cohort_month", "months_after"], "left").withColumn("retained", so_far)
            .select("cohort_month", "months_after", "customers", "retained",
                    pct_half_up("retained", "customers", 1, "decimal(9,1)").alias("retained_pct")))


def subscription_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many customers of each starting month are on a paid plan one, two and more months
    later."""
    return retention(read_table(spark, root, "subscriptions"))


SUBSCRIPTION_RETENTION_SQL = f"""
WITH e AS (SELECT DISTINCT * FROM subscriptions),
f AS (SELECT customer_id, min(start_date) AS first_date FROM e GROUP BY 1),
c AS (SELECT *, CAST(date_trunc('month', first_date) AS DATE) AS cohort_month FROM f),
k AS (SELECT c.*, unnest(range(1, 600)) AS k FROM c),
kept AS (SELECT * FROM k WHERE CAST(last_day(cohort_month) + to_months(CAST(k AS INTEGER)) AS DATE) <= (SELECT max(start_date) FROM e)),
p AS (SELECT kept.*, (SELECT e.plan_id FROM e WHERE e.customer_id = kept.customer_id
                        AND e.start_date <= CAST(first_date + to_months(CAST(k AS INTEGER)) AS DATE)
                      ORDER BY e.start_date DESC, e.plan_id DESC LIMIT 1) AS plan_id FROM kept),
a AS (SELECT cohort_month, CAST(k AS INTEGER) AS months_after, count(*) AS customers,
             count(*) FILTER (WHERE plan_id IN (1, 2, 3)) AS retained FROM p GROUP BY 1, 2)
SELECT *, {ratio_half_up_sql('retained', 'customers', 1, 100, 'DECIMAL(9,1)')} AS retained_pct FROM a
"""


def conversions_in_period(spark: SparkSession, root: str, plan: int = ANNUAL,
                          start: dt.date = dt.date(2020, 1, 1), end: dt.date = dt.date(2020, 12, 31)) -> DataFrame:
    """Distinct customers starting a plan within a closed date range."""
    log = read_table(spark, root, "subscriptions")
    hit = log.filter((F.col("plan_id") == plan) & F.col("start_date").between(F.lit(start), F.lit(end)))
    return hit.agg(F.count_distinct("customer_id").alias("customers"))


CONVERSIONS_IN_PERIOD_SQL = """
SELECT count(DISTINCT customer_id) AS customers FROM subscriptions
WHERE plan_id = 3 AND start_date BETWEEN DATE '2020-01-01' AND DATE '2020-12-31'
"""


def days_to_convert(spark: SparkSession, root: str, source: int = TRIAL, target: int = ANNUAL) -> DataFrame:
    """Mean days from a source-plan event to a target-plan event over every such pair of
    one customer, rounded half-to-even.

    Pairs are never materialised: per customer, with s source and t target events,
    there are s*t pairs and the days sum to s*sum(target days) - t*sum(source days).
    """
    e = _events(spark, root).filter(F.col("plan_id").isin(source, target))
    day = F.datediff("start_date", F.lit(dt.date(1970, 1, 1))).cast("bigint")
    per = e.groupBy("customer_id").agg(
        F.count_if(F.col("plan_id") == source).alias("s"), F.count_if(F.col("plan_id") == target).alias("t"),
        F.sum(F.when(F.col("plan_id") == source, day)).alias("ss"),
        F.sum(F.when(F.col("plan_id") == target, day)).alias("st"))
    pairs = per.filter((F.col("s") > 0) & (F.col("t") > 0)).select(
        "customer_id", (F.col("s") * F.col("t")).alias("pairs"),
        (F.col("s") * F.col("st") - F.col("t") * F.col("ss")).alias("days"))
    agg = pairs.agg(F.coalesce(F.sum("pairs"), F.lit(0)).cast("bigint").alias("pairs"),
                    F.count(F.lit(1)).alias("customers"), F.sum("days").alias("days"))
    return agg.select("pairs", "customers", ratio_half_even("days", "pairs", 0, "bigint").alias("avg_days"))


_PAIRS_CTE = """
e AS (SELECT DISTINCT * FROM subscriptions),
pairs AS (SELECT s.customer_id, t.start_date - s.start_date AS days
          FROM e s JOIN e t ON s.customer_id = t.customer_id AND s.plan_id = 0 AND t.plan_id = 3)"""

DAYS_TO_CONVERT_SQL = f"""
WITH {_PAIRS_CTE}
SELECT count(*) AS pairs, count(DISTINCT customer_id) AS customers,
       CAST(round_even(avg(days), 0) AS BIGINT) AS avg_days FROM pairs
"""


def conversion_histogram(spark: SparkSession, root: str, source: int = TRIAL, target: int = ANNUAL,
                         width: int = 30) -> DataFrame:
    """Source-to-target durations in ``width``-day buckets: 0 for 0..width, then k for
    width*k+1 .. width*(k+1). Negative durations are left out.

    Events are reduced to distinct (customer, plan, date) with a count before pairing, so
    pairs are formed between distinct dates only and weighted by the counts.
    """
    e = _events(spark, root)
    src = (e.filter(F.col("plan_id") == source).groupBy("customer_id", "start_date")
            .agg(F.count(F.lit(1)).alias("ns")).withColumnRenamed("start_date", "s_date"))
    tgt = (e.filter(F.col("plan_id") == target).groupBy("customer_id", "start_date")
            .agg(F.count(F.lit(1)).alias("nt")).withColumnRenamed("start_date", "t_date"))
    pairs = (src.join(tgt, "customer_id").withColumn("days", F.datediff("t_date", "s_date"))
                .filter(F.col("days") >= 0).withColumn("w", F.col("ns") * F.col("nt")))
    bucket = F.floor(F.greatest(F.col("days") - 1, F.lit(0)) / width).cast("int")
    agg = (pairs.groupBy(bucket.alias("bucket"))
                .agg(F.sum("w").alias("pairs"), F.sum(F.col("w") * F.col("days")).alias("days")))
    lo = F.when(F.col("bucket") == 0, F.lit(0)).otherwise(F.col("bucket") * width + 1)
    hi = (F.col("bucket") + 1) * width
    return agg.select("bucket", F.concat_ws("-", lo.cast("string"), hi.cast("string")).alias("label"),
                      F.col("pairs").cast("bigint").alias("pairs"),
                      ratio_half_even("days", "pairs", 0, "bigint").alias("avg_days"))


CONVERSION_HISTOGRAM_SQL = f"""
WITH {_PAIRS_CTE},
b AS (SELECT days, CAST(greatest(days - 1, 0) // 30 AS INTEGER) AS bucket FROM pairs WHERE days >= 0)
SELECT bucket, CAST(CASE WHEN bucket = 0 THEN 0 ELSE bucket * 30 + 1 END AS VARCHAR) || '-' || CAST((bucket + 1) * 30 AS VARCHAR) AS label,
       count(*) AS pairs, CAST(round_even(avg(days), 0) AS BIGINT) AS avg_days
FROM b GROUP BY bucket
"""


def downgrade_count(spark: SparkSession, root: str, source: int = PRO, target: int = BASIC,
                    until: dt.date = dt.date(2020, 12, 31)) -> DataFrame:
    """Direct moves from one plan to another up to a cutoff."""
    nx = with_next(_events(spark, root, until))
    moves = nx.filter((F.col("plan_id") == source) & (F.col("next_plan_id") == target))
    return moves.agg(F.count(F.lit(1)).alias("moves"), F.count_distinct("customer_id").alias("customers"))


_NEXT_CTE = """
e AS (SELECT DISTINCT * FROM subscriptions WHERE start_date <= DATE '2020-12-31'),
nx AS (SELECT *, lead(plan_id) OVER w AS next_plan_id, lead(start_date) OVER w AS next_start
       FROM e WINDOW w AS (PARTITION BY customer_id ORDER BY start_date, plan_id))"""

DOWNGRADE_COUNT_SQL = f"""
WITH {_NEXT_CTE}
SELECT count(*) AS moves, count(DISTINCT customer_id) AS customers FROM nx WHERE plan_id = 2 AND next_plan_id = 1
"""


def plan_transitions(spark: SparkSession, root: str, until: dt.date = dt.date(2020, 12, 31)) -> DataFrame:
    """Count per (plan, next plan) after removing trials and later events; last states
    appear with a NULL next plan and zero moves."""
    e = _events(spark, root, until).filter(F.col("plan_id") != TRIAL)
    nx = with_next(e)
    return nx.groupBy("plan_id", "next_plan_id").agg(
        F.count(F.lit(1)).alias("events"), F.count("next_plan_id").alias("moves"))


PLAN_TRANSITIONS_SQL = """
WITH e AS (SELECT DISTINCT * FROM subscriptions WHERE start_date <= DATE '2020-12-31' AND plan_id <> 0),
nx AS (SELECT *, lead(plan_id) OVER (PARTITION BY customer_id ORDER BY start_date, plan_id) AS next_plan_id FROM e)
SELECT plan_id, next_plan_id, count(*) AS events, count(next_plan_id) AS moves FROM nx GROUP BY 1, 2
"""


def segments(ev: DataFrame, until: dt.date) -> DataFrame:
    """Each paid period up to ``until``: ends the day before the next event or at
    ``until``; ``kind`` says how it ended (open, churn, upgrade, downgrade, same)."""
    nx = with_next(ev.filter(F.col("start_date") <= F.lit(until)))
    paid = nx.filter(F.col("plan_id").isin(*PAID))
    kind = (F.when(F.col("next_plan_id").isNull(), "open")
             .when(F.col("next_plan_id") == CHURN, "churn")
             .when(F.col("next_plan_id") > F.col("plan_id"), "upgrade")
             .when(F.col("next_plan_id") < F.col("plan_id"), "downgrade")
             .otherwise("same"))
    end = F.coalesce(F.date_sub("next_start", 1), F.lit(until))
    return paid.select("customer_id", "plan_id", "start_date", end.alias("end_date"), "next_plan_id",
                       kind.alias("kind"))


def billing_segments(spark: SparkSession, root: str, until: dt.date = dt.date(2020, 12, 31)) -> DataFrame:
    """Each paid period of each customer up to ``until``, with how it ended."""
    return segments(_events(spark, root), until)


BILLING_SEGMENTS_SQL = f"""
WITH {_NEXT_CTE}
SELECT customer_id, plan_id, start_date, coalesce(CAST(next_start - 1 AS DATE), DATE '2020-12-31') AS end_date,
       next_plan_id,
       CASE WHEN next_plan_id IS NULL THEN 'open' WHEN next_plan_id = 4 THEN 'churn'
            WHEN next_plan_id > plan_id THEN 'upgrade' WHEN next_plan_id < plan_id THEN 'downgrade'
            ELSE 'same' END AS kind
FROM nx WHERE plan_id IN (1, 2, 3)
"""


def payment_schedule(segs: DataFrame) -> DataFrame:
    """One row per payment date: monthly plans pay on start + i months (clamped to month
    end, always counted from the start), the annual plan every 12 months, while on or
    before the segment end."""
    months = ((F.year("end_date") - F.year("start_date")) * 12 + F.month("end_date") - F.month("start_date"))
    last = F.when(F.add_months("start_date", months) > F.col("end_date"), months - 1).otherwise(months)
    step = F.when(F.col("plan_id") == ANNUAL, F.lit(12)).otherwise(F.lit(1))
    with_n = segs.withColumn("__m", last)
    offsets = F.when(F.col("__m") >= 0, F.sequence(F.lit(0), F.col("__m"), step)).otherwise(F.array().cast("array<int>"))
    return (with_n.select("customer_id", "plan_id", "start_date", F.explode(offsets).alias("__i"))
                  .select("customer_id", "plan_id", "start_date",
                          F.add_months("start_date", F.col("__i")).alias("payment_date")))


def payment_ledger_from(ev: DataFrame, plans: DataFrame, until: dt.date) -> DataFrame:
    """Amount and per-customer sequence number of each payment; a pro or annual payment
    that directly follows a basic one is reduced by the basic price credit."""
    pays = payment_schedule(segments(ev, until)).join(
        plans.select("plan_id", "plan_name", "price"), "plan_id")
    w = Window.partitionBy("customer_id").orderBy("payment_date", "plan_id", "start_date")
    prev = F.lag("plan_id").over(w)
    credit = F.when((prev == BASIC) & F.col("plan_id").isin(PRO, ANNUAL), F.lit(UPGRADE_CREDIT).cast("decimal(9,2)")) \
              .otherwise(F.lit(0).cast("decimal(9,2)"))
    return pays.select("customer_id", "plan_id", "plan_name", "payment_date",
                       (F.col("price") - credit).cast("decimal(9,2)").alias("amount"),
                       F.row_number().over(w).cast("int").alias("payment_order"))


def payment_ledger(spark: SparkSession, root: str, until: dt.date = dt.date(2020, 12, 31)) -> DataFrame:
    """Every payment each customer owes up to ``until`` under their plan history."""
    return payment_ledger_from(_events(spark, root), read_table(spark, root, "plans"), until)


def publish_payment_ledger(spark: SparkSession, root: str, out: str,
                           until: dt.date = dt.date(2020, 12, 31)) -> str:
    """Writes the ledger below ``out``, replacing the previous one."""
    path = f"{out}/payment_ledger"
    payment_ledger(spark, root, until).write.mode("overwrite").parquet(path)
    return path


PAYMENT_LEDGER_SQL = f"""
WITH {_NEXT_CTE},
seg AS (SELECT customer_id, plan_id, start_date, coalesce(CAST(next_start - 1 AS DATE), DATE '2020-12-31') AS end_date
        FROM nx WHERE plan_id IN (1, 2, 3)),
pay AS (SELECT seg.customer_id, seg.plan_id, seg.start_date, CAST(seg.start_date + to_months(CAST(i AS INTEGER)) AS DATE) AS payment_date, seg.end_date
        FROM seg, range(0, 40) r(i)
        WHERE (seg.plan_id <> 3 OR i % 12 = 0)),
ok AS (SELECT * FROM pay WHERE payment_date <= end_date),
led AS (SELECT ok.*, p.plan_name, p.price,
               lag(ok.plan_id) OVER (PARTITION BY customer_id ORDER BY payment_date, ok.plan_id, start_date) AS prev_plan,
               row_number() OVER (PARTITION BY customer_id ORDER BY payment_date, ok.plan_id, start_date) AS rn
        FROM ok JOIN plans p USING (plan_id))
SELECT customer_id, plan_id, plan_name, payment_date,
       CAST(price - CASE WHEN prev_plan = 1 AND plan_id IN (2, 3) THEN 9.90 ELSE 0 END AS DECIMAL(9,2)) AS amount,
       CAST(rn AS INTEGER) AS payment_order
FROM led
"""


def monthly_billing(spark: SparkSession, root: str, until: dt.date = dt.date(2020, 12, 31)) -> DataFrame:
    """Payments and billed amount per calendar month and plan, from the payment ledger:
    the revenue view of the same billing rules."""
    led = payment_ledger(spark, root, until)
    return led.groupBy(F.trunc("payment_date", "month").alias("month_start"), "plan_id", "plan_name").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").cast("decimal(18,2)").alias("amount"))


MONTHLY_BILLING_SQL = f"""
WITH led AS ({PAYMENT_LEDGER_SQL})
SELECT CAST(date_trunc('month', payment_date) AS DATE) AS month_start, plan_id, plan_name, count(*) AS payments,
       CAST(sum(amount) AS DECIMAL(18,2)) AS amount
FROM led GROUP BY 1, 2, 3
"""
