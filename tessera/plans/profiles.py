"""Data profiling and key diagnostics over the raw tables.

These reports check a table before it is joined: row and distinct counts, repeated
rows, value frequencies, order statistics and key coverage between tables. Generic
versions live in :mod:`tessera.operators.keys` and :mod:`tessera.operators.quantiles`;
this module applies them to the business tables.

Scale notes: exact medians and modes are taken per group with Spark's exact
``percentile`` and ``mode`` aggregates, whose memory is one entry per distinct value in
a group (salaries and durations have bounded value ranges). Whole-table equal-count
buckets and ranks use exact positions from a histogram, never a single-partition
window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tessera.functions import leading_int
from tessera.functions.dates import OPEN_END
from tessera.functions.numeric import pct_half_up, ratio_half_up
from tessera.operators import keys as K
from tessera.operators import profiling as P
from tessera.operators.quantiles import bucket_bounds, equal_count_buckets, value_positions
from tessera.plans.sqlbits import leading_int_sql, ratio_half_up_sql
from tessera.sources import read_table

# ---------------------------------------------------------------------- profiling


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Profile of every rental column."""
    return P.distinct_counts(read_table(spark, root, "rental"))


COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS rows, count({c}) AS non_null, count(DISTINCT {c}) AS distinct_values FROM rental"
    for c in ["rental_id", "rental_date", "inventory_id", "customer_id", "return_date", "staff_id"])


def frequency_shares(spark: SparkSession, root: str) -> DataFrame:
    """Films per (rating, category) with the grand total and percentage to 2 places."""
    return P.frequency_shares(read_table(spark, root, "film"), ["rating", "category"], "films")


FREQUENCY_SHARES_SQL = f"""
WITH c AS (SELECT rating, category, count(*) AS films FROM film GROUP BY 1, 2),
t AS (SELECT sum(films) AS total FROM c)
SELECT rating, category, films, CAST(total AS BIGINT) AS total,
       {ratio_half_up_sql('films', 'total', 2, 100, 'DECIMAL(9,2)')} AS pct FROM c, t
"""


def rows_and_entities(spark: SparkSession, root: str) -> DataFrame:
    """Salary rows and distinct employees per period end date."""
    per = P.rows_and_entities(read_table(spark, root, "salary"), ["to_date"], "employee_id")
    return per.withColumnRenamed("entities", "employees")


ROWS_AND_ENTITIES_SQL = "SELECT to_date, count(*) AS rows, count(DISTINCT employee_id) AS employees FROM salary GROUP BY 1"

REPEAT_PRONE_TABLES = ("rental", "runner_orders", "subscriptions", "pizza_orders")


def duplicate_summary_of(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows, distinct whole rows (NULLs equal) and repeats; the per-table rows
    are unioned, never joined."""
    parts = [P.duplicate_summary(df).select(F.lit(name).alias("table_name"), "rows", "distinct_rows", "repeats")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct whole rows and repeats of each raw table that may hold repeats."""
    return duplicate_summary_of({t: read_table(spark, root, t) for t in REPEAT_PRONE_TABLES})


DUPLICATE_SUMMARY_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows, "
    f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS repeats"
    for t in REPEAT_PRONE_TABLES)


def duplicate_rows(spark: SparkSession, root: str, min_count: int = 2) -> DataFrame:
    """Subscription rows occurring at least ``min_count`` times, with their copies."""
    return P.duplicate_rows(read_table(spark, root, "subscriptions"), min_count)


DUPLICATE_ROWS_SQL = """
SELECT customer_id, plan_id, start_date, count(*) AS copies FROM subscriptions GROUP BY 1, 2, 3 HAVING count(*) >= 2
"""


def _current_amounts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "salary").filter(F.col("to_date") == F.lit(OPEN_END)).select("employee_id", "amount")


def summary_stats(spark: SparkSession, root: str) -> DataFrame:
    """Min, max, mean, median, mode, sample deviation and variance of current salaries
    per gender (employees missing from the employee table are left out)."""
    emp = read_table(spark, root, "employee").select(F.col("id").alias("employee_id"), "gender")
    vals = _current_amounts(spark, root).join(emp, "employee_id")
    st = P.summary_stats(vals, "amount", ["gender"])
    return st.select("gender", "n", F.col("min_value").alias("min_amount"), F.col("max_value").alias("max_amount"),
                     "mean", "median", F.col("mode").cast("bigint").alias("mode"), "stddev", "variance")


SUMMARY_STATS_SQL = f"""
WITH v AS (SELECT e.gender, s.amount FROM salary s JOIN employee e ON e.id = s.employee_id
           WHERE s.to_date = DATE '9999-01-01'),
m AS (SELECT gender, amount, count(*) AS c FROM v GROUP BY 1, 2),
mo AS (SELECT gender, min(amount) AS mode FROM m WHERE c = (SELECT max(c) FROM m m2 WHERE m2.gender = m.gender) GROUP BY 1),
a AS (SELECT gender, count(*) AS n, min(amount) AS min_amount, max(amount) AS max_amount,
             sum(CAST(amount AS HUGEINT)) AS s, sum(CAST(amount AS HUGEINT) * amount) AS ss,
             quantile_cont(amount, 0.5) AS med, stddev_samp(amount) AS sd FROM v GROUP BY 1)
SELECT a.gender, a.n, a.min_amount, a.max_amount,
       {ratio_half_up_sql('a.s', 'a.n', 2, 1, 'DECIMAL(18,2)')} AS mean,
       CAST(round(CAST(a.med AS DECIMAL(38,6)), 2) AS DECIMAL(18,2)) AS median, mo.mode,
       CAST(round(a.sd, 2) AS DECIMAL(18,2)) AS stddev,
       {ratio_half_up_sql('a.n * a.ss - a.s * a.s', 'CASE WHEN a.n > 1 THEN a.n * (a.n - 1) END', 2, 1, 'DECIMAL(24,2)')} AS variance
FROM a JOIN mo USING (gender)
"""


def quantile_buckets(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """Current salaries in ``n`` equal-count buckets: floor, ceiling and size of each."""
    return equal_count_buckets(_current_amounts(spark, root), "amount", n)


QUANTILE_BUCKETS_SQL = """
WITH b AS (SELECT amount, ntile(100) OVER (ORDER BY amount) AS bucket FROM salary WHERE to_date = DATE '9999-01-01')
SELECT CAST(bucket AS INTEGER) AS bucket, min(amount) AS floor, max(amount) AS ceiling, count(*) AS size FROM b GROUP BY 1
"""


def tail_ranks_of(df: DataFrame, value: str, n_buckets: int = 100, bucket: int | None = None) -> DataFrame:
    """The values of one equal-count bucket (the top one by default), ordered descending,
    with row number, rank and dense rank inside the bucket.

    Positions come from :func:`value_positions`; the distinct values of the bucket get
    their own positions for the dense rank. Rows are expanded from counts only at the
    end, so no step sorts the whole bucket in one task.
    """
    bucket = bucket or n_buckets
    pos = value_positions(df, value)
    ntot, b = F.col("n_total"), F.lit(n_buckets)
    start, end, _ = bucket_bounds(ntot, b, F.lit(bucket))
    inb = (pos.withColumn("__lo", F.greatest("first_pos", start)).withColumn("__hi", F.least("last_pos", end))
              .filter(F.col("__lo") <= F.col("__hi")).withColumn("__end", end))
    # Dense rank: among distinct values of the bucket, the number strictly greater plus one.
    distinct_pos = value_positions(inb.select(value), value, descending=True).select(
        value, (F.col("first_pos") + 1).alias("dense_rnk"))
    ranked = inb.join(distinct_pos, value)
    out = (ranked.withColumn("__p", F.explode(F.sequence("__lo", "__hi")))
                 .select((F.col("__end") - F.col("__p") + 1).cast("int").alias("row_no"), F.col(value),
                         (F.col("__end") - F.col("__hi") + 1).cast("int").alias("rnk"),
                         F.col("dense_rnk").cast("int").alias("dense_rnk")))
    return out


def tail_ranks(spark: SparkSession, root: str) -> DataFrame:
    """Values of the top salary bucket with row number, rank and dense rank."""
    return tail_ranks_of(_current_amounts(spark, root), "amount", 100)


TAIL_RANKS_SQL = """
WITH b AS (SELECT amount, ntile(100) OVER (ORDER BY amount) AS bucket FROM salary WHERE to_date = DATE '9999-01-01'),
t AS (SELECT amount FROM b WHERE bucket = 100)
SELECT CAST(row_number() OVER (ORDER BY amount DESC) AS INTEGER) AS row_no, amount,
       CAST(rank() OVER (ORDER BY amount DESC) AS INTEGER) AS rnk,
       CAST(dense_rank() OVER (ORDER BY amount DESC) AS INTEGER) AS dense_rnk FROM t
"""


def _trimmed_durations(spark: SparkSession, root: str, lo: int, hi: int) -> DataFrame:
    runner = read_table(spark, root, "runner_orders").distinct()
    return P.trim_outliers(runner.select(leading_int("duration").alias("m")), "m", lo, hi)


def trimmed_profile(spark: SparkSession, root: str, lo: int = 0, hi: int = 201) -> DataFrame:
    """Delivery duration statistics after keeping only ``lo < value < hi``."""
    st = P.summary_stats(_trimmed_durations(spark, root, lo, hi), "m")
    return st.select("n", F.col("min_value").alias("min_min"), F.col("max_value").alias("max_min"),
                     F.col("mean").cast("decimal(12,2)").alias("mean"), F.col("median").cast("decimal(12,2)").alias("median"),
                     F.col("stddev").cast("decimal(12,2)").alias("stddev"))


TRIMMED_PROFILE_SQL = f"""
WITH v AS (SELECT m FROM (SELECT {leading_int_sql('duration')} AS m FROM (SELECT DISTINCT * FROM runner_orders))
           WHERE m > 0 AND m < 201)
SELECT count(*) AS n, min(m) AS min_min, max(m) AS max_min,
       {ratio_half_up_sql('sum(m)', 'count(*)', 2, 1, 'DECIMAL(12,2)')} AS mean,
       CAST(round(CAST(quantile_cont(m, 0.5) AS DECIMAL(38,6)), 2) AS DECIMAL(12,2)) AS median,
       CAST(round(stddev_samp(m), 2) AS DECIMAL(12,2)) AS stddev FROM v
"""


def trimmed_buckets(spark: SparkSession, root: str, lo: int = 0, hi: int = 201, n: int = 100) -> DataFrame:
    """Delivery durations in ``n`` equal-count buckets after keeping only ``lo < value < hi``:
    the distribution that the outliers hid."""
    return equal_count_buckets(_trimmed_durations(spark, root, lo, hi), "m", n)


TRIMMED_BUCKETS_SQL = f"""
WITH v AS (SELECT m, ntile(100) OVER (ORDER BY m) AS bucket FROM (SELECT {leading_int_sql('duration')} AS m
           FROM (SELECT DISTINCT * FROM runner_orders)) WHERE m > 0 AND m < 201)
SELECT CAST(bucket AS INTEGER) AS bucket, min(m) AS floor, max(m) AS ceiling, count(*) AS size FROM v GROUP BY 1
"""

# ---------------------------------------------------------------- key diagnostics


def heaviest_keys(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ``n`` customers with the most rentals (repeat rows once)."""
    rental = read_table(spark, root, "rental").select("rental_id", "customer_id").dropDuplicates(["rental_id"])
    return K.heaviest_keys(rental, "customer_id", n, "rentals")


HEAVIEST_KEYS_SQL = """
SELECT customer_id, count(*) AS rentals FROM (SELECT DISTINCT rental_id, customer_id FROM rental)
GROUP BY 1 ORDER BY rentals DESC, customer_id LIMIT 10
"""


def key_multiplicity(spark: SparkSession, root: str) -> DataFrame:
    """How many employees have 1, 2, 3, ... salary versions."""
    return K.key_multiplicity(read_table(spark, root, "salary"), "employee_id")


KEY_MULTIPLICITY_SQL = """
SELECT rows_per_key, count(*) AS keys FROM (SELECT employee_id, count(*) AS rows_per_key FROM salary GROUP BY 1) GROUP BY 1
"""


def key_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Distinct inventory ids only in rental, only in inventory, and in both."""
    return K.key_overlap_counts(read_table(spark, root, "rental"), read_table(spark, root, "inventory"), "inventory_id")


KEY_OVERLAP_SQL = """
WITH l AS (SELECT DISTINCT inventory_id AS k FROM rental WHERE inventory_id IS NOT NULL),
r AS (SELECT DISTINCT inventory_id AS k FROM inventory WHERE inventory_id IS NOT NULL)
SELECT (SELECT count(*) FROM l WHERE k NOT IN (SELECT k FROM r)) AS left_only,
       (SELECT count(*) FROM r WHERE k NOT IN (SELECT k FROM l)) AS right_only,
       (SELECT count(*) FROM l WHERE k IN (SELECT k FROM r)) AS both
"""


def orphan_rows(spark: SparkSession, root: str) -> DataFrame:
    """Whole rental rows whose inventory copy does not exist (repeats kept)."""
    return K.orphan_rows_of(read_table(spark, root, "rental"), read_table(spark, root, "inventory"), "inventory_id")


ORPHAN_ROWS_SQL = """
SELECT * FROM rental r WHERE NOT EXISTS (SELECT 1 FROM inventory i WHERE i.inventory_id = r.inventory_id)
"""


def compare_join_types(spark: SparkSession, root: str) -> DataFrame:
    """Rows and distinct keys of a left and an inner join of rental to inventory."""
    return K.compare_join_kinds(read_table(spark, root, "rental"), read_table(spark, root, "inventory"), "inventory_id")


COMPARE_JOIN_TYPES_SQL = """
SELECT 'left' AS join_kind, count(*) AS rows, count(DISTINCT r.inventory_id) AS keys
FROM rental r LEFT JOIN inventory i ON i.inventory_id = r.inventory_id
UNION ALL
SELECT 'inner', count(*), count(DISTINCT r.inventory_id) FROM rental r JOIN inventory i ON i.inventory_id = r.inventory_id
"""


def unique_key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Key values that occur more than once where one row per key is expected."""
    rental = K.unique_key_violations(read_table(spark, root, "rental"), ["rental_id"])
    runner = K.unique_key_violations(read_table(spark, root, "runner_orders"), ["order_id"])
    salary = K.unique_key_violations(read_table(spark, root, "salary"), ["employee_id", "from_date"])
    return (rental.select(F.lit("rental").alias("table_name"), F.col("rental_id").alias("key_value"),
                          F.lit(None).cast("date").alias("key_date"), "copies")
            .unionByName(runner.select(F.lit("runner_orders").alias("table_name"), F.col("order_id").alias("key_value"),
                                       F.lit(None).cast("date").alias("key_date"), "copies"))
            .unionByName(salary.select(F.lit("salary").alias("table_name"), F.col("employee_id").alias("key_value"),
                                       F.col("from_date").alias("key_date"), "copies")))


UNIQUE_KEY_VIOLATIONS_SQL = """
SELECT 'rental' AS table_name, rental_id AS key_value, CAST(NULL AS DATE) AS key_date, count(*) AS copies
FROM rental WHERE rental_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'runner_orders', order_id, CAST(NULL AS DATE), count(*) FROM runner_orders WHERE order_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'salary', employee_id, from_date, count(*) FROM salary WHERE employee_id IS NOT NULL AND from_date IS NOT NULL
GROUP BY 2, 3 HAVING count(*) > 1
"""


def join_fanout(spark: SparkSession, root: str) -> DataFrame:
    """Rows per employee if salary, title and department histories were joined without
    dates: the product of the three per-employee row counts (never the join itself)."""
    emp = read_table(spark, root, "employee").select(F.col("id").alias("employee_id"))
    sal = K.key_counts(read_table(spark, root, "salary"), ["employee_id"], "salary_rows")
    jh = read_table(spark, root, "job_history")
    per = jh.groupBy("employee_id").agg(F.count_if(F.col("kind") == "title").alias("title_rows"),
                                        F.count_if(F.col("kind") == "department").alias("department_rows"))
    j = emp.join(sal, "employee_id", "left").join(per, "employee_id", "left").na.fill(
        0, ["salary_rows", "title_rows", "department_rows"])
    return j.select("employee_id", "salary_rows", "title_rows", "department_rows",
                    (F.col("salary_rows") * F.col("title_rows") * F.col("department_rows")).alias("joined_rows"))


JOIN_FANOUT_SQL = """
WITH s AS (SELECT employee_id, count(*) AS n FROM salary GROUP BY 1),
t AS (SELECT employee_id, count(*) FILTER (WHERE kind = 'title') AS tn, count(*) FILTER (WHERE kind = 'department') AS dn
      FROM job_history GROUP BY 1)
SELECT e.id AS employee_id, coalesce(s.n, 0) AS salary_rows, coalesce(t.tn, 0) AS title_rows,
       coalesce(t.dn, 0) AS department_rows, coalesce(s.n, 0) * coalesce(t.tn, 0) * coalesce(t.dn, 0) AS joined_rows
FROM employee e LEFT JOIN s ON s.employee_id = e.id LEFT JOIN t ON t.employee_id = e.id
"""


def join_fanout_total(spark: SparkSession, root: str) -> DataFrame:
    """What :func:`join_fanout` adds up to: the rows that joining all histories without dates
    would make, against the salary rows that went in."""
    joined = join_fanout(spark, root).filter(F.col("joined_rows") > 0)
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)
    return joined.agg(F.count("*").alias("employees"), total("salary_rows"), total("joined_rows"))


JOIN_FANOUT_TOTAL_SQL = """
WITH j AS (SELECT e.id, s.from_date FROM employee e JOIN salary s ON s.employee_id = e.id
           JOIN job_history t ON t.employee_id = e.id AND t.kind = 'title'
           JOIN job_history d ON d.employee_id = e.id AND d.kind = 'department')
SELECT count(DISTINCT id) AS employees, count(DISTINCT (id, from_date)) AS salary_rows, count(*) AS joined_rows FROM j
"""


def actor_film_degrees(spark: SparkSession, root: str) -> DataFrame:
    """Distribution of actors per film (films without actors have degree 0) and films
    per actor in the film-actor bridge."""
    film = read_table(spark, root, "film")
    bridge = film.select("film_id", F.explode("actors.actor_id").alias("actor_id"))
    return K.bridge_degrees(bridge, "film_id", "actor_id", "film", "actor", all_a=film.select("film_id"))


ACTOR_FILM_DEGREES_SQL = """
WITH b AS (SELECT DISTINCT film_id, a.actor_id AS actor_id FROM (SELECT film_id, unnest(actors) AS a FROM film)),
fd AS (SELECT f.film_id, count(b.actor_id) AS degree FROM film f LEFT JOIN b USING (film_id) GROUP BY 1),
ad AS (SELECT actor_id, count(*) AS degree FROM b GROUP BY 1)
SELECT 'film' AS side, CAST(degree AS BIGINT) AS degree, count(*) AS entities FROM fd GROUP BY 2
UNION ALL
SELECT 'actor', CAST(degree AS BIGINT), count(*) FROM ad GROUP BY 2
"""


def inventory_film_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Distinct film ids only in inventory, only in film, and in both: the second key
    check before rentals are joined through inventory to films."""
    return K.key_overlap_counts(read_table(spark, root, "inventory"), read_table(spark, root, "film"), "film_id")


INVENTORY_FILM_COVERAGE_SQL = """
WITH l AS (SELECT DISTINCT film_id AS k FROM inventory WHERE film_id IS NOT NULL),
r AS (SELECT DISTINCT film_id AS k FROM film WHERE film_id IS NOT NULL)
SELECT (SELECT count(*) FROM l WHERE k NOT IN (SELECT k FROM r)) AS left_only,
       (SELECT count(*) FROM r WHERE k NOT IN (SELECT k FROM l)) AS right_only,
       (SELECT count(*) FROM l WHERE k IN (SELECT k FROM r)) AS both
"""


def current_salary_range(spark: SparkSession, root: str) -> DataFrame:
    """Number of current salaries, the lowest and highest, and the spread between them."""
    vals = _current_amounts(spark, root)
    return (vals.agg(F.count(F.lit(1)).alias("n"), F.min("amount").alias("min_amount"),
                     F.max("amount").alias("max_amount"))
                .withColumn("range_amount", F.col("max_amount") - F.col("min_amount")))


CURRENT_SALARY_RANGE_SQL = """
SELECT count(*) AS n, min(amount) AS min_amount, max(amount) AS max_amount, max(amount) - min(amount) AS range_amount
FROM salary WHERE to_date = DATE '9999-01-01'
"""



def salary_central_tendency(spark: SparkSession, root: str) -> DataFrame:
    """Mean (exact, half-up to 2 places), exact interpolated median and mode (lowest on a
    tie) of current salaries, in one aggregation."""
    return _current_amounts(spark, root).agg(
        F.sum("amount").alias("s"), F.count(F.lit(1)).alias("n"),
        F.percentile("amount", 0.5).alias("med"), F.mode("amount", deterministic=True).alias("mode")).select(
        ratio_half_up("s", "n", 2, "decimal(18,2)").alias("mean"),
        F.round(F.col("med").cast("decimal(38,6)"), 2).cast("decimal(18,2)").alias("median"),
        F.col("mode").cast("bigint").alias("mode"))


SALARY_CENTRAL_TENDENCY_SQL = f"""
WITH v AS (SELECT amount FROM salary WHERE to_date = DATE '9999-01-01'),
m AS (SELECT amount, count(*) AS c FROM v GROUP BY 1)
SELECT {ratio_half_up_sql('sum(amount)', 'count(*)', 2, 1, 'DECIMAL(18,2)')} AS mean,
       CAST(round(CAST(quantile_cont(amount, 0.5) AS DECIMAL(38,6)), 2) AS DECIMAL(18,2)) AS median,
       (SELECT min(amount) FROM m WHERE c = (SELECT max(c) FROM m)) AS mode
FROM v
"""


def rental_duration_stats(spark: SparkSession, root: str) -> DataFrame:
    """Summary statistics of rental lengths in whole days (return date minus rental date)
    over returned rentals, each rental id once."""
    r = read_table(spark, root, "rental").select("rental_id", "rental_date", "return_date").distinct()
    days = r.filter(F.col("return_date").isNotNull()).select(
        F.datediff(F.to_date("return_date"), F.to_date("rental_date")).cast("bigint").alias("days"))
    return P.summary_stats(days, "days").select(
        "n", F.col("min_value").alias("min_days"), F.col("max_value").alias("max_days"), "mean", "median",
        F.col("mode").cast("bigint").alias("mode"), "stddev", "variance")


RENTAL_DURATION_STATS_SQL = f"""
WITH v AS (SELECT CAST(CAST(return_date AS DATE) - CAST(rental_date AS DATE) AS BIGINT) AS days
           FROM (SELECT DISTINCT rental_id, rental_date, return_date FROM rental) WHERE return_date IS NOT NULL),
m AS (SELECT days, count(*) AS c FROM v GROUP BY 1),
a AS (SELECT count(*) AS n, min(days) AS min_days, max(days) AS max_days, sum(CAST(days AS HUGEINT)) AS s,
             sum(CAST(days AS HUGEINT) * days) AS ss, quantile_cont(days, 0.5) AS med, stddev_samp(days) AS sd FROM v)
SELECT n, min_days, max_days, {ratio_half_up_sql('s', 'n', 2, 1, 'DECIMAL(18,2)')} AS mean,
       CAST(round(CAST(med AS DECIMAL(38,6)), 2) AS DECIMAL(18,2)) AS median,
       (SELECT min(days) FROM m WHERE c = (SELECT max(c) FROM m)) AS mode,
       CAST(round(sd, 2) AS DECIMAL(18,2)) AS stddev,
       {ratio_half_up_sql('n * ss - s * s', 'CASE WHEN n > 1 THEN n * (n - 1) END', 2, 1, 'DECIMAL(24,2)')} AS variance
FROM a
"""
