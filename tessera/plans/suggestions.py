"""Film suggestions beyond the campaign table: for a film's own page, for the customers whom
the campaign leaves out, and a test of the campaign's suggestions on later rentals.

Interactions are those of :mod:`tessera.plans.rentals`. The film catalogue is the only side
that is small at any scale; customers are never paired with it or with each other.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tessera.functions.numeric import pct_half_up
from tessera.plans import rentals
from tessera.plans.sqlbits import ratio_half_up_sql
from tessera.session import Stages, materialize
from tessera.sources import read_table

# Entries of the table of film pairs that one task counts in.
PAIR_ENTRIES = 1 << 24
# A task sends a count for each pair it has seen, so it should see many customers.
CUSTOMERS_PER_TASK = 50_000

# ------------------------------------------------------------- rented by the same customers


def _count_pairs(lists: DataFrame, films: int, first: int, last: int) -> DataFrame:
    """``a``, ``b`` and ``n`` for pairs of films ``first <= a < last``, ``a < b``: the customers
    in a task that have rented both. A heavy customer raises many counts but writes no pairs."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        together = np.zeros((last - first, films), np.int32)
        for batch in batches:
            for rented in batch["films"]:
                mine = rented[(rented >= first) & (rented < last)]
                together[np.ix_(mine - first, rented)] += 1
        for row in range(len(together)):
            others = np.flatnonzero(together[row, first + row + 1:]) + first + row + 1
            if len(others):
                yield pd.DataFrame({"a": first + row, "b": others, "n": together[row, others]})

    return lists.mapInPandas(count, "a int, b int, n long")


def also_rented(inter: DataFrame, k: int = 3, stages: Stages | None = None) -> DataFrame:
    """For each film the ``k`` films that most of its customers also rented (ties by title,
    then film id), with the number of these customers."""
    # Films are numbered by title, so that the number settles ties.
    order = Window.partitionBy(F.lit(0)).orderBy("title", "film_id")
    film = materialize(inter.select("film_id", "title").distinct()
                       .withColumn("number", F.row_number().over(order) - 1), stages)
    films = film.count()
    pairs = inter.select("customer_id", "film_id").distinct().join(film.select("film_id", "number"), "film_id")
    lists = materialize(pairs.groupBy("customer_id").agg(F.collect_list("number").alias("films"))
                        .filter(F.size("films") > 1).select("films"), stages)
    lists = lists.repartition(max(1, -(-lists.count() // CUSTOMERS_PER_TASK)))
    step = max(1, PAIR_ENTRIES // max(films, 1))
    counts = lists.sparkSession.createDataFrame([], "a int, b int, n long")
    for first in range(0, films, step):
        counts = counts.unionByName(_count_pairs(lists, films, first, min(first + step, films)))
    counts = counts.groupBy("a", "b").agg(F.sum("n").alias("together"))
    both_ways = counts.unionByName(counts.select(F.col("b").alias("a"), F.col("a").alias("b"), "together"))
    best = Window.partitionBy("a").orderBy(F.desc("together"), "b")
    top = both_ways.withColumn("also_rank", F.row_number().over(best).cast("int")).filter(F.col("also_rank") <= k)
    other = film.select(F.col("number").alias("b"), F.col("film_id").alias("also_film_id"), F.col("title").alias("also_title"))
    return (top.join(film.select(F.col("number").alias("a"), "film_id"), "a").join(other, "b")
            .select("film_id", "also_rank", "also_film_id", "also_title", "together"))


def also_rented_films(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Suggestions for each film's own page: what most of its customers also rented."""
    return also_rented(rentals.enrich_rentals(spark, root), k)


ALSO_RENTED_FILMS_SQL = f"""
WITH {rentals.INTERACTIONS_CTE},
s AS (SELECT DISTINCT customer_id, film_id, title FROM inter),
p AS (SELECT a.film_id, b.film_id AS also_film_id, b.title AS also_title, count(*) AS together
      FROM s a JOIN s b ON a.customer_id = b.customer_id AND a.film_id <> b.film_id GROUP BY 1, 2, 3)
SELECT film_id, also_rank, also_film_id, also_title, together FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY film_id ORDER BY together DESC, also_title, also_film_id) AS INTEGER) AS also_rank
  FROM p) WHERE also_rank <= 3
"""

# ------------------------------------------------------------- customers without a campaign row


def popular_unseen(customers: DataFrame, inter: DataFrame, k: int = 3, stages: Stages | None = None) -> DataFrame:
    """For each of ``customers`` the ``k`` most popular films (ties by title, then film id)
    without an interaction of theirs.

    Films are ranked once. Sorted, the ranks a customer has seen show where the gaps are: the
    one at position i has ``rank - i`` unseen films before it, so the n-th gap lies at n plus
    the number of seen ranks with fewer than n gaps before them. No candidates are made.
    """
    popularity = rentals.film_popularity_from(inter).withColumnRenamed("rentals", "popularity")
    order = Window.partitionBy(F.lit(0)).orderBy(F.desc("popularity"), "title", "film_id")
    ranked = materialize(popularity.select("film_id", "title", "popularity", F.row_number().over(order).alias("film_rank")), stages)
    seen = (inter.join(customers, "customer_id", "left_semi").select("customer_id", "film_id").distinct()
            .join(ranked.select("film_id", "film_rank"), "film_id"))
    before = F.col("film_rank") - F.row_number().over(Window.partitionBy("customer_id").orderBy("film_rank"))
    gaps = seen.select("customer_id", before.alias("gaps")).groupBy("customer_id").agg(
        *[F.count_if(F.col("gaps") < n).alias(f"seen_{n}") for n in range(1, k + 1)])
    place = lambda n: F.struct(F.lit(n).alias("reco_rank"), (F.coalesce(f"seen_{n}", F.lit(0)) + n).cast("int").alias("film_rank"))
    return (customers.join(gaps, "customer_id", "left")
            .select("customer_id", F.inline(F.array(*[place(n) for n in range(1, k + 1)])))
            .join(ranked, "film_rank").select("customer_id", "reco_rank", "film_id", "title", "popularity"))


def fallback_from(rental: DataFrame, inventory: DataFrame, film: DataFrame, k: int = 3, stages: Stages | None = None) -> DataFrame:
    """Popular unseen films for every customer in ``rental`` who has no campaign row, also for
    those whose rentals all name missing copies or films."""
    inter = materialize(rentals.interactions(rental, inventory, film), stages)
    served = rentals.campaign_from(inter, film, stages=stages).select("customer_id")
    left_out = materialize(rental.select("customer_id").distinct().join(served, "customer_id", "left_anti"), stages)
    return popular_unseen(left_out, inter, k, stages)


def campaign_fallback(spark: SparkSession, root: str) -> DataFrame:
    """Three popular films for each customer whom the campaign table leaves out, so that every
    customer can be mailed."""
    return fallback_from(*[read_table(spark, root, name) for name in ("rental", "inventory", "film")])


CAMPAIGN_FALLBACK_SQL = f"""
WITH {rentals.ALL_RECOMMENDATIONS_CTE},
served AS (SELECT customer_id FROM catrec WHERE category_rank = 1 INTERSECT SELECT customer_id FROM catrec WHERE category_rank = 2
           INTERSECT SELECT customer_id FROM actrec),
left_out AS (SELECT customer_id FROM rental EXCEPT SELECT customer_id FROM served),
unseen AS (SELECT c.customer_id, pop.film_id, pop.title, pop.popularity FROM left_out c CROSS JOIN pop
           WHERE NOT EXISTS (SELECT 1 FROM seen WHERE seen.customer_id = c.customer_id AND seen.film_id = pop.film_id))
SELECT customer_id, reco_rank, film_id, title, popularity FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY popularity DESC, title, film_id) AS INTEGER) AS reco_rank
  FROM unseen) WHERE reco_rank <= 3
"""

# ------------------------------------------------------------- test on past rentals

CUTOFF = dt.datetime(2024, 7, 1)


def backtest(inter: DataFrame, film: DataFrame, cutoff: dt.datetime = CUTOFF, k: int = 3, stages: Stages | None = None) -> DataFrame:
    """Suggestions as the campaign would have made them at ``cutoff``, per slot and rank: how
    many there were and how many the customer rented afterwards. Only interactions before the
    cutoff reach the suggestions."""
    inter = materialize(inter, stages)
    at = F.lit(cutoff).cast("timestamp_ntz")
    before, after = inter.filter(F.col("rental_date") < at), inter.filter(F.col("rental_date") >= at)
    affinity = materialize(rentals.affinity(before), stages)
    by_category = materialize(rentals.category_recommendations_from(before, affinity, rentals.top_categories_from(affinity, 2), k, stages), stages)
    bridge = rentals.actor_bridge(film)
    favourite = materialize(rentals.top_actor_from(before, bridge, rentals.actor_names(film)), stages)
    by_actor = rentals.actor_recommendations_from(before, bridge, favourite, by_category, k, stages)
    suggested = by_category.select(F.format_string("category %d", "category_rank").alias("slot"), "reco_rank", "customer_id", "film_id").unionByName(
        by_actor.select(F.lit("actor").alias("slot"), "reco_rank", "customer_id", "film_id"))
    rented = after.select("customer_id", "film_id").distinct().withColumn("hit", F.lit(1))
    return (suggested.join(rented, ["customer_id", "film_id"], "left").groupBy("slot", "reco_rank")
            .agg(F.count("*").alias("suggestions"), F.count("hit").alias("hits"))
            .withColumn("hit_pct", pct_half_up("hits", "suggestions", 2, "decimal(9,2)")))


def recommendation_backtest(spark: SparkSession, root: str) -> DataFrame:
    """How many of the campaign's suggestions, made as of a past date, were rented later."""
    return backtest(rentals.enrich_rentals(spark, root), read_table(spark, root, "film"))


# The same statements, with the interactions before the cutoff in place of all.
_AS_OF_CUTOFF_CTE = rentals.ALL_RECOMMENDATIONS_CTE.replace("inter AS (", "ever AS (", 1).replace(
    "aff AS (", "inter AS (SELECT * FROM ever WHERE rental_date < TIMESTAMP '2024-07-01 00:00:00'),\naff AS (", 1)

RECOMMENDATION_BACKTEST_SQL = f"""
WITH {_AS_OF_CUTOFF_CTE},
made AS (SELECT 'category ' || category_rank AS slot, reco_rank, customer_id, film_id FROM catrec
         UNION ALL SELECT 'actor', reco_rank, customer_id, film_id FROM actrec),
later AS (SELECT DISTINCT customer_id, film_id, 1 AS hit FROM ever WHERE rental_date >= TIMESTAMP '2024-07-01 00:00:00'),
c AS (SELECT slot, reco_rank, count(*) AS suggestions, count(hit) AS hits
      FROM made LEFT JOIN later USING (customer_id, film_id) GROUP BY 1, 2)
SELECT *, {ratio_half_up_sql('hits', 'suggestions', 2, 100, 'DECIMAL(9,2)')} AS hit_pct FROM c
"""
