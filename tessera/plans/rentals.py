"""Film rentals: category and actor affinity, unseen-film recommendations and the
personalised campaign table built from them.

An interaction is one rental (exact repeat rows, which share ``rental_id``, count once)
whose inventory copy and film both exist. Counts are of interactions, not distinct
films.

Scale notes:

* Interactions are reduced to (customer, film) counts before the actor bridge is
  joined, so the bridge multiplies aggregated rows, not raw rentals.
* Recommendations never pair a customer with a whole category. Films are ranked once
  per category (and once per actor); a customer who has already seen ``s`` films there
  finds their top ``k`` unseen films within ranks ``1 .. k + s``, so only that range is
  generated and equi-joined on (category, rank). The film catalogue is the only side
  that is broadcast.
* The percentile standing uses a per-category histogram of counts, never a
  whole-table window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tessera.functions import title_words
from tessera.functions.numeric import pct_half_up, ratio_half_even
from tessera.operators.keys import key_overlap_counts, orphan_rows_of
from tessera.plans.sqlbits import ratio_half_up_sql
from tessera.session import Stages, materialize, spread
from tessera.sources import read_table

# --------------------------------------------------------------------- base tables


def interactions(rental: DataFrame, inventory: DataFrame, film: DataFrame) -> DataFrame:
    """One row per rental with film, title, category and time; orphans dropped."""
    r = rental.select("rental_id", "customer_id", "rental_date", "inventory_id").dropDuplicates(["rental_id"])
    return (r.join(inventory.select("inventory_id", "film_id"), "inventory_id")
             .join(film.select("film_id", "title", "category"), "film_id")
             .select("rental_id", "customer_id", "rental_date", "film_id", "title", "category"))


def _inter(spark: SparkSession, root: str) -> DataFrame:
    return interactions(read_table(spark, root, "rental"), read_table(spark, root, "inventory"),
                        read_table(spark, root, "film"))


def enrich_rentals(spark: SparkSession, root: str) -> DataFrame:
    """The base of all rental analyses: one row per rental with its film and category."""
    return _inter(spark, root)


INTERACTIONS_CTE = """
inter AS (SELECT r.rental_id, r.customer_id, r.rental_date, f.film_id, f.title, f.category
          FROM (SELECT DISTINCT rental_id, customer_id, rental_date, inventory_id FROM rental) r
          JOIN inventory i USING (inventory_id) JOIN film f ON f.film_id = i.film_id)"""

ENRICH_RENTALS_SQL = f"WITH {INTERACTIONS_CTE} SELECT * FROM inter"


def affinity(inter: DataFrame) -> DataFrame:
    """Rentals, latest rental and distinct films per customer and category.

    Two plain hash aggregations (per film, then per category) instead of a distinct
    count, which would expand every row once per aggregate."""
    per_film = inter.groupBy("customer_id", "category", "film_id").agg(
        F.count(F.lit(1)).alias("n"), F.max("rental_date").alias("latest"))
    return per_film.groupBy("customer_id", "category").agg(
        F.sum("n").alias("rentals"), F.max("latest").alias("latest"), F.count(F.lit(1)).alias("films"))


def category_affinity(spark: SparkSession, root: str) -> DataFrame:
    """Rentals and latest rental time per customer and category."""
    return affinity(_inter(spark, root)).drop("films")


_AFF_CTE = INTERACTIONS_CTE + """,
aff AS (SELECT customer_id, category, count(*) AS rentals, max(rental_date) AS latest FROM inter GROUP BY 1, 2)"""

CATEGORY_AFFINITY_SQL = f"WITH {_AFF_CTE} SELECT * FROM aff"


def customer_drilldown(spark: SparkSession, root: str, customer: int = 42, by_film: bool = True) -> DataFrame:
    """One customer's rentals by category and film (or by category alone with
    ``by_film=False``). The customer filter reaches the rental scan, so only that
    customer's rows are read past the Parquet filter."""
    rental = read_table(spark, root, "rental").filter(F.col("customer_id") == customer)
    inter = interactions(rental, read_table(spark, root, "inventory"), read_table(spark, root, "film"))
    levels = ["category", "film_id", "title"] if by_film else ["category"]
    return inter.groupBy(*levels).agg(F.count(F.lit(1)).alias("rentals"), F.max("rental_date").alias("latest"))


CUSTOMER_DRILLDOWN_SQL = f"""
WITH {INTERACTIONS_CTE}
SELECT category, film_id, title, count(*) AS rentals, max(rental_date) AS latest
FROM inter WHERE customer_id = 42 GROUP BY 1, 2, 3
"""


def top_categories_from(aff: DataFrame, k: int = 2) -> DataFrame:
    """Each customer's first ``k`` categories by rentals desc, latest desc, name."""
    w = Window.partitionBy("customer_id").orderBy(F.col("rentals").desc(), F.col("latest").desc(),
                                                  F.col("category").asc())
    return (aff.withColumn("category_rank", F.row_number().over(w).cast("int"))
               .filter(F.col("category_rank") <= k))


def top_categories(spark: SparkSession, root: str, k: int = 2) -> DataFrame:
    """Each customer's first ``k`` categories by rentals, latest rental, then name."""
    return top_categories_from(affinity(_inter(spark, root)), k).select(
        "customer_id", "category_rank", "category", "rentals", "latest")


_TOP_CTE = _AFF_CTE + """,
top AS (SELECT * FROM (SELECT *, CAST(row_number() OVER (PARTITION BY customer_id
          ORDER BY rentals DESC, latest DESC, category) AS INTEGER) AS category_rank FROM aff) WHERE category_rank <= 2)"""

TOP_CATEGORIES_SQL = f"WITH {_TOP_CTE} SELECT customer_id, category_rank, category, rentals, latest FROM top"


def top_categories_with_ties(spark: SparkSession, root: str, k: int = 2) -> DataFrame:
    """Every category at each customer's ``k`` highest rental-count levels."""
    aff = affinity(_inter(spark, root))
    w = Window.partitionBy("customer_id").orderBy(F.col("rentals").desc())
    return (aff.withColumn("level", F.dense_rank().over(w).cast("int")).filter(F.col("level") <= k)
               .select("customer_id", "category", "rentals", "level"))


TOP_CATEGORIES_WITH_TIES_SQL = f"""
WITH {_AFF_CTE}
SELECT * FROM (SELECT customer_id, category, rentals,
                      CAST(dense_rank() OVER (PARTITION BY customer_id ORDER BY rentals DESC) AS INTEGER) AS level
               FROM aff) WHERE level <= 2
"""


def category_averages_from(aff: DataFrame) -> DataFrame:
    """Per category: active customers and the floor of their mean rentals there."""
    per = aff.groupBy("category").agg(F.count(F.lit(1)).alias("customers"), F.sum("rentals").alias("__s"))
    return per.select("category", "customers", F.expr("__s div customers").cast("bigint").alias("average"))


def category_averages(spark: SparkSession, root: str) -> DataFrame:
    """Per category: active customers and the floor of their mean rentals there."""
    return category_averages_from(affinity(_inter(spark, root)))


CATEGORY_AVERAGES_SQL = f"""
WITH {_AFF_CTE}
SELECT category, count(*) AS customers, CAST(sum(rentals) // count(*) AS BIGINT) AS average FROM aff GROUP BY 1
"""


def customer_summary(aff: DataFrame, k: int = 2) -> DataFrame:
    """Per customer from the affinity table in one aggregation: all their rentals and the
    number of top categories they get (their categories, at most ``k``)."""
    return aff.groupBy("customer_id").agg(F.sum("rentals").alias("total"),
                                          F.least(F.count(F.lit(1)), F.lit(k)).alias("w"))


def standing(aff: DataFrame, summary: DataFrame, weighted: bool = True) -> DataFrame:
    """Per (category, rentals): the weighted share of customers with strictly more rentals
    in the category, as a whole-number 'top X percent' (half-to-even, 0 becomes 1).

    Each customer counts with the number of their top categories, so a customer listed
    under two top categories weighs twice; ``weighted=False`` counts every customer once
    (the textbook percent rank). The per-category histogram of rental counts holds one
    row per distinct count, so its window is small whatever the data size.
    """
    weights = summary.select("customer_id", "w" if weighted else F.lit(1).alias("w"))
    hist = (aff.join(weights, "customer_id")
               .groupBy("category", "rentals").agg(F.sum("w").alias("wsum")))
    above = Window.partitionBy("category").orderBy(F.col("rentals").desc()).rowsBetween(Window.unboundedPreceding, -1)
    hist = (hist.withColumn("r", F.coalesce(F.sum("wsum").over(above), F.lit(0)))
                .withColumn("n", F.sum("wsum").over(Window.partitionBy("category"))))
    pct = F.when(F.col("n") == 1, F.lit(0)).otherwise(ratio_half_even("r", F.col("n") - 1, 0, "bigint", factor=100))
    return hist.select("category", "rentals", F.when(pct == 0, F.lit(1)).otherwise(pct).cast("bigint").alias("percentile"))


def first_category_insights_from(aff: DataFrame, top: DataFrame, summary: DataFrame | None = None,
                                 stages: Stages | None = None) -> DataFrame:
    """The figures of each category are stored first: they are few, so Spark sends them to the
    customers and does not shuffle all customers by category."""
    summary = summary if summary is not None else customer_summary(aff)
    first = top.filter(F.col("category_rank") == 1).select("customer_id", "category", "rentals")
    avg = category_averages_from(aff).select("category", "average")
    figures = materialize(standing(aff, summary).join(avg, "category"), stages)
    return (first.join(figures, ["category", "rentals"])
                 .select("customer_id", "category", "rentals",
                         (F.col("rentals") - F.col("average")).cast("bigint").alias("excess"), "percentile"))


def first_category_insights(spark: SparkSession, root: str) -> DataFrame:
    """For each customer's top category: rentals, excess over the category average and a
    'top X percent' standing."""
    aff = materialize(affinity(_inter(spark, root)))
    return first_category_insights_from(aff, top_categories_from(aff, 2))


FIRST_CATEGORY_INSIGHTS_SQL = f"""
WITH {_TOP_CTE},
w AS (SELECT customer_id, count(*) AS w FROM top GROUP BY 1),
cw AS (SELECT aff.category, aff.rentals, w.w FROM aff JOIN w USING (customer_id)),
n AS (SELECT category, sum(w) AS n FROM cw GROUP BY 1),
f AS (SELECT * FROM top WHERE category_rank = 1),
avgs AS (SELECT category, sum(rentals) // count(*) AS average FROM aff GROUP BY 1),
p AS (SELECT f.customer_id, f.category, f.rentals, n.n,
             (SELECT coalesce(sum(cw.w), 0) FROM cw WHERE cw.category = f.category AND cw.rentals > f.rentals) AS r
      FROM f JOIN n USING (category))
SELECT p.customer_id, p.category, p.rentals, CAST(p.rentals - avgs.average AS BIGINT) AS excess,
       CAST(CASE WHEN p.n = 1 THEN 1 ELSE greatest(round_even(100.0 * p.r / (p.n - 1), 0), 1) END AS BIGINT) AS percentile
FROM p JOIN avgs USING (category)
"""


def approx_category_percentile(spark: SparkSession, root: str) -> DataFrame:
    """The 'top X percent' standing in each customer's top category.

    The histogram method of :func:`standing` is already exact and costs one row per
    (category, distinct count), so no sketch is needed to make it scale.
    """
    return first_category_insights(spark, root).select("customer_id", "category", "rentals", "percentile")


APPROX_CATEGORY_PERCENTILE_SQL = ("SELECT customer_id, category, rentals, percentile FROM ("
                                  + FIRST_CATEGORY_INSIGHTS_SQL + ")")


def second_category_share_from(aff: DataFrame, top: DataFrame, summary: DataFrame | None = None) -> DataFrame:
    totals = (summary if summary is not None else customer_summary(aff)).select("customer_id", "total")
    second = top.filter(F.col("category_rank") == 2).select("customer_id", "category", "rentals")
    return (second.join(totals, "customer_id")
                  .select("customer_id", "category", "rentals", F.col("total").cast("bigint").alias("total"),
                          pct_half_up("rentals", "total", 0, "bigint").alias("share_pct")))


def second_category_share(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's second category and its whole-percent share of their rentals."""
    aff = affinity(_inter(spark, root))
    return second_category_share_from(aff, top_categories_from(aff, 2))


SECOND_CATEGORY_SHARE_SQL = f"""
WITH {_TOP_CTE},
t AS (SELECT customer_id, sum(rentals) AS total FROM aff GROUP BY 1)
SELECT top.customer_id, top.category, top.rentals, CAST(t.total AS BIGINT) AS total,
       {ratio_half_up_sql('top.rentals', 't.total', 0, 100, 'BIGINT')} AS share_pct
FROM top JOIN t USING (customer_id) WHERE top.category_rank = 2
"""

# ----------------------------------------------------------------- recommendations


def film_popularity_from(inter: DataFrame) -> DataFrame:
    """Interactions per film with its category; films never rented are absent."""
    return inter.groupBy("film_id", "title", "category").agg(F.count(F.lit(1)).alias("rentals"))


def film_popularity(spark: SparkSession, root: str) -> DataFrame:
    """Rentals per film with its title and category; films never rented are absent."""
    return film_popularity_from(_inter(spark, root)).select("film_id", "title", "category", "rentals")


FILM_POPULARITY_SQL = f"""
WITH {INTERACTIONS_CTE}
SELECT film_id, title, category, count(*) AS rentals FROM inter GROUP BY 1, 2, 3
"""


def _ranked(pop: DataFrame, by: str) -> DataFrame:
    """Films ranked within ``by`` by popularity desc, title (byte order), film id."""
    w = Window.partitionBy(by).orderBy(F.col("popularity").desc(), F.col("title").asc(), F.col("film_id").asc())
    return pop.withColumn("film_rank", F.row_number().over(w))


def _pick_unseen(wanted: DataFrame, by: str, ranked: DataFrame, excluded: DataFrame, k: int, stages: Stages | None) -> DataFrame:
    """For each row of ``wanted`` (customer, ``by``, ``s``), the first ``k`` films of
    ``ranked`` within ``by`` that are not in ``excluded`` (customer, film_id).

    At most ``s`` of the customer's excluded films can precede the answer, so only ranks
    1..k+s are generated: an equi-join on (by, rank), never a customer-by-catalogue
    product. The ranked films are stored first, so Spark knows how few they are and does not
    shuffle all customers by category or rank.
    """
    ranked = materialize(ranked, stages)
    cand = (wanted.withColumn("film_rank", F.explode(F.sequence(F.lit(1), F.col("s") + k)))
                  .join(ranked, [by, "film_rank"])
                  .join(excluded, ["customer_id", "film_id"], "left_anti"))
    w = Window.partitionBy("customer_id", by).orderBy("film_rank")
    return cand.withColumn("reco_rank", F.row_number().over(w).cast("int")).filter(F.col("reco_rank") <= k)


def category_recommendations_from(inter: DataFrame, aff: DataFrame, top: DataFrame, k: int = 3,
                                  stages: Stages | None = None) -> DataFrame:
    pop = film_popularity_from(inter).withColumnRenamed("rentals", "popularity")
    ranked = _ranked(pop, "category").select("category", "film_rank", "film_id", "title", "popularity")
    seen = inter.select("customer_id", "film_id").distinct()
    if "films" not in top.columns:
        top = top.join(aff.select("customer_id", "category", "films"), ["customer_id", "category"])
    wanted = top.select("customer_id", "category_rank", "category", F.col("films").cast("int").alias("s"))
    recs = _pick_unseen(wanted, "category", ranked, seen, k, stages)
    return recs.select("customer_id", "category_rank", "category", "reco_rank", "film_id", "title", "popularity")


def category_recommendations(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Up to ``k`` popular unseen films in each of the customer's two top categories."""
    inter = _inter(spark, root)
    aff = affinity(inter)
    return category_recommendations_from(inter, aff, top_categories_from(aff, 2), k)


RECOMMENDATIONS_CTE = _TOP_CTE + """,
pop AS (SELECT film_id, title, category, count(*) AS popularity FROM inter GROUP BY 1, 2, 3),
seen AS (SELECT DISTINCT customer_id, film_id FROM inter),
cand AS (SELECT top.customer_id, top.category_rank, top.category, pop.film_id, pop.title, pop.popularity
         FROM top JOIN pop ON pop.category = top.category
         WHERE NOT EXISTS (SELECT 1 FROM seen WHERE seen.customer_id = top.customer_id AND seen.film_id = pop.film_id)),
catrec AS (SELECT * FROM (SELECT *, CAST(row_number() OVER (PARTITION BY customer_id, category_rank
            ORDER BY popularity DESC, title, film_id) AS INTEGER) AS reco_rank FROM cand) WHERE reco_rank <= 3)"""

CATEGORY_RECOMMENDATIONS_SQL = f"""
WITH {RECOMMENDATIONS_CTE}
SELECT customer_id, category_rank, category, reco_rank, film_id, title, popularity FROM catrec
"""


def actor_bridge(film: DataFrame) -> DataFrame:
    """Distinct (film, actor) pairs from the films' actor lists."""
    return film.select("film_id", F.explode("actors.actor_id").alias("actor_id")).distinct()


def actor_names(film: DataFrame) -> DataFrame:
    """One row per actor with the names stored for that id."""
    return (film.select(F.explode("actors").alias("a"))
                .select(F.col("a.actor_id").alias("actor_id"), F.col("a.first_name").alias("first_name"),
                        F.col("a.last_name").alias("last_name"))
                .dropDuplicates(["actor_id"]))


def top_actor_from(inter: DataFrame, bridge: DataFrame, names: DataFrame, rows: int | None = None) -> DataFrame:
    """Each customer's favourite actor: rentals desc, latest desc, first name, last name,
    actor id. Interactions are reduced to (customer, film) first and aggregated on ids
    only; names join afterwards from the small actor table.

    Customers are dealt out before their films are multiplied by actors, so the multiplied rows
    are never shuffled. ``rows`` is the number of interactions, or a bound on it; without it
    they are counted, which is cheap if they are stored."""
    per_film = inter.groupBy("customer_id", "film_id").agg(F.count(F.lit(1)).alias("n"),
                                                           F.max("rental_date").alias("latest"))
    per_film = spread(per_film, inter.count() if rows is None else rows, "customer_id")
    per_actor = (per_film.join(bridge, "film_id")
                 .groupBy("customer_id", "actor_id")
                 .agg(F.sum("n").alias("rentals"), F.count("*").alias("films"), F.max("latest").alias("latest"))
                 .join(names, "actor_id"))
    w = Window.partitionBy("customer_id").orderBy(F.col("rentals").desc(), F.col("latest").desc(),
                                                  F.col("first_name").asc(), F.col("last_name").asc(),
                                                  F.col("actor_id").asc())
    return (per_actor.withColumn("__r", F.row_number().over(w)).filter(F.col("__r") == 1)
                     .select("customer_id", "actor_id", "first_name", "last_name",
                             F.col("rentals").cast("bigint").alias("rentals"), "latest", "films"))


def top_actor(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's favourite actor by rentals, with fixed tie-breaks."""
    film = read_table(spark, root, "film")
    return top_actor_from(_inter(spark, root), actor_bridge(film), actor_names(film),
                          read_table(spark, root, "rental").count()).drop("films")


_ACTOR_CTE = """
bridge AS (SELECT DISTINCT film_id, a.actor_id AS actor_id, a.first_name AS first_name, a.last_name AS last_name
           FROM (SELECT film_id, unnest(actors) AS a FROM film)),
pa AS (SELECT inter.customer_id, bridge.actor_id, count(*) AS rentals, max(inter.rental_date) AS latest,
              min(bridge.first_name) AS first_name, min(bridge.last_name) AS last_name
       FROM inter JOIN bridge USING (film_id) GROUP BY 1, 2),
ta AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id
         ORDER BY rentals DESC, latest DESC, first_name, last_name, actor_id) AS r FROM pa) WHERE r = 1)"""

TOP_ACTOR_SQL = f"""
WITH {INTERACTIONS_CTE}, {_ACTOR_CTE}
SELECT customer_id, actor_id, first_name, last_name, rentals, latest FROM ta
"""


def actor_recommendations_from(inter: DataFrame, bridge: DataFrame, tops: DataFrame, catrecs: DataFrame,
                               k: int = 3, stages: Stages | None = None) -> DataFrame:
    """Up to ``k`` popular films with the customer's favourite actor, excluding films the
    customer rented and films already recommended by category."""
    pop = film_popularity_from(inter).select("film_id", "title", F.col("rentals").alias("popularity"))
    ranked = _ranked(pop.join(bridge.select("film_id", "actor_id"), "film_id"), "actor_id").select(
        "actor_id", "film_rank", "film_id", "title", "popularity")
    excluded = (inter.select("customer_id", "film_id")
                     .unionByName(catrecs.select("customer_id", "film_id")).distinct())
    who = tops.select("customer_id", "actor_id")
    s = (excluded.join(who, "customer_id").join(bridge.select("film_id", "actor_id"), ["film_id", "actor_id"], "left_semi")
                 .groupBy("customer_id").agg(F.count(F.lit(1)).cast("int").alias("s")))
    wanted = who.join(s, "customer_id", "left").withColumn("s", F.coalesce("s", F.lit(0)))
    recs = _pick_unseen(wanted, "actor_id", ranked, excluded, k, stages)
    return recs.select("customer_id", "actor_id", "reco_rank", "film_id", "title", "popularity")


def actor_recommendations(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Up to ``k`` popular films with each customer's favourite actor that they have not
    rented and were not already recommended by category."""
    inter = materialize(_inter(spark, root))
    film = read_table(spark, root, "film")
    bridge = actor_bridge(film)
    aff = affinity(inter)
    catrecs = materialize(category_recommendations_from(inter, aff, top_categories_from(aff, 2), k))
    return actor_recommendations_from(inter, bridge, top_actor_from(inter, bridge, actor_names(film)), catrecs, k)


ALL_RECOMMENDATIONS_CTE = RECOMMENDATIONS_CTE + f""", {_ACTOR_CTE},
excl AS (SELECT customer_id, film_id FROM seen UNION SELECT customer_id, film_id FROM catrec),
acand AS (SELECT ta.customer_id, ta.actor_id, pop.film_id, pop.title, pop.popularity
         FROM ta JOIN bridge b ON b.actor_id = ta.actor_id JOIN pop ON pop.film_id = b.film_id
         WHERE NOT EXISTS (SELECT 1 FROM excl WHERE excl.customer_id = ta.customer_id AND excl.film_id = pop.film_id)),
actrec AS (SELECT customer_id, actor_id, reco_rank, film_id, title, popularity FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY popularity DESC, title, film_id) AS INTEGER) AS reco_rank
  FROM acand) WHERE reco_rank <= 3)"""

ACTOR_RECOMMENDATIONS_SQL = f"WITH {ALL_RECOMMENDATIONS_CTE} SELECT * FROM actrec"

# ------------------------------------------------------------------ campaign table


def insight_texts(first: DataFrame, second: DataFrame, actor: DataFrame) -> DataFrame:
    """Three sentences per customer: top category standing, second category share and
    favourite actor. Customers lacking a part get NULL for that sentence."""
    standing = (F.when(F.col("excess") > 0, F.format_string("%d more than", "excess"))
                .when(F.col("excess") < 0, F.format_string("%d fewer than", -F.col("excess"))).otherwise("as many as"))
    f = first.select("customer_id", F.format_string(
        "You rented %d %s films, %s the average %s customer, putting you in the top %d%% of %s fans.",
        "rentals", "category", standing, "category", "percentile", "category").alias("insight_cat_1"))
    s = second.select("customer_id", F.format_string(
        "You also rented %d %s films, %d%% of all your rentals.", "rentals", "category", "share_pct"
    ).alias("insight_cat_2"))
    a = actor.select("customer_id", F.format_string(
        "You rented %d films featuring %s.", "films",
        title_words(F.concat_ws(" ", "first_name", "last_name"))).alias("insight_actor"))
    return f.join(s, "customer_id", "left").join(a, "customer_id", "left")


def insight_messages(spark: SparkSession, root: str) -> DataFrame:
    """Three personalised sentences per customer with a top category."""
    inter = materialize(_inter(spark, root))
    aff = materialize(affinity(inter))
    top = top_categories_from(aff, 2)
    summary = customer_summary(aff)
    film = read_table(spark, root, "film")
    return insight_texts(first_category_insights_from(aff, top, summary), second_category_share_from(aff, top, summary),
                         top_actor_from(inter, actor_bridge(film), actor_names(film)))


def _slots(recs: DataFrame, prefix: str, k: int = 3, by: list[str] | None = None) -> DataFrame:
    """Long-to-wide: recommendation titles (title-cased) in ``k`` fixed columns; a
    missing rank gives NULL. Each customer holds at most ``k`` recommendations, so the
    collected list per group is bounded."""
    ranked = recs.groupBy("customer_id", *(by or [])).agg(
        F.collect_list(F.struct("reco_rank", "title")).alias("__r"))
    def slot(i):
        return F.try_element_at(F.filter("__r", lambda x: x["reco_rank"] == i), F.lit(1))["title"]
    return ranked.select("customer_id", *(by or []),
                         *[title_words(slot(i)).alias(f"{prefix}{i}") for i in range(1, k + 1)])


def campaign_from(inter: DataFrame, film: DataFrame, k: int = 3, stages: Stages | None = None) -> DataFrame:
    """The campaign table: one row per customer with two top categories, a favourite
    actor, recommendations in each of the three, and three insight sentences. Customers
    missing any part are dropped."""
    inter = materialize(inter, stages)
    aff = materialize(affinity(inter), stages)
    top = materialize(top_categories_from(aff, 2), stages)
    bridge = actor_bridge(film)
    catrecs = materialize(category_recommendations_from(inter, aff, top, k, stages), stages)
    tops = materialize(top_actor_from(inter, bridge, actor_names(film)), stages)
    actrecs = actor_recommendations_from(inter, bridge, tops, catrecs, k, stages)

    def first_where(arr: str, pred, field: str):
        return F.try_element_at(F.filter(arr, pred), F.lit(1))[field]

    def cat_name(i: int):
        return first_where("__c", lambda x: x["category_rank"] == i, "category")

    def cat_title(c: int, i: int):
        return title_words(first_where("__r", lambda x: (x["category_rank"] == c) & (x["reco_rank"] == i), "title"))

    # Both top categories and both sets of recommendation slots come from one bounded
    # list per customer (at most 2 categories and 2 * k recommendations).
    cats = (top.groupBy("customer_id").agg(F.collect_list(F.struct("category_rank", "category")).alias("__c"))
               .select("customer_id", *[cat_name(i).alias(f"cat_{i}") for i in (1, 2)])
               .filter(F.col("cat_2").isNotNull()))
    cr = (catrecs.groupBy("customer_id").agg(F.collect_list(F.struct("category_rank", "reco_rank", "title")).alias("__r"))
                 .select("customer_id", *[cat_title(c, i).alias(f"cat{c}_reco{i}") for c in (1, 2) for i in range(1, k + 1)])
                 .filter(F.col("cat1_reco1").isNotNull() & F.col("cat2_reco1").isNotNull()))
    ac = _slots(actrecs, "actor_reco", k).join(
        tops.select("customer_id", title_words(F.concat_ws(" ", "first_name", "last_name")).alias("actor")),
        "customer_id")
    summary = customer_summary(aff)
    msgs = insight_texts(first_category_insights_from(aff, top, summary, stages), second_category_share_from(aff, top, summary),
                         tops)
    out = cats.join(cr, "customer_id").join(ac, "customer_id").join(msgs, "customer_id")
    return out.select("customer_id", "cat_1", *[f"cat1_reco{i}" for i in range(1, k + 1)],
                      "cat_2", *[f"cat2_reco{i}" for i in range(1, k + 1)],
                      "actor", *[f"actor_reco{i}" for i in range(1, k + 1)],
                      "insight_cat_1", "insight_cat_2", "insight_actor")


def campaign_table(spark: SparkSession, root: str) -> DataFrame:
    """The personalised marketing table (see :func:`campaign_from`)."""
    return campaign_from(_inter(spark, root), read_table(spark, root, "film"))


def run_campaign(spark: SparkSession, input_root: str, output_root: str) -> dict:
    """The campaign job: checks key coverage, reports orphans, drops repeat rentals and
    writes the campaign table below ``output_root``, replacing the previous one. The
    intermediate stages it writes below the checkpoint folder are removed afterwards.

    Returns the output paths and the coverage counts (one small aggregate row each).
    """
    rental = read_table(spark, input_root, "rental")
    inventory = read_table(spark, input_root, "inventory")
    film = read_table(spark, input_root, "film")
    paths = {"rental_orphans": f"{output_root}/rental_orphans",
             "inventory_orphans": f"{output_root}/inventory_orphans",
             "campaign": f"{output_root}/campaign_table"}
    orphan_rows_of(rental, inventory, "inventory_id").write.mode("overwrite").parquet(paths["rental_orphans"])
    orphan_rows_of(inventory, film, "film_id").write.mode("overwrite").parquet(paths["inventory_orphans"])
    coverage = {
        "rental_inventory": key_overlap_counts(rental, inventory, "inventory_id").first().asDict(),
        "inventory_film": key_overlap_counts(inventory, film, "film_id").first().asDict(),
    }
    stages = Stages(spark)
    try:
        campaign_from(interactions(rental, inventory, film), film, stages=stages).write.mode("overwrite").parquet(
            paths["campaign"])
    finally:
        stages.cleanup()
    return {"paths": paths, "coverage": coverage}


def customer_rental_totals(spark: SparkSession, root: str) -> DataFrame:
    """Interactions per customer and the number of categories they rented in: the
    denominators of the share and standing figures in the campaign sentences."""
    aff = affinity(_inter(spark, root))
    return aff.groupBy("customer_id").agg(F.sum("rentals").cast("bigint").alias("rentals"),
                                          F.count(F.lit(1)).alias("categories"))


CUSTOMER_RENTAL_TOTALS_SQL = f"""
WITH {_AFF_CTE}
SELECT customer_id, CAST(sum(rentals) AS BIGINT) AS rentals, count(*) AS categories FROM aff GROUP BY 1
"""


def actor_film_popularity(spark: SparkSession, root: str) -> DataFrame:
    """Per actor and film: the film's rentals over all customers, for films rented at
    least once; the candidate list behind actor recommendations."""
    film = read_table(spark, root, "film")
    pop = film_popularity_from(_inter(spark, root)).select("film_id", "title", F.col("rentals").alias("popularity"))
    return pop.join(actor_bridge(film), "film_id").select("actor_id", "film_id", "title", "popularity")


ACTOR_FILM_POPULARITY_SQL = f"""
WITH {INTERACTIONS_CTE},
pop AS (SELECT film_id, title, count(*) AS popularity FROM inter GROUP BY 1, 2),
b AS (SELECT DISTINCT film_id, a.actor_id AS actor_id FROM (SELECT film_id, unnest(actors) AS a FROM film))
SELECT b.actor_id, pop.film_id, pop.title, pop.popularity FROM pop JOIN b USING (film_id)
"""


def campaign_coverage(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """How many customers survive each requirement of the campaign table, in order:
    any rental, a second top category, recommendations in both categories, a favourite
    actor, actor recommendations. Explains why a small sample can give an empty table."""
    inter = materialize(_inter(spark, root))
    film = read_table(spark, root, "film")
    aff = affinity(inter)
    top = top_categories_from(aff, 2)
    catrecs = materialize(category_recommendations_from(inter, aff, top, k))
    bridge = actor_bridge(film)
    tops = top_actor_from(inter, bridge, actor_names(film))
    actrecs = actor_recommendations_from(inter, bridge, tops, catrecs, k)
    ids = lambda df: df.select("customer_id").distinct()
    with_two = ids(top.filter(F.col("category_rank") == 2))
    with_recs = (catrecs.groupBy("customer_id").agg(F.count_distinct("category_rank").alias("c"))
                        .filter(F.col("c") == 2).select("customer_id"))
    stages = [("rented", ids(inter)), ("two_categories", with_two),
              ("both_category_recommendations", with_two.join(with_recs, "customer_id")),
              ("favourite_actor", with_two.join(with_recs, "customer_id").join(ids(tops), "customer_id")),
              ("actor_recommendations", with_two.join(with_recs, "customer_id").join(ids(tops), "customer_id")
                                                .join(ids(actrecs), "customer_id"))]
    parts = [df.agg(F.lit(i).alias("step"), F.lit(name).alias("stage"), F.count(F.lit(1)).alias("customers"))
             for i, (name, df) in enumerate(stages, start=1)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(F.col("step").cast("int").alias("step"), "stage", "customers")
