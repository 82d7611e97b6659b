"""Bounded-candidate recommendations equal a brute-force search over whole categories,
on random small inputs built here with many popularity and title ties."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from tessera.plans import rentals


def brute(inter, k=3):
    aff = defaultdict(lambda: [0, None])
    for _, c, t, f, title, cat in inter:
        a = aff[(c, cat)]
        a[0] += 1
        a[1] = t if a[1] is None or t > a[1] else a[1]
    top = {}
    for c in {c for c, _ in aff}:
        cats = sorted(((n, lt, cat) for (cc, cat), (n, lt) in aff.items() if cc == c),
                      key=lambda x: (-x[0], -x[1].timestamp(), x[2]))[:2]
        top[c] = [cat for _, _, cat in cats]
    pop = Counter(f for *_, f, _, _ in [(r[0], r[1], r[2], r[3], r[4], r[5]) for r in inter])
    info = {r[3]: (r[4], r[5]) for r in inter}
    seen = {(r[1], r[3]) for r in inter}
    out = set()
    for c, cats in top.items():
        for rank, cat in enumerate(cats, start=1):
            cands = sorted((f for f in pop if info[f][1] == cat and (c, f) not in seen),
                           key=lambda f: (-pop[f], info[f][0], f))[:k]
            for i, f in enumerate(cands, start=1):
                out.add((c, rank, cat, i, f))
    return out


@pytest.mark.parametrize("seed", [1, 2, 3, 4])
def test_pruned_recommendations_equal_brute_force(spark, seed):
    rnd = random.Random(seed)
    # Made-up films: few titles and categories, so ties are common.
    films = [(f, rnd.choice(["ALPHA", "BETA", "GAMMA"]), rnd.choice(["Drama", "Comedy", "Horror"]))
             for f in range(1, 30)]
    inter = []
    for rid in range(1, 400):
        c = rnd.choice([1, 2, 3, 4, 5, 42, 42, 42])
        f, title, cat = rnd.choice(films)
        inter.append((rid, c, dt.datetime(2022, 1, 1) + dt.timedelta(days=rnd.randint(0, 5)), f, title, cat))
    df = spark.createDataFrame(inter, "rental_id long, customer_id long, rental_date timestamp_ntz, film_id long, "
                                      "title string, category string")
    aff = rentals.affinity(df)
    top = rentals.top_categories_from(aff, 2)
    got = {(r.customer_id, r.category_rank, r.category, r.reco_rank, r.film_id)
           for r in rentals.category_recommendations_from(df, aff, top, 3).collect()}
    assert got == brute(inter)


def brute_actor(inter, actors_of, catrecs, k=3):
    per = defaultdict(lambda: [0, None])
    for _, c, t, f, _, _ in inter:
        for a in actors_of.get(f, []):
            x = per[(c, a)]
            x[0] += 1
            x[1] = t if x[1] is None or t > x[1] else x[1]
    names = {a: (f"N{a % 3}", f"L{a % 2}") for fs in actors_of.values() for a in fs}
    top = {}
    for (c, a), (n, lt) in per.items():
        key = (-n, -lt.timestamp(), names[a][0], names[a][1], a)
        if c not in top or key < top[c][0]:
            top[c] = (key, a)
    pop = Counter(r[3] for r in inter)
    title = {r[3]: r[4] for r in inter}
    seen = {(r[1], r[3]) for r in inter}
    excluded = seen | {(c, f) for c, f in catrecs}
    out = set()
    for c, (_, a) in top.items():
        cands = sorted((f for f in pop if a in actors_of.get(f, []) and (c, f) not in excluded),
                       key=lambda f: (-pop[f], title[f], f))[:k]
        out |= {(c, a, i, f) for i, f in enumerate(cands, start=1)}
    return out


@pytest.mark.parametrize("seed", [5, 6, 7])
def test_pruned_actor_recommendations_equal_brute_force(spark, seed):
    rnd = random.Random(seed)
    # Made-up films and actors with few distinct names, so tie-breaks matter.
    films = [(f, rnd.choice(["ALPHA", "BETA"]), rnd.choice(["Drama", "Comedy"])) for f in range(1, 25)]
    actors_of = {f: sorted(rnd.sample(range(100, 110), rnd.randint(0, 4))) for f, _, _ in films}
    inter = []
    for rid in range(1, 300):
        c = rnd.choice([1, 2, 3, 42, 42])
        f, title, cat = rnd.choice(films)
        inter.append((rid, c, dt.datetime(2022, 1, 1) + dt.timedelta(days=rnd.randint(0, 3)), f, title, cat))
    df = spark.createDataFrame(inter, "rental_id long, customer_id long, rental_date timestamp_ntz, film_id long, "
                                      "title string, category string")
    film_rows = [(f, t, None, cat, 2000, 90, [(a, f"N{a % 3}", f"L{a % 2}") for a in actors_of[f]])
                 for f, t, cat in films]
    from tessera.sources import SCHEMAS
    film = spark.createDataFrame(film_rows, SCHEMAS["film"])
    aff = rentals.affinity(df)
    top = rentals.top_categories_from(aff, 2)
    catrecs = rentals.category_recommendations_from(df, aff, top, 3)
    bridge = rentals.actor_bridge(film)
    tops = rentals.top_actor_from(df, bridge, rentals.actor_names(film))
    got = {(r.customer_id, r.actor_id, r.reco_rank, r.film_id)
           for r in rentals.actor_recommendations_from(df, bridge, tops, catrecs, 3).collect()}
    cat_pairs = [(r.customer_id, r.film_id) for r in catrecs.collect()]
    assert got == brute_actor(inter, actors_of, cat_pairs)
