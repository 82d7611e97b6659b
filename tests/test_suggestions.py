"""Film suggestions on a small rental shop, made up for this test. All expected rows were worked
out by hand."""

import datetime as dt

import pytest

from tessera.plans import suggestions
from tests.test_loyalty_golden import rows

SCHEMA = "rental_id long, customer_id long, rental_date timestamp_ntz, film_id long, title string, category string"
TITLES = {1: "ALPHA", 2: "BRAVO", 3: "CHARLIE", 4: "DELTA", 5: "ECHO"}


@pytest.fixture
def shop(spark):
    def build(rented):
        """``rented``: (customer, film) pairs, a day apart."""
        day = dt.datetime(2024, 1, 1)
        return spark.createDataFrame([(i, c, day + dt.timedelta(days=i), f, TITLES[f], "Drama") for i, (c, f) in enumerate(rented)], SCHEMA)
    return build


# Customers 1 and 2 rented films 1 and 2 (customer 1 rented film 1 twice), customer 3 films 1, 3 and
# 4, customer 4 film 5 alone.
RENTED = [(1, 1), (1, 1), (1, 2), (2, 2), (2, 1), (3, 4), (3, 1), (3, 3), (4, 5)]


@pytest.mark.parametrize("entries", [1 << 24, 9, 1], ids=["one block", "blocks of two films", "blocks of one film"])
def test_films_of_the_same_customers(spark, shop, monkeypatch, entries):
    monkeypatch.setattr(suggestions, "PAIR_ENTRIES", entries)
    found = suggestions.also_rented(shop(RENTED), k=2)
    assert rows(found, "film_id", "also_rank", "also_film_id", "also_title", "together") == [
        (1, 1, 2, "BRAVO", 2), (1, 2, 3, "CHARLIE", 1), (2, 1, 1, "ALPHA", 2),
        (3, 1, 1, "ALPHA", 1), (3, 2, 4, "DELTA", 1), (4, 1, 1, "ALPHA", 1), (4, 2, 3, "CHARLIE", 1)]


def test_no_two_films_share_a_customer(shop):
    assert suggestions.also_rented(shop([(1, 1), (2, 2)])).collect() == []


def test_gaps_between_the_films_already_seen(spark, shop):
    # Popularity: ALPHA 4, BRAVO 2, then CHARLIE, DELTA and ECHO with 1 each.
    customers = spark.createDataFrame([(1,), (3,), (4,), (99,)], "customer_id long")
    assert rows(suggestions.popular_unseen(customers, shop(RENTED)), "customer_id", "reco_rank", "film_id", "popularity") == [
        (1, 1, 3, 1), (1, 2, 4, 1), (1, 3, 5, 1),  # seen: the first two
        (3, 1, 2, 2), (3, 2, 5, 1),  # seen: the first, third and fourth; two are left
        (4, 1, 1, 4), (4, 2, 2, 2), (4, 3, 3, 1),  # seen: the last
        (99, 1, 1, 4), (99, 2, 2, 2), (99, 3, 3, 1)]  # never rented a known film


def test_later_rentals_change_hits_but_not_suggestions(spark, shop):
    actors = "film_id long, actors array<struct<actor_id: long, first_name: string, last_name: string>>"
    film = spark.createDataFrame([(f, [(7, "Ann", "Example")]) for f in TITLES], actors)
    cutoff = dt.datetime(2024, 1, 1) + dt.timedelta(days=len(RENTED))
    quiet = suggestions.backtest(shop(RENTED), film, cutoff)
    # By category customer 1 gets films 3, 4 and 5, customer 2 the same, customer 3 films 2 and 5,
    # customer 4 films 1, 2 and 3. Only customer 4 has a film left for the actor: film 4.
    made = [("actor", 1, 1), ("category 1", 1, 4), ("category 1", 2, 4), ("category 1", 3, 3)]
    assert rows(quiet, "slot", "reco_rank", "suggestions") == made
    assert rows(quiet, "hits") == [(0,)] * 4
    later = suggestions.backtest(shop(RENTED + [(1, 4), (1, 4), (4, 2), (4, 4), (3, 3), (9, 1)]), film, cutoff)
    assert rows(later, "slot", "reco_rank", "suggestions") == made
    assert [(s, r, h, str(p)) for s, r, h, p in rows(later, "slot", "reco_rank", "hits", "hit_pct")] == [
        ("actor", 1, 1, "100.00"), ("category 1", 1, 0, "0.00"), ("category 1", 2, 2, "50.00"), ("category 1", 3, 0, "0.00")]
