"""Reports without a plain-SQL statement, checked against exact answers, round trips
with the reports they are built from, and their own laws."""

import re

from pyspark.sql import functions as F

from tessera.functions import title_words
from tessera.plans import approximate, rentals, workforce
from tessera.sources import read_table


def test_approx_daily_customers_close_to_exact(spark, data_root):
    approx = {r.order_date: (r.customers, r.lines) for r in approximate.approx_daily_customers(spark, data_root).collect()}
    lines = read_table(spark, data_root, "pizza_orders")
    exact = {r.d: (r.c, r.n) for r in lines.groupBy(F.to_date("order_time").alias("d")).agg(
        F.count_distinct("customer_id").alias("c"), F.count(F.lit(1)).alias("n")).collect()}
    assert set(approx) == set(exact)
    for d, (c, n) in exact.items():
        ac, an = approx[d]
        assert an == n
        assert abs(ac - c) <= (5 if c < 100 else 0.05 * c)


def test_approx_salary_percentiles_rank_error(spark, data_root):
    sal = read_table(spark, data_root, "salary").filter("to_date = DATE'9999-01-01'")
    vals = sorted(r.amount for r in sal.select("amount").collect())
    n = len(vals)
    for r in approximate.approx_salary_percentiles(spark, data_root).collect():
        below = sum(1 for v in vals if v < r.amount) / n
        at_or_below = sum(1 for v in vals if v <= r.amount) / n
        assert below <= r.p + 0.001 and at_or_below >= r.p - 0.001


def test_campaign_round_trip(spark, data_root):
    camp = rentals.campaign_table(spark, data_root).collect()
    assert camp
    cat = rentals.category_recommendations(spark, data_root)
    act = rentals.actor_recommendations(spark, data_root)
    slots = {}
    for r in cat.select("customer_id", "category_rank", "reco_rank", title_words("title").alias("t")).collect():
        slots[(r.customer_id, f"cat{r.category_rank}_reco{r.reco_rank}")] = r.t
    for r in act.select("customer_id", "reco_rank", title_words("title").alias("t")).collect():
        slots[(r.customer_id, f"actor_reco{r.reco_rank}")] = r.t
    seen = {(r.customer_id, r.title) for r in rentals.enrich_rentals(spark, data_root)
            .select("customer_id", title_words("title").alias("title")).distinct().collect()}
    for row in camp:
        d = row.asDict()
        titles = []
        for col in [c for c in d if "reco" in c]:
            assert d[col] == slots.get((row.customer_id, col))
            if d[col] is not None:
                assert (row.customer_id, d[col]) not in seen
                titles.append(d[col])
        assert len(titles) == len(set(titles))
        assert d["cat_1"] != d["cat_2"] and d["cat1_reco1"] and d["cat2_reco1"] and d["actor_reco1"]


def test_insight_numbers_match_components(spark, data_root):
    msgs = {r.customer_id: r for r in rentals.insight_messages(spark, data_root).collect()}
    first = rentals.first_category_insights(spark, data_root).collect()
    assert len(msgs) == len(first)
    assert {f.excess > 0 for f in first} == {True, False}
    for f in first:
        text = msgs[f.customer_id].insight_cat_1
        against = "as many as" if f.excess == 0 else f"{abs(f.excess)} {'more' if f.excess > 0 else 'fewer'} than"
        assert f" {against} the average " in text
        assert [int(x) for x in re.findall(r"\d+", text)] == [f.rentals, *([abs(f.excess)] if f.excess else []), f.percentile]
    for s in rentals.second_category_share(spark, data_root).collect():
        nums = [int(x) for x in re.findall(r"\d+", msgs[s.customer_id].insight_cat_2)]
        assert nums == [s.rentals, s.share_pct]


def test_history_report_laws(spark, data_root):
    rep = workforce.employee_history_report(spark, data_root)
    rows = rep.select("employee_id", "event_no", "from_date", "to_date", "latest_rise_pct", "event").collect()
    by_emp = {}
    for r in rows:
        by_emp.setdefault(r.employee_id, []).append(r)
    for emp, rs in by_emp.items():
        rs.sort(key=lambda r: r.event_no)
        assert [r.event_no for r in rs] == list(range(1, len(rs) + 1))
        for newer, older in zip(rs, rs[1:]):
            assert older.to_date <= newer.from_date
        assert all(r.latest_rise_pct is None for r in rs[1:])
    recent = workforce.recent_employee_events(spark, data_root)
    assert recent.groupBy("employee_id").count().agg(F.max("count")).first()[0] <= 5
    assert recent.count() == sum(min(5, len(v)) for v in by_emp.values())


def test_campaign_coverage_ends_at_campaign_size(spark, data_root):
    cov = rentals.campaign_coverage(spark, data_root).orderBy("step").collect()
    counts = [r.customers for r in cov]
    assert counts == sorted(counts, reverse=True)
    assert counts[-1] == rentals.campaign_table(spark, data_root).count()
    assert counts[0] == rentals.enrich_rentals(spark, data_root).select("customer_id").distinct().count()
