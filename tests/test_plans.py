"""Plan checks: batch reports use no Python UDF and no Cartesian product, and the
filters of a drill-down reach the Parquet scan."""

import pytest

from tessera.plans import delivery, profiles, rentals, subscriptions, workforce

REPORTS = [rentals.category_recommendations, rentals.top_actor, delivery.ingredient_usage, delivery.net_revenue,
           subscriptions.payment_ledger, subscriptions.conversion_histogram, workforce.intersect_histories,
           workforce.benchmark_comparison, profiles.quantile_buckets, profiles.compare_join_types]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", REPORTS, ids=[f.__name__ for f in REPORTS])
def test_no_python_udf_or_cartesian(spark, data_root, fn):
    plan = _plan(fn(spark, data_root))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_drilldown_filter_is_pushed(spark, data_root):
    plan = _plan(rentals.customer_drilldown(spark, data_root))
    assert "PushedFilters: [IsNotNull(customer_id), EqualTo(customer_id,42)" in plan


def test_small_sides_are_broadcast_by_their_true_size(spark, data_root):
    """Spark knows the size of small tables, and of the ranked films since they are stored."""
    for fn in (delivery.delivered_by_pizza, subscriptions.payment_ledger, rentals.category_recommendations):
        assert "BroadcastHashJoin" in _plan(fn(spark, data_root)), fn.__name__
