"""Every report that has a plain-SQL statement must return the same rows as DuckDB
running that statement over the same raw tables (sf0.01 and the odd tables with nulls,
repeats and reused keys)."""

import importlib
import os

import pytest

from tests.compare import assert_same, duck

MODULES = ["tessera.plans.delivery", "tessera.plans.loyalty", "tessera.plans.profiles", "tessera.plans.rentals",
           "tessera.plans.suggestions", "tessera.plans.subscriptions", "tessera.plans.workforce", "tessera.streaming.feeds"]


def _cases():
    out = []
    for mod_name in MODULES:
        mod = importlib.import_module(mod_name)
        for attr in sorted(dir(mod)):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                name = attr[:-4].lower()
                if hasattr(mod, name):
                    out.append((mod_name, name))
    return out


CASES = _cases()


@pytest.fixture(scope="module")
def cons():
    base = os.environ["TEST_DATA_DIR"]
    return {s: (os.path.join(base, s), duck(os.path.join(base, s))) for s in ("sf0.01", "odd")}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("mod_name,name", CASES, ids=[c[1] for c in CASES])
def test_report_matches_sql(spark, cons, mod_name, name, scale):
    mod = importlib.import_module(mod_name)
    root, con = cons[scale]
    assert_same(getattr(mod, name)(spark, root), con, getattr(mod, name.upper() + "_SQL"), name)


def test_every_module_has_cases():
    assert len(CASES) >= 85
