"""Command line for running reports and publishing jobs.

    python -m tessera.cli report rentals.category_recommendations --root /data/tables --out /data/out/recs
    python -m tessera.cli campaign --root /data/tables --out /data/out
    python -m tessera.cli publish-workforce --root /data/tables --out /data/out/workforce
    python -m tessera.cli ledger --root /data/tables --out /data/out
    python -m tessera.cli clean-deliveries --root /data/tables --out /data/out
    python -m tessera.cli ratings --root /data/tables --table /data/out/ratings --seed 42

``report`` takes ``<module>.<function>`` of :mod:`tessera.plans` (any report taking
``(spark, root)``) and writes its result as Parquet, replacing what was there.
"""

from __future__ import annotations

import argparse
import importlib
import json

from tessera.session import build_session


def _report(spark, name: str, root: str, out: str) -> dict:
    module, _, function = name.partition(".")
    fn = getattr(importlib.import_module(f"tessera.plans.{module}"), function)
    fn(spark, root).write.mode("overwrite").parquet(out)
    return {"report": name, "out": out}


def main(argv: list[str] | None = None) -> dict:
    ap = argparse.ArgumentParser(prog="tessera")
    ap.add_argument("--master", default=None, help="Spark master; omit when submitted to a cluster")
    sub = ap.add_subparsers(dest="cmd", required=True)
    r = sub.add_parser("report", help="run one report and write it as Parquet")
    r.add_argument("name", help="<module>.<function>, e.g. subscriptions.payment_ledger")
    for p in [r] + [sub.add_parser(c) for c in ("campaign", "publish-workforce", "ledger", "clean-deliveries")]:
        p.add_argument("--root", required=True, help="folder holding the raw tables")
        p.add_argument("--out", required=True, help="output folder")
    rt = sub.add_parser("ratings", help="append ratings for newly delivered orders")
    rt.add_argument("--root", required=True)
    rt.add_argument("--table", required=True)
    rt.add_argument("--seed", type=int, default=42)
    args = ap.parse_args(argv)

    spark = build_session("tessera-" + args.cmd, master=args.master)
    if args.cmd == "report":
        result = _report(spark, args.name, args.root, args.out)
    elif args.cmd == "campaign":
        from tessera.plans.rentals import run_campaign
        result = run_campaign(spark, args.root, args.out)
    elif args.cmd == "publish-workforce":
        from tessera.plans.workforce import publish_workforce
        result = publish_workforce(spark, args.root, args.out)
    elif args.cmd == "ledger":
        from tessera.plans.subscriptions import publish_payment_ledger
        result = {"ledger": publish_payment_ledger(spark, args.root, args.out)}
    elif args.cmd == "clean-deliveries":
        from tessera.plans.delivery import publish_clean_deliveries
        result = publish_clean_deliveries(spark, args.root, args.out)
    else:
        from tessera.plans.delivery import append_ratings
        result = {"appended": append_ratings(spark, args.root, args.table, args.seed)}
    print(json.dumps(result, default=str))
    return result


if __name__ == "__main__":
    main()
