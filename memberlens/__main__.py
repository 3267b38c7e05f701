"""Command line: ``python -m memberlens daily --root TABLES --store STORE [--as-of DAY]``.

Runs the daily segmentation job for ``--as-of`` (default: yesterday, UTC) and prints the run
report. Bodies go to the store's outbox folder unless ``--url`` and the ``CRM_API_KEY``
environment variable name an endpoint.
"""

from __future__ import annotations

import argparse
import datetime as dt
import os

from memberlens.operators.sync import HttpTransport
from memberlens.plans.daily import run_daily
from memberlens.session import build_session


def yesterday() -> str:
    return (dt.datetime.now(dt.timezone.utc).date() - dt.timedelta(days=1)).isoformat()


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="memberlens")
    sub = parser.add_subparsers(dest="command", required=True)
    daily = sub.add_parser("daily", help="run the daily segmentation job")
    daily.add_argument("--root", required=True, help="folder of input tables")
    daily.add_argument("--store", required=True, help="shared folder of the segment store")
    daily.add_argument("--as-of", default=None, help="run date, yyyy-MM-dd (default: yesterday)")
    daily.add_argument("--url", default=None, help="messaging endpoint for the day's batches")
    args = parser.parse_args(argv)
    spark = build_session()
    transport = HttpTransport(args.url, os.environ["CRM_API_KEY"]) if args.url else None
    print(run_daily(spark, args.root, args.store, args.as_of or yesterday(), transport=transport))


if __name__ == "__main__":
    main()
