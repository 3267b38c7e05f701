"""Command-line parsing and session helpers."""

import datetime as dt
import time
from concurrent.futures import ThreadPoolExecutor
from types import SimpleNamespace

import pytest

from memberlens import __main__ as cli
from memberlens import session


def test_daily_command_requires_tables_and_store():
    with pytest.raises(SystemExit):
        cli.main(["daily"])


def test_yesterday_is_iso_text():
    day = dt.date.fromisoformat(cli.yesterday())
    assert day == dt.datetime.now(dt.timezone.utc).date() - dt.timedelta(days=1)


def test_package_ships_once_per_application(spark):
    session.ship_package(spark)
    session.ship_package(spark)
    assert spark.sparkContext.applicationId in session._shipped
    from pyspark.sql import functions as F

    def probe(frames):
        import importlib

        import pandas as pd
        for pdf in frames:
            importlib.import_module("memberlens.operators.sync")
            yield pd.DataFrame({"ok": [True] * len(pdf)})

    rows = spark.range(3).mapInPandas(probe, "ok boolean").agg(F.min("ok")).collect()
    assert rows[0][0] is True


def test_jobs_that_start_together_ship_one_file():
    files = []

    def add(path):
        time.sleep(0.05)
        files.append(path)

    job = SimpleNamespace(sparkContext=SimpleNamespace(applicationId="made-up-application", addPyFile=add))
    with ThreadPoolExecutor(8) as pool:
        list(pool.map(session.ship_package, [job] * 8))
    assert len(files) == 1


def test_checkpoint_root_is_the_sessions_folder(spark):
    assert session.checkpoint_root(spark) == spark.sparkContext.getCheckpointDir().rstrip("/")
    assert session.work_dir(spark, "x") != session.work_dir(spark, "x")
