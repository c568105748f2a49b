"""Shared Spark session and dataset fixtures."""

from __future__ import annotations

import functools
import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from tests import awkward_chain
from tests.support import TableWriteTracker, day
from tillcast.cli import discover_jobs
from tillcast.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # A zone with DST and a half-hour offset exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    # Start Spark outside the repository so that, as on a cluster, Python workers cannot import the package.
    with pytest.MonkeyPatch.context() as patch:
        patch.chdir(tmp_path_factory.mktemp("spark"))
        session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def chain() -> str:
    """Path to a generated retail chain dataset with 100 stores."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def small_chain() -> str:
    """Path to a generated retail chain dataset with about 10 stores."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Path to a handwritten dataset in which nearly every row is an edge case."""
    return awkward_chain.write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def with_new_sales(tmp_path_factory) -> str:
    """Path to the edge-case dataset with five more days of sales for store 10."""
    new_rows = [
        (10**6 + i, day(i), 10, "food", 10.0 + 2 * i, awkward_chain.BASE_TIMESTAMP)
        for i in range(170, 175)
    ]
    ledger = awkward_chain.TABLES["sales_ledger"][1] + new_rows
    return awkward_chain.write(
        tmp_path_factory.mktemp("with_new_sales"), sales_ledger=ledger
    )


@pytest.fixture(params=["chain", "awkward"])
def any_chain(request) -> str:
    """Parametrize a test over the generated and edge-case datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """Path to a dataset in which every table is empty."""
    return awkward_chain.write(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(awkward_chain.TABLES, [])
    )


@pytest.fixture
def writes(monkeypatch) -> TableWriteTracker:
    """Track table writes and let a test inject a failure mid-write."""
    tracker = TableWriteTracker()
    original_save = DataFrameWriter.save

    def tracked_save(writer, path=None, *args, **options):
        original_save(writer, path, *args, **options)
        tracker.finish(Path(path.removeprefix("file:")))

    monkeypatch.setattr(DataFrameWriter, "save", tracked_save)
    return tracker


@pytest.fixture(scope="session")
def result(spark):
    """Run a job with its defaults and return the result as an Arrow table, cached per job and dataset."""
    return functools.cache(
        lambda job, source: discover_jobs()[job](spark, source).toArrow()
    )
