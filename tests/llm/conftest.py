"""Shared fixtures for the corpus operator tests."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def documents(chain) -> list[dict]:
    """Load the 1,000 generated documents."""
    return pq.read_table(f"{chain}/documents.parquet").to_pylist()


@pytest.fixture
def without_broadcasts(spark):
    """Disable size-based broadcasting so that joins use the same strategy as on a large corpus."""
    conf_key = "spark.sql.autoBroadcastJoinThreshold"
    spark.conf.set(conf_key, "-1")
    yield
    spark.conf.unset(conf_key)
