"""Test helpers for building inputs, comparing results and inspecting Spark execution."""

from __future__ import annotations

import importlib
import importlib.util
import inspect
import uuid
from collections.abc import Sequence
from contextlib import contextmanager
from datetime import date, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillcast.cli import discover_jobs


def day(number: int) -> date:
    """Return the date ``number`` days after Monday, 1 January 2024."""
    return date(2024, 1, 1) + timedelta(number)


def series(spark, values: dict[int | None, Sequence[float | None]]) -> DataFrame:
    """Create a DataFrame with one daily time series per store, starting at ``day(0)``."""
    rows = [
        (store, day(i), y if y is None else float(y))
        for store, ys in values.items()
        for i, y in enumerate(ys)
    ]
    return create_df(spark, rows, "store bigint, ds date, y double")


def create_df(spark, rows: Sequence[tuple], schema: str) -> DataFrame:
    """Create a small DataFrame via Arrow, so reading it requires no Python workers."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def final_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def runnable_jobs() -> list[str]:
    """Return the names of jobs that have no required options."""
    return [
        name
        for name, job in discover_jobs().items()
        if all(
            option.default is not option.empty
            for option in list(inspect.signature(job).parameters.values())[2:]
        )
    ]


def get_reference_sql(job: str) -> str | None:
    """Return a job's DuckDB reference query, or None if it has none."""
    module = f"{discover_jobs()[job].__module__}_sql"
    return (
        getattr(importlib.import_module(module), job.upper(), None)
        if importlib.util.find_spec(module)
        else None
    )


def run_sql(statement: str, source_dir: str) -> pa.Table:
    """Run a DuckDB statement against the Parquet tables in ``source_dir``."""
    with duckdb.connect() as connection:
        for path in Path(source_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(statement).to_arrow_table()


def _as_arrow(data: pa.Table | DataFrame) -> pa.Table:
    return data.toArrow() if isinstance(data, DataFrame) else data


def _sort_table(table: pa.Table) -> pa.Table:
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _assert_same_values(
    actual: pa.ChunkedArray, expected: pa.ChunkedArray, name: str
) -> None:
    np.testing.assert_array_equal(
        actual.is_null(), expected.is_null(), f"nulls in {name}"
    )
    if pa.types.is_list(actual.type):
        np.testing.assert_array_equal(
            pc.list_value_length(actual), pc.list_value_length(expected), name
        )
        _assert_same_values(pc.list_flatten(actual), pc.list_flatten(expected), name)
    elif pa.types.is_floating(actual.type):
        np.testing.assert_allclose(
            actual, expected.cast(actual.type), rtol=1e-9, atol=5e-7, err_msg=name
        )
    else:
        np.testing.assert_array_equal(
            actual.drop_null(), expected.drop_null().cast(actual.type), name
        )


def assert_same_rows(
    actual: pa.Table | DataFrame, expected: pa.Table | DataFrame
) -> None:
    """Assert that columns and rows match within floating-point tolerance, ignoring row order."""
    actual, expected = (_sort_table(_as_arrow(data)) for data in (actual, expected))
    assert (
        actual.schema.names == expected.schema.names
    ), f"{actual.schema.names} instead of {expected.schema.names}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for name in actual.schema.names:
        _assert_same_values(actual[name], expected[name], name)


def to_sorted_rows(data: pa.Table | DataFrame) -> list[tuple]:
    """Return the rows as tuples, sorted by their scalar columns with floating-point sort keys last."""
    return list(
        zip(*[column.to_pylist() for column in _sort_table(_as_arrow(data)).columns])
    )


@contextmanager
def session_settings(spark, settings: dict[str, str]):
    """Temporarily override the Spark session configuration."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@contextmanager
def tasks_per_stage(spark):
    """Yield a list that is populated on exit with the task count of each stage run in the block, in stage order."""
    context = spark.sparkContext
    job_group = uuid.uuid4().hex
    task_counts = []
    context.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield task_counts
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    context._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = context.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    stages = filter(None, map(tracker.getStageInfo, sorted(stage_ids)))
    task_counts += [
        stage.numCompletedTasks for stage in stages if stage.numCompletedTasks
    ]


class Stopped(Exception):
    """Raised to simulate a failure partway through a job."""


class TableWriteTracker:
    """Record the names of written tables in ``tables``, in write order."""

    def __init__(self) -> None:
        self.tables: list[str] = []
        self._allowed: int | None = None

    def stop_after(self, count: int) -> None:
        """Allow ``count`` more writes, then fail the next one, leaving its files without a ``_SUCCESS`` marker."""
        self._allowed = len(self.tables) + count

    def finish(self, output_dir: Path) -> None:
        if len(self.tables) == self._allowed:
            self._allowed = None
            (output_dir / "_SUCCESS").unlink()
            raise Stopped(f"Stopped while writing {output_dir}")
        self.tables.append(output_dir.parent.name)
