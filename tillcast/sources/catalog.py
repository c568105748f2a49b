"""Resolve tables by catalog name or path, and validate their schemas."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    DataType,
    DateType,
    IntegralType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from tillcast.functions.dates import to_utc_ntz
from tillcast.sources import files

# For each declared type, the source types that can be cast to it without changing their meaning.
ACCEPTED_TYPES = {
    "bigint": (IntegralType,),
    "int": (IntegralType,),
    "double": (NumericType,),
    "string": (StringType,),
    "date": (DateType, TimestampNTZType, TimestampType, StringType),
    "timestamp_ntz": (TimestampNTZType, TimestampType),
    "key": (AtomicType,),
}

# File metadata columns that uniquely identify a version of an input file.
FILE_COLUMNS = {
    "file_path": "string",
    "file_size": "bigint",
    "file_modification_time": "timestamp",
}


class SchemaError(ValueError):
    """A required column is missing or has an incompatible type."""


def is_path(location: str) -> bool:
    """Check whether ``location`` is a path, not a catalog name. Paths must contain a slash, e.g. ``./sales``."""
    return "/" in location


def read_source(
    spark: SparkSession, location: str, format: str = "parquet", **options: str
) -> DataFrame:
    """Read a table named ``catalog.schema.table``, or the files at a path in the given ``format``."""
    if is_path(location):
        return spark.read.load(location, format, **options)
    return spark.read.options(**options).table(location)


def resolve_table_location(spark: SparkSession, source: str, table: str) -> str:
    """Resolve ``table`` against ``source``, which is a directory or a ``catalog.schema``.

    In a directory, ``<table>.parquet`` takes precedence over ``<table>``. A table given as a path or as
    a qualified name is returned unchanged.
    """
    if is_path(table) or "." in table:
        return table
    if not is_path(source):
        return f"{source}.{table}"
    base_path = f"{source.rstrip('/')}/{table}"
    return (
        f"{base_path}.parquet"
        if files.exists(spark, f"{base_path}.parquet")
        else base_path
    )


def _is_compatible_type(actual: DataType, expected: str) -> bool:
    if expected.startswith("array<"):
        return isinstance(actual, ArrayType) and _is_compatible_type(
            actual.elementType, expected[len("array<") : -1]
        )
    return isinstance(actual, ACCEPTED_TYPES[expected])


def require_columns(
    df: DataFrame, columns: Mapping[str, str], source_name: str = "the source"
) -> None:
    """Raise :class:`SchemaError` listing any ``columns`` that are missing or have an incompatible type."""
    actual_types = {column.name.lower(): column.dataType for column in df.schema}
    errors = []
    for name, expected in columns.items():
        actual = actual_types.get(name.lower())
        if actual is None:
            errors.append(f"column {name} is missing")
        elif not _is_compatible_type(actual, expected):
            errors.append(
                f"column {name} is {actual.simpleString()}, which cannot serve as {expected}"
            )
    if errors:
        raise SchemaError(f"Cannot use {source_name}: {'; '.join(errors)}.")


@dataclass(frozen=True)
class InputTable:
    """An input table definition: its default name, required ``columns`` and ``optional`` columns."""

    name: str
    columns: Mapping[str, str]
    optional: Mapping[str, str] = field(default_factory=dict)

    @property
    def schema(self) -> str:
        """The required columns as a DDL schema string."""
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())

    def only(self, *names: str) -> InputTable:
        """Return a copy of this definition with only the given columns."""
        return InputTable(self.name, {name: self.columns[name] for name in names})

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with the required columns."""
        null_exprs = [
            f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in self.columns.items()
        ]
        return spark.range(1).limit(0).selectExpr(*null_exprs)

    def read(
        self, spark: SparkSession, source: str, table: str | None = None
    ) -> DataFrame:
        """Read the table and cast it to the declared schema. ``table`` overrides the default name."""
        location = resolve_table_location(spark, str(source), table or self.name)
        return self._conform(read_source(spark, location), location)

    def read_with_files(self, spark: SparkSession, source: str) -> DataFrame:
        """Like :meth:`read`, adding the ``FILE_COLUMNS`` of each row's source file. They are null for a view."""
        location = resolve_table_location(spark, str(source), self.name)
        df = read_source(spark, location)
        try:
            metadata_cols = [
                df.metadataColumn("_metadata")[name].alias(name)
                for name in FILE_COLUMNS
            ]
        except AnalysisException:
            metadata_cols = [
                lit(None).cast(dtype).alias(name)
                for name, dtype in FILE_COLUMNS.items()
            ]
        return self._conform(df, location, *metadata_cols)

    def stream(
        self, spark: SparkSession, source: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read the table as a stream of appended rows, with the declared schema."""
        location = resolve_table_location(spark, str(source), self.name)
        reader = spark.readStream
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if not is_path(location):
            return self._conform(reader.table(location), location)
        try:
            # Validate up front: a column missing from the files would otherwise be read as nulls.
            require_columns(read_source(spark, location), self.columns, location)
        except AnalysisException as error:
            has_no_files_yet = error.getCondition() == "UNABLE_TO_INFER_SCHEMA"
            if not has_no_files_yet:
                raise
        if files.is_file(spark, location):
            # A file stream requires a directory or a glob, so express a single file as a glob.
            directory, _, name = location.rpartition("/")
            location = f"{directory}/{{{name}}}"
        return reader.schema(self.schema).parquet(location)

    def _conform(self, df: DataFrame, location: str, *extra_cols: Column) -> DataFrame:
        require_columns(df, self.columns, location)
        tz_aware_cols = {
            name.lower() for name, dtype in df.dtypes if dtype == "timestamp"
        }

        def cast_column(name: str, dtype: str) -> Column:
            if dtype == "timestamp_ntz" and name in tz_aware_cols:
                return to_utc_ntz(col(name)).alias(name)
            return expr(f"CAST({name} AS {dtype}) AS {name}")

        df = df.withColumns(
            {name: lit(None) for name in self.optional if name not in df.columns}
        )
        return df.select(
            *[
                cast_column(*column)
                for column in {**self.columns, **self.optional}.items()
            ],
            *extra_cols,
        )
