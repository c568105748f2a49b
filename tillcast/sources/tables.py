"""Plain Parquet tables with writes that can be safely resumed after a failure.

A table is the directory ``<output>/<name>``, which contains only its current rows. Spark writes new
data under ``<output>/_staged``, and only a completed write is committed to the table by renaming.
Replaced data is archived under ``<output>/_replaced``. Every write has a label, which lets a restarted
job skip completed work. Concurrent writes to the same table are not supported.
"""

from __future__ import annotations

import hashlib
import logging
import re
import uuid
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, trunc, xxhash64
from pyspark.sql.types import StructType

from tillcast.sources import files
from tillcast.sources.scratch import cached, get_shared_dir

# Name of the partition column in partitioned tables.
PARTITION_COLUMN = "part"

_WRITE_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": True,
    # Keep row groups small: a row may hold a whole history or document, and readers may buffer a full group.
    "parquet.block.size": 32 * 2**20,
}

logger = logging.getLogger(__name__)


def generate_batch_label(prefix: str) -> str:
    """Generate a unique label from ``prefix`` and the current UTC timestamp."""
    return f"{prefix}-{datetime.now(timezone.utc):%Y%m%dT%H%M%S.%f}"


def partition_by_day(column: str) -> Column:
    """Return a daily partition expression for a date or timezone-naive timestamp column."""
    return col(column).cast("date").cast("string")


def partition_by_month(column: str) -> Column:
    """Return a monthly partition expression."""
    return trunc(col(column).cast("date"), "month").cast("string")


def partition_by_hash(column: str, num_partitions: int = 16) -> Column:
    """Return a hash partition expression with a fixed partition count, for keys without a date."""
    return pmod(xxhash64(column), lit(num_partitions)).cast("string")


def _encode_label(label: str) -> str:
    """Sanitize a label for use in a directory name, adding a hash to avoid collisions if it changes."""
    sanitized = re.sub(r"[^A-Za-z0-9_.-]|^[_.]", "-", label)
    return (
        sanitized
        if sanitized == label
        else f"{sanitized}-{hashlib.sha256(label.encode()).hexdigest()[:8]}"
    )


def _quote_identifier(identifier: str) -> str:
    return f"`{identifier.replace('`', '``')}`"


class _BaseTable:
    """Base class that manages a table's data, staging and archive directories."""

    def __init__(
        self, spark: SparkSession, location: str, format: str = "parquet"
    ) -> None:
        self.spark = spark
        self.location = location
        self.format = format
        output, _, name = location.rpartition("/")
        self._staging = f"{output}/_staged/{name}"
        self._archive = f"{output}/_replaced/{name}"
        self._schema: StructType | None = None

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return files.exists(self.spark, self._folder())

    def read(self) -> DataFrame:
        """Read the table's current rows."""
        return self._load([self._folder()])

    def _folder(self) -> str:
        return self.location

    def _staged(self, label: str) -> str:
        return f"{self._staging}/{_encode_label(label)}"

    def _stage(self, df: DataFrame, label: str, *partition_cols: str) -> str:
        staged_path = self._staged(label)
        self._set_aside(staged_path, "unfinished")
        df.write.options(**_WRITE_OPTIONS).save(
            staged_path, self.format, "errorifexists", list(partition_cols) or None
        )
        self._schema = df.drop(*partition_cols).schema
        logger.info("Wrote %s of %s", label, self.location)
        return staged_path

    def _set_aside(self, path: str, prefix: str) -> None:
        if files.exists(self.spark, path):
            files.move(
                self.spark, path, f"{self._archive}/{generate_batch_label(prefix)}"
            )

    def _load(self, paths: list[str]) -> DataFrame:
        # Disable partition discovery so that directory names do not become columns.
        return self.spark.read.load(
            paths, self.format, self._schema, recursiveFileLookup=True
        )


class SnapshotTable(_BaseTable):
    """A table that is fully overwritten by each write."""

    def replace(self, df: DataFrame, label: str = "snapshot") -> DataFrame:
        """Overwrite the table with ``df`` and return the stored rows."""
        staged_path = self._stage(df, label)
        files.touch(self.spark, f"{staged_path}/_written-{_encode_label(label)}")
        self._set_aside(self.location, "replaced")
        files.move(self.spark, staged_path, self.location)
        return self.read()

    def replace_once(self, label: str, build_df: Callable[[], DataFrame]) -> DataFrame:
        """Return the snapshot stored under ``label``, building and writing it first if it is missing."""
        for path in (self.location, f"{self._archive}/replaced-*"):
            if markers := files.matching(
                self.spark, f"{path}/_written-{_encode_label(label)}"
            ):
                return self._load([markers[-1].rpartition("/")[0]])
        return self.replace(build_df(), label)

    def expose(self, name: str) -> None:
        """Register the table as the catalog view ``name`` so that it can be queried with SQL."""
        view = ".".join(_quote_identifier(part) for part in name.split("."))
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM {self.format}.{_quote_identifier(self.location)}"
        )

    def _folder(self) -> str:
        """Return the table path, or the latest archived snapshot if a write failed between its two renames."""
        if files.exists(self.spark, self.location):
            return self.location
        return max(
            files.matching(self.spark, f"{self._archive}/replaced-*"),
            default=self.location,
        )


class AppendTable(_BaseTable):
    """An append-only table that commits each batch atomically and exactly once, as ``batch=<label>``."""

    def append_once(self, label: str, build_df: Callable[[], DataFrame]) -> DataFrame:
        """Return the batch stored under ``label``, building and appending it first if it is missing."""
        batch_path = f"{self.location}/batch={_encode_label(label)}"
        if not files.exists(self.spark, batch_path):
            files.move(self.spark, self._stage(build_df(), label), batch_path)
        return self._load([batch_path])


class PartitionedTable(_BaseTable):
    """A table partitioned by the expression ``part``. Each batch reads only the partitions it affects.

    A batch's partitions are committed one at a time. If a job fails partway through, retrying with
    the same label completes the batch.
    """

    def __init__(self, spark: SparkSession, location: str, part: Column) -> None:
        super().__init__(spark, location)
        self.part = part

    def has(self, label: str) -> bool:
        """Return whether all partitions of the batch ``label`` have been committed."""
        return self._is_ready(label) and not self._waiting(label)

    def replace_parts(
        self, partitions: Sequence[str], df: DataFrame, label: str
    ) -> None:
        """Overwrite ``partitions`` with ``df``, unless the batch ``label`` is already committed."""
        for staged_path in self._stage_parts(df, label, partitions):
            partition_dir = staged_path.rpartition("/")[2]
            self._set_aside(
                f"{self.location}/{partition_dir}",
                _encode_label(partition_dir.partition("=")[2]),
            )
            files.move(self.spark, staged_path, f"{self.location}/{partition_dir}")

    def append_unseen(
        self, df: DataFrame, label: str, dedup_keys: Sequence[str]
    ) -> DataFrame:
        """Idempotently append and return the rows whose ``dedup_keys`` are not yet in their partition.

        ``df`` itself must already be deduplicated.
        """
        with cached(df):
            partitions = self._parts_of(df)
            new_df = df.join(
                self._read_parts(partitions, df), list(dedup_keys), "left_anti"
            ).select(*df.columns)
            batch_suffix = f"/batch={_encode_label(label)}"
            for staged_path in self._stage_parts(new_df, label):
                files.move(
                    self.spark,
                    staged_path,
                    f"{self.location}/{staged_path.rpartition('/')[2]}{batch_suffix}",
                )
        return self._read_parts(partitions, df, batch_suffix)

    def _parts_of(self, df: DataFrame) -> list[str]:
        """Collect the partition values of ``df``. Their number is bounded by the date range or bucket count."""
        return [partition for (partition,) in df.select(self.part).distinct().collect()]

    def _read_parts(
        self, partitions: Sequence[str], schema_df: DataFrame, path_suffix: str = ""
    ) -> DataFrame:
        paths = [
            f"{self.location}/{PARTITION_COLUMN}={partition}{path_suffix}"
            for partition in partitions
        ]
        paths = [path for path in paths if files.exists(self.spark, path)]
        return self.spark.read.load(
            paths, self.format, schema_df.schema, recursiveFileLookup=True
        )

    def _is_ready(self, label: str) -> bool:
        return files.exists(self.spark, f"{self._staged(label)}/_READY")

    def _waiting(self, label: str) -> list[str]:
        return files.matching(self.spark, f"{self._staged(label)}/{PARTITION_COLUMN}=*")

    def _stage_parts(
        self, df: DataFrame, label: str, required_partitions: Sequence[str] = ()
    ) -> list[str]:
        """Stage the batch if it is not staged yet, and return the paths of its uncommitted partitions."""
        if not self._is_ready(label):
            staged_path = self._stage(
                df.withColumn(PARTITION_COLUMN, self.part).hint(
                    "rebalance", PARTITION_COLUMN
                ),
                label,
                PARTITION_COLUMN,
            )
            for partition in required_partitions:
                files.ensure_directory(
                    self.spark, f"{staged_path}/{PARTITION_COLUMN}={partition}"
                )
            if not self.exists():
                # Write a zero-row file so that readers can infer the schema while the table is empty.
                df.limit(0).write.parquet(f"{staged_path}/{PARTITION_COLUMN}=none")
            files.touch(self.spark, f"{staged_path}/_READY")
        return self._waiting(label)


class UpsertTable(PartitionedTable):
    """A table with one row per key, updated by rewriting the affected partitions. Keys must not be null."""

    def __init__(
        self, spark: SparkSession, location: str, keys: Sequence[str], part: Column
    ) -> None:
        super().__init__(spark, location, part)
        self.keys = list(keys)

    def merge(
        self, df: DataFrame, label: str, combine: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Merge ``df`` with the existing rows by key, unless the batch ``label`` is already committed.

        ``combine`` reduces a DataFrame with the table's schema to one row per key. It must be
        associative, so that the result does not depend on batch boundaries.
        """
        if not self.exists():
            self.upsert(combine(df), label)
            return
        with cached(combine(df)) as batch_df:
            partitions = self._parts_of(batch_df)
            self.replace_parts(
                partitions,
                combine(self._read_parts(partitions, batch_df).unionByName(batch_df)),
                label,
            )

    def upsert(
        self, df: DataFrame, label: str, delete_when: Column | None = None
    ) -> None:
        """Insert or replace one row per key, unless the batch ``label`` is already committed.

        If a row matches ``delete_when``, its key is deleted from the table instead.
        """
        if self.has(label):
            return
        upserts_df = (
            df if delete_when is None else df.filter(~delete_when.eqNullSafe(True))
        )
        if not self.exists():
            # There are no existing rows to join against, so one pass over the batch is enough.
            self.replace_parts([], upserts_df, label)
            return
        with cached(df):
            partitions = self._parts_of(df)
            unchanged_df = self._read_parts(partitions, df).join(
                df, self.keys, "left_anti"
            )
            self.replace_parts(partitions, upserts_df.unionByName(unchanged_df), label)

    def read_keys(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows whose keys appear in ``keys_df``, scanning only their partitions."""
        schema_df = self._load([f"{self.location}/{PARTITION_COLUMN}=none"])
        return self._read_parts(self._parts_of(keys_df), schema_df).join(
            keys_df, self.keys, "left_semi"
        )


class OutputDirectory:
    """The root directory for a job's tables. Defaults to a new one under the cluster's shared directory."""

    def __init__(self, spark: SparkSession, location: str | None = None) -> None:
        self.spark = spark
        self.location = str(
            location or f"{get_shared_dir(spark)}/tillcast-{uuid.uuid4().hex}"
        ).rstrip("/")

    def within(self, name: str) -> OutputDirectory:
        """Return a subdirectory for a group of related tables."""
        return OutputDirectory(self.spark, f"{self.location}/{name}")

    def snapshot(self, name: str, format: str = "parquet") -> SnapshotTable:
        """Open a table that is fully overwritten by each write."""
        return SnapshotTable(self.spark, f"{self.location}/{name}", format)

    def log(self, name: str) -> AppendTable:
        """Open an append-only table."""
        return AppendTable(self.spark, f"{self.location}/{name}")

    def partitioned(self, name: str, part: Column) -> PartitionedTable:
        """Open a table partitioned by the expression ``part``."""
        return PartitionedTable(self.spark, f"{self.location}/{name}", part)

    def keyed(
        self, name: str, keys: Sequence[str], part: Column | None = None
    ) -> UpsertTable:
        """Open a table that is upserted by ``keys``, partitioned by the month of the last key by default."""
        return UpsertTable(
            self.spark,
            f"{self.location}/{name}",
            keys,
            partition_by_month(keys[-1]) if part is None else part,
        )

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table ``name`` with ``df`` and return the stored rows."""
        return self.snapshot(name).replace(df)


class JobRun:
    """A resumable run of a job that writes several tables.

    Without a ``name``, runs are numbered per ``job_name``, and the number is incremented only when a
    run finishes. Rerunning the job therefore resumes an interrupted run, or starts a new one if there
    is none. An explicitly named run is executed at most once.
    """

    def __init__(
        self, output: OutputDirectory, job_name: str, name: str | None = None
    ) -> None:
        self.output = output
        marker_dir = f"{output.location}/_finished/{job_name}"
        self._mark = (
            None
            if name
            else f"{marker_dir}/{len(files.matching(output.spark, f'{marker_dir}/*')) + 1}"
        )
        self.name = name or f"{job_name}-{self._mark.rpartition('/')[2]}"

    def stage(self, table_name: str, build_df: Callable[[], DataFrame]) -> DataFrame:
        """Return this run's snapshot of ``table_name``, building and writing it first if it is missing."""
        return self.output.snapshot(table_name).replace_once(
            f"run-{self.name}", build_df
        )

    def finish(self) -> None:
        """Mark the run as complete once all of its tables are written."""
        if self._mark:
            files.touch(self.output.spark, self._mark)
