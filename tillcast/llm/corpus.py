"""Read a corpus, derive row keys, and filter rows by an operator's keep/drop decisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    concat_ws,
    lit,
    min_by,
    struct,
    to_json,
    xxhash64,
)

from tillcast.llm.execution import broadcast_if_small, checkpoint_and_release_shuffles
from tillcast.sources.catalog import resolve_table_location, read_source


def read_table(spark: SparkSession, source: str, table: str = "documents") -> DataFrame:
    """Read the full ``table`` from ``source``, which is a directory or a ``catalog.schema``."""
    return read_source(spark, resolve_table_location(spark, str(source), table))


def doc_id() -> Column:
    """Return the document ID cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def text(column: str = "text") -> Column:
    """Return the document text, replacing null with an empty string."""
    return coalesce(col(column).cast("string"), lit("")).alias(column)


def row_key() -> Column:
    """Build a non-null key that identifies a row by its document ID and text hash."""
    return concat_ws(":", doc_id().cast("string"), F.hex(xxhash64(text()))).alias(
        "row_key"
    )


def filter_kept_rows(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Filter ``docs`` using ``decisions``, which has a ``row_key`` and a ``kept`` flag for each input row.

    If rows share a key and only one is marked as kept, one complete row is selected deterministically.
    """
    flags_by_key = decisions.groupBy("row_key").agg(
        bool_and("kept").alias("all_kept"), bool_or("kept").alias("one_kept")
    )
    affected_keys = checkpoint_and_release_shuffles(flags_by_key.filter("NOT all_kept"))

    def join_on_row_key(keys: DataFrame, how: str) -> DataFrame:
        keys = broadcast_if_small(keys.select("row_key"))
        return docs.join(keys, row_key() == keys["row_key"], how)

    unaffected_docs = join_on_row_key(affected_keys, "anti")
    duplicate_keys = affected_keys.filter("one_kept")
    if duplicate_keys.isEmpty():
        return unaffected_docs
    duplicates = join_on_row_key(duplicate_keys, "semi").select(
        row_key(), struct("*").alias("row")
    )
    return unaffected_docs.union(
        duplicates.groupBy("row_key")
        .agg(min_by("row", to_json("row")).alias("row"))
        .select("row.*")
    )
