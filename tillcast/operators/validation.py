"""Validation and data quality checks for uploaded sales lines and the sales ledger."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    get,
    isnull,
    lit,
    size,
    split,
    trim,
    when,
)
from pyspark.sql.types import StructType

from tillcast.functions.dates import ISO_DATE, leading_date
from tillcast.functions.numeric import is_finite

# Patterns that the fields of an uploaded line must match after trimming spaces.
DATE_FIELD_PATTERN = ISO_DATE + r"([T ]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?"
STORE_FIELD_PATTERN = r"[0-9]{1,18}"
SALES_FIELD_PATTERN = r"(-?[0-9]+(\.[0-9]+)?)?"
HEADER_LINE_PATTERN = r"(?i) *date *, *store *, *sales *"

# Statuses of non-data lines, which are skipped rather than rejected.
SKIPPED_STATUSES = ("blank", "header")

ACCEPTED_SCHEMA = (
    "upload_id bigint, file_name string, ds date, store bigint, sales double"
)


def _full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A(?:{pattern})\z")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add a validation ``status`` for each ``raw_line`` and parse ``ds``, ``store`` and ``sales`` from 'ok' lines.

    Lines are split on commas; CSV quoting is not supported. The status is the first match among
    'blank', 'bad_shape', 'header', 'bad_date', 'bad_store', 'bad_sales' and 'ok'.
    """
    line = col("raw_line")
    date, store, sales = (trim(get("_fields", index)) for index in range(3))
    status = (
        when(line.isNull() | (trim(line) == ""), "blank")
        .when(size("_fields") != 3, "bad_shape")
        .when(_full_match(line, HEADER_LINE_PATTERN), "header")
        .when(
            ~_full_match(date, DATE_FIELD_PATTERN) | leading_date(date).isNull(),
            "bad_date",
        )
        .when(~_full_match(store, STORE_FIELD_PATTERN), "bad_store")
        .when(~_full_match(sales, SALES_FIELD_PATTERN), "bad_sales")
        .otherwise("ok")
    )
    parsed_columns = {
        "ds": leading_date(date),
        "store": store.try_cast("long"),
        "sales": sales.try_cast("double"),
    }
    return (
        lines.withColumn("_fields", split(line, ",", 4))
        .withColumn("status", status)
        .withColumns(
            {
                name: when(col("status") == "ok", value)
                for name, value in parsed_columns.items()
            }
        )
        .drop("_fields")
    )


def is_rejected() -> Column:
    """Return a boolean column that is true for data lines that failed validation."""
    return ~col("status").isin("ok", *SKIPPED_STATUSES)


def accepted_lines(classified: DataFrame) -> DataFrame:
    """Return the valid lines, conformed to ``ACCEPTED_SCHEMA``."""
    return classified.filter("status = 'ok'").to(StructType.fromDDL(ACCEPTED_SCHEMA))


def rejected_lines(classified: DataFrame) -> DataFrame:
    """Return the invalid lines with their source file, raw text and rejection ``reason``."""
    return classified.filter(is_rejected()).select(
        "upload_id", "file_name", "raw_line", col("status").alias("reason")
    )


def ledger_quality(ledger: DataFrame, stores: DataFrame) -> DataFrame:
    """Count duplicates, null dates, late-arriving rows and missing, zero or negative sales per store.

    A row is late if it was loaded more than one calendar day after its date.
    """
    counts = ledger.groupBy("store").agg(
        count("*").alias("n_rows"),
        (count("*") - count_distinct("line_id")).alias("n_repeats"),
        count_if(isnull("date")).alias("n_no_date"),
        count_if(~is_finite("sales")).alias("n_missing"),
        count_if(col("sales") == 0).alias("n_zero"),
        count_if(is_finite("sales") & (col("sales") < 0)).alias("n_negative"),
        count_if(datediff(col("loaded_at").cast("date"), "date") > 1).alias("n_late"),
    )
    known_stores = stores.select("store", lit(True).alias("listed"))
    return counts.join(known_stores, "store", "left").fillna({"listed": False})
