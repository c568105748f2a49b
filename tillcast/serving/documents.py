"""Encode, parse and validate the JSON payloads of a model endpoint.

A request is ``{"dataframe_records": [{"ds": "2024-03-05", "store": 17, "y": 240.0}, ...]}`` and a
response ``{"predictions": [{"ds": ..., "yhat": ..., "yhat_upper": ..., "yhat_lower": ...}, ...]}``.
These functions never raise on a malformed payload.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    posexplode_outer,
    reverse,
    sort_array,
    struct,
    to_json,
    transform,
)

from tillcast.functions.dates import leading_date
from tillcast.functions.json_values import parse_json_records
from tillcast.models.prediction import FORECAST_COLUMNS

REQUEST_KEY = "dataframe_records"
RESPONSE_KEY = "predictions"

_PREDICTED_VALUES = [name for name in FORECAST_COLUMNS if name != "ds"]
_JSON_OPTIONS = {"ignoreNullFields": "false", "dateFormat": "yyyy-MM-dd"}


def _encode_document(key: str, elements: Column) -> Column:
    return to_json(struct(elements.alias(key)), _JSON_OPTIONS)


def encode_records(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Encode each series as a request ``document``, newest record first, with ``n_records`` and ``newest_ds``."""
    records = sort_array(collect_list(struct("ds", *keys, "y")), asc=False)
    return series.groupBy(*keys).agg(
        count("*").alias("n_records"),
        F.max("ds").alias("newest_ds"),
        _encode_document(REQUEST_KEY, records).alias("document"),
    )


def encode_history(keys: Sequence[str]) -> Column:
    """Encode a series' ``history`` array as a request, in the same format as :func:`encode_records`."""
    records = transform(
        reverse("history"),
        lambda day: struct(day["ds"].alias("ds"), *keys, day["y"].alias("y")),
    )
    return _encode_document(REQUEST_KEY, records)


def encode_predictions(forecast: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collect each key's ``predictions`` into an array, oldest first, and add it as a JSON ``response``."""
    grouped = forecast.groupBy(*keys).agg(
        sort_array(collect_list(struct(*FORECAST_COLUMNS))).alias("predictions")
    )
    return grouped.withColumn(
        "response", _encode_document(RESPONSE_KEY, col("predictions"))
    )


def _parse_request() -> Column:
    return parse_json_records("request", REQUEST_KEY, ["y"])


def request_records() -> Column:
    """Extract the records array from ``request``; null if the JSON object is malformed or lacks the array."""
    return _parse_request()["records"]


def requested_dates() -> Column:
    """Extract the distinct valid dates from ``request``; null if it has no records array."""
    return array_compact(
        array_distinct(transform(request_records()["ds"], leading_date))
    )


def validate_requests(calls: DataFrame) -> DataFrame:
    """Validate each ``request``, adding ``verdict`` and the counts ``n_records``, ``n_bad_ds`` and ``n_bad_y``.

    A valid record has a date in ``ds``, and a ``y`` that is numeric, null or absent. The
    verdict is the first match among 'malformed', 'no_records', 'bad_records' and 'ok'.
    """

    def count_records(records: Column) -> Column:
        return coalesce(array_size(records), lit(0)).cast("long")

    counts = {
        "n_records": count_records(col("_read.records")),
        "n_bad_ds": count_records(
            F.filter(
                "_read.records", lambda record: leading_date(record["ds"]).isNull()
            )
        ),
        "n_bad_y": count_records(
            F.filter("_read.records", lambda record: record["mistyped"])
        ),
    }
    verdict = expr("""CASE WHEN _read IS NULL THEN 'malformed'
                             WHEN n_records = 0 THEN 'no_records'
                             WHEN n_bad_ds + n_bad_y > 0 THEN 'bad_records'
                             ELSE 'ok' END""")
    return (
        calls.withColumn("_read", _parse_request())
        .withColumns(counts)
        .withColumn("verdict", verdict)
        .drop("_read")
    )


def parse_responses(calls: DataFrame) -> DataFrame:
    """Parse ``response`` into a ``predictions`` array; null if the JSON object is malformed or lacks the array."""
    return calls.withColumn(
        "predictions",
        parse_json_records("response", RESPONSE_KEY, _PREDICTED_VALUES)["records"],
    )


def flatten_predictions(responses: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode the ``predictions`` from :func:`parse_responses` into typed rows with a 1-based ``pos``.

    Invalid dates and values that are not JSON numbers become null. With ``keep_empty``,
    responses without predictions are kept with a null ``pos``.
    """
    passthrough_cols = [
        name for name in responses.columns if name not in ("response", "predictions")
    ]
    # An inner explode would make Spark filter on the array first, and so parse each document three times.
    exploded = responses.select(
        *passthrough_cols, posexplode_outer("predictions").alias("pos", "_item")
    )
    return (exploded if keep_empty else exploded.filter("pos IS NOT NULL")).select(
        *passthrough_cols,
        (col("pos") + 1).alias("pos"),
        leading_date(col("_item.ds")).alias("ds"),
        *[f"_item.{name}" for name in _PREDICTED_VALUES],
    )


def decode_predictions(calls: DataFrame) -> DataFrame:
    """Parse the JSON in ``response`` and flatten it to one typed row per prediction."""
    return flatten_predictions(parse_responses(calls))
