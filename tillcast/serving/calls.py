"""Serve batches of endpoint calls from deployed models and analyze the call log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, inline, isnotnull, struct, when

from tillcast.functions import metrics
from tillcast.functions.dates import leading_date
from tillcast.functions.numeric import is_finite
from tillcast.models.prediction import (
    COEFFICIENTS,
    select_forecast_columns,
    predict_at,
    score,
)
from tillcast.operators.evaluation import join_forecast_to_actuals
from tillcast.operators.skew import (
    max_row_per_key,
    null_safe_join,
    salted_join,
    repartition_by_keys,
    with_salt,
)
from tillcast.operators.splitting import HORIZON
from tillcast.serving.documents import (
    encode_predictions,
    parse_responses,
    request_records,
    requested_dates,
)
from tillcast.sources.scratch import materialize

# Each small call row expands into a large response, so hot endpoints are salted at a low threshold.
CALLS_PER_TASK = 5_000


def deduplicate_calls(calls: DataFrame) -> DataFrame:
    """Deduplicate logged calls by ``call_id``."""
    return calls.dropDuplicates(["call_id"])


def is_successful_call() -> Column:
    """Check whether a logged call returned status 200."""
    return col("status_code").eqNullSafe(200)


def count_calls_per_endpoint(calls: DataFrame) -> DataFrame:
    """Count the calls per endpoint as ``n``, materialized for reuse across salted joins."""
    return materialize(calls.groupBy("endpoint").agg(count("*").alias("n")))


def _join_on_endpoint(
    calls: DataFrame,
    endpoints: DataFrame,
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    return salted_join(
        calls, endpoints, ["endpoint"], "call_id", how, CALLS_PER_TASK, sizes
    )


def route_calls(
    calls: DataFrame, endpoints: DataFrame, sizes: DataFrame | None = None
) -> DataFrame:
    """Deduplicate calls and replace each ``request`` with its routing ``outcome``.

    The outcome is the first match among 'no_endpoint', 'no_model', 'bad_request' and 'ok'.
    ``endpoints`` comes from :func:`tillcast.registry.deployments.endpoint_models`, and ``sizes``
    from :func:`count_calls_per_endpoint`.
    """
    unique_calls = deduplicate_calls(
        calls.withColumn("has_records", request_records().isNotNull()).drop("request")
    )
    outcome = expr("""CASE WHEN has_model IS NULL THEN 'no_endpoint'
                             WHEN NOT has_model THEN 'no_model'
                             WHEN NOT has_records THEN 'bad_request'
                             ELSE 'ok' END""")
    routed = _join_on_endpoint(
        unique_calls, endpoints.select("endpoint", "has_model"), "left", sizes
    )
    return routed.withColumn("outcome", outcome).drop("has_records", "has_model")


def predict_json_responses(
    routed: DataFrame,
    endpoints: DataFrame,
    periods: int = HORIZON,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Build a JSON ``response`` for each 'ok' call, covering its model's history and ``periods`` future days.

    ``n_predictions``, ``final_ds`` and ``future_total`` summarize the response. It does not depend on
    the request's records, so it is built once per endpoint and salt bucket, and only for those that
    received calls. Responses are far larger than calls and models, so the calls are shuffled to the
    partition that builds their response, and responses are never shuffled.
    """
    salted_keys = ["endpoint", "_salt"]
    # A join reuses existing partitioning only if the join key needs neither a cast nor a null-safe comparison.
    join_key = struct(*salted_keys).cast("struct<endpoint: string, salt: bigint>")
    ok_calls = routed.filter("outcome = 'ok'")
    salted_calls, models = with_salt(
        ok_calls, endpoints, ["endpoint"], "call_id", CALLS_PER_TASK, sizes
    )
    called_models = null_safe_join(
        models, salted_calls.select(*salted_keys).distinct(), salted_keys, "left_semi"
    ).withColumn("_part", join_key)
    future_yhat_sql = f"slice(reverse(predictions.yhat), 1, {periods})"
    responses = encode_predictions(
        score(repartition_by_keys(called_models, ["_part"]), ["_part"], periods),
        ["_part"],
    ).selectExpr(
        "_part",
        "bigint(size(predictions)) AS n_predictions",
        "array_max(predictions.ds) AS final_ds",
        f"aggregate({future_yhat_sql}, 0D, (total, yhat) -> total + yhat) AS future_total",
        "response",
    )
    return (
        salted_calls.withColumn("_part", join_key)
        .hint("shuffle_hash")
        .join(responses, "_part")
        .drop("_part", "_salt")
    )


def _with_models(calls: DataFrame, endpoints: DataFrame) -> DataFrame:
    return _join_on_endpoint(
        calls,
        endpoints.filter("has_model").select("endpoint", *COEFFICIENTS, "interval_z"),
    )


def predict_future_rows(
    routed: DataFrame, endpoints: DataFrame, periods: int = HORIZON
) -> DataFrame:
    """Forecast the ``periods`` days after each model's history, returning one row per 'ok' call and day."""
    ok_calls = _with_models(routed.filter("outcome = 'ok'"), endpoints)
    return score(ok_calls, ["call_id", "endpoint"], periods, include_history=False)


def predict_at_requested_dates(calls: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Return one prediction per call and distinct requested date."""
    requests = deduplicate_calls(
        calls.select("call_id", "endpoint", requested_dates().alias("dates"))
    )
    return select_forecast_columns(
        predict_at(_with_models(requests, endpoints), "dates"), ["call_id"]
    )


def get_latest_responses(calls: DataFrame) -> DataFrame:
    """Return each store's latest successful, non-empty response as ``store``, ``call_id`` and ``predictions``."""
    responses = parse_responses(calls.filter(is_successful_call() & isnotnull("store")))
    # Rank empty responses last instead of filtering them out first, which would parse the JSON twice.
    order_by = [expr("(size(predictions) > 0) IS TRUE"), "called_at", "call_id"]
    latest = max_row_per_key(
        responses.select("store", "call_id", "called_at", "predictions"),
        ["store"],
        order_by,
    )
    return latest.filter("size(predictions) > 0").drop("called_at")


def endpoint_accuracy(calls: DataFrame, actuals: DataFrame) -> DataFrame:
    """Compute total, failed and empty call counts and forecast error metrics per endpoint.

    Responses are parsed before any shuffle, and predictions that cannot match an actual are dropped before the join.
    """
    parsed = parse_responses(
        calls.withColumn("response", when(is_successful_call(), col("response")))
    )
    points = expr("transform(predictions, p -> struct(p.ds, p.yhat))").alias("points")
    responses = materialize(
        deduplicate_calls(
            parsed.select(
                "call_id", "endpoint", "store", is_successful_call().alias("ok"), points
            )
        )
    )
    counts = responses.groupBy("endpoint").agg(
        count("*").alias("n_calls"),
        expr("count_if(NOT ok)").alias("n_failed"),
        expr("count_if(ok AND (size(points) > 0) IS NOT TRUE)").alias("n_empty"),
    )
    predictions = responses.select("endpoint", "store", inline("points")).withColumn(
        "ds", leading_date(col("ds"))
    )
    pairs = join_forecast_to_actuals(
        actuals,
        predictions.filter(isnotnull("store") & isnotnull("ds") & is_finite("yhat")),
        ["store"],
    )
    error_metrics = pairs.groupBy("endpoint").agg(
        count("*").alias("n_pairs"), metrics.mae(), metrics.rmse()
    )
    return counts.join(error_metrics, "endpoint", "left").fillna({"n_pairs": 0})
