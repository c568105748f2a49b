"""Jobs that encode, validate and serve JSON requests to model endpoints and decode the responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillcast.operators.report import REPORT_DAYS, build_chart_data
from tillcast.operators.splitting import HORIZON
from tillcast.plans.common import (
    STORE_KEYS,
    read_deployed_endpoints,
    read_store_history,
    read_store_totals,
)
from tillcast.serving import calls, documents
from tillcast.sources.inputs import CALLS
from tillcast.sources.scratch import materialize
from tillcast.sources.tables import OutputDirectory

REQUESTS = CALLS.only("call_id", "endpoint", "request")


def encode_request_documents(
    spark: SparkSession,
    source: str,
    *,
    table: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Encode each store's cleaned history as one request and write the requests to ``request_lines`` as JSON Lines."""
    encoded = materialize(
        documents.encode_records(read_store_history(spark, source, table), STORE_KEYS)
    )
    OutputDirectory(spark, output).snapshot("request_lines", format="text").replace(
        encoded.select("document")
    )
    return encoded


def validate_request_documents(spark: SparkSession, source: str) -> DataFrame:
    """Validate each logged request against the model input signature: a date and a number per record."""
    validated = documents.validate_requests(
        calls.deduplicate_calls(REQUESTS.read(spark, source))
    )
    return validated.select("call_id", "verdict", "n_records", "n_bad_ds", "n_bad_y")


def answer_logged_requests(
    spark: SparkSession,
    source: str,
    *,
    horizon: int = HORIZON,
    output: str | None = None,
) -> DataFrame:
    """Score a batch of requests with the deployed models and return the outcome of each call.

    Writes one JSON response per successful call to ``responses``, and the remaining calls to ``failed_calls``.
    """
    output_dir = OutputDirectory(spark, output)
    endpoints = materialize(read_deployed_endpoints(spark, source))
    requests = REQUESTS.read(spark, source)
    call_counts = calls.count_calls_per_endpoint(requests)
    routed = materialize(calls.route_calls(requests, endpoints, call_counts))
    failed_calls = output_dir.publish("failed_calls", routed.filter("outcome <> 'ok'"))
    responses = output_dir.publish(
        "responses",
        calls.predict_json_responses(routed, endpoints, horizon, call_counts),
    )
    outcomes = responses.unionByName(failed_calls, allowMissingColumns=True)
    return outcomes.select(
        "call_id", "outcome", "n_predictions", "final_ds", "future_total"
    )


def predict_requested_dates(spark: SparkSession, source: str) -> DataFrame:
    """Predict only the requested dates, past or future, using each endpoint's deployed model."""
    return calls.predict_at_requested_dates(
        REQUESTS.read(spark, source), read_deployed_endpoints(spark, source)
    )


def decode_prediction_responses(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Flatten the responses of successful calls into typed prediction rows.

    Writes successful calls whose response cannot be parsed to ``unreadable_responses``.
    """
    successful_calls = CALLS.read(spark, source).filter(calls.is_successful_call())
    parsed = documents.parse_responses(successful_calls).selectExpr(
        "call_id",
        "store",
        "if(predictions IS NULL, response, NULL) AS response",
        "predictions",
    )
    responses = materialize(calls.deduplicate_calls(parsed))
    OutputDirectory(spark, output).publish(
        "unreadable_responses",
        responses.filter("predictions IS NULL").drop("predictions"),
    )
    return documents.flatten_predictions(responses)


def recent_forecast_report(
    spark: SparkSession,
    source: str,
    *,
    table: str | None = None,
    days: int = REPORT_DAYS,
    output: str | None = None,
) -> DataFrame:
    """Build chart data comparing actual sales with the predictions in each store's latest response.

    The data starts ``days`` days before the end of each store's history and is written to ``report``.
    """
    predictions = documents.flatten_predictions(
        calls.get_latest_responses(CALLS.read(spark, source))
    )
    chart_data = build_chart_data(
        predictions, read_store_history(spark, source, table), STORE_KEYS, days
    )
    report = chart_data.select(
        "store", "call_id", "pos", "ds", "y", "yhat", "yhat_lower", "yhat_upper"
    )
    return OutputDirectory(spark, output).publish("report", report)


def endpoint_accuracy_report(
    spark: SparkSession, source: str, *, table: str | None = None
) -> DataFrame:
    """Report failed call counts and prediction accuracy against actual sales for each endpoint."""
    return calls.endpoint_accuracy(
        CALLS.read(spark, source), read_store_totals(spark, source, table)
    )
