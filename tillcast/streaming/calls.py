"""Serve the deployed models from a stream of calls. Deployments are read when the job starts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillcast.plans.common import read_deployed_endpoints
from tillcast.serving.calls import predict_future_rows, route_calls
from tillcast.sources.inputs import CALLS
from tillcast.sources.scratch import materialize
from tillcast.sources.tables import OutputDirectory, partition_by_day
from tillcast.streaming.runner import consume_stream


def stream_request_scoring(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Score each incoming call once, producing a ten-day forecast from its endpoint's deployed model.

    Predictions are appended to ``call_stream/answers``, and failed calls to ``call_stream/unanswered_calls``.
    """
    output_dir = OutputDirectory(spark, output).within("call_stream")
    calls_table = output_dir.partitioned("calls", partition_by_day("called_at"))
    predictions_table = output_dir.log("answers")
    failed_calls_table = output_dir.log("unanswered_calls")
    endpoints = materialize(read_deployed_endpoints(spark, source).drop("history_ds"))

    def process_batch(calls: DataFrame, label: str) -> None:
        routed_calls = calls_table.append_unseen(
            route_calls(calls, endpoints), label, ["call_id"]
        )
        failed_calls_table.append_once(
            label, lambda: routed_calls.filter("outcome <> 'ok'")
        )
        predictions_table.append_once(
            label, lambda: predict_future_rows(routed_calls, endpoints)
        )

    consume_stream(
        CALLS.only("call_id", "endpoint", "called_at", "request"),
        source,
        process_batch,
        output_dir,
        files_per_batch,
        every,
    )
    return predictions_table.read()
