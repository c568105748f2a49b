"""Test the side outputs that jobs write and their behaviour on reruns."""

from __future__ import annotations

import json
from datetime import datetime

import pytest

from tests import awkward_chain
from tests.support import Stopped, assert_same_rows, day, to_sorted_rows, series
from tillcast.operators.incremental import (
    FORECAST_KEYS,
    split_into_batches,
    merge_issued_forecasts,
)
from tillcast.plans import (
    accuracy,
    endpoints,
    evaluation,
    forecasting,
    ingestion,
    preparation,
    scoring,
)
from tillcast.serving.documents import decode_predictions, encode_records
from tillcast.sources.inputs import ISSUED_FORECASTS
from tillcast.sources.tables import OutputDirectory


@pytest.fixture
def tables(spark, tmp_path) -> OutputDirectory:
    return OutputDirectory(spark, tmp_path / "output")


def test_history_and_holdout_are_written_to_separate_tables(
    spark, awkward, tables, result
):
    history_df = preparation.prepare_training_history(
        spark, awkward, output=tables.location
    )
    holdout_rows = [
        row[:3]
        for row in to_sorted_rows(result("train_holdout_split", awkward))
        if row[-1] == "holdout"
    ]
    assert_same_rows(tables.snapshot("history").read(), history_df)
    assert to_sorted_rows(tables.snapshot("holdout").read()) == holdout_rows


def test_forecast_rerun_overwrites_previous_output(spark, awkward, tables):
    too_short_filter = "problem = 'too_short'"
    forecasting.forecast_all_stores(spark, awkward, output=tables.location)
    assert [
        row[0]
        for row in to_sorted_rows(
            tables.snapshot("fit_problems").read().filter(too_short_filter)
        )
    ] == [3, 4, 5, 6, 12]
    forecasting.forecast_all_stores(spark, awkward, horizon=3, output=tables.location)
    assert [
        row[0]
        for row in to_sorted_rows(
            tables.snapshot("fit_problems").read().filter(too_short_filter)
        )
    ] == [3, 4, 5, 12]
    forecast_df, models_df = (
        spark.read.parquet(f"{tables.location}/{name}")
        for name in ("forecast", "models")
    )
    assert forecast_df.filter("is_future").count() == 3 * models_df.count()


def test_upload_routing_is_idempotent(spark, awkward, tables):
    statuses = list(awkward_chain.UPLOADED_LINES.values()) * 2
    for _ in range(2):
        loaded_df = ingestion.load_sales_uploads(spark, awkward, output=tables.location)
        assert [status for _, status, *_ in to_sorted_rows(loaded_df)] == statuses
    quarantined_rows = tables.log("quarantined_lines").read().collect()
    assert tables.log("accepted_sales").read().count() == statuses.count("ok")
    assert len(quarantined_rows) == sum(status.startswith("bad") for status in statuses)
    assert all(
        awkward_chain.UPLOADED_LINES[row.raw_line] == row.reason
        for row in quarantined_rows
    )


def test_text_file_ingestion_appends_only_new_lines(spark, tmp_path, tables):
    (landing_dir := tmp_path / "inbox").mkdir()

    def load_uploads():
        return ingestion.load_sales_uploads(
            spark, tmp_path, text_files=str(landing_dir), output=tables.location
        )

    for name in ("monday.csv", "tuesday.csv"):
        (landing_dir / name).write_text(
            "date,store,sales\n2024-01-01,7,1.5\n\n2024-01-01,7,1.5\nnonsense\n"
        )
        loaded_df = load_uploads()
    assert loaded_df.select("upload_id").distinct().count() == 10
    (landing_dir / "monday.csv").write_text("date,store,sales\n2024-01-02,8,3\n")
    load_uploads()
    load_uploads()
    accepted_df, quarantined_df = (
        tables.log(name).read() for name in ("accepted_sales", "quarantined_lines")
    )
    assert to_sorted_rows(accepted_df.select("ds", "store", "sales")) == [
        (day(0), 7, 1.5)
    ] * 4 + [(day(1), 8, 3.0)]
    assert (
        to_sorted_rows(quarantined_df.select("raw_line", "reason"))
        == [("nonsense", "bad_shape")] * 2
    )


def test_rows_added_between_runs_are_merged_regardless_of_load_time(
    spark, tmp_path, tables
):
    def make_ledger_row(line_id: int, ds, loaded_at) -> tuple:
        return line_id, ds, 1, "food", 2.0**line_id, loaded_at

    june = datetime(2024, 6, 9)
    may = datetime(2024, 5, 1)
    batches = [
        ("a", [make_ledger_row(0, day(0), june)]),
        ("b", [make_ledger_row(1, day(0), june)]),
        ("c", [make_ledger_row(2, day(0), may), make_ledger_row(3, day(70), may)]),
        ("a", [make_ledger_row(0, day(0), june), make_ledger_row(4, day(0), june)]),
    ]
    for file_stem, rows in batches:
        awkward_chain.write_rows(
            tmp_path / "sales_ledger" / f"{file_stem}.parquet", "sales_ledger", rows
        )
        merged_df = ingestion.merge_late_sales(spark, tmp_path, output=tables.location)
        assert_same_rows(
            merged_df.select("store", "ds", "n_lines", "y"),
            ingestion.daily_store_totals(spark, tmp_path),
        )
    assert to_sorted_rows(merged_df.select("y")) == [(8.0,), (23.0,)]


def test_late_arriving_forecast_with_lower_id_is_upserted(spark, tmp_path, tables):
    for forecast_id, store in ((10, 1), (5, 2), (5, 2)):
        forecast_row = (forecast_id, store, "planner", day(0), day(1), 3.0, None, None)
        awkward_chain.write_rows(
            tmp_path / "issued_forecasts" / f"{store}.parquet",
            "issued_forecasts",
            [forecast_row],
        )
        current_df = accuracy.upsert_current_forecasts(
            spark, tmp_path, output=tables.location
        )
    assert to_sorted_rows(current_df.select("store", "forecast_id")) == [
        (1, 10),
        (2, 5),
    ]


def test_late_sales_merge_resumes_after_failure_and_is_idempotent(
    spark, awkward, tables, result, writes
):
    expected = result("merge_late_sales", awkward)
    writes.stop_after(3)
    with pytest.raises(Stopped):
        ingestion.merge_late_sales(spark, awkward, batches=4, output=tables.location)
    assert_same_rows(
        ingestion.merge_late_sales(spark, awkward, batches=3, output=tables.location),
        expected,
    )
    writes.tables.clear()
    assert_same_rows(
        ingestion.merge_late_sales(spark, awkward, output=tables.location), expected
    )
    assert not writes.tables


def test_forecast_upsert_handles_out_of_order_and_duplicate_batches(
    spark, awkward, tables, result
):
    current_table = tables.keyed("current", FORECAST_KEYS)
    batches = split_into_batches(
        ISSUED_FORECASTS.read(spark, awkward), "forecast_id", 3
    )
    for batch in [*reversed(batches), batches[1]]:
        merge_issued_forecasts(current_table, batch)
    assert_same_rows(current_table.read(), result("upsert_current_forecasts", awkward))


def test_request_serializes_nulls_explicitly(spark):
    document = encode_records(series(spark, {1: [None]}), ["store"]).first().document
    assert document == '{"dataframe_records":[{"ds":"2024-01-01","store":1,"y":null}]}'


def test_requests_round_trip_full_history(spark, any_chain, tables, result):
    requests = (
        endpoints.encode_request_documents(spark, any_chain, output=tables.location)
        .orderBy("store")
        .collect()
    )
    decoded_records = []
    for request in requests:
        (records,) = json.loads(request.document).values()
        assert (len(records), records[0]["ds"]) == (
            request.n_records,
            str(request.newest_ds),
        )
        decoded_records += reversed(records)
    history_rows = to_sorted_rows(result("prepare_training_history", any_chain))
    assert decoded_records == [
        {"ds": str(ds), "store": store, "y": y} for store, ds, y in history_rows
    ]
    lines_df = tables.snapshot("request_lines", format="text").read()
    assert to_sorted_rows(lines_df) == sorted(
        (request.document,) for request in requests
    )


def test_responses_match_deployed_model_predictions(spark, awkward, tables, result):
    outcomes_df = endpoints.answer_logged_requests(
        spark, awkward, output=tables.location
    ).select("call_id", "outcome")
    responses_df = tables.snapshot("responses").read()
    failed_df = tables.snapshot("failed_calls").read()
    assert_same_rows(
        failed_df.select("call_id", "outcome"), outcomes_df.filter("outcome <> 'ok'")
    )
    assert_same_rows(
        responses_df.select("call_id", "outcome"), outcomes_df.filter("outcome = 'ok'")
    )
    scored_rows = [
        row[3:]
        for row in to_sorted_rows(result("score_latest_models", awkward))
        if row[0] == "chain.planning.demand_1"
    ]
    decoded_df = decode_predictions(
        responses_df.filter("call_id = 0").select("response")
    )
    assert to_sorted_rows(decoded_df) == [
        (pos, *row) for pos, row in enumerate(scored_rows, 1)
    ]


def test_only_unreadable_responses_are_quarantined(spark, awkward, tables):
    endpoints.decode_prediction_responses(spark, awkward, output=tables.location)
    assert [
        row[0] for row in to_sorted_rows(tables.snapshot("unreadable_responses").read())
    ] == list(range(3, 16))


def test_model_load_failures_are_reported(spark, awkward, tables):
    scoring.score_latest_models(spark, awkward, output=tables.location)
    scoring.score_deployed_versions(spark, awkward, output=tables.location)
    assert sorted(
        row.run_id for row in tables.snapshot("unusable_models").read().collect()
    ) == list("gnopqrst")
    assert dict(
        to_sorted_rows(
            tables.snapshot("unservable_endpoints").read().select("endpoint", "problem")
        )
    ) == {
        **dict.fromkeys(
            ["one-padded", "one-unset", "one-upper", "second.name.of_1"], "absent"
        ),
        "two": "unusable",
    }


def test_accuracy_is_logged_once_per_named_run(spark, awkward, tables):
    for run_name in ("monday", "monday", "tuesday"):
        scores_df = accuracy.issued_forecast_accuracy(
            spark, awkward, run=run_name, output=tables.location
        )
    metrics_df = tables.log("accuracy_metrics").read()
    assert (
        metrics_df.count()
        == metrics_df.select("log_id").distinct().count()
        == 2 * 4 * scores_df.count()
    )
    pivoted_df = (
        metrics_df.filter("run_name = 'monday'")
        .groupBy("store", "forecaster")
        .pivot("metric")
        .max("metric_value")
    )
    assert_same_rows(pivoted_df, scores_df.select(*pivoted_df.columns))


def test_comparison_logs_metrics_for_every_candidate(spark, awkward, tables):
    comparison_df = evaluation.compare_models_per_store(
        spark, awkward, output=tables.location
    )
    metrics_df = tables.log("comparison_metrics").read()
    assert metrics_df.count() == 4 * 4 * comparison_df.count()
    linear_rmse_df = metrics_df.filter(
        "family = 'line' AND metric = 'rmse'"
    ).selectExpr("store", "metric_value AS rmse_line")
    assert_same_rows(linear_rmse_df, comparison_df.select("store", "rmse_line"))
