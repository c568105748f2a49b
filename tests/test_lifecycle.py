"""Test model registration, retraining, deployment and end-to-end pipeline failure recovery."""

from __future__ import annotations

import json

import pyarrow.compute as pc
import pytest
from pyspark.sql.types import StructType

from tests.support import Stopped, assert_same_rows, to_sorted_rows, series, create_df
from tillcast.models.baselines import fit_linear
from tillcast.models.kernels import additive as kernel
from tillcast.models.prediction import score
from tillcast.plans import lifecycle
from tillcast.plans.end_to_end import ledger_to_report
from tillcast.registry.versions import ModelRegistry, series_model_name
from tillcast.sources.inputs import REGISTRY, RUN_METRICS
from tillcast.sources.tables import OutputDirectory

SERVING_COLUMNS = ["store", "ds", "yhat", "yhat_upper", "yhat_lower"]


def index_rows_by(table, key: str) -> dict:
    return {row[key]: row for row in table.to_pylist()}


@pytest.fixture(scope="module")
def trained(spark, awkward, tmp_path_factory) -> OutputDirectory:
    tables = OutputDirectory(spark, tmp_path_factory.mktemp("trained"))
    lifecycle.train_and_register(spark, awkward, output=tables.location)
    return tables


def test_registers_next_version_with_holdout_scores_per_fitted_store(result, any_chain):
    latest_by_name = index_rows_by(result("latest_model_versions", any_chain), "name")
    scores = index_rows_by(
        result("evaluate_holdout", any_chain).filter(pc.field("status") == "ok"),
        "store",
    )
    registered = result("train_and_register", any_chain)
    assert set(index_rows_by(registered, "store")) == set(scores) and len(
        index_rows_by(registered, "run_id")
    ) == len(scores)
    for row in registered.to_pylist():
        previous = latest_by_name.get(row["name"], {"n_versions": 0})
        assert row["name"] == f"chain.planning.demand_{row['store']}"
        assert row["version"] == (
            previous["latest_version"] + 1 if previous["n_versions"] else 1
        )
        for column in ("n_history", "mae", "rmse"):
            assert row[column] == pytest.approx(scores[row["store"]][column])


def test_registration_preserves_existing_versions_and_metrics(spark, awkward, trained):
    versions_df = trained.log("model_registry").read()
    metrics_df = trained.log("run_metrics").read()
    existing_df = REGISTRY.read(spark, awkward)
    assert_same_rows(
        versions_df.filter("input_schema IS NULL").select(*existing_df.columns),
        existing_df,
    )
    assert_same_rows(
        metrics_df.filter("run_name IS NULL"), RUN_METRICS.read(spark, awkward)
    )
    assert metrics_df.select("log_id").distinct().count() == metrics_df.count()


def test_reloaded_model_reproduces_original_predictions(awkward, trained, result):
    reloaded_df = (
        trained.log("model_registry").read().filter("input_schema IS NOT NULL")
    )
    assert to_sorted_rows(score(reloaded_df, ["store"])) == to_sorted_rows(
        result("forecast_all_stores", awkward).select(SERVING_COLUMNS)
    )


def test_version_records_signature_input_example_and_settings(awkward, trained, result):
    model_df = ModelRegistry(trained.log("model_registry"), ["store"]).load(
        "chain.planning.demand_1"
    )
    version = model_df.first()
    expected_example = [
        (ds, y)
        for store, _, ds, y in to_sorted_rows(result("newest_days_preview", awkward))
        if store == 1
    ]
    assert (
        version.version == "11"
        and [tuple(row) for row in version.input_example] == expected_example
    )
    input_schema, output_schema = (
        StructType.fromJson(json.loads(schema_json))
        for schema_json in (version.input_schema, version.output_schema)
    )
    assert input_schema.simpleString() == "struct<ds:date,y:double>"
    assert output_schema.simpleString() == score(model_df, []).schema.simpleString()
    assert json.loads(version.settings)["changepoint_scale"] == 0.05


def test_any_model_type_can_be_registered_and_loaded_by_version(spark, tmp_path):
    registry = ModelRegistry(
        OutputDirectory(spark, tmp_path).log("registry"), ["store"]
    )
    for run_name, values in (("first", [1, 2]), ("second", [1, 3]), ("second", [1, 9])):
        linear_model_df = fit_linear(series(spark, {4: values}), ["store"])
        named_model_df = linear_model_df.withColumn(
            "name", series_model_name("a.b.c", ["store"])
        )
        registry.register(registry.with_run_ids(named_model_df, run_name), run_name)
    assert [
        registry.load("a.b.c_4", version).first().k for version in (1, "2", None)
    ] == [1, 2, 2]
    for name, version in (("a.b.c_4", 3), ("a.b.unknown", None)):
        with pytest.raises(LookupError):
            registry.load(name, version)


def test_distinct_series_get_distinct_three_part_names(spark):
    ambiguous_keys = [
        ("a_b", "c"),
        ("a", "b_c"),
        ("a.b", None),
        ("a.b", "null"),
        ("a.b", ""),
    ]
    keys_df = create_df(spark, ambiguous_keys, "x string, z string")
    names = {
        name
        for (name,) in to_sorted_rows(
            keys_df.select(series_model_name("a.b.c", ["x", "z"]))
        )
    }
    assert len(names) == 5 and all(name.count(".") == 2 for name in names)
    with pytest.raises(ValueError, match="catalog.schema.model"):
        series_model_name("demand", ["store"])


def test_failed_registration_adds_no_versions_and_retry_is_idempotent(
    spark, awkward, tmp_path, result, writes
):
    expected = result("train_and_register", awkward)
    registry = OutputDirectory(spark, tmp_path).log("model_registry")
    n_imported = REGISTRY.read(spark, awkward).count()
    writes.stop_after(4)
    with pytest.raises(Stopped, match="model_registry"):
        lifecycle.train_and_register(spark, awkward, output=tmp_path)
    assert registry.read().count() == n_imported
    for run_name in (None, "training-1"):
        assert_same_rows(
            lifecycle.train_and_register(spark, awkward, run=run_name, output=tmp_path),
            expected,
        )
    assert registry.read().count() == n_imported + expected.num_rows


def test_version_records_convergence_status(spark, awkward, tmp_path, monkeypatch):
    monkeypatch.setattr(kernel, "MAX_STEPS", 1)
    lifecycle.train_and_register(spark, awkward, output=tmp_path)
    unconverged_df = (
        spark.read.parquet(f"{tmp_path}/model_registry")
        .filter("NOT converged")
        .select("store")
    )
    reported_df = (
        spark.read.parquet(f"{tmp_path}/fit_problems")
        .filter("problem = 'not_converged'")
        .select("store")
    )
    assert (1,) in to_sorted_rows(unconverged_df) == to_sorted_rows(reported_df)


def test_scheduled_retraining_detects_new_sales(
    spark, awkward, with_new_sales, tmp_path
):
    lifecycle.retrain_stale_models(spark, awkward, output=tmp_path)
    rerun_df = lifecycle.retrain_stale_models(spark, with_new_sales, output=tmp_path)
    assert to_sorted_rows(
        rerun_df.filter("action <> 'kept'").select("store", "action")
    ) == [(10, "refitted")]


def test_only_stale_models_are_refitted(spark, any_chain, tmp_path, result):
    retrain_rows = lifecycle.retrain_stale_models(
        spark, any_chain, output=tmp_path
    ).collect()
    latest_by_name = index_rows_by(result("latest_model_versions", any_chain), "name")
    models_by_store = index_rows_by(result("fit_additive_models", any_chain), "store")
    last_ds_by_run = dict(
        REGISTRY.read(spark, any_chain).select("run_id", "last_ds").collect()
    )
    existing_predictions = {
        (row[0], row[3].toordinal()): row[4]
        for row in to_sorted_rows(result("score_latest_models", any_chain))
    }
    new_predictions = {
        (row[0], row[1].toordinal()): row[4]
        for row in to_sorted_rows(result("forecast_all_stores", any_chain))
    }
    assert sorted(row.store for row in retrain_rows) == sorted(models_by_store)
    for row in retrain_rows:
        name = f"chain.planning.demand_{row.store}"
        last_ds = models_by_store[row.store]["last_ds"]
        previous = latest_by_name.get(name, {"n_versions": 0})
        next_day = row.last_ds.toordinal() + 1
        if not previous["n_versions"]:
            expected = ("created", 1, last_ds, new_predictions[row.store, next_day])
        elif previous["usable"] and last_ds_by_run[previous["run_id"]] >= last_ds:
            expected = (
                "kept",
                previous["latest_version"],
                last_ds_by_run[previous["run_id"]],
                existing_predictions[name, next_day],
            )
        else:
            expected = (
                "refitted",
                previous["latest_version"] + 1,
                last_ds,
                new_predictions[row.store, next_day],
            )
        assert tuple(row)[1:] == expected
    assert {row.action for row in retrain_rows} == {"created", "kept", "refitted"}

    tables = OutputDirectory(spark, tmp_path)
    assert tables.snapshot("fitted_series").read().count() == sum(
        row.action != "kept" for row in retrain_rows
    )
    rerun_df = lifecycle.retrain_stale_models(spark, any_chain, output=tmp_path)
    assert to_sorted_rows(rerun_df) == sorted(
        (row.store, "kept", *row[2:]) for row in retrain_rows
    )


def test_deployment_is_idempotent(spark, awkward, tmp_path):
    tables = OutputDirectory(spark, tmp_path)
    lifecycle.deploy_latest_versions(spark, awkward, output=tmp_path)
    initial_deployments = to_sorted_rows(tables.snapshot("deployments").read())
    rerun_df = lifecycle.deploy_latest_versions(spark, awkward, output=tmp_path)
    assert {row.action for row in rerun_df.collect()} == {"unchanged"}
    assert to_sorted_rows(tables.snapshot("deployments").read()) == initial_deployments
    problems = dict(
        to_sorted_rows(
            tables.snapshot("unservable_endpoints").read().select("endpoint", "problem")
        )
    )
    assert (problems["two"], problems["one-upper"]) == (
        "unusable",
        "absent",
    ) and "one-unset" not in problems


def test_promotion_updates_endpoints_only_for_models_with_a_best_version(
    spark, awkward, tmp_path
):
    lifecycle.promote_best_versions(spark, awkward, output=tmp_path)
    version_by_endpoint = dict(
        to_sorted_rows(
            OutputDirectory(spark, tmp_path)
            .snapshot("deployments")
            .read()
            .select("endpoint", "version")
        )
    )
    assert (
        version_by_endpoint.items()
        >= {
            "one-old": "10",
            "one-unset": "10",
            "two": "1",
            "eight": "07",
            "nowhere": "0",
        }.items()
    )


def test_report_values_survive_storage_and_json_round_trip(result, any_chain):
    models_by_store = index_rows_by(result("fit_additive_models", any_chain), "store")
    expected = [
        (store, ds, 1, *values)
        for store, ds, _, *values in to_sorted_rows(
            result("forecast_all_stores", any_chain)
        )
        if (models_by_store[store]["last_ds"] - ds).days <= 60
    ]
    assert to_sorted_rows(result("ledger_to_report", any_chain)) == expected


def test_pipeline_resumes_after_failure_at_each_stage(
    spark, awkward, tmp_path, result, writes
):
    expected = to_sorted_rows(result("ledger_to_report", awkward))
    stages = "series fitted_series run_metrics model_registry fit_problems deployments requests responses report"
    stages = stages.split()
    writes.tables.clear()
    for stage in stages[1:]:
        writes.stop_after(1)
        with pytest.raises(Stopped, match=stage):
            ledger_to_report(spark, awkward, output=tmp_path)
    assert to_sorted_rows(ledger_to_report(spark, awkward, output=tmp_path)) == expected
    assert writes.tables == stages

    rerun_df = ledger_to_report(spark, awkward, output=tmp_path)
    assert to_sorted_rows(rerun_df) == [
        (store, ds, 2, *values) for store, ds, _, *values in expected
    ]
