"""Tests for the command-line interface."""

from __future__ import annotations

import pytest

from tests.support import assert_same_rows
from tillcast import cli
from tillcast.plans.forecasting import forecast_single_store


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_every_job_is_listed_and_has_help(capsys):
    parser = cli.build_parser()
    for job in cli.discover_jobs():
        assert job in parser.format_help()
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([job, "--help"])
        assert "--save" in capsys.readouterr().out


def test_passes_options_to_job(spark, awkward, tmp_path):
    cli.main(
        [
            "forecast_single_store",
            awkward,
            "--store",
            "2",
            "--horizon",
            "3",
            "--save",
            f"{tmp_path}/saved",
        ]
    )
    saved = spark.read.parquet(f"{tmp_path}/saved")
    assert_same_rows(saved, forecast_single_store(spark, awkward, store=2, horizon=3))
    assert dict(saved.groupBy("y").count().collect()) == {50: 87, None: 3}


def test_accepts_custom_fact_table_and_columns(spark, awkward, tmp_path, result):
    column_args = [
        "--keys",
        "l_suppkey",
        "--time",
        "l_shipdate",
        "--value",
        "l_quantity",
    ]
    cli.main(
        [
            "evaluate_table",
            awkward,
            "--table",
            "lineitem",
            *column_args,
            "--save",
            f"{tmp_path}/saved",
        ]
    )
    saved = spark.read.parquet(f"{tmp_path}/saved").withColumnRenamed(
        "l_suppkey", "supplier"
    )
    assert_same_rows(saved, result("evaluate_supplier_shipments", awkward))
    assert dict(saved.select("supplier", "status").collect()) == {
        1: "ok",
        2: "too_short",
    }


def test_accepts_model_settings_as_options(spark, awkward, tmp_path, result):
    model_args = [
        "--horizon",
        "14",
        "--interval-width",
        "0.8",
        "--no-yearly",
        "--no-daily",
        "--fence-factor",
        "3",
    ]
    cli.main(
        ["forecast_all_stores", awkward, *model_args, "--save", f"{tmp_path}/saved"]
    )
    expected = result("forecast_with_settings", awkward).drop_columns(
        ["trend", "weekly"]
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/saved").drop("is_future"), expected
    )
