"""Task counts must scale with ledger size so that individual tasks do not grow."""

from __future__ import annotations

import pytest

from tests import awkward_chain
from tests.support import assert_same_rows, day, to_sorted_rows, tasks_per_stage
from tillcast.cli import discover_jobs
from tillcast.operators.series import point_in_time_totals
from tillcast.plans.common import STORE_KEYS, read_store_totals
from tillcast.sources.inputs import LOADED_SALES

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"

SERIES_JOBS = [
    "weekly_monthly_totals",
    "impute_weekday_median",
    "weekly_decomposition",
    "stationarity_test",
    "residual_autocorrelation",
    "autocorrelation_by_lag",
    "series_profile",
    "daily_store_totals",
]


@pytest.fixture(scope="module")
def cores(spark) -> int:
    return spark.sparkContext.defaultParallelism


@pytest.fixture(scope="module")
def many_stores(tmp_path_factory):
    """Write 40 days of synthetic data for 300 stores to a directory whose name needs escaping."""
    source_dir = tmp_path_factory.mktemp("sizes") / "100% of a+b"
    rows = [
        (
            i,
            day(120 + i // 300),
            i % 300,
            "food",
            100.0 + i * i % 97,
            awkward_chain.BASE_TIMESTAMP,
        )
        for i in range(300 * 40)
    ]
    for part in range(40):
        path = source_dir / "sales_ledger.parquet" / f"{part}.parquet"
        awkward_chain.write_rows(
            path, "sales_ledger", rows[300 * part : 300 * (part + 1)]
        )
    awkward_chain.write_rows(
        source_dir / "stores.parquet",
        "stores",
        [(store, "north", 0) for store in range(300)],
    )
    awkward_chain.write_rows(
        source_dir / "holiday_calendar.parquet",
        "holiday_calendar",
        [("north", day(140), "Fair")],
    )
    return source_dir


@pytest.fixture
def scaled_down(spark, many_stores, cores):
    """Create a session with one shuffle partition per core and a target size giving four ledger partitions per core."""
    session = spark.newSession()
    ledger_bytes = sum(
        file.stat().st_size for file in many_stores.glob("sales_ledger*/*")
    )
    session.conf.set("spark.tillcast.partitionBytes", ledger_bytes // (4 * cores) + 1)
    session.conf.set("spark.sql.shuffle.partitions", cores)
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", 1)
    return session


@pytest.mark.parametrize("job", SERIES_JOBS)
def test_all_series_job_stages_scale_with_ledger_size(
    scaled_down, many_stores, cores, result, job
):
    with tasks_per_stage(scaled_down) as task_counts:
        actual = discover_jobs()[job](scaled_down, many_stores).toArrow()
    # Skip the first stage, which reads the ledger's schema.
    assert min(task_counts[1:]) > 1.5 * cores
    assert_same_rows(actual, result(job, many_stores))


def test_small_ledger_leaves_max_partition_bytes_unchanged(spark, many_stores):
    session = spark.newSession()
    before = session.conf.get(MAX_PARTITION_BYTES_KEY)
    read_store_totals(session, many_stores)
    assert session.conf.get(MAX_PARTITION_BYTES_KEY) == before


def test_preserves_user_config_with_higher_parallelism(scaled_down, many_stores):
    scaled_down.conf.set(MAX_PARTITION_BYTES_KEY, 100)
    scaled_down.conf.set("spark.sql.shuffle.partitions", 5_000)
    read_store_totals(scaled_down, many_stores)
    assert scaled_down.conf.get(MAX_PARTITION_BYTES_KEY) == "100"
    assert (
        scaled_down.conf.get(
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
        )
        is None
    )


def test_partition_count_scales_with_number_of_issue_dates(
    scaled_down, many_stores, cores
):
    sales_df = LOADED_SALES.read(scaled_down, many_stores).withColumnsRenamed(
        {"date": "ds", "sales": "y"}
    )
    for num_dates in (1, 3):
        totals = point_in_time_totals(
            sales_df, STORE_KEYS, [day(400 + 7 * week) for week in range(num_dates)]
        )
        assert (totals.rdd.getNumPartitions(), totals.count()) == (
            num_dates * 4 * cores,
            num_dates * 300 * 40,
        )


def test_holiday_join_parallelism_scales_with_ledger_size(
    scaled_down, many_stores, cores, result
):
    with tasks_per_stage(scaled_down) as task_counts:
        actual = discover_jobs()["holiday_effects"](scaled_down, many_stores).toArrow()
    # One stage scans the ledger, and another runs the final aggregation and the join.
    assert sorted(task_counts)[-2] > 1.5 * cores
    assert to_sorted_rows(actual)[0][:3] == ("north", "Fair", 300)
    assert_same_rows(actual, result("holiday_effects", many_stores))


@pytest.mark.parametrize(
    "job", ["impute_weekday_median", "weekly_decomposition", "series_profile"]
)
def test_series_partitions_are_not_coalesced_when_data_compresses_well(
    scaled_down, many_stores, cores, job
):
    df = discover_jobs()[job](scaled_down, many_stores)
    scaled_down.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64m")
    assert df.rdd.getNumPartitions() == 4 * cores


def test_size_estimate_accounts_for_skewed_file_sizes(spark, tmp_path, cores):
    # Synthetic ledger: one large backfill file among many single-row files.
    ledger_dir = tmp_path / "sales_ledger.parquet"
    rows = [
        (i, day(i // 1_000), i % 1_000, "food", i / 7, awkward_chain.BASE_TIMESTAMP)
        for i in range(100_000)
    ]
    for part in range(102):
        awkward_chain.write_rows(
            ledger_dir / f"{part:03}.parquet",
            "sales_ledger",
            rows if part == 1 else [rows[part]],
        )
    session = spark.newSession()
    ledger_bytes = sum(file.stat().st_size for file in ledger_dir.iterdir())
    session.conf.set("spark.tillcast.partitionBytes", ledger_bytes // (4 * cores) + 1)
    session.conf.set("spark.sql.shuffle.partitions", cores)
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", 1)
    profiles = discover_jobs()["series_profile"](session, tmp_path)
    with tasks_per_stage(session) as task_counts:
        actual = profiles.toArrow()
    # The first stage scans the ledger, and the second runs the final aggregation.
    assert task_counts[1] > 1.5 * cores
    assert actual["n_days"].to_pylist() == [100] * 1_000


@pytest.mark.parametrize(
    "setting",
    ["spark.sql.adaptive.enabled", "spark.sql.adaptive.coalescePartitions.enabled"],
)
def test_daily_aggregation_scales_without_aqe_coalescing(
    scaled_down, many_stores, cores, result, setting
):
    scaled_down.conf.set(setting, False)
    totals = discover_jobs()["daily_store_totals"](scaled_down, many_stores)
    # Each final aggregation task writes one file.
    assert len(totals.inputFiles()) == 4 * cores
    assert_same_rows(totals, result("daily_store_totals", many_stores))
