"""Input readers and preprocessing steps shared by most jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillcast.models.packing import prepare_days_for_fitting
from tillcast.operators import events
from tillcast.operators.cleaning import (
    DEFAULT_OUTLIER_RULE,
    OutlierRule,
    training_history,
)
from tillcast.operators.receipts import hourly_totals, clean_receipts
from tillcast.operators.series import daily_totals, to_series
from tillcast.operators.skew import repartition_by_keys
from tillcast.operators.splitting import HORIZON
from tillcast.registry.deployments import endpoint_models
from tillcast.sources.catalog import resolve_table_location, read_source
from tillcast.sources.inputs import (
    DEPLOYMENTS,
    HOLIDAYS,
    PROMOTIONS,
    RECEIPTS,
    REGISTRY,
    SALES,
    STORES,
)

STORE_KEYS = ("store",)
PREDICTION_COLUMNS = ("yhat", "yhat_lower", "yhat_upper")

# Model name prefix: each store's model is registered as <MODEL_NAME>_<store>.
MODEL_NAME = "chain.planning.demand"

# A second fact table supported by the same jobs: the quantity shipped per supplier.
SHIPMENTS = {
    "table": "lineitem",
    "keys": ("l_suppkey",),
    "time": "l_shipdate",
    "value": "l_quantity",
}


def read_keyed_facts(
    spark: SparkSession,
    source: str,
    table: str,
    keys: Sequence[str],
    time: str,
    value: str,
    nullable_keys: Sequence[str] = (),
) -> DataFrame:
    """Read a fact table as ``keys``, ``ds`` and ``y``, dropping rows with a null in ``ds`` or a non-nullable key."""
    facts = to_series(
        read_source(spark, resolve_table_location(spark, str(source), table)),
        keys,
        time,
        value,
    )
    return facts.dropna(
        subset=[*(key for key in keys if key not in nullable_keys), "ds"]
    )


def read_store_sales(
    spark: SparkSession, source: str, table: str | None = None
) -> DataFrame:
    """Read the sales rows with a non-null store."""
    return SALES.read(spark, source, table).filter("store IS NOT NULL")


def read_store_totals(
    spark: SparkSession, source: str, table: str | None = None
) -> DataFrame:
    """Read the uncleaned daily sales totals for each store."""
    return daily_totals(
        read_store_sales(spark, source, table), STORE_KEYS, "date", "sales"
    )


def read_store_history(
    spark: SparkSession, source: str, table: str | None = None, horizon: int = HORIZON
) -> DataFrame:
    """Read the cleaned training history for each store."""
    return training_history(
        repartition_by_keys(read_store_totals(spark, source, table), STORE_KEYS),
        STORE_KEYS,
        horizon,
    )


def read_labelled_store_days(
    spark: SparkSession,
    source: str,
    table: str | None = None,
    horizon: int = HORIZON,
    rule: OutlierRule = DEFAULT_OUTLIER_RULE,
) -> DataFrame:
    """Read each store's daily totals, labelled as history or holdout and partitioned for fitting."""
    return prepare_days_for_fitting(
        read_store_totals(spark, source, table), STORE_KEYS, horizon, rule
    )


def read_store_hourly_totals(spark: SparkSession, source: str) -> DataFrame:
    """Read hourly receipt counts and sales totals for each store, omitting hours with no receipts."""
    return hourly_totals(clean_receipts(RECEIPTS.read(spark, source)))


def read_deployed_endpoints(
    spark: SparkSession, source: str, registry_table: str | None = None
) -> DataFrame:
    """Read each endpoint with its pinned model, if any."""
    return endpoint_models(
        DEPLOYMENTS.read(spark, source), REGISTRY.read(spark, source, registry_table)
    )


def read_store_holidays(spark: SparkSession, source: str) -> DataFrame:
    """Read the holidays for each store in the stores table."""
    return events.store_holidays(
        STORES.read(spark, source), HOLIDAYS.read(spark, source)
    )


def with_store_events(spark: SparkSession, source: str, df: DataFrame) -> DataFrame:
    """Add holiday and promotion features to a DataFrame with one row per store and date."""
    with_promotions = events.with_promotions(df, PROMOTIONS.read(spark, source))
    enriched = events.with_holidays(with_promotions, read_store_holidays(spark, source))
    return enriched.select(
        *df.columns,
        "is_holiday",
        "holiday",
        "days_to_holiday",
        "n_promotions",
        "discount",
    )
