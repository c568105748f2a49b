"""Input table definitions for a retail chain. Timestamps are in UTC, stored without a time zone."""

from tillcast.sources.catalog import InputTable

# Sales lines, several per store and date. Redelivered lines appear as exact duplicates.
LEDGER = InputTable(
    "sales_ledger",
    {
        "line_id": "bigint",
        "date": "date",
        "store": "bigint",
        "dept": "string",
        "sales": "double",
        "loaded_at": "timestamp_ntz",
    },
)

# Ledger projections for forecasting and incremental loading.
SALES = LEDGER.only("date", "store", "sales")
LOADED_SALES = LEDGER.only("date", "store", "sales", "loaded_at")

# Timestamped sales. Redelivered receipts appear as exact duplicates.
RECEIPTS = InputTable(
    "till_receipts",
    {
        "receipt_id": "bigint",
        "store": "bigint",
        "sold_at": "timestamp_ntz",
        "sales": "double",
        "received_at": "timestamp_ntz",
    },
)

# Raw lines from manually created files, expected in the format "date,store,sales".
UPLOADS = InputTable(
    "sales_uploads",
    {"upload_id": "bigint", "file_name": "string", "raw_line": "string"},
)

# One row per store. The market determines which holidays apply.
STORES = InputTable(
    "stores", {"store": "bigint", "market": "string", "utc_offset_min": "int"}
)

HOLIDAYS = InputTable(
    "holiday_calendar",
    {"market": "string", "holiday_date": "date", "holiday": "string"},
)

# Price promotions, with both dates inclusive. Re-exported promotions appear as exact duplicates.
PROMOTIONS = InputTable(
    "promotions",
    {
        "promo_id": "bigint",
        "store": "bigint",
        "start_date": "date",
        "end_date": "date",
        "discount": "double",
    },
)

# One row per registered version of a model; see tillcast.models.prediction for the coefficients.
REGISTRY = InputTable(
    "model_registry",
    {
        "run_id": "string",
        "name": "string",
        "version": "string",
        "store": "bigint",
        "created_at": "timestamp_ntz",
        "first_ds": "date",
        "last_ds": "date",
        "y_scale": "double",
        "k": "double",
        "m": "double",
        "sigma": "double",
        "changepoints": "array<double>",
        "deltas": "array<double>",
        "yearly": "array<double>",
        "weekly": "array<double>",
        "daily": "array<double>",
        "history_ds": "array<date>",
    },
    optional={
        "interval_z": "double",
        "family": "string",
        "converged": "boolean",
        "settings": "string",
    },
)

# Metrics logged by training runs. A metric may be logged more than once.
RUN_METRICS = InputTable(
    "run_metrics",
    {
        "log_id": "bigint",
        "run_id": "string",
        "run_name": "string",
        "metric": "string",
        "metric_value": "double",
        "logged_at": "timestamp_ntz",
    },
)

# The model version that each endpoint serves.
DEPLOYMENTS = InputTable(
    "deployments",
    {
        "endpoint": "string",
        "name": "string",
        "version": "string",
        "updated_at": "timestamp_ntz",
    },
)

# Endpoint calls with their JSON payloads. Calls logged more than once appear as exact duplicates.
CALLS = InputTable(
    "endpoint_calls",
    {
        "call_id": "bigint",
        "endpoint": "string",
        "store": "bigint",
        "called_at": "timestamp_ntz",
        "status_code": "int",
        "request": "string",
        "response": "string",
    },
)

# Published forecasts. Their horizons overlap, and a row may be republished under a new ID.
ISSUED_FORECASTS = InputTable(
    "issued_forecasts",
    {
        "forecast_id": "bigint",
        "store": "bigint",
        "forecaster": "string",
        "issued_on": "date",
        "ds": "date",
        "yhat": "double",
        "yhat_upper": "double",
        "yhat_lower": "double",
    },
)
