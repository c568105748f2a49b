"""Shared CTEs and expressions for the DuckDB reference queries.

Each ``*_sql`` module defines the expected results of the corresponding jobs, favouring clarity over
scalability. Tests compare the job output with these queries. Nothing here runs in production.
"""

TOTALS = """totals AS (
    SELECT store, date AS ds, count(*) AS n_lines, CASE WHEN isfinite(sum(sales)) THEN sum(sales) END AS y
    FROM sales_ledger WHERE store IS NOT NULL AND date IS NOT NULL GROUP BY store, date)"""

HISTORY = f"""{TOTALS},
ranked AS (SELECT *, row_number() OVER (PARTITION BY store ORDER BY ds DESC) AS recency FROM totals),
holdout AS (SELECT store, ds, y FROM ranked WHERE recency <= 10),
training AS (SELECT store, ds, y FROM ranked WHERE recency > 10),
sorted AS (SELECT store, count(*) AS n, list(y ORDER BY y) AS ys FROM training WHERE y IS NOT NULL GROUP BY store),
fences AS (
    SELECT store, n, ys[ceil(n / 4)::INT] AS q1, ys[ceil(3 * n / 4)::INT] AS q3, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM sorted),
history AS (SELECT store, ds, y FROM training JOIN fences USING (store) WHERE y > 0 AND y <= upper_fence)"""

RECEIPTS = """receipts AS (
    SELECT DISTINCT receipt_id, store, sold_at, received_at, CASE WHEN isfinite(sales) THEN sales END AS sales
    FROM till_receipts WHERE store IS NOT NULL AND sold_at IS NOT NULL)"""

UPLOADED_LINES = r"""fields AS (
    SELECT *, [trim(field, ' ') FOR field IN string_split(raw_line, ',')] AS f FROM sales_uploads),
judged AS (
    SELECT *, CASE
        WHEN raw_line IS NULL OR trim(raw_line, ' ') = '' THEN 'blank'
        WHEN len(f) <> 3 THEN 'bad_shape'
        WHEN translate(array_to_string(f, ','), 'DATESORL', 'datesorl') = 'date,store,sales' THEN 'header'
        WHEN NOT regexp_full_match(f[1], '\d{4}-\d\d-\d\d([T ]\d\d:[0-5]\d:[0-5]\d)?') OR f[1][12:13] > '23'
             OR f[1][1:4] = '0000' OR try_cast(f[1][1:10] AS DATE) IS NULL THEN 'bad_date'
        WHEN NOT regexp_full_match(f[2], '\d{1,18}') THEN 'bad_store'
        WHEN f[3] <> '' AND NOT regexp_full_match(f[3], '-?\d+(\.\d+)?') THEN 'bad_sales'
        ELSE 'ok' END AS status
    FROM fields),
uploaded AS (
    SELECT upload_id, file_name, status,
           CASE WHEN status = 'ok' THEN try_cast(f[1][1:10] AS DATE) END AS ds,
           CASE WHEN status = 'ok' THEN try_cast(f[2] AS BIGINT) END AS store,
           CASE WHEN status = 'ok' THEN try_cast(f[3] AS DOUBLE) END AS sales
    FROM judged)"""

MODELS = r"""versions AS (
    SELECT *, CASE WHEN regexp_full_match(version, '\d{1,9}') THEN try_cast(version AS INT) END AS version_no,
           coalesce(
               first_ds < last_ds AND len(changepoints) = len(deltas) AND list_count(history_ds) = len(history_ds)
               AND len(yearly) % 2 = 0 AND len(weekly) % 2 = 0 AND len(daily) % 2 = 0
               AND len([x FOR x IN flatten([[y_scale, k, m, sigma], changepoints, deltas, yearly, weekly, daily])
                        IF x IS NULL OR NOT isfinite(x)]) = 0, false) AS usable
    FROM model_registry),
latest AS (
    SELECT * FROM versions WHERE version_no IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY version_no DESC, run_id DESC) = 1),
deployed AS (
    SELECT endpoint, versions.* FROM deployments JOIN versions USING (name, version) WHERE usable
    QUALIFY row_number() OVER (PARTITION BY endpoint ORDER BY run_id DESC) = 1)"""

RUN_VALUES = """run_values AS (
    SELECT run_id, metric, CASE WHEN isfinite(metric_value) THEN metric_value END AS value FROM run_metrics
    QUALIFY row_number() OVER (PARTITION BY run_id, metric ORDER BY logged_at DESC, log_id DESC) = 1)"""

CURRENT_FORECASTS = """current_forecasts AS (
    SELECT store, forecaster, ds, forecast_id, issued_on, yhat,
           CASE WHEN isfinite(yhat_upper) THEN yhat_upper END AS yhat_upper,
           CASE WHEN isfinite(yhat_lower) THEN yhat_lower END AS yhat_lower
    FROM issued_forecasts WHERE store IS NOT NULL AND ds IS NOT NULL AND isfinite(yhat)
    QUALIFY row_number() OVER (PARTITION BY store, forecaster, ds ORDER BY issued_on DESC, forecast_id DESC) = 1)"""

ERROR_METRICS = """avg(abs(y - yhat)) AS mae, avg((y - yhat) ^ 2) AS mse, sqrt(avg((y - yhat) ^ 2)) AS rmse,
    avg(abs(y - yhat) / greatest(abs(y), 2 ^ -52)) AS mape"""


def days_after(start: str, num_days: int) -> str:
    """Build a SQL list expression for the ``num_days`` dates after ``start``."""
    return f"[{start} + step::INT FOR step IN range(1, {num_days + 1})]"


def prediction_cte(input_query: str) -> str:
    """Build the ``predicted`` CTE, which adds predictions to each ``input_query`` row (a model and a ``ds``)."""

    def seasonality_sql(name: str, period: float) -> str:
        angle = f"2 * pi() * i * (ds - DATE '1970-01-01') / {period}"
        fourier_terms = (
            f"{name}[2 * i - 1] * sin({angle}) + {name}[2 * i] * cos({angle})"
        )
        return f"y_scale * coalesce(list_sum([{fourier_terms} FOR i IN range(1, len({name}) // 2 + 1)]), 0) AS {name}_part"

    return f"""timed AS (SELECT *, (ds - first_ds) / (last_ds - first_ds) AS t FROM ({input_query})),
parts AS (
    SELECT *, {seasonality_sql("yearly", 365.25)}, {seasonality_sql("weekly", 7)}, {seasonality_sql("daily", 1)},
           y_scale * (m + k * t + coalesce(list_sum(
               [deltas[j] * greatest(t - changepoints[j], 0) FOR j IN range(1, len(deltas) + 1)]), 0)) AS trend,
           y_scale * sqrt(sigma ^ 2 + 2 * len(deltas) * coalesce(list_avg([abs(x) FOR x IN deltas]), 0) ^ 2
                                      * greatest(t - 1, 0) ^ 3 / 3) AS deviation
    FROM timed),
predicted AS (
    SELECT *, trend + yearly_part + weekly_part + daily_part AS yhat,
           yhat + 1.959963984540054 * deviation AS yhat_upper, yhat - 1.959963984540054 * deviation AS yhat_lower
    FROM parts)"""
