"""DuckDB reference queries for the accuracy jobs."""

from tillcast.plans.common_sql import CURRENT_FORECASTS, ERROR_METRICS, HISTORY, TOTALS

PAIRS = f"""{TOTALS},
pairs AS (
    SELECT *, y - yhat AS e FROM issued_forecasts JOIN totals USING (store, ds)
    WHERE isfinite(yhat) AND y IS NOT NULL)"""

_WAPE = "sum(abs(e)) / nullif(sum(abs(y)), 0) AS wape"

UPSERT_CURRENT_FORECASTS = f"WITH {CURRENT_FORECASTS} SELECT * FROM current_forecasts"

HOLDOUT_FORECAST_PAIRS = f"""
WITH {HISTORY}, starts AS (SELECT store, min(ds) AS first_ds FROM holdout GROUP BY store)
SELECT store, forecaster, ds, issued_on, y, yhat, y - yhat AS residual
FROM issued_forecasts JOIN holdout USING (store, ds) JOIN starts USING (store)
WHERE isfinite(yhat) AND issued_on < first_ds
QUALIFY row_number() OVER (PARTITION BY store, forecaster, ds ORDER BY issued_on DESC, forecast_id DESC) = 1"""

ISSUED_FORECAST_ACCURACY = f"""
WITH {PAIRS} SELECT store, forecaster, count(*) AS n, {ERROR_METRICS} FROM pairs GROUP BY 1, 2"""

EXTENDED_ACCURACY_METRICS = f"""
WITH {PAIRS},
scales AS (
    SELECT a.store, avg(abs(a.y - b.y)) AS scale
    FROM totals a JOIN totals b ON b.store = a.store AND b.ds = a.ds + 7 GROUP BY 1)
SELECT store, forecaster, count(*) AS n, avg(e) AS bias, median(abs(e)) AS median_ae, {_WAPE},
       avg(coalesce(2 * abs(e) / nullif(abs(y) + abs(yhat), 0), 0)) AS smape,
       avg(abs(e)) / nullif(any_value(scale), 0) AS mase
FROM pairs LEFT JOIN scales USING (store) GROUP BY 1, 2"""

INTERVAL_COVERAGE = f"""
WITH {TOTALS}
SELECT store, forecaster, count(*) AS n, count(*) FILTER (y < yhat_lower) AS n_below,
       count(*) FILTER (y > yhat_upper) AS n_above, (n - n_below - n_above) / n AS coverage,
       avg(yhat_upper - yhat_lower) AS mean_width,
       mean_width + 40 * avg(greatest(yhat_lower - y, 0) + greatest(y - yhat_upper, 0)) AS interval_score
FROM issued_forecasts JOIN totals USING (store, ds)
WHERE y IS NOT NULL AND isfinite(yhat_lower) AND isfinite(yhat_upper) AND yhat_lower <= yhat_upper GROUP BY 1, 2"""

ACCURACY_BY_LEAD_TIME = f"""
WITH {PAIRS}
SELECT forecaster, ds - issued_on AS lead_days, count(*) AS n, count(DISTINCT store) AS n_stores,
       avg(e) AS bias, avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse, {_WAPE}
FROM pairs GROUP BY 1, 2"""

ACCURACY_DASHBOARD = f"""
WITH {PAIRS},
grains AS (
    SELECT *, unnest(['market_month', 'market', 'month', 'all']) AS grain FROM pairs LEFT JOIN stores USING (store))
SELECT forecaster, grain, CASE WHEN grain LIKE 'market%' THEN market END AS market,
       CASE WHEN grain LIKE '%month' THEN date_trunc('month', ds)::DATE END AS month_start,
       count(*) AS n, count(DISTINCT store) AS n_stores, avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse, {_WAPE}
FROM grains GROUP BY 1, 2, 3, 4"""
