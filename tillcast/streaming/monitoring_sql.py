"""DuckDB reference queries for the monitoring streams' output after all input has been processed."""

from tillcast.plans.common_sql import CURRENT_FORECASTS, MODELS, TOTALS, prediction_cte

STREAM_MODEL_ERRORS = f"""
WITH {TOTALS}, {MODELS},
{prediction_cte("SELECT * FROM deployed JOIN totals USING (store) WHERE ds > last_ds AND y IS NOT NULL")}
SELECT endpoint, count(*) AS n, max(ds) AS newest_ds, avg(y - yhat) AS bias, avg(abs(y - yhat)) AS mae,
       sqrt(avg((y - yhat) ^ 2)) AS rmse
FROM predicted GROUP BY endpoint"""

STREAM_INTERVAL_ALERTS = f"""
WITH {TOTALS}, {CURRENT_FORECASTS}
SELECT store, forecaster, ds, y, yhat_lower, yhat_upper, if(y < yhat_lower, 'below', 'above') AS direction,
       least(abs(y - yhat_lower), abs(y - yhat_upper)) AS excess
FROM current_forecasts JOIN totals USING (store, ds)
WHERE yhat_lower <= yhat_upper AND y NOT BETWEEN yhat_lower AND yhat_upper"""
