"""DuckDB reference query for the linear trend forecast, the only forecasting job with a closed-form solution."""

from tillcast.plans.common_sql import HISTORY

LINEAR_TREND_FORECAST = f"""
WITH {HISTORY},
aged AS (SELECT *, ds - max(ds) OVER (PARTITION BY store) AS d FROM history),
lines AS (
    SELECT store, max(ds) AS last_ds, regr_slope(y, d) AS slope, regr_intercept(y, d) AS level, count(*) AS n,
           avg(d) AS centre, regr_sxx(y, d) AS sxx, nullif(count(*) - 2, 0) AS df, 1.959963984540054::DOUBLE AS z
    FROM aged GROUP BY store HAVING count(*) > 1),
noise AS (
    SELECT store, sqrt(sum((y - level - slope * d) ^ 2) / max(df)) AS sigma, unnest(range(1, 11)) AS lead
    FROM aged JOIN lines USING (store) GROUP BY store),
margins AS (
    SELECT *, sigma * sqrt(1 + 1 / n + (lead - centre) ^ 2 / sxx) * (
        z + (z ^ 3 + z) / 4 / df + (5 * z ^ 5 + 16 * z ^ 3 + 3 * z) / 96 / df ^ 2
        + (3 * z ^ 7 + 19 * z ^ 5 + 17 * z ^ 3 - 15 * z) / 384 / df ^ 3
        + (79 * z ^ 9 + 776 * z ^ 7 + 1482 * z ^ 5 - 1920 * z ^ 3 - 945 * z) / 92160 / df ^ 4) AS margin
    FROM lines JOIN noise USING (store))
SELECT store, last_ds + lead::INT AS ds, level + slope * lead AS yhat,
       yhat + margin AS yhat_upper, yhat - margin AS yhat_lower
FROM margins"""
