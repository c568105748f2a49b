"""DuckDB reference queries for the baseline models."""

from tillcast.plans.common_sql import ERROR_METRICS, HISTORY

SEASONAL_NAIVE_FORECAST = f"""
WITH {HISTORY}
SELECT store, o.ds, o.y, h.ds AS source_ds, h.y AS yhat FROM holdout o JOIN history h USING (store)
QUALIFY row_number() OVER (PARTITION BY store, o.ds ORDER BY isodow(h.ds) = isodow(o.ds) DESC, h.ds DESC) = 1"""

LINEAR_TREND_HOLDOUT = f"""
WITH {HISTORY},
aged AS (SELECT *, ds - max(ds) OVER (PARTITION BY store) AS d FROM history),
lines AS (
    SELECT store, count(*) AS n_history, max(ds) AS last_ds, regr_slope(y, d) AS slope,
           regr_intercept(y, d) AS last_level
    FROM aged GROUP BY store HAVING count(*) > 1),
pairs AS (SELECT *, last_level + slope * (ds - last_ds) AS yhat FROM lines JOIN holdout USING (store))
SELECT store, n_history, slope, last_level, count(y) AS n_test, {ERROR_METRICS} FROM pairs GROUP BY 1, 2, 3, 4"""

WEEKDAY_TREND_FORECAST = f"""
WITH {HISTORY},
days AS (SELECT store, isodow(ds) AS weekday, ds - DATE '1970-01-01' AS d, y FROM history),
weekdays AS (SELECT store, weekday, avg(d) AS weekday_d, avg(y) AS weekday_y FROM days GROUP BY 1, 2),
lines AS (
    SELECT store, avg(d) AS all_d, avg(y) AS all_y,
           if(count(*) = count(DISTINCT weekday), 0,
              sum((d - weekday_d) * (y - weekday_y)) / sum((d - weekday_d) ^ 2)) AS slope
    FROM days JOIN weekdays USING (store, weekday) GROUP BY store HAVING count(*) > 1)
SELECT store, ds, y, slope,
       coalesce(weekday_y, all_y) + slope * (ds - DATE '1970-01-01' - coalesce(weekday_d, all_d)) AS yhat
FROM (SELECT *, isodow(ds) AS weekday FROM holdout)
JOIN lines USING (store) LEFT JOIN weekdays USING (store, weekday)"""
